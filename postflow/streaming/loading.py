"""Streaming jobs that load the incremental table and filter out invalid or already loaded rows."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from postflow.operators.joins import anti_join_existing, salted_join
from postflow.operators.rows import dedup_by_key
from postflow.plans.incremental import append_new_posts, insert_if_absent
from postflow.schemas import (
    DEAD_LETTER_TABLE,
    INCREMENTAL_POST,
    INCREMENTAL_TABLE,
    KEY,
    LEDGER_ENTRY,
    LEDGER_TABLE,
    MESSAGE,
    MESSAGE_ORDER,
    MESSAGE_POSITION,
    STREAMED_POST,
    concat_schemas,
    select_fields,
    build_schema,
)
from postflow.session import cached
from postflow.sources.ledger import LoadLedger
from postflow.sources.store import TableStore
from postflow.sources.topic import MICRO_BATCH_MESSAGES, Topic
from postflow.streaming.messages import (
    make_message_parser,
    parse_messages,
    filter_dead_letters,
    filter_valid_messages,
)
from postflow.streaming.portions import BY_OFFSET, BY_TIME, PORTION_NO, multi_chunk_sink
from postflow.streaming.runner import MicroBatch, Progress, micro_batch_sink
from postflow.streaming.tables import AppendTable

logger = logging.getLogger(__name__)

UNSEEN_TABLE = "unseen_arrivals"
RECEIPTS_TABLE = "load_receipts"

# Capped because the batch IDs of all loads in a pass are embedded in the query plan as literals.
LOADS_PER_PASS = 1_000

_LOAD_ORDER = ("batch_id", *MESSAGE_ORDER)

_RECEIPT = concat_schemas(
    select_fields(MESSAGE, *MESSAGE_POSITION),
    build_schema(unique_id=StringType(), outcome=StringType(), batch_id=LongType()),
)


def load_topic(
    topic: Topic,
    store: TableStore,
    rejects: str,
    progress: Progress,
    table: str = INCREMENTAL_TABLE,
    max_rows: int = MICRO_BATCH_MESSAGES,
) -> StreamingQuery:
    """Clean and append the first valid message for each new key, tagged with a batch ID.

    Each load processes at most `max_rows` messages. It records its batch ID in the ledger, then
    inserts the keys missing from the table. A crash during or between these steps, or even a lost
    checkpoint, therefore cannot drop or duplicate a key. Creates the table and ledger if needed.

    A file-based topic's backlog is loaded in timestamp, partition and offset order, so `max_rows`
    does not affect which version of a post is stored. A broker delivers in offset order, so the
    stored version comes from the first load that contains the key.
    """
    return multi_chunk_sink(
        topic, _make_load_handler(store, rejects, table), progress, max_rows, BY_TIME
    )


def load_with_receipts(
    topic: Topic,
    store: TableStore,
    rejects: str,
    progress: Progress,
    table: str = INCREMENTAL_TABLE,
    max_rows: int = 1_000,
    receipts_table: str = RECEIPTS_TABLE,
) -> StreamingQuery:
    """Load like `load_topic`, but in offset order, and record the outcome of each message.

    Each load processes at most `max_rows` messages per partition. Full loads run back to back, and
    the remainder is loaded at the trigger interval in `progress`. Each message gets one receipt
    with its key, batch ID and outcome: `appended`, `skipped` or `rejected`.

    Multiple pending full loads are written in a single pass. Each gets the same batch ID, posts
    and receipts as if it had been written separately.
    """
    store.create(receipts_table, _RECEIPT)
    handler = _make_load_handler(store, rejects, table, receipts_table)
    return multi_chunk_sink(
        topic,
        handler,
        progress,
        max_rows,
        BY_OFFSET,
        each_message_once=True,
        max_portions=LOADS_PER_PASS,
    )


def _make_load_handler(
    store: TableStore, rejects: str, table: str, receipts_table: str | None = None
) -> Callable[[DataFrame, MicroBatch, range], None]:
    store.create(table, INCREMENTAL_POST)
    store.create(LEDGER_TABLE, LEDGER_ENTRY)
    ledger = LoadLedger(store)
    parse = make_message_parser(*STREAMED_POST.names, kept=[PORTION_NO])

    def load_chunks(df: DataFrame, batch: MicroBatch, epochs: range) -> None:
        assign_batch_ids = (
            ledger.numbers if batch.may_be_replay else ledger.next_numbers
        )
        with cached(parse(df)) as parsed_df:
            row_count = parsed_df.count()
            batch.set_aside(filter_dead_letters(parsed_df), rejects)
            batch_id_by_epoch = assign_batch_ids(batch.stream_id, epochs)
            batch_ids = [batch_id_by_epoch[epoch] for epoch in epochs]
            batch_id = lit(batch_ids)[col(PORTION_NO)].cast("bigint")
            messages = parsed_df.withColumn("batch_id", batch_id).drop(PORTION_NO)
            if receipts_table:
                # Write receipts first: once the posts are stored, a replay would mark them skipped.
                loaded = store.look_up(
                    table, filter_valid_messages(messages), [KEY], row_count, "batch_id"
                )
                receipts = _build_receipts(messages, loaded)
                if batch.may_be_replay:
                    existing_receipts = store.read(receipts_table).filter(
                        col("batch_id").isin(batch_ids)
                    )
                    receipts = anti_join_existing(
                        receipts, existing_receipts, MESSAGE_POSITION
                    )
                store.append(receipts, receipts_table)
            append_new_posts(
                filter_valid_messages(messages),
                _LOAD_ORDER,
                col("batch_id"),
                store,
                table,
                row_count,
            )
        id_range = batch_ids[0], batch_ids[-1]
        logger.info(
            "Loads %d-%d added the unseen keys of %d messages to %s",
            *id_range,
            row_count,
            table,
        )

    return load_chunks


def _build_receipts(messages: DataFrame, loaded: DataFrame) -> DataFrame:
    deduped_df = dedup_by_key(
        filter_valid_messages(messages).select(KEY, *_LOAD_ORDER), [KEY], _LOAD_ORDER
    )
    new_positions = anti_join_existing(deduped_df, loaded, [KEY]).select(
        *MESSAGE_POSITION
    )
    is_valid = col("reason").isNull()
    outcome = (
        when(~is_valid, "rejected").when(col("is_new"), "appended").otherwise("skipped")
    )
    return messages.join(
        new_positions.withColumn("is_new", lit(True)), list(MESSAGE_POSITION), "left"
    ).select(
        *MESSAGE_POSITION,
        when(is_valid, col(KEY)).alias(KEY),
        outcome.alias("outcome"),
        "batch_id",
    )


def divert_dead_letters(
    topic: Topic, store: TableStore, progress: Progress, table: str = DEAD_LETTER_TABLE
) -> StreamingQuery:
    """Write one row per message that `load_topic` rejects, with position, reason and raw payload."""

    def write_dead_letters(df: DataFrame, batch: MicroBatch) -> None:
        with cached(df) as dead_letters:
            deduped_df = dead_letters.dropDuplicates(list(MESSAGE_POSITION))
            insert_if_absent(
                deduped_df,
                store,
                table,
                MESSAGE_POSITION,
                "msg_partition",
                dead_letters.count(),
            )

    return micro_batch_sink(
        filter_dead_letters(parse_messages(topic.stream())),
        write_dead_letters,
        progress,
    )


def pass_unseen_keys(
    arrivals: DataFrame,
    store: TableStore,
    progress: Progress,
    table: str = INCREMENTAL_TABLE,
    output_table: str = UNSEEN_TABLE,
) -> StreamingQuery:
    """Append streamed rows to `output_table` if their key is null or missing from `table`.

    The table is reread for each micro-batch. A plain stream-static join would reuse the file
    listing from startup and keep emitting keys that have since been loaded.
    """
    output = AppendTable(store, output_table)

    def append_unseen_rows(df: DataFrame, batch: MicroBatch) -> None:
        with cached(df) as records:
            loaded = store.look_up(table, records, [KEY], records.count(), "batch_id")
            unseen_df = salted_join(
                records, loaded.select(KEY).distinct(), [KEY], "left_anti"
            )
            output.append(unseen_df.select(*df.columns), batch)

    return micro_batch_sink(arrivals, append_unseen_rows, progress)
