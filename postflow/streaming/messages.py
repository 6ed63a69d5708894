"""Parse and validate posts from topic messages."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when

from postflow.functions.json_text import parse_json
from postflow.functions.text import decode_payload
from postflow.operators.rows import flatten_struct
from postflow.schemas import KEY, MESSAGE_ORDER, STREAMED_POST, select_fields

DEAD_LETTER_COLUMNS = ("msg_partition", "msg_offset", "msg_ts", "reason", "msg_value")


def parse_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse each message into its position, `index`, key, extra `fields` and rejection reason.

    `reason` is null for a valid message. Otherwise it is the first of `empty`, `bad_encoding`,
    `not_object`, `wrong_type` and `no_key` that applies, and `msg_value` holds the raw payload.
    """
    return make_message_parser(*fields)(messages)


def make_message_parser(
    *fields: str, kept: Sequence[str] = ()
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `parse_messages` equivalent that builds its large expression only once.

    The columns named in `kept` are passed through.
    """
    schema = select_fields(STREAMED_POST, *dict.fromkeys(("index", KEY, *fields)))
    payload = col("msg_value")
    record = parse_json(decode_payload(payload), schema)
    reason = (
        when(col("problem").isNull(), when(col(KEY).isNull(), "no_key"))
        .when(payload.isNull() | (length(payload) == 0), "empty")
        .when(decode_payload(payload).isNull(), "bad_encoding")
        .otherwise(col("problem"))
    )
    return lambda messages: flatten_struct(messages, record).select(
        *kept,
        *MESSAGE_ORDER,
        *schema.names,
        reason.alias("reason"),
        when(reason.isNotNull(), payload).alias("msg_value"),
    )


def filter_valid_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed messages that contain a valid post with a non-null key."""
    return parsed_df.filter(col("reason").isNull()).drop("reason", "msg_value")


def filter_dead_letters(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected messages with their position, reason and raw payload."""
    return parsed_df.filter(col("reason").isNotNull()).select(*DEAD_LETTER_COLUMNS)
