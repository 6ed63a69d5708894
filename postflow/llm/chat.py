"""Format conversations for fine-tuning and parse the formatted output.

A template defines a finite-state machine over roles and the markers that delimit a turn. The state
machine validates the turn order, and each turn is rendered as text segments with a loss mask.
Markers inside a text are escaped reversibly, so message content cannot inject a turn.

Long conversations are split into parts of 256 rows, regardless of turn numbers. Each part computes
its end state for every possible start state, and these results are composed 256 at a time. No task
collects more than one part into a group, even if one conversation makes up most of the table.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    floor,
    get,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from postflow.llm.words import text_or_empty
from postflow.operators.joins import salted_join
from postflow.operators.ordered import with_preceding_aggregates
from postflow.session import materialize, materialize_as_parquet

TURNS_PER_PART = 256

# Maximum number of long conversation ids to broadcast. Above this, a shuffle join is used.
MAX_BROADCAST_CHATS = 1_000_000

_PARTS_PER_SALT = 50
_REJECTED_STATE = -1
_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "valid": pa.bool_(),
    }
)


def _default_transitions() -> dict[str, dict[str, str]]:
    return {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Rules for validating turn order and formatting turns.

    `transitions` maps each state and allowed role to the next state; its first key is the start
    state. A conversation must end in one of `final_states`. A turn is rendered as `opening`, role,
    newline, text, `closing` and newline. Text from `trained_roles` is included in the loss, as are
    the closing markers of those turns if `train_on_closing` is set.
    """

    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_default_transitions
    )
    final_states: tuple[str, ...] = ("asked", "answered")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing: bool = False
    opening: str = "### "
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        target_states = {
            state
            for role_targets in self.transitions.values()
            for state in role_targets.values()
        }
        if not self.transitions or not {*target_states, *self.final_states} <= set(
            self.transitions
        ):
            raise ValueError(
                "Every state needs an entry in the transitions, if only an empty one"
            )
        for marker, other in (
            (self.opening, self.closing),
            (self.closing, self.opening),
        ):
            overlaps_itself = any(
                marker.endswith(marker[:end]) for end in range(1, len(marker))
            )
            if (
                not re.fullmatch(r"[^\w\s\\][^\n\\]*", marker)
                or marker in other
                or overlaps_itself
            ):
                raise ValueError(
                    f"The marker {marker!r} could not be told from escaped text"
                )

    def escape(self, text: Column, line_breaks: bool = False) -> Column:
        """Replace backslashes, markers and optionally line breaks with backslash escapes."""
        for literal, escaped in self._codes()[: 4 if line_breaks else 3]:
            text = replace(text, lit(literal), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore text that was escaped by `escape`."""
        for literal, escaped in reversed(self._codes()):
            text = replace(text, lit(escaped), lit(literal))
        return text

    def next_state(self, state: Column, role: Column) -> Column:
        """Return the index of the next state for `role`. A rejected conversation stays rejected."""
        states = list(self.transitions)
        cases = [
            when(
                (state == states.index(source)) & (role == allowed_role),
                states.index(target),
            )
            for source, role_targets in self.transitions.items()
            for allowed_role, target in role_targets.items()
        ]
        return coalesce(*cases, lit(_REJECTED_STATE))

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of `(text, loss)` structs."""
        is_trained = role.isin(list(self.trained_roles))
        no_loss = lit(False)
        header = concat(
            lit(self.opening), self.escape(role, line_breaks=True), lit("\n")
        )
        segments = (
            (header, no_loss),
            (self.escape(text), is_trained),
            (
                lit(f"{self.closing}\n"),
                is_trained if self.train_on_closing else no_loss,
            ),
        )
        return array(
            *[
                struct(content.alias("text"), loss.alias("loss"))
                for content, loss in segments
            ]
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of `(role, text)` structs, one per turn."""
        blocks = split(formatted, rf"\Q{self.closing}\E\n")

        def parse_turn(block: Column) -> Column:
            header_and_text = split(block, "\n", 2)
            role = substr(header_and_text[0], lit(len(self.opening) + 1))
            text = header_and_text[1]
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(F.slice(blocks, 1, size(blocks) - 1), parse_turn)

    def _codes(self) -> list[tuple[str, str]]:
        return [
            ("\\", r"\b"),
            (self.opening, r"\o"),
            (self.closing, r"\c"),
            ("\n", r"\n"),
        ]


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return `(conv_id, part_no, n_parts, segments, valid, valid_turns)` per conversation part.

    Most conversations fit in one part. Concatenating the `segments` texts in `part_no` order gives
    the formatted conversation. `valid_turns` counts the turns before the first invalid transition.
    Conversations that are not `valid` are still formatted.

    Rows are ordered by `turn` (nulls last), then role and text. A null role or text is treated as
    empty, and all rows with a null `conv_id` form one conversation. Duplicate rows are kept as
    separate turns. Texts are never truncated, and other columns are ignored.
    """
    if turns_per_part < 2:
        raise ValueError("A part needs room for at least two turns")
    normalized = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("chat"),
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    n_parts = ceil(count("*") / turns_per_part).alias("n_parts")
    long_chats = materialize(
        normalized.groupBy("chat").agg(n_parts).filter("n_parts > 1")
    )
    n_long_chats = long_chats.count()
    if not n_long_chats:
        return _format_single_part(normalized, template)

    def join_long_chats(how: str) -> DataFrame:
        if n_long_chats <= MAX_BROADCAST_CHATS:
            return normalized.join(broadcast(long_chats), "chat", how)
        return salted_join(normalized, long_chats, ["chat"], how)

    multipart = _format_multipart(
        join_long_chats("left_semi"), long_chats, template, turns_per_part
    )
    return _format_single_part(join_long_chats("left_anti"), template).union(multipart)


def chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse `format_chats` output and compute per-conversation hashes and counts for comparison.

    `turns_sha256` hashes each turn as role, newline, text and newline. `loss_chars` and
    `loss_sha256` cover all unescaped text included in the loss. Only multipart conversations are
    shuffled, and they are hashed incrementally, one part at a time.
    """
    formatted = array_join("segments.text", "")
    loss_text = array_join(
        F.filter("segments", lambda segment: segment.loss)["text"], ""
    )
    turn_texts = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts = chats.withColumn("turns", template.parse(formatted)).select(
        "conv_id",
        "part_no",
        "n_parts",
        "valid",
        size("turns").alias("n_turns"),
        array_join(turn_texts, "").alias("transcript"),
        template.unescape(loss_text).alias("trained"),
        length(formatted).alias("formatted_chars"),
    )
    multipart = parts.filter("n_parts > 1").repartition("conv_id")
    return (
        parts.filter("n_parts = 1")
        .union(multipart.sortWithinPartitions("conv_id", "part_no"))
        .mapInArrow(
            _digest_batches,
            "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
            "loss_sha256 string, formatted_chars bigint, valid boolean",
        )
    )


def _run_state(state: Column | int, n_turns: Column | int) -> Column:
    """Build a struct of the state machine's current state and its number of accepted turns."""
    return struct(lit(state).alias("state"), lit(n_turns).cast("bigint").alias("turns"))


def _format_single_part(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    parts = _build_parts(turns.withColumn("part_no", expr("0L")), template)
    return _with_validity(
        parts.withColumns({"n_parts": expr("1L"), "run": col("runs")[0]}), template
    )


def _format_multipart(
    turns: DataFrame, long_chats: DataFrame, template: ChatTemplate, part_size: int
) -> DataFrame:
    """Rank the turns of `long_chats` with a distributed sort and format `part_size` per part."""
    # Duplicate rows need a tiebreaker, which is materialized to keep it stable across task retries.
    numbered = materialize_as_parquet(
        turns.withColumn("row_no", monotonically_increasing_id())
    )
    ranked = with_preceding_aggregates(
        numbered, "chat", [*_TURN_ORDER, "row_no"], sums={"rank": lit(1)}
    )
    parts = materialize_as_parquet(
        _build_parts(
            ranked.withColumn("part_no", floor(col("rank") / part_size)), template
        )
    )

    def apply_part(run: Column, part_runs: Column) -> Column:
        part_run = get(part_runs, run.state)
        return when(part_run.isNull(), run).otherwise(
            _run_state(part_run.state, run.turns + part_run.turns)
        )

    composed = parts
    max_parts = long_chats.agg(F.max("n_parts")).first()[0]
    while max_parts > 1:
        composed = (
            composed.groupBy("chat", floor(col("part_no") / part_size).alias("part_no"))
            .agg(
                sort_array(collect_list(struct("part_no", "runs")))["runs"].alias(
                    "steps"
                )
            )
            .select("chat", "part_no", _runs(template, col("steps"), apply_part))
        )
        max_parts = math.ceil(max_parts / part_size)
    final_runs = composed.select("chat", col("runs")[0].alias("run")).join(
        long_chats, "chat"
    )
    return _with_validity(
        salted_join(parts, final_runs, ["chat"], "inner", _PARTS_PER_SALT), template
    )


def _build_parts(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Aggregate turns into one `(chat, part_no, segments, runs)` row per part."""

    def apply_turn(run: Column, role: Column) -> Column:
        state = template.next_state(run.state, role)
        return _run_state(state, run.turns + (state != _REJECTED_STATE).cast("int"))

    segments = flatten(
        transform("turns", lambda turn: template.segments(turn.role, turn.text))
    )
    runs = _runs(template, col("turns.role"), apply_turn)
    return (
        turns.groupBy("chat", "part_no")
        .agg(sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns"))
        .select("chat", "part_no", segments.alias("segments"), runs)
    )


def _runs(
    template: ChatTemplate,
    steps: Column,
    apply_step: Callable[[Column, Column], Column],
) -> Column:
    """Run the state machine over `steps` from every start state, returning one result per state."""
    states = lit(list(range(len(template.transitions))))
    runs = transform(
        states, lambda state: aggregate(steps, _run_state(state, 0), apply_step)
    )
    return runs.alias("runs")


def _with_validity(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Select the output columns, deriving validity from the conversation-level `run` column."""
    final_states = list(map(list(template.transitions).index, template.final_states))
    return parts.select(
        "chat.conv_id",
        "part_no",
        "n_parts",
        "segments",
        col("run.state").isin(final_states).alias("valid"),
        col("run.turns").alias("valid_turns"),
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(chat_parts)
        for _, chat_parts in groupby(parts, lambda part: part["conv_id"])
    )
    while chunk := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)


def _digest_conversation(parts: Iterator[dict]) -> dict:
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        transcript_hash.update(part["transcript"].encode())
        loss_hash.update(part["trained"].encode())
        part["loss_chars"] = len(part["trained"])
        totals = {name: total + part[name] for name, total in totals.items()}
    digests = {
        "turns_sha256": transcript_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": part["conv_id"], "valid": part["valid"], **totals, **digests}
