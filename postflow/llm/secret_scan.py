"""Credential detection by pattern matching and by decoding and parsing encoded candidates.

Patterns match assignments to names like `password`, access key ids and long hex strings. Other
base64 and hex data is reported only if it is verified to be a private key (with consistent nested
length fields), a signed token, or text containing a credential. This avoids flagging images,
certificates and public keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from postflow.llm.key_formats import decode_base64, is_signed_token, detect_private_key
from postflow.llm.spans import replace_spans
from postflow.llm.words import map_text_slices

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_ID_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_LONG_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")

_JWT_PATTERN = re.compile(r"ey(?<![\w-]ey)[\w-]{8,}+\.[\w-]++\.[\w-]++", re.ASCII)
_BASE64_DIGIT = r"[A-Za-z0-9+/_-]"
# Lines may be indented, and line breaks may be escaped as `\n` (as in JSON) or replaced by a space.
_LINE_BREAK = r"(?:[ \t]*+(?:\r?\n|(?:\\r)?\\n)[ \t]*+| )"
_BASE64_BLOCK_PATTERN = re.compile(
    rf"(?:\\n|(?<!{_BASE64_DIGIT}))({_BASE64_DIGIT}{{40,}}+"
    rf"(?:(?<={_BASE64_DIGIT}{{40}}){_LINE_BREAK}{_BASE64_DIGIT}++)*+={{0,2}})"
)
_DIGIT_OR_BREAK_PATTERN = re.compile(rf"{_LINE_BREAK}|({_BASE64_DIGIT}={{0,2}})")
_HEX_BYTES_PATTERN = re.compile(r"(?:0x)?((?:[0-9a-fA-F]{2}){20,})")

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


def find_secrets(docs: DataFrame) -> DataFrame:
    """`(doc_id, secrets)` for each row, repeated rows and null ids included; see `secret_spans`.

    Other columns are ignored, and nothing is shuffled.
    """
    return docs.select("doc_id", secret_spans(col("text")).alias("secrets"))


def redact_secrets(docs: DataFrame, replacement: str = "[SECRET]") -> DataFrame:
    """Redact secrets in `text`, merging overlapping spans. Nulls and other columns are preserved."""
    text = col("text")
    return docs.withColumn("text", replace_spans(text, secret_spans(text), replacement))


def secret_spans(text: Column) -> Column:
    """Return `(kind, start, end)` for every secret in the text. Null or empty text has no spans.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, with
    `PATTERN_KINDS` before verified kinds on ties. Spans of different kinds may overlap.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_all_spans(doc_text) for doc_text in texts.to_pylist()], _SPANS_TYPE
        )

    return map_text_slices(
        scan_batch, text, "array<struct<kind: string, start: bigint, end: bigint>>"
    )


def _find_all_spans(text: str) -> list[Span]:
    return sorted(
        [*_find_pattern_spans(text), *_find_verified_spans(text)],
        key=lambda span: span[1],
    )


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield "assign", *match.span()
    for match in _ACCESS_KEY_ID_PATTERN.finditer(text):
        yield "access", *match.span()
    for match in _LONG_HEX_PATTERN.finditer(text):
        yield "hex", *match.span()


def _find_verified_spans(text: str) -> Iterator[Span]:
    for match in _JWT_PATTERN.finditer(text):
        if is_signed_token(*match[0].split(".")):
            yield "signed_token", *match.span()
    # Mask the dashes around PEM labels, which would otherwise match as URL-safe base64.
    for match in _BASE64_BLOCK_PATTERN.finditer(text.replace("-----", "#####")):
        yield from _scan_encoded_block(text, *match.span(1))


def _scan_encoded_block(text: str, start: int, end: int) -> Iterator[Span]:
    """Scan a block as a single line-wrapped value, then scan each remaining line individually."""
    if block_span := _verify_candidate(text, start, end):
        yield block_span
    for line in re.compile(rf"{_LINE_BREAK}|([^\s\\]+)").finditer(text, start, end):
        is_unchecked = (
            line.start() >= block_span[2] if block_span else line.span() != (start, end)
        )
        if (
            line[1]
            and is_unchecked
            and (line_span := _verify_candidate(text, *line.span()))
        ):
            yield line_span


def _verify_candidate(text: str, start: int, end: int) -> Span | None:
    """Return a span if the decoded data starts with a private key or is text containing a secret."""
    encoded = re.sub(_LINE_BREAK, "", text[start:end])
    hex_match = _HEX_BYTES_PATTERN.match(encoded)
    data = bytes.fromhex(hex_match[1]) if hex_match else decode_base64(encoded)
    if key := detect_private_key(data):
        kind, length = key
        encoded_length = (
            hex_match.start(1) + 2 * length if hex_match else (4 * length + 2) // 3
        )
        digit_ends = (
            match.end()
            for match in _DIGIT_OR_BREAK_PATTERN.finditer(text, start, end)
            if match[1]
        )
        return kind, start, next(islice(digit_ends, encoded_length - 1, None))
    if not data.isascii():
        return None
    decoded = data.decode()
    if nested_span := next(_find_verified_spans(decoded), None):
        return nested_span[0], start, end
    # Skip hex matches in decoded text, as they are nearly always digests.
    kinds = (kind for kind, _, _ in _find_pattern_spans(decoded) if kind != "hex")
    return next(((f"encoded_{kind}", start, end) for kind in kinds), None)
