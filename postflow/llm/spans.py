"""Replacement of text spans given by code point offsets."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span with `replacement`, merging overlapping spans. Null text stays null.

    `spans` is an array of structs with `start` and `end`, sorted by start.
    """

    def replace_in_text(original: str, row_spans: list[dict]) -> str:
        parts, position = [], 0
        for span in row_spans:
            if span["start"] >= position:
                parts += [original[position : span["start"]], replacement]
            position = max(position, span["end"])
        return "".join([*parts, original[position:]])

    def replace_in_batch(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), batch_spans.to_pylist())
        return pa.array(
            [
                replace_in_text(value, row_spans) if row_spans else value
                for value, row_spans in rows
            ],
            texts.type,
        )

    return arrow_udf(replace_in_batch, "string")(make_valid_utf8(text), spans)
