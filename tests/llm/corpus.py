"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "verdict",
        "score",
        "spans",
        "hits",
        "rank",
        "size",
        "count",
        "copies",
        "shard",
    ),
    *(
        "component",
        "n_words",
        "kept",
        "tokens",
        "secrets",
        "part",
        "host",
        "salt",
        "tie_break",
    ),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed, num_words, syllables=("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo")
):
    """Generate deterministic random text with one to four syllables per word."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_documents():
    """Nulls in every column, empty and very long texts, repeated rows and repeated ids."""
    return [
        (1, None, "aa", "web"),
        (2, "", None, "web"),
        (3, " \t\r\n\x0b\x0c", "aa", None),
        (4, "One", "aa", "books"),
        (5, "İstanbul ſ K É 😀 \u00a0 日本語 e\u0301 \x00 ▁", "aa", "books"),
        (6, generate_text(6, 40_000), "aa", "web"),
        (7, generate_text(7, 30), "aa", None),
        (7, generate_text(7, 30), "aa", None),
        (8, generate_text(8, 25), "aa", "web"),
        (8, generate_text(9, 25), None, "books"),
        (None, generate_text(10, 35), "aa", "web"),
        (None, None, None, None),
        (-(2**63), "12 + 34", "aa", "web"),
    ]


def documents(spark, rows):
    """Create a DataFrame from `(doc_id, text, lang, source)` tuples; trailing fields are optional."""
    return make_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def make_numbered_documents(spark, texts):
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def is_native(df):
    """Return whether the physical plan runs without Python workers."""
    return not re.search(
        "Python|Pandas|InArrow", df._jdf.queryExecution().sparkPlan().toString()
    )
