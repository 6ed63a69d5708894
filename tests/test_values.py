"""Tests for column functions that handle counts, tags, digests and timestamps."""

from datetime import UTC, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from postflow.functions import counts, digests, text, times
from postflow.schemas import CATEGORIES, DESCRIPTION_PLACEHOLDERS
from tests import plain_rules
from tests.helpers import make_df

# (input text, legacy batch expansion, legacy streaming value, exact value, lenient integer)
COUNT_CASES = [
    ("742", "742", 742, 742, 742),
    ("25k", "25000", 25_000, 25_000, None),
    ("25K", "25K", None, 25_000, None),
    ("3M", "3000000", None, 3_000_000, None),
    ("3m", "3m", 3_000_000, 3_000_000, None),
    ("4.35k", "4.35000", 4_000, 4_350, None),
    ("8.2m", "8.2m", 8_000_000, 8_200_000, None),
    ("1.5", "1.5", 1, 1, 1),
    (" 007 ", " 007 ", 7, 7, 7),
    ("3000m", "3000m", 3_000_000_000, 3_000_000_000, None),
    ("999999999999.999999m", "999999999999.999999m", None, 10**18 - 1, None),
    ("2147483648", "2147483648", None, 2**31, None),
    ("k", "000", None, None, None),
    ("k5", "k5", 5_000, None, None),
    ("5.k", "5.000", 5_000, None, None),
    (".5k", ".5000", None, None, None),
    ("-5", "-5", -5, None, -5),
    ("5\n", "5\n", None, None, None),
    ("\t5", "\t5", None, None, None),
    ("1,200", "1,200", None, None, None),
    ("5\N{KELVIN SIGN}", "5\N{KELVIN SIGN}", None, None, None),
    ("", "", None, None, None),
    (None, None, None, None, None),
]


def apply(spark, column_fn, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def test_count_parsing_rules(spark):
    texts, *expected = map(list, zip(*COUNT_CASES))
    rules = [
        counts.expand_count_suffix,
        counts.parse_count_old_rule,
        counts.parse_count,
        counts.lenient_int,
    ]
    assert [apply(spark, rule, texts) for rule in rules] == expected


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text("0123456789.kKmM -", max_size=8) | st.text(), min_size=40, max_size=60
    )
)
def test_parse_count_matches_python_reference(spark, texts):
    assert apply(spark, counts.parse_count, texts) == list(
        map(plain_rules.followers, texts)
    )


def test_tag_parsing_and_comma_removal(spark):
    tag_lists = ["Wall Art, diy,,DIY", None, " , ", "É,é,e\N{COMBINING ACUTE ACCENT}"]
    assert apply(spark, text.tag_array, tag_lists) == list(
        map(plain_rules.tags, tag_lists)
    )
    assert apply(spark, text.strip_tag_commas, ["a,b c", "a, b,,", None]) == [
        "ab c",
        "a b",
        None,
    ]


def test_replace_placeholders_requires_exact_match(spark):
    values = [*DESCRIPTION_PLACEHOLDERS, "No description available", None]
    for replacement in (None, "null"):
        cleaned = apply(
            spark,
            lambda c: text.replace_placeholders(
                c, DESCRIPTION_PLACEHOLDERS, replacement
            ),
            values,
        )
        assert cleaned == [replacement, replacement, *values[2:]]


def test_categories_match_after_normalization(spark):
    matches = apply(
        spark,
        lambda c: text.find_normalized_matches(c, CATEGORIES),
        ["Home Decor, ART,pets", ""],
    )
    assert matches == [["art", "home-decor"], []]


def test_payload_decoding_and_ascii_line_detection(spark):
    payloads = [b"ok", "é".encode(), b"\xff", b"\xed\xa0\x80", b"a\rb", b"", None]
    decoded = ["ok", "é", None, None, "a\rb", "", None]
    assert apply(spark, text.decode_payload, payloads, "binary") == decoded
    assert apply(spark, text.is_ascii_line, payloads, "binary") == [True] + [False] * 6


def test_digest_distinguishes_column_boundaries_and_nulls(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a:1", "b"),
        ("a", "1:b"),
        ("-1", ""),
    ]
    df = make_df(spark, pairs * 2, "x string, y string")
    assert df.select(digests.content_digest(["x", "y"])).distinct().count() == len(
        pairs
    )


def test_epoch_conversions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    micros = apply(spark, times.epoch_micros, timestamps, "timestamp_ntz")
    assert micros == list(map(times.micros_at, timestamps))
    assert apply(spark, times.from_epoch_micros, micros, "bigint") == timestamps
    assert (
        times.micros_at(datetime(1970, 1, 1, 1, tzinfo=timezone(timedelta(hours=1))))
        == 0
    )
    assert times.micros_at(datetime(1970, 1, 1, tzinfo=UTC)) == 0


def test_interval_counts_are_floored(spark):
    millisecond = timedelta(milliseconds=1)
    intervals = apply(
        spark,
        lambda c: times.count_whole_intervals(c, millisecond),
        [-1_001, -1, 999],
        "bigint",
    )
    assert intervals == [-2, -1, 0]
