"""Tests for strict JSON parsing, using Python's parser as the reference."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from postflow.functions.json_text import encode_json, is_json, member_types, parse_json
from postflow.functions.submissions import validate_submission
from postflow.operators.rows import flatten_struct
from postflow.schemas import WIRE_POST
from tests import plain_rules
from tests.helpers import collect_dicts, make_df, get_physical_plan
from tests.made_up import make_post

# All of these inputs are synthetic, and most are intentionally malformed.
VALID_POST_JSON = json.dumps(make_post())
INDEX_LITERALS = (
    '7 -0 7.0 7.9 -7.9 1e2 2147483647 2147483647.9 -2147483648.9 2147483648 1e30 "7" "+007" "7.0"'
    ' "1e2" "" "true" "\\t7" true false null [] {} 07 +7 NaN 7. 0x7'
    " 123456789012345678901234567890123456789012"
).split()
TITLE_LITERALS = [
    '"[1]"',
    '"{"',
    "[1]",
    '{"a":null}',
    "5",
    "2.5",
    "true",
    '"\\x"',
    '"a\tb"',
    "'a'",
]
TITLE_LITERALS += [
    "1.50",
    "12000000.0",
    "1e3",
    "-1E400",
    "-0",
    '["1.0", 1.0e1, {"a\\"1": -0.10}]',
]
TITLE_LITERALS += ['{"a": 1, "a": 2}', '"a\\\\"', '"\\":1.50"', '"s"', '"null"']
JSON_SUFFIXES = [
    " \r\n",
    " x",
    "{}",
    ",",
    ",{}",
    ',"a":1',
    "]",
    "]}",
    '],"a":[1',
    "//",
    "\x00",
    "\x0c",
]
JSON_SUFFIXES += [',{"end_of_framed_text":true}]} junk', '],"framed_items":[{}']
JSON_INPUTS = [
    *(
        VALID_POST_JSON.replace('"index": 0', f'"index": {literal}')
        for literal in [*INDEX_LITERALS, '" 7 "']
    ),
    *(VALID_POST_JSON.replace('"plain"', literal) for literal in TITLE_LITERALS),
    *(VALID_POST_JSON + suffix for suffix in JSON_SUFFIXES),
    *(VALID_POST_JSON[:length] for length in range(0, len(VALID_POST_JSON), 17)),
    VALID_POST_JSON.replace("{", '{"title": 1, "index": 5, ', 1),
    VALID_POST_JSON.replace('"index": 0', '"index": {"a": 1, "a": 2}'),
    VALID_POST_JSON.replace('"index"', '"Index"'),
    VALID_POST_JSON.replace('"index"', '"\\u0069ndex"'),
    VALID_POST_JSON.replace("}", ', "extra": {"index": [1, {"a": "}"}]}}'),
    VALID_POST_JSON.replace("}", ",}"),
    "\N{BYTE ORDER MARK}" + VALID_POST_JSON,
    f"[{VALID_POST_JSON}]",
    *["{}", "[]", "null", "true", '""', '"a"', '"a": 1', "1 2", "1,2", " ", None],
]


def collect_parse_results(spark, parse_fn):
    input_df = make_df(spark, [(text,) for text in JSON_INPUTS], "text string")
    return [
        (row.pop("text"), row)
        for row in collect_dicts(flatten_struct(input_df, parse_fn(col("text"))))
    ]


def test_record_parsing_matches_python_reference(spark):
    for text, row in collect_parse_results(
        spark, lambda text: parse_json(text, WIRE_POST)
    ):
        assert row == plain_rules.parse_record(text, WIRE_POST.names), text


def test_submission_validation_matches_python_reference(spark):
    for text, row in collect_parse_results(
        spark, lambda text: validate_submission(text, WIRE_POST)
    ):
        fields, errors = plain_rules.parse_submission(text)
        assert {
            error["field_name"]: error["reason"] for error in row.pop("problems")
        } == errors, text
        assert errors or row == fields, text


def test_is_json_requires_exactly_one_value(spark):
    for text, row in collect_parse_results(
        spark, lambda text: struct(is_json(text).alias("verdict"))
    ):
        assert row["verdict"] == (
            plain_rules.json_value(text) is not plain_rules.INVALID_JSON
        ), text


def test_string_fields_preserve_numeric_literals_in_large_records(spark):
    text = (
        json.dumps({"title": 'a "1.0" ' * 200_000})[:-1]
        + ', "unique_id": 1.50, "index": "x"}'
    )
    (record,) = spark.range(1).select(parse_json(lit(text), WIRE_POST)).first()
    assert (record.unique_id, len(record.title)) == ("1.50", 1_600_000)


def test_member_types(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    text = '{"s": "1", "n": 1.5, "n": 2, "b": false, "z": null, "a": [], "": {"i": 1, "i": 2}}'
    (members,) = spark.range(1).select(member_types(lit(text))).first()
    expected_types = ["string", "number", "boolean", "null", "array", "object"]
    assert list(map(tuple, members)) == list(
        zip(["s", "n", "b", "z", "a", ""], expected_types)
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text() | st.none(), min_size=30, max_size=50))
def test_encoding_is_ascii_and_round_trips(spark, titles):
    df = make_df(spark, list(enumerate(titles)), "index int, title string")
    encoded_df = df.select(encode_json(df.columns).alias("line"))
    decoded_rows = collect_dicts(
        flatten_struct(encoded_df, parse_json(col("line"), df.schema))
    )
    assert [row["title"] for row in decoded_rows] == titles
    assert all(
        row["line"].isascii() and "title" in json.loads(row["line"])
        for row in decoded_rows
    )


def test_filter_does_not_duplicate_json_parsing(spark):
    parsed_df = flatten_struct(
        spark.range(3), parse_json(col("id").cast("string"), WIRE_POST)
    )
    plan_lines = get_physical_plan(
        parsed_df.filter("problem IS NULL AND category = 'art'")
    ).splitlines()
    assert sum("from_json" in line for line in plan_lines) == 1
