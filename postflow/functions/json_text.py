"""Strict JSON parsing and ASCII-only JSON serialization.

By default, `from_json` accepts single quotes and `NaN`, ignores trailing content after the first
value and does not report why a record failed. These parsers accept only RFC 8259 JSON.
Well-formed records are parsed once; only the others need a second pass.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    from_json,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    size,
    str_to_map,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructType,
)

from postflow.schemas import concat_schemas, build_schema

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
}
JSON_WRITE_OPTIONS = {
    "writeNonAsciiCharacterAsCodePoint": "true",
    "ignoreNullFields": "false",
}

# Senders cannot know the nonce, so input cannot spoof the frame, end marker or a quoted number.
_NONCE = secrets.token_hex(12)
_FRAME_NAME = f"items_{_NONCE}"
_MARKER_NAME = f"end_{_NONCE}"
_MARKER = f'{{"{_MARKER_NAME}":true}}'

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_REFORMATTABLE_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0123456789-]++|"{_STRING_BODY}")*+)(-?\d[\d.eE+-]*+)'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_BODY}"(?=\s*+:))*+)"({_STRING_BODY}")'
)

# Maps variant types to JSON type names; all other variant types are numbers.
_JSON_TYPES = "VOID:null,BOOLEAN:boolean,STRING:string,ARRAY:array,OBJECT:object"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `value` once, no matter how often `body` references it."""
    return transform(array(value), body)[0]


def _parse_with_marker(
    text: Column, item_type: DataType, result_fn: Callable[[Column, Column], Column]
) -> Column:
    """Parse `text` and a marker as a two-item array and pass both items to `result_fn`.

    Return null on failure. Trailing content after the first value either causes a syntax error
    or displaces the marker.
    """
    framed = concat(lit(f'{{"{_FRAME_NAME}":['), text, lit(f",{_MARKER}]}}"))
    frame_schema = build_schema(
        **{_FRAME_NAME: ArrayType(item_type)}, failure=StringType()
    )

    def apply_if_valid(parsed: Column) -> Column:
        items = parsed[_FRAME_NAME]
        return when(
            parsed["failure"].isNull() & (size(items) == 2),
            result_fn(items[0], items[1]),
        )

    return _let(from_json(framed, frame_schema, _STRICT_PARSE_OPTIONS), apply_if_valid)


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value of any type. Never returns null."""
    return _parse_with_marker(text, StringType(), lambda _, marker: marker).eqNullSafe(
        _MARKER
    )


def parse_json_object(
    text: Column,
    schema: StructType,
    result_fn: Callable[[Column], Column] = lambda x: x,
) -> Column:
    """Parse `text` into a struct; null unless it is exactly one JSON object matching `schema`.

    A string field in `schema` accepts any JSON value, as minified JSON text with the original
    number literals preserved. `result_fn` optionally transforms the struct, and can reference its
    fields any number of times without reparsing.
    """

    def apply_if_object(value: Column, marker: Column) -> Column:
        with_exact_numbers = when(
            text.rlike(_REFORMATTABLE_NUMBER_PATTERN),
            _preserve_number_literals(text, value, schema),
        )
        members = coalesce(with_exact_numbers, value.dropFields(_MARKER_NAME))
        return when(
            marker[_MARKER_NAME].isNotNull() & value.isNotNull(),
            _let(members, result_fn),
        )

    return _parse_with_marker(
        text,
        concat_schemas(schema, build_schema(**{_MARKER_NAME: BooleanType()})),
        apply_if_object,
    )


def _preserve_number_literals(
    text: Column, record: Column, schema: StructType
) -> Column:
    """Reparse string fields with numbers quoted, because the parser normalizes 1.50 to 1.5."""
    string_fields = [field.name for field in schema if field.dataType == StringType()]
    if not string_fields:
        return lit(None)

    def unquote_numbers(value: Column) -> Column:
        return regexp_replace(value, f'"?{_NONCE}([^"]*)"?', "$1")

    def rebuild_record(strings: Column) -> Column:
        exact_values = {
            name: strings[index] for index, name in enumerate(string_fields)
        }
        return struct(
            *[exact_values.get(name, record[name]).alias(name) for name in schema.names]
        )

    quoted = regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NONCE}$2"')
    reparsed = from_json(
        quoted, build_schema(**dict.fromkeys(string_fields, StringType()))
    )
    values = _let(
        reparsed, lambda fields: array(*[fields[name] for name in string_fields])
    )
    return _let(transform(values, unquote_numbers), rebuild_record)


def json_members(
    text: Column, result_fn: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Parse exactly one JSON object into `(key, value)` pairs and apply `result_fn` to them.

    Return null for any other input. Values are variants, and nested ones are left empty because a
    variant may reject an object with duplicate keys. Values are parsed as text, from a copy in
    which JSON strings are prefixed with `s`.
    """

    def to_variant_entry(entry: Column) -> Column:
        value = entry["value"]
        first_char = substring(entry["value"], 1, 1)
        json_literal = (
            when(value.isNull(), "null")
            .when(first_char == "{", "{}")
            .when(first_char == "[", "[]")
            # The parser quotes numbers that overflow a double.
            .when(first_char == '"', "1e308")
            .otherwise(value)
        )
        as_string = when(first_char == "s", substr(value, lit(2)).cast("variant"))
        return entry.withField(
            "value", as_string.otherwise(try_parse_json(json_literal))
        )

    def apply_if_object(value: Column, marker: Column) -> Column:
        members = transform(map_entries(value), to_variant_entry)
        return when(
            marker[_MARKER_NAME].isNotNull() & value.isNotNull(),
            _let(members, result_fn),
        )

    tagged = regexp_replace(text, _NEXT_STRING_VALUE_PATTERN, '$1"s$2')
    return _parse_with_marker(
        tagged, MapType(StringType(), StringType()), apply_if_object
    )


def get_member(members: Column, name: Column | str) -> Column:
    """Return the last value for `name` in a `json_members` result, or null if it is missing."""
    matches = F.filter(members, lambda entry: entry["key"] == name)
    return try_element_at(matches, lit(-1))["value"]


def get_string_member(members: Column, name: str) -> Column:
    """Return the `get_member` value if it is a JSON string, otherwise null."""
    return _let(
        get_member(members, name),
        lambda value: when(schema_of_variant(value) == "STRING", value.cast("string")),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant, or null if the value is missing.

    The type is one of `string`, `number`, `boolean`, `null`, `array` or `object`.
    """
    type_names = str_to_map(lit(_JSON_TYPES))
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    type_name = coalesce(try_element_at(type_names, variant_type), lit("number"))
    return when(value.isNotNull(), type_name)


def member_types(text: Column) -> Column:
    """Return the distinct top-level `(field_name, json_type)` pairs, or null for a non-object."""

    def describe_member(entry: Column) -> Column:
        return struct(
            entry["key"].alias("field_name"),
            json_type(entry["value"]).alias("json_type"),
        )

    return array_distinct(transform(json_members(text), describe_member))


def integer_fields(schema: StructType) -> list[str]:
    """Return the names of a record schema's 32-bit integer fields; all others are strings."""
    return [field.name for field in schema if field.dataType == IntegerType()]


def empty_record(schema: StructType) -> Column:
    """Return a struct matching `schema` with every field set to null."""
    return from_json(lit("{}"), schema)


def parse_json(text: Column, schema: StructType) -> Column:
    """Parse `text` into a struct of the `schema` fields plus `problem` (null for a valid record).

    Missing fields are null and unknown fields are ignored. The problem `not_object` leaves all
    fields null. `wrong_type` means that an integer field holds something other than a 32-bit
    JSON integer; that field is null and the others are kept.
    """
    string_schema = build_schema(**dict.fromkeys(schema.names, StringType()))

    def mark_valid(record: Column) -> Column:
        return record.withField("problem", lit(None).cast(StringType()))

    def nullify_invalid_integers(record: Column, members: Column) -> Column:
        for name in integer_fields(schema):
            value = get_member(members, name)
            is_integer = schema_of_variant(value) == "BIGINT"
            record = record.withField(
                name, when(is_integer, value.try_cast(IntegerType()))
            )
        return record.withField("problem", lit("wrong_type"))

    def handle_type_mismatch(record: Column) -> Column:
        return json_members(
            text, lambda members: nullify_invalid_integers(record, members)
        )

    return coalesce(
        parse_json_object(text, schema, mark_valid),
        parse_json_object(text, string_schema, handle_type_mismatch),
        empty_record(schema).withField("problem", lit("not_object")),
    )


def encode_json(columns: Sequence[str]) -> Column:
    """Serialize `columns` as a single line of JSON, escaping non-ASCII characters."""
    return to_json(struct(*columns), JSON_WRITE_OPTIONS)
