"""Validate submitted bodies. Every field is required, and scalars are coerced where possible."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    forall,
    is_variant_null,
    isnotnull,
    lit,
    schema_of_variant,
    struct,
    substring,
    transform,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import StringType, StructType

from postflow.functions.counts import parse_strict_int
from postflow.functions.json_text import (
    empty_record,
    integer_fields,
    is_json,
    json_members,
    parse_json_object,
    json_type,
    get_member,
)
from postflow.schemas import build_schema

WHOLE_BODY = "*"

_PROBLEMS_SCHEMA = "array<struct<field_name:string,reason:string>>"


def validate_submission(body: Column, schema: StructType) -> Column:
    """Return a struct of the coerced `schema` fields plus `problems` (empty for a valid body).

    Each problem is a `(field_name, reason)` pair. Body-level reasons are `not_json` and
    `not_object`; field-level reasons are `missing`, `null_value`, `nested` and `not_integer`.
    Integer fields accept numbers (truncated), booleans and digit strings. String fields accept
    any scalar.
    """
    reason = when(is_json(body), "not_object").otherwise("not_json")
    return coalesce(
        _validate_fast_path(body, schema),
        _validate_fields(body, schema),
        empty_record(schema).withField(
            "problems", array(_problem_struct(lit(WHOLE_BODY), reason))
        ),
    )


def _validate_fast_path(body: Column, schema: StructType) -> Column:
    """Accept the body after a single parse unless a field is null or may contain nested JSON."""
    int_fields = integer_fields(schema)

    def accept_if_valid(record: Column) -> Column:
        numbers = array(*[record[name] for name in int_fields])
        strings = array(
            *[record[name] for name in schema.names if name not in int_fields]
        )
        all_numbers_present = forall(numbers, isnotnull)
        all_strings_scalar = forall(
            strings, lambda text: ~substring(text, 1, 1).isin("[", "{")
        )
        accepted = record.withField("problems", array().cast(_PROBLEMS_SCHEMA))
        return when(all_numbers_present & all_strings_scalar, accepted)

    return parse_json_object(body, schema, accept_if_valid)


def _validate_fields(body: Column, schema: StructType) -> Column:
    """Validate and coerce each field by its JSON type; return null if the body is not an object."""
    string_schema = build_schema(**dict.fromkeys(schema.names, StringType()))

    def validate_members(members: Column) -> Column:
        def coerce_record(record: Column) -> Column:
            for name in integer_fields(schema):
                record = record.withField(name, _as_integer(get_member(members, name)))
            return record.withField("problems", _field_problems(members, schema))

        return parse_json_object(body, string_schema, coerce_record)

    return json_members(body, validate_members)


def _as_integer(value: Column) -> Column:
    parsed_string = parse_strict_int(try_variant_get(value, "$", "string"))
    number = try_variant_get(value, "$", "int")
    return when(schema_of_variant(value) == "STRING", parsed_string).otherwise(number)


def _field_problems(members: Column, schema: StructType) -> Column:
    def check_field(name: Column, value: Column) -> Column:
        reason = (
            when(value.isNull(), "missing")
            .when(is_variant_null(value), "null_value")
            .when(json_type(value).isin("array", "object"), "nested")
            .when(
                name.isin(integer_fields(schema)) & _as_integer(value).isNull(),
                "not_integer",
            )
        )
        return _problem_struct(name, reason)

    field_values = transform(lit(schema.names), lambda name: get_member(members, name))
    results = zip_with(lit(schema.names), field_values, check_field)
    return F.filter(results, lambda problem: problem["reason"].isNotNull())


def _problem_struct(field_name: Column, reason: Column) -> Column:
    return struct(field_name.alias("field_name"), reason.alias("reason"))
