"""Pure-Python reference implementation of the record-level rules, used to verify Spark results."""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal
from fractions import Fraction

from postflow.schemas import CATEGORIES, WIRE_POST

INTEGER_FIELDS = ("index", "downloaded")
INVALID_JSON = object()


def followers(text):
    match = re.fullmatch(r" *([0-9]{1,12}(?:\.[0-9]{1,6})?)([kKmM]?) *", text or "")
    multipliers = {"": 1, "k": 10**3, "m": 10**6}
    return match and math.floor(Fraction(match[1]) * multipliers[match[2].lower()])


def tags(text):
    normalized_tags = (tag.strip(" ").lower() for tag in (text or "").split(","))
    return [tag for tag in dict.fromkeys(normalized_tags) if tag]


class JsonNumber(Decimal):
    """A JSON number that preserves its original literal text."""

    def __init__(self, literal):
        self.spelling = literal


class JsonObject(dict):
    """A JSON object that preserves all key-value pairs, including duplicate keys."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.pairs = pairs


def json_value(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        text = text.decode() if isinstance(text, bytes) else text
        number_hooks = {
            "parse_int": JsonNumber,
            "parse_float": JsonNumber,
            "parse_constant": reject_constant,
        }
        return json.loads(text, object_pairs_hook=JsonObject, **number_hooks)
    except (TypeError, ValueError):
        return INVALID_JSON


def _as_json(value):
    if isinstance(value, list):
        return f"[{','.join(map(_as_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(":".join(map(_as_json, entry)) for entry in value.pairs)
            + "}"
        )
    return (
        value.spelling
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _as_text(value):
    return value if value is None or isinstance(value, str) else _as_json(value)


def _fits_int32(value):
    return -(2**31) <= value < 2**31


def _is_int32(value):
    return (
        isinstance(value, JsonNumber)
        and value.spelling.lstrip("-").isdigit()
        and _fits_int32(value)
    )


def parse_record(text, field_names):
    """Parse a JSON record into the requested fields and a `problem` error code."""
    parsed = json_value(text)
    if not isinstance(parsed, dict):
        return dict.fromkeys(field_names) | {"problem": "not_object"}
    record = {"problem": None}
    for name in field_names:
        value = parsed.get(name)
        if name in INTEGER_FIELDS and value is not None and not _is_int32(value):
            record["problem"], value = "wrong_type", None
        record[name] = value if name in INTEGER_FIELDS else _as_text(value)
    return record


def parse_submission(body):
    """Return a request body's coerced fields and its validation errors, keyed by field name."""
    parsed = json_value(body)
    if not isinstance(parsed, dict):
        return {}, {"*": "not_json" if parsed is INVALID_JSON else "not_object"}
    fields, errors = {}, {}
    for name in WIRE_POST.names:
        value = parsed.get(name)
        if value is None:
            errors[name] = "null_value" if name in parsed else "missing"
        elif isinstance(value, (list, dict)):
            errors[name] = "nested"
        elif name not in INTEGER_FIELDS:
            fields[name] = _as_text(value)
        elif isinstance(value, str) and not re.fullmatch(" *[+-]?[0-9]+ *", value):
            errors[name] = "not_integer"
        elif _fits_int32(int(value)):
            fields[name] = int(value)
        else:
            errors[name] = "not_integer"
    return fields, errors


def first_per_key(records, existing_keys=()):
    """Return the first record per key in input order, skipping null and existing keys."""
    first_by_key = {}
    for record in records:
        if record["unique_id"] is not None and record["unique_id"] not in existing_keys:
            first_by_key.setdefault(record["unique_id"], record)
    return list(first_by_key.values())


def incremental_row(record):
    is_known_category = record["category"] in CATEGORIES
    return record | {
        "follower_count": followers(record["follower_count"]),
        "category": [record["category"]] if is_known_category else None,
        "category_outlier": None if is_known_category else record["category"],
    }


def components(edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {}
    for edge in edges:
        merged = set(edge).union(*(component_by_node.get(node, ()) for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
