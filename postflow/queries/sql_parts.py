"""DuckDB SQL fragments shared by the `_SQL` query constants."""

from __future__ import annotations

from collections.abc import Iterable

from postflow.schemas import (
    CATEGORIES,
    CONTENT_FIELDS,
    DESCRIPTION_PLACEHOLDERS,
    MEDIA_TYPES,
    POST,
    SNAPSHOT_FIELDS,
    WIRE_POST,
)


def string_list_sql(values: Iterable[str]) -> str:
    """Build a SQL list literal. Values are not escaped, so they must not contain quotes."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


CATEGORIES_SQL = string_list_sql(CATEGORIES)
MEDIA_TYPES_SQL = string_list_sql(MEDIA_TYPES)
CONTENT_COLUMNS_SQL = ", ".join(CONTENT_FIELDS)
SNAPSHOT_COLUMNS_SQL = ", ".join(SNAPSHOT_FIELDS)
WIRE_COLUMNS_SQL = ", ".join(WIRE_POST.names)

PARSED_FOLLOWER_COUNT = """
CASE WHEN regexp_full_match(follower_count, ' *[0-9]{1,12}([.][0-9]{1,6})?[kKmM]? *') THEN
  floor(trim(follower_count, ' kKmM')::DECIMAL(30, 6)
        * CASE WHEN follower_count ILIKE '%k%' THEN 1000
               WHEN follower_count ILIKE '%m%' THEN 1000000 ELSE 1 END)::BIGINT
END"""

CLEANED_DESCRIPTION = (
    f"CASE WHEN description NOT IN {DESCRIPTION_PLACEHOLDERS} THEN description END"
)

NORMALIZED_TAGS = """
[lower(trim(piece, ' ')) FOR piece IN string_split(coalesce(tag_list, ''), ',')
 IF trim(piece, ' ') <> '']"""

POSTS = f"""
SELECT *, {PARSED_FOLLOWER_COUNT} AS followers, list_distinct({NORMALIZED_TAGS}) AS tags
FROM post_arrivals WHERE unique_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY arrived_at, arrival_id) = 1"""

MESSAGES = (
    "SELECT DISTINCT msg_partition, msg_offset, msg_ts, msg_value FROM topic_messages"
)

_INTEGERS = ("index", "downloaded")
_TEXTS = ", ".join(
    f"(doc ->> '{name}') AS {name}" for name in POST.names if name not in _INTEGERS
)


def lenient_integer_sql(expr: str) -> str:
    """Build SQL that parses a string as a 32-bit integer, truncating any fractional part."""
    return f"TRY_CAST(regexp_extract({expr}, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER)"


def json_object_sql(expr: str) -> str:
    """Build SQL that returns `expr` if it is a single JSON object, otherwise null."""
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


def _json_integer_sql(name: str) -> str:
    is_integer = f"json_type(doc, '{name}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(doc ->> '{name}' AS INTEGER) END"


def _type_mismatch_sql(name: str) -> str:
    return f"(json_type(doc, '{name}') <> 'NULL' AND {_json_integer_sql(name)} IS NULL)"


def integer_field_sql(key_expr: str) -> str:
    """Build SQL that casts the `doc` field named by `key_expr` to a 32-bit integer."""
    return f"""
    CASE json_type(doc, {key_expr})
      WHEN 'BOOLEAN' THEN ((doc ->> {key_expr}) = 'true')::INTEGER
      WHEN 'VARCHAR' THEN TRY_CAST(regexp_extract(doc ->> {key_expr}, '^ *([+-]?[0-9]+) *$', 1) AS INT)
      ELSE TRY_CAST(trunc(TRY_CAST(doc ->> {key_expr} AS DOUBLE)) AS INTEGER)
    END"""


def field_error_sql(key_expr: str) -> str:
    """Build SQL for the validation error of the `doc` field named by `key_expr` (null if valid)."""
    return f"""
    CASE WHEN json_type(doc, {key_expr}) IS NULL THEN 'missing'
         WHEN json_type(doc, {key_expr}) = 'NULL' THEN 'null_value'
         WHEN json_type(doc, {key_expr}) IN ('ARRAY', 'OBJECT') THEN 'nested'
         WHEN {key_expr} IN {_INTEGERS} AND {integer_field_sql(key_expr)} IS NULL THEN 'not_integer'
    END"""


def valid_submissions_sql(source: str) -> str:
    """Build SQL that selects rows whose `doc` is a valid submission and adds its parsed fields."""
    checks = " AND ".join(
        f"{field_error_sql(repr(name))} IS NULL" for name in WIRE_POST.names
    )
    integer_columns = ", ".join(
        f"{integer_field_sql(repr(name))} AS {name}" for name in _INTEGERS
    )
    return f"SELECT *, {integer_columns}, {_TEXTS} FROM ({source}) WHERE {checks}"


def cleaned_snapshot_sql(source: str) -> str:
    """Build SQL that derives the cleaned snapshot table from the raw records in `source`."""
    return f"""
    SELECT * REPLACE (
      {CLEANED_DESCRIPTION} AS description,
      {PARSED_FOLLOWER_COUNT} AS follower_count,
      replace(tag_list, ',', '') AS tag_list)
    FROM (SELECT DISTINCT {SNAPSHOT_COLUMNS_SQL} FROM ({source}))
    WHERE is_image_or_video IN {MEDIA_TYPES_SQL} AND category IN {CATEGORIES_SQL}"""


def incremental_load_sql(source: str, order_by: Iterable[str]) -> str:
    """Build SQL for the rows the next incremental load of `source` appends to `loaded_posts`."""
    return f"""
    SELECT unique_id, index, title, description, poster_name, {PARSED_FOLLOWER_COUNT} AS follower_count,
      tag_list, is_image_or_video, image_src, save_location,
      CASE WHEN raw.category IN {CATEGORIES_SQL} THEN [raw.category] END AS category,
      CASE WHEN raw.category NOT IN {CATEGORIES_SQL} THEN raw.category END AS category_outlier,
      (SELECT coalesce(max(batch_id), 0) + 1 FROM load_ledger) AS batch_id
    FROM ({source}) AS raw ANTI JOIN loaded_posts USING (unique_id)
    WHERE unique_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY {", ".join(order_by)}) = 1"""


REQUESTS = f"SELECT *, {json_object_sql('body')} AS doc FROM api_requests"
VALID_REQUESTS = valid_submissions_sql(REQUESTS)

ARCHIVABLE_MESSAGES = r"""
SELECT msg_ts, try(decode(msg_value)) AS payload FROM topic_messages
WHERE regexp_full_match(payload, '[\x00-\x09\x0b\x0c\x0e-\x7f]+')"""

ALL_LAKE_LINES = r"""
SELECT object_name, stored_at, unnest(regexp_split_to_array(body, '[\r\n]')) AS raw_text
FROM lake_objects WHERE ends_with(object_name, '.json')"""

LAKE_LINES = (
    rf"SELECT * FROM ({ALL_LAKE_LINES}) WHERE regexp_matches(raw_text, '[^ \t]')"
)

LAKE_RECORDS = f"""
SELECT *, {_json_integer_sql("index")} AS index, {_json_integer_sql("downloaded")} AS downloaded, {_TEXTS},
  CASE WHEN doc IS NULL THEN 'not_object'
       WHEN {_type_mismatch_sql("index")} OR {_type_mismatch_sql("downloaded")} THEN 'wrong_type' END AS reason
FROM (SELECT *, {json_object_sql("raw_text")} AS doc FROM ({LAKE_LINES}))"""

VALID_LAKE_RECORDS = f"SELECT * FROM ({LAKE_RECORDS}) WHERE reason IS NULL"

PARSED_MESSAGES = f"""
SELECT *, {_json_integer_sql("index")} AS index, {_TEXTS},
  CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
       WHEN payload IS NULL THEN 'bad_encoding'
       WHEN doc IS NULL THEN 'not_object'
       WHEN {_type_mismatch_sql("index")} THEN 'wrong_type'
       WHEN (doc ->> 'unique_id') IS NULL THEN 'no_key' END AS reason
FROM (SELECT *, {json_object_sql("payload")} AS doc
      FROM (SELECT *, try(decode(msg_value)) AS payload FROM ({MESSAGES})))"""
