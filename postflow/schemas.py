"""Schemas for each pipeline stage and the allowed values used in cleaning."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Allowed categories. Matching is exact, including case and whitespace.
CATEGORIES = (
    "art",
    "beauty",
    "christmas",
    "diy-and-crafts",
    "education",
    "event-planning",
    "finance",
    "home-decor",
    "mens-fashion",
    "quotes",
    "tattoos",
    "travel",
    "vehicles",
)

# Allowed media types, also matched exactly.
MEDIA_TYPES = ("image", "video", "multi-video(story page format)")

# Placeholder values that indicate a missing description.
DESCRIPTION_PLACEHOLDERS = ("", "No description available Story format")


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields."""
    return StructType([schema[name] for name in names])


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas in order."""
    return StructType([field for schema in schemas for field in schema])


KEY = "unique_id"

POST = build_schema(
    index=IntegerType(),
    unique_id=StringType(),
    title=StringType(),
    description=StringType(),
    poster_name=StringType(),
    follower_count=StringType(),
    tag_list=StringType(),
    is_image_or_video=StringType(),
    image_src=StringType(),
    downloaded=IntegerType(),
    save_location=StringType(),
    category=StringType(),
)

# Required submission fields. Also the schema for published messages and lake reads.
WIRE_POST = drop_fields(POST, "poster_name")

# Fields that the incremental load parses from a message.
STREAMED_POST = drop_fields(POST, "downloaded")

INCREMENTAL_POST = build_schema(
    unique_id=StringType(),
    index=IntegerType(),
    title=StringType(),
    description=StringType(),
    poster_name=StringType(),
    follower_count=LongType(),
    tag_list=StringType(),
    is_image_or_video=StringType(),
    image_src=StringType(),
    save_location=StringType(),
    category=ArrayType(StringType()),
    category_outlier=StringType(),
    batch_id=LongType(),
)

MESSAGE = build_schema(
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_ts=TimestampNTZType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

LAKE_OBJECT = build_schema(
    object_name=StringType(), stored_at=TimestampNTZType(), body=StringType()
)

LEDGER_ENTRY = build_schema(
    batch_id=LongType(), stream_id=StringType(), epoch_no=LongType()
)

# Snapshot table columns. Records that match on all of them are duplicates.
SNAPSHOT_FIELDS = tuple(drop_fields(WIRE_POST, "downloaded").names)

# Fields compared to distinguish an edited post from a redelivery.
CONTENT_FIELDS = tuple(drop_fields(STREAMED_POST, KEY).names)

MESSAGE_POSITION = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_ts", *MESSAGE_POSITION)
ARRIVAL_ORDER = ("arrived_at", "arrival_id")

# Default table names.
SOURCE_TABLE = "source_posts"
LAKE_TABLE = "lake_objects"
SNAPSHOT_TABLE = "snapshot_posts"
INCREMENTAL_TABLE = "loaded_posts"
LEDGER_TABLE = "load_ledger"
DEAD_LETTER_TABLE = "dead_letters"
