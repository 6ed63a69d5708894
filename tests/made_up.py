"""Synthetic test data, including deliberately malformed JSON and invalid bytes."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from postflow.schemas import DESCRIPTION_PLACEHOLDERS
from postflow.sources.dataset import TABLES, table_path
from tests.helpers import arrow_table

START = datetime(2024, 3, 4)

_KEYS = [None, "", " a", "a", "A", "a ", "é", "￮", "😀", *(f"k{n}" for n in range(40))]
_FIELD_CHOICES = {
    "index": [0, 0, 0, 7, -1, 2**31 - 1, None],
    "unique_id": _KEYS + ["hot"] * 24,
    "title": ["plain"] * 6
    + ["", " ", "null", '"quoted" \\', "[list]", "{x}", "café 😀", None],
    "description": ["text"] * 5
    + [*DESCRIPTION_PLACEHOLDERS, "a\r\nb ", "long " * 900, None],
    "poster_name": ["busy"] * 4 + ["Busy", "", "thimo_thomo", "😀", None],
    "follower_count": ["1k"] * 4
    + [
        "1000",
        "4.35k",
        " 3M ",
        "3000m",
        "007",
        "k5",
        "-5",
        "5\n",
        "1,2",
        "",
        "٣",
        "K",
        None,
    ],
    "tag_list": ["a,b,c"] * 3
    + ["Wall Art, a,,A", "É,é,￮,😀", ",", "", "b,\tb", "z", None],
    "is_image_or_video": ["image"] * 5 + ["video", "Image", "", None],
    "image_src": [f"https://img.example/{n}" for n in range(400)]
    + ["", "http://x", None] * 500,
    "downloaded": [1] * 6 + [0, None],
    "save_location": ["/art"] * 9 + [None],
    "category": ["art"] * 5
    + ["travel"] * 3
    + ["Art", "Home Decor, ART,pets", "all", "", None],
}
_INTEGER_FORMS = [
    "7",
    " +7 ",
    "7.0",
    "",
    "x",
    7.0,
    -7.9,
    True,
    2**31,
    "2147483648",
    [7],
    None,
]
_TEXT_FORMS = [5, 2.5, False, ["a", "b"], {"text": "a"}]
_NON_OBJECT_PAYLOADS = [
    "",
    " ",
    "7",
    "null",
    '"text"',
    "[]",
    "ping",
    "{",
    '{"index": 1}{"index": 2}',
]
_BAD_BYTES = [None, b"", b"\xff", b'{"unique_id": "\xc3"}', b" \t", b"\x00\x7f"]


def make_post(key="a", **fields):
    """Build a complete, valid post, with optional field overrides."""
    return {name: values[0] for name, values in _FIELD_CHOICES.items()} | {
        "unique_id": key,
        **fields,
    }


def make_message(offset, payload, partition=0, seconds=None):
    """Build a topic message timestamped `seconds` (default: `offset`) after START. Dicts are JSON-encoded."""
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    timestamp = START + timedelta(seconds=offset if seconds is None else seconds)
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_ts": timestamp,
        "msg_value": value,
    }


def write_data_folder(data_dir, tables):
    """Write all dataset tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def edge_case_tables(seed=7):
    """Generate small tables with nulls, ties, duplicates, boundary values and one hot key."""
    rng = random.Random(seed)

    def generate_post():
        return {name: rng.choice(values) for name, values in _FIELD_CHOICES.items()}

    def generate_timestamp():
        # 10 March at 02:30 falls in the daylight saving gap in North American time zones.
        day = rng.choice([0, 6, 6, 7, 14, 27])
        minutes = rng.choice([0, 10, 30, 60, 150, 360, 1439])
        return START + timedelta(
            days=day, minutes=minutes, microseconds=rng.choice([0, 0, 0, 1])
        )

    def generate_body():
        record = make_post() | {
            name: value for name, value in generate_post().items() if value is not None
        }
        mutation = rng.randrange(16)
        if mutation < 3:
            record[rng.choice(["index", "downloaded"])] = rng.choice(_INTEGER_FORMS)
        elif mutation == 3:
            record[rng.choice(["unique_id", "title", "follower_count"])] = rng.choice(
                _TEXT_FORMS
            )
        elif mutation == 4:
            name = rng.choice(["unique_id", "index", "title"])
            record[name.upper()] = record.pop(name)
        text = json.dumps(record, ensure_ascii=mutation != 5, separators=(",", ":"))
        mutated_bodies = {
            6: text[:-9],
            7: f"[{text}]",
            8: rng.choice(_NON_OBJECT_PAYLOADS),
            9: "{\n" + text[1:],
        }
        return mutated_bodies.get(mutation, text)

    def generate_message(index):
        value = (
            rng.choice(_BAD_BYTES) if rng.random() < 0.1 else generate_body().encode()
        )
        partition = rng.choice([0, 0, 3])
        offset = 2**33 + index
        return make_message(offset, value, partition, 0) | {
            "msg_ts": generate_timestamp()
        }

    def generate_lake_object(index):
        line_end = rng.choice(["\n", "\r", "\r\n", "\n \t\n"])
        body = line_end.join(
            generate_body() for _ in range(rng.choice([0, 1, 1, 1, 3]))
        )
        suffix = rng.choice([".json"] * 12 + [".JSON", ".json.tmp"])
        return {
            "object_name": f"file {index}{suffix}",
            "stored_at": generate_timestamp(),
            "body": body,
        }

    def generate_arrival(arrival_id):
        sent_at = rng.choice(
            [generate_timestamp()] * 8
            + [None, datetime(1969, 12, 31, 23, 59, 59, 999_500)]
        )
        return generate_post() | {
            "arrival_id": arrival_id,
            "arrived_at": generate_timestamp(),
            "sent_at": sent_at,
        }

    def generate_loaded_post():
        cleaned_fields = {
            "follower_count": rng.choice([None, 5]),
            "category": rng.choice([None, ["art"]]),
        }
        return (
            generate_post()
            | cleaned_fields
            | {"batch_id": rng.choice([1, 2, 3, 9, 10])}
        )

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    arrivals = [
        generate_arrival(arrival_id)
        for arrival_id in rng.sample(range(-50, 1_000), 300)
    ]
    redeliveries = [
        row | {"arrival_id": 1_000 + i, "arrived_at": generate_timestamp()}
        for i, row in enumerate(rng.choices(arrivals, k=100))
    ]
    row_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-100, 100_000), 120)]
    return {
        "source_posts": [generate_post() | {"row_id": row_id} for row_id in row_ids],
        "api_requests": [
            {
                "request_id": request_id,
                "received_at": generate_timestamp(),
                "body": generate_body(),
            }
            for request_id in rng.sample(range(1_000), 200)
        ]
        + [{"request_id": -1, "received_at": START}],
        "topic_messages": add_duplicates([generate_message(i) for i in range(200)]),
        "lake_objects": [generate_lake_object(i) for i in range(150)],
        "post_arrivals": arrivals + redeliveries,
        "snapshot_posts": add_duplicates(
            [
                generate_post() | {"corrupt_record": rng.choice([None] * 8 + ["", "{"])}
                for _ in range(60)
            ]
        ),
        "loaded_posts": add_duplicates(
            [generate_loaded_post() for _ in range(30)] + [{"batch_id": 9}]
        ),
        "load_ledger": [(1, "old", 0), (2, "old", 1), (8, "other", 0)],
    }
