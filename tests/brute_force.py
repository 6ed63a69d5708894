"""Brute-force checks for queries whose expected results cannot be expressed in SQL.

Each check is named after its query and takes the result rows and a function that loads a table.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations
from operator import itemgetter

import pytest

from postflow.queries.lake import ERASED_POSTERS
from postflow.schemas import (
    ARRIVAL_ORDER,
    CATEGORIES,
    INCREMENTAL_POST,
    MEDIA_TYPES,
    MESSAGE_ORDER,
    MESSAGE_POSITION,
    POST,
    SNAPSHOT_FIELDS,
    STREAMED_POST,
    WIRE_POST,
)
from tests import plain_rules
from tests.helpers import to_multiset


def _group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _non_null_values(rows, name):
    return [row[name] for row in rows if row[name] is not None]


def _valid_requests(table):
    for request in sorted(
        table("api_requests"), key=itemgetter("received_at", "request_id")
    ):
        fields, errors = plain_rules.parse_submission(request["body"])
        if not errors:
            yield fields | {"request_id": request["request_id"]}


def _valid_messages(table):
    for message in sorted(table("topic_messages"), key=itemgetter(*MESSAGE_ORDER)):
        record = plain_rules.parse_record(message["msg_value"], STREAMED_POST.names)
        if record["problem"] is None:
            yield record


def _check_and_get_load_numbers(rows, records, loaded=(), ledger=()):
    """Validate loaded rows and return their batch IDs in load order, relative to the ledger's latest."""
    expected = plain_rules.first_per_key(
        records, set(_non_null_values(loaded, "unique_id"))
    )
    by_key = {row["unique_id"]: row for row in rows}
    assert len(rows) == len(by_key) == len(expected)
    last_batch_id = max(_non_null_values(ledger, "batch_id"), default=0)
    load_numbers = []
    for record in map(plain_rules.incremental_row, expected):
        row = by_key[record["unique_id"]]
        load_numbers.append(row.pop("batch_id") - last_batch_id)
        assert row == {name: record[name] for name in row}
    assert load_numbers == sorted(load_numbers)
    assert set(load_numbers) == set(range(1, len(set(load_numbers)) + 1))
    return load_numbers


def request_validate_publish(rows, table):
    columns = ["request_id", *WIRE_POST.names]
    assert to_multiset(rows, columns) == to_multiset(_valid_requests(table), columns)
    for row in rows:
        assert row["payload"].isascii() and not re.search("[\r\n]", row["payload"])
        assert json.loads(row["payload"]) == {
            name: row[name] for name in WIRE_POST.names
        }


def topic_incremental_load(rows, table):
    _check_and_get_load_numbers(
        rows, _valid_messages(table), table("loaded_posts"), table("load_ledger")
    )


def request_to_incremental_table(rows, table):
    _check_and_get_load_numbers(
        rows, _valid_requests(table), table("loaded_posts"), table("load_ledger")
    )


def topic_load_crash_recovery(rows, table):
    assert set(_check_and_get_load_numbers(rows, _valid_messages(table))) == (
        {1, 2, 3} if rows else set()
    )


def lake_backfill_missing_keys(rows, table):
    records = [
        plain_rules.parse_record(line, POST.names)
        for item in sorted(
            table("lake_objects"), key=itemgetter("stored_at", "object_name")
        )
        if item["object_name"].endswith(".json")
        for line in re.split("[\r\n]", item["body"])
    ]
    valid_records = [record for record in records if record["problem"] is None]
    assert set(
        _check_and_get_load_numbers(
            rows, valid_records, table("loaded_posts"), table("load_ledger")
        )
    ) <= {1}


def incremental_table_repair(rows, table):
    by_key = _group_by(table("loaded_posts"), itemgetter("unique_id"))
    by_key.pop(None, None)
    assert sorted(row["unique_id"] for row in rows) == sorted(by_key)
    for row in rows:
        candidates = by_key[row["unique_id"]]
        assert {name: row[name] for name in INCREMENTAL_POST.names} in candidates
        assert row["batch_id"] == min(_non_null_values(candidates, "batch_id"))
        assert row["removed_rows"] == len(candidates) - 1


def topic_paced_delivery(rows, table):
    get_position = itemgetter(*MESSAGE_POSITION)
    payloads = {
        get_position(message): message["msg_value"]
        for message in table("topic_messages")
    }
    sizes = [
        (*position, None if value is None else len(value))
        for position, value in payloads.items()
    ]
    assert to_multiset(rows, [*MESSAGE_POSITION, "payload_bytes"]) == to_multiset(sizes)
    for messages in _group_by(
        sorted(rows, key=get_position), itemgetter("msg_partition")
    ).values():
        assert _non_null_values(messages, "batch_no") == [
            n // 1_000 + 1 for n in range(len(messages))
        ]


def topic_live_load(rows, table):
    get_position = itemgetter(*MESSAGE_POSITION)
    messages = {get_position(message): message for message in table("topic_messages")}
    assert sorted(map(get_position, rows)) == sorted(messages)
    first_batch_id = (
        max(_non_null_values(table("load_ledger"), "batch_id"), default=0) + 1
    )
    all_batch_ids = set()
    for partition_rows in _group_by(
        sorted(rows, key=get_position), itemgetter("msg_partition")
    ).values():
        batch_ids = _non_null_values(partition_rows, "batch_id")
        assert (
            batch_ids == sorted(batch_ids) and max(Counter(batch_ids).values()) <= 1_000
        )
        all_batch_ids.update(batch_ids)
    assert all_batch_ids == set(
        range(first_batch_id, first_batch_id + len(all_batch_ids))
    )
    seen_keys = set(_non_null_values(table("loaded_posts"), "unique_id"))
    receipts = [messages[get_position(row)] | row for row in rows]
    for row in sorted(receipts, key=itemgetter("batch_id", *MESSAGE_ORDER)):
        record = plain_rules.parse_record(row["msg_value"], STREAMED_POST.names)
        key = None if record["problem"] else record["unique_id"]
        outcome = (
            "rejected" if key is None else "skipped" if key in seen_keys else "appended"
        )
        assert (row["unique_id"], row["outcome"]) == (key, outcome)
        seen_keys.add(key)


def poster_erasure(rows, table):
    posts = table("source_posts") + table("post_arrivals") + table("loaded_posts")
    erased_keys = {
        row["unique_id"] for row in posts if row["poster_name"] in ERASED_POSTERS
    } - {None, ""}

    def should_erase_record(record):
        key = record.get("unique_id")
        return (
            isinstance(key, str)
            and key in erased_keys
            or record.get("poster_name") in ERASED_POSTERS
        )

    def should_erase_text(text):
        if isinstance(record := plain_rules.json_value(text), dict):
            return should_erase_record(record)
        return not erased_keys.union(ERASED_POSTERS).isdisjoint(text.split('"'))

    erasure_flags = {}
    for item in table("lake_objects"):
        is_object = isinstance(plain_rules.json_value(item["body"]), dict)
        texts = [item["body"]] if is_object else re.split("[\r\n]", item["body"])
        erasure_flags["lake", item["object_name"]] = [
            should_erase_text(t) for t in texts if t.strip(" \t")
        ]
    for name in ("snapshot_posts", "loaded_posts"):
        erasure_flags["table", name] = [
            should_erase_record(row)
            or should_erase_text(row.get("corrupt_record") or "")
            for row in table(name)
        ]
    expected = [
        (*item, sum(flags), len(flags) - sum(flags))
        for item, flags in erasure_flags.items()
    ]
    assert to_multiset(
        rows, ["store", "item_name", "erased", "remaining"]
    ) == to_multiset(expected)


def reporting_tables_refresh(rows, table):
    def sort_key(row):
        return [
            (row[name] is None, row[name])
            for name in ("batch_id", "poster_name", "tag_list")
        ]

    loaded = sorted(table("loaded_posts"), key=sort_key)
    cutoff_batch_id = max(_non_null_values(loaded, "batch_id"), default=0) // 2
    expected = [
        post
        | {"refresh_no": refresh_no, "tags": sorted(plain_rules.tags(post["tag_list"]))}
        for post in plain_rules.first_per_key(loaded)
        for refresh_no in ((1, 2) if post["batch_id"] <= cutoff_batch_id else (2,))
    ]
    columns = ["refresh_no", "unique_id", "poster_name", "tags", "batch_id"]
    assert to_multiset(rows, columns) == to_multiset(expected, columns)
    for pairs in (
        {(row["unique_id"], row["post_id"]) for row in rows},
        {(row["poster_name"], row["poster_id"]) for row in rows} | {(None, None)},
        {
            pair
            for row in rows
            for pair in zip(row["tags"], row["tag_ids"], strict=True)
        },
    ):
        assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def snapshot_rebuild_preview(rows, table):
    records = [
        plain_rules.parse_record(line, WIRE_POST.names)
        for item in table("lake_objects")
        if item["object_name"].endswith(".json")
        for line in re.split("[\r\n]", item["body"])
    ]
    rebuilt = {
        itemgetter(*SNAPSHOT_FIELDS)(record)
        for record in records
        if record["problem"] is None
        if record["category"] in CATEGORIES
        and record["is_image_or_video"] in MEDIA_TYPES
    }
    retained_count = sum(_non_null_values(rows, "kept_rows"))
    assert retained_count + sum(_non_null_values(rows, "removed_rows")) == len(
        table("snapshot_posts")
    )
    assert retained_count + sum(_non_null_values(rows, "added_rows")) == len(rebuilt)


def source_sample_with_replacement(rows, table):
    source = table("source_posts")
    columns = ["row_id", "unique_id", "title", "category"]
    n = len(source)
    assert sorted(_non_null_values(rows, "draw_no")) == list(range(n))
    assert set(to_multiset(rows, columns)) <= set(to_multiset(source, columns))
    assert abs(len(set(_non_null_values(rows, "row_id"))) - 0.632 * n) <= 2 * math.sqrt(
        n
    )
    ids = sorted(_non_null_values(source, "row_id"))
    quartile_counts = Counter(4 * bisect_left(ids, row["row_id"]) // n for row in rows)
    assert all(
        abs(quartile_counts[quartile] - n / 4) <= 3 * math.sqrt(n)
        for quartile in range(4)
    )


def approx_distinct_posts(rows, table):
    arrivals = table("post_arrivals")
    periods = defaultdict(list)
    first_day = min((row["arrived_at"].date() for row in arrivals), default=None)
    for row in arrivals:
        day = row["arrived_at"].date()
        for period in [
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ]:
            periods[period].append(row)
    assert to_multiset(rows, ["grain", "period_start"]) == to_multiset(periods)
    for row in rows:
        period_rows = periods[row["grain"], row["period_start"]]
        assert row["arrivals"] == len(period_rows)
        for estimate_col, name in [
            ("post_keys", "unique_id"),
            ("posters", "poster_name"),
        ]:
            assert row[estimate_col] == pytest.approx(
                len(set(_non_null_values(period_rows, name))), rel=0.05
            )


def approx_arrival_delay_quantiles(rows, table):
    timestamped_rows = [
        row for row in table("post_arrivals") if row["sent_at"] is not None
    ]
    by_day = _group_by(timestamped_rows, lambda row: row["arrived_at"].date())
    assert sorted(_non_null_values(rows, "arrival_day")) == sorted(by_day)
    for row in rows:
        delays = sorted(
            (arrival["arrived_at"] - arrival["sent_at"]) // timedelta(milliseconds=1)
            for arrival in by_day[row["arrival_day"]]
        )
        n = len(delays)
        assert (row["arrivals"], row["max_ms"]) == (n, delays[-1])
        for percentile in (50, 95, 99):
            value = row[f"p{percentile}_ms"]
            tolerance = 0.002 * n + 1
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= percentile * n / 100 <= max_rank + tolerance
            )


def approx_hot_keys(rows, table):
    arrivals = table("post_arrivals")
    fields = ("unique_id", "poster_name", "image_src")
    n = len(arrivals)
    exact_counts = Counter(
        (name, value) for name in fields for value in _non_null_values(arrivals, name)
    )
    estimates = {
        (row["field_name"], row["field_value"]): row["estimated_rows"] for row in rows
    }
    assert len(estimates) == len(rows)
    assert {item for item, count in exact_counts.items() if count >= 0.01 * n} <= set(
        estimates
    )
    for item, estimate in estimates.items():
        assert exact_counts[item] >= 0.005 * n and abs(
            estimate - exact_counts[item]
        ) <= math.ceil(0.0025 * n)


def approx_loaded_key_screen(rows, table):
    arrival_counts = Counter(_non_null_values(table("post_arrivals"), "unique_id"))
    loaded_keys = set(_non_null_values(table("loaded_posts"), "unique_id"))
    assert to_multiset(rows, ["unique_id", "arrivals"]) == to_multiset(
        arrival_counts.items()
    )
    assert all(row["maybe_loaded"] for row in rows if row["unique_id"] in loaded_keys)
    false_positive_flags = [
        row["maybe_loaded"] for row in rows if row["unique_id"] not in loaded_keys
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def repost_clusters(rows, table):
    first_key_by_image, edges = {}, []
    for row in table("post_arrivals"):
        key, image = row["unique_id"], row["image_src"] or ""
        if key is not None:
            is_url = image.startswith("https://")
            edges.append(
                (key, first_key_by_image.setdefault(image, key) if is_url else key)
            )
    cluster_by_key = plain_rules.components(edges)
    sizes = Counter(cluster_by_key.values())
    expected = [
        (key, cluster, sizes[cluster]) for key, cluster in cluster_by_key.items()
    ]
    assert to_multiset(
        rows, ["unique_id", "cluster_id", "cluster_size"]
    ) == to_multiset(expected)


def _deduplicated_posts(table):
    return plain_rules.first_per_key(
        sorted(table("post_arrivals"), key=itemgetter(*ARRIVAL_ORDER))
    )


def tag_rank(rows, table):
    graph = defaultdict(Counter)
    for post in _deduplicated_posts(table):
        for tag, other in permutations(plain_rules.tags(post["tag_list"]), 2):
            graph[tag][other] += 1
    scores = {tag: 1 / len(graph) for tag in graph}
    for _ in range(20):
        contributions = {
            tag: score / graph[tag].total() for tag, score in scores.items()
        }
        scores = {
            tag: 0.15 / len(graph)
            + 0.85
            * sum(contributions[other] * weight for other, weight in neighbours.items())
            for tag, neighbours in graph.items()
        }
    assert to_multiset(rows, ["tag", "neighbours"]) == to_multiset(
        (tag, len(neighbours)) for tag, neighbours in graph.items()
    )
    assert {row["tag"]: row["score"] for row in rows} == pytest.approx(scores, rel=1e-9)


def category_prediction(rows, table):
    source = {row["row_id"]: row for row in table("source_posts")}
    assert sorted(_non_null_values(rows, "row_id")) == sorted(source)
    prediction_by_text, is_correct = {}, []
    for row in rows:
        post, predicted = source[row["row_id"]], row["predicted_category"]
        split = "train" if row["row_id"] % 5 else "held_out"
        assert row["row_role"] == (
            split if post["category"] in CATEGORIES else "unlisted"
        )
        texts = tuple(post[name] or "" for name in ("title", "description", "tag_list"))
        assert (
            predicted in CATEGORIES
            and prediction_by_text.setdefault(texts, predicted) == predicted
        )
        if row["row_role"] == "held_out":
            is_correct.append(predicted == post["category"])
    train_count = _non_null_values(rows, "row_role").count("train")
    assert sum(is_correct) >= (
        0.75 if train_count >= 5_000 else 0.55 if train_count >= 500 else 0
    ) * len(is_correct)


def unlisted_category_themes(rows, table):
    unlisted = [
        post
        for post in _deduplicated_posts(table)
        if post["category"] not in CATEGORIES
    ]
    assert sum(_non_null_values(rows, "posts")) == len(unlisted)
    assert len(set(_non_null_values(rows, "theme_no"))) == len(rows)
    assert not set(_non_null_values(rows, "proposed_category")) & set(CATEGORIES)
