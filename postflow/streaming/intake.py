"""Validate incoming requests and publish them to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postflow.plans.ingest import build_request_payloads, to_topic_messages, rejected
from postflow.session import cached
from postflow.sources.topic import Topic
from postflow.streaming.runner import MicroBatch, Progress, micro_batch_sink


def relay_requests(
    requests: DataFrame, topic: Topic, rejects: str, progress: Progress
) -> StreamingQuery:
    """Publish each valid request in a stream as one message, and write invalid ones to `rejects`.

    Delivery is at-least-once: a micro-batch replayed after a crash is published again. Both
    downstream tables deduplicate these messages like any other duplicate post.
    """

    def publish_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df) as validated_df:
            topic.publish(to_topic_messages(validated_df))
            batch.set_aside(rejected(validated_df), rejects)

    return micro_batch_sink(build_request_payloads(requests), publish_batch, progress)
