"""Publish running totals to changelog topics and read them back.

Each message holds a group's new cumulative total rather than a delta, so duplicate delivery is harmless. Messages are
keyed by group to preserve per-group ordering.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hustings.operators.messages import encode_messages, parse_messages
from hustings.operators.ranking import last_per_key
from hustings.sources.topics import Topic
from hustings.streaming.service import StreamingService, StateSize


def write_changelog(
    service: StreamingService,
    name: str,
    totals: DataFrame,
    topic: Topic,
    key: str,
    state_size: StateSize = StateSize.SMALL,
) -> None:
    """Publish the updated rows of a streaming aggregation after each batch."""

    def publish_updates(updates: DataFrame, label: str) -> None:
        topic.publish(encode_messages(updates, key), label)

    service.each_batch(name, totals, publish_updates, "update", state_size)


def read_last_published(
    topic: Topic, schema: StructType, keys: Sequence[str], *value_columns: str
) -> DataFrame:
    """Return the latest ``value_columns`` published to a changelog for each group."""
    changelog = parse_messages(topic.read(), schema, *keys, *value_columns).drop(
        "published_at"
    )
    return last_per_key(changelog, keys).drop("seq")
