"""Parse and profile message payloads, and quarantine malformed messages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    explode,
    get,
    isnull,
    length,
    lit,
    reverse,
    transform,
    when,
)
from pyspark.sql.types import StructType

from hustings.functions.votes import sum_or_zero
from hustings.operators.documents import parse_objects
from hustings.operators.messages import decode_payload, parse_votes, unreadable_messages
from hustings.schemas import (
    MESSAGES_SCHEMA,
    TEXT,
    TOPIC_SCHEMAS,
    VOTE_MESSAGE_SCHEMA,
    struct,
)
from hustings.sources.datasets import scan_table
from hustings.sources.scratch import materialize
from hustings.sources.store import ElectionStore
from hustings.sources.tables import Table, new_label


def quarantine_table(store: ElectionStore) -> Table:
    """Return the table of malformed messages found by the latest scan, including their raw payloads."""
    return store.quarantine("messages", struct(struct(topic=TEXT), MESSAGES_SCHEMA))


def quarantine_malformed_messages(
    store: ElectionStore, topics: Mapping[str, DataFrame]
) -> None:
    """Overwrite the quarantine with the malformed messages of entire topics, keyed as in ``schemas.TOPIC_SCHEMAS``."""
    malformed_dfs = (
        unreadable_messages(messages, TOPIC_SCHEMAS[name]).withColumn(
            "topic", lit(name)
        )
        for name, messages in topics.items()
    )
    quarantine_table(store).replace(
        reduce(DataFrame.unionByName, malformed_dfs), new_label()
    )


def profile_payload_keys(messages: DataFrame, schema: StructType) -> DataFrame:
    """Count how often each top-level key is present, null or absent, and flag whether ``schema`` declares it.

    Producers send few distinct key sets, so messages are pre-aggregated by shape before the keys are exploded.
    """
    objects = parse_objects(messages.select("seq", "payload"), decode_payload())
    # Reverse the entries so that array_position finds the last occurrence of a duplicate key, which takes precedence.
    entries = reverse("entries")
    shape_counts = materialize(
        objects.groupBy(
            entries["key"].alias("keys"),
            transform(entries["value"], isnull).alias("nulls"),
        ).agg(
            count("*").alias("messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    observed_keys = shape_counts.withColumn("json_key", explode(array_distinct("keys")))
    declared_keys = messages.sparkSession.range(1).select(
        explode(lit(schema.names)).alias("json_key")
    )
    is_null = get("nulls", array_position("keys", col("json_key")) - 1)
    key_stats = (
        observed_keys.unionByName(declared_keys, allowMissingColumns=True)
        .groupBy("json_key")
        .agg(
            sum_or_zero("messages").alias("messages"),
            sum_or_zero(when(is_null, col("messages"))).alias("null_values"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
    )
    total_messages = shape_counts.agg(sum_or_zero("messages")).scalar()
    return key_stats.select(
        "json_key",
        col("json_key").isin(schema.names).alias("declared"),
        "messages",
        "null_values",
        (total_messages - col("messages")).alias("absent"),
        "first_seq",
        "last_seq",
    )


def parse_vote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed vote messages into typed columns, normalizing flat and nested addresses."""
    fields = [name for name in VOTE_MESSAGE_SCHEMA.names if name != "address"]
    return parse_votes(scan_table(spark, data_dir, "vote_messages"), *fields).drop(
        "published_at"
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all four topics and return the quarantined messages."""
    store = ElectionStore.scratch(spark)
    quarantine_malformed_messages(
        store, {name: scan_table(spark, data_dir, name) for name in TOPIC_SCHEMAS}
    )
    payload_size = length("payload").cast("bigint")
    return (
        quarantine_table(store)
        .read()
        .select("topic", "seq", "reason", payload_size.alias("payload_bytes"))
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the payload keys observed on the vote topic with the expected schema."""
    return profile_payload_keys(
        scan_table(spark, data_dir, "vote_messages"), VOTE_MESSAGE_SCHEMA
    )
