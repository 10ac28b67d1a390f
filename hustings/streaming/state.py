"""Stateful operators that Structured Streaming does not provide. Write their results in update mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, min_by, struct


def track_first_seen(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key in a batch, emit the row with the lowest ``seq`` so far, with ``is_new`` and ``is_late`` flags.

    ``dropDuplicates`` is unsuitable here: within a batch it keeps an arbitrary row, and with a watermark it evicts keys
    and drops late first votes. An aggregation avoids both problems and pre-aggregates hot keys before the shuffle.

    ``is_new`` is true if all of the key's rows arrived in the same batch. ``is_late`` is true only in the batch that
    delivers the emitted row, and only if an earlier batch had a higher ``seq`` for that key.
    """
    value_columns = [name for name in stream.columns if name not in keys]
    is_new = F.min("batch_time") == F.max("batch_time")
    is_from_current_batch = F.min(struct("seq", "batch_time"))["batch_time"] == F.max(
        "batch_time"
    )
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            min_by(struct(*value_columns), "seq").alias("first"),
            is_new.alias("is_new"),
            (is_from_current_batch & ~is_new).alias("is_late"),
        )
        .select(*keys, "first.*", "is_new", "is_late")
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, emitting the row with the lowest ``seq`` in the batch where the key first appears."""
    return track_first_seen(stream, [key]).filter("is_new").drop("is_new", "is_late")
