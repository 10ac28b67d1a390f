"""Join helpers for broadcasting small tables and handling skewed keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hustings.operators.skew import group_hash, find_skewed_groups, sample_rows

_BROADCAST_THRESHOLD_BYTES = 1 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the threshold; otherwise let Spark choose the strategy."""
    return broadcast(df) if _estimated_bytes(df) <= _BROADCAST_THRESHOLD_BYTES else df


def flag_existing_keys(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``key`` exists in ``lookup``, whose keys must be unique."""
    flagged = df.join(lookup.select(key, lit(True).alias(flag_col)), key, "left")
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def prefilter_for_join(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table for a join with ``batch``, keeping at least the matching rows.

    A micro-batch is usually much smaller than the voter roll or the ledger, so a broadcast semi join on its keys
    filters the table during the scan and avoids shuffling it. The table is returned unchanged if the batch is too large
    to broadcast or the table itself can be broadcast.
    """
    batch_keys = batch.select(*keys)
    if _can_broadcast(batch_keys) and not _can_broadcast(table):
        return table.join(batch_keys, list(keys), "left_semi")
    return table


def prefilter_bucketed(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a table bucketed by ``keys`` with ``batch``.

    A batch too large to broadcast is shuffled to match the table's buckets.
    """
    batch_keys = batch.select(*keys)
    if not _can_broadcast(batch_keys):
        batch_keys = batch_keys.distinct().hint("shuffle_hash")
    return table.join(batch_keys, list(keys), "left_semi")


def split_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into the rows kept by ``prefilter_for_join`` and the rest, which cannot match ``batch``."""
    filtered = prefilter_for_join(table, batch, keys)
    return filtered, (
        table.limit(0)
        if filtered is table
        else table.join(batch.select(*keys), list(keys), "left_anti")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    *,
    spread_by: str = "seq",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the skewed keys of ``left`` to distribute them across tasks.

    Rows with a skewed key are salted by a hash of ``spread_by``, and only the matching rows of ``right`` are
    replicated, once per salt. Pass ``sample_from`` to detect skew on a DataFrame that is cheaper to scan than ``left``.
    """
    sample_source = left if sample_from is None else sample_from
    skip_salting = (
        left.isStreaming or _can_broadcast(sample_source) or _can_broadcast(right)
    )
    salt_counts = {} if skip_salting else _count_salts(sample_source, keys)
    if not salt_counts:
        return left.join(right, list(keys), how)
    left, right = _salt(left, right, keys, salt_counts, spread_by, "_salt")
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner-join on keys that may be skewed on either side, salting both sides to split each skewed key into tiles."""
    if _can_broadcast(left) and _can_broadcast(right):
        return left.join(right, list(keys))
    left_salt_counts = _count_salts(left, keys)
    right_salt_counts = _count_salts(right, keys)
    left, right = _salt(left, right, keys, left_salt_counts, left_id, "_row")
    right, left = _salt(right, left, keys, right_salt_counts, right_id, "_column")
    return left.join(right, [*keys, "_row", "_column"]).drop("_row", "_column")


def _count_salts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    return find_skewed_groups(
        key_hash for (key_hash,) in sample_rows(df, group_hash(keys))
    )


def _salt(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_counts: dict[int, int],
    salt_by: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    if skewed.select(*keys).dtypes != other.select(*keys).dtypes:
        raise TypeError(
            f"The join keys {list(keys)} must have the same types on both sides, to hash alike"
        )
    skewed_hashes = lit(list(salt_counts)).cast("array<bigint>")
    counts = lit(list(salt_counts.values())).cast("array<int>")
    key_hash = group_hash(keys)
    num_salts = when(
        key_hash.isin(*salt_counts), map_from_arrays(skewed_hashes, counts)[key_hash]
    ).otherwise(1)
    return (
        skewed.withColumn(salt_col, pmod(xxhash64(salt_by), num_salts).cast("int")),
        other.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _can_broadcast(df: DataFrame) -> bool:
    """Whether Spark will broadcast ``rows`` of its own accord, by ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold
