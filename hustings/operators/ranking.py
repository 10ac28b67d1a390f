"""Select first, last and top-k rows. Each task reduces its rows before the shuffle, so hot keys do not cause skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str = "seq"
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key."""
    return _one_per_key(df, keys, min_by, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str = "seq"
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key."""
    return _one_per_key(df, keys, max_by, order_by)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def first_match(
    df: DataFrame, condition: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row matching ``condition`` when sorted by ``order_by``, or an empty DataFrame."""
    return df.filter(condition).orderBy(*order_by).limit(1)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[..., Column],
    order_by: Column | str,
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(agg_fn(values, order_by).alias("_row"))
    return aggregated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
