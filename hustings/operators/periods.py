"""Gap filling for time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    lead,
    posexplode,
    sequence,
    sort_array,
)


def forward_fill(df: DataFrame, key: str, period_col: str) -> DataFrame:
    """Forward-fill each key into the periods where it has no row but another key does.

    ``df`` must have at most one row per key and period, and is scanned twice. The added ``carried`` column is true for
    filled rows. Only the distinct periods are collected into a single partition; their number is bounded by the
    calendar (at most 35,136 quarter hours per year), regardless of the input row count.
    """
    calendar = df.agg(sort_array(collect_set(period_col)).alias("periods")).select(
        posexplode("periods").alias("_step", period_col),
        array_size("periods").alias("_steps"),
    )
    next_step = coalesce(
        lead("_step").over(Window.partitionBy(key).orderBy("_step")), "_steps"
    )
    spans = df.join(calendar, period_col).withColumn(
        "_span", sequence("_step", next_step - 1)
    )
    fill_cols = [name for name in df.columns if name != period_col]
    filled = spans.select(*fill_cols, posexplode("_span").alias("_repeat", "_step"))
    return filled.join(calendar, "_step").select(
        period_col, *fill_cols, (col("_repeat") > 0).alias("carried")
    )
