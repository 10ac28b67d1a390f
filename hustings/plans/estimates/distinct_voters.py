"""Estimate distinct voter counts with compact, mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from hustings.functions.times import HOUR, floor_time
from hustings.functions.votes import sum_or_zero
from hustings.operators.messages import parse_votes
from hustings.schemas import BYTES, TIMESTAMP, struct
from hustings.sources.datasets import scan_table
from hustings.sources.store import ElectionStore
from hustings.sources.tables import Table, new_label

# 32,768 registers: up to 32 KB per sketch, for a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def _sketch_voters() -> Column:
    # Hash the id first, because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("voter_id"), _HLL_LG_CONFIG_K).alias("sketch")


def _estimate_distinct_count(sketch: Column) -> Column:
    # The self-union forces an estimate from the registers alone. Otherwise it would depend on row order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_voters_by_state(vote_messages: DataFrame) -> DataFrame:
    """Count messages and estimate distinct voters per state, then merge the state sketches for an overall row."""
    state_sketches = (
        parse_votes(vote_messages, "voter_id", "address_state")
        .dropna(subset=["voter_id"])
        .groupBy("address_state")
        .agg(count("*").alias("messages"), _sketch_voters())
        .withColumn("level", explode(lit(["state", "all"])))
    )
    # Emit the overall row even if there are no messages.
    overall = vote_messages.sparkSession.range(1).select(lit("all").alias("level"))
    return (
        state_sketches.unionByName(overall, allowMissingColumns=True)
        .groupBy(
            "level", when(col("level") == "state", col("address_state")).alias("state")
        )
        .agg(
            sum_or_zero("messages").alias("messages"),
            _estimate_distinct_count(hll_union_agg("sketch")).alias("approx_voters"),
        )
    )


def hourly_sketches_table(store: ElectionStore) -> Table:
    """Return the table holding one sketch of ballot senders per hour."""
    return store.table(
        "hourly_sender_sketches", struct(hour_start=TIMESTAMP, sketch=BYTES)
    )


def sketch_senders(store: ElectionStore, ballots: DataFrame) -> None:
    """Merge the senders of ``ballots`` into the stored sketches. The merge is idempotent."""
    with_voter_id = ballots.filter(col("voter_id") != "")
    new_sketches = with_voter_id.groupBy(
        floor_time("received_at", HOUR).alias("hour_start")
    ).agg(_sketch_voters())
    all_sketches = hourly_sketches_table(store).read().unionByName(new_sketches)
    merged = all_sketches.groupBy("hour_start").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    hourly_sketches_table(store).replace(merged, new_label())


def estimate_cumulative_senders(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative distinct senders. The unpartitioned window has only one row per election hour."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("hour_start"))
    return sketches.withColumn("so_far", cumulative_sketch).select(
        "hour_start",
        _estimate_distinct_count(col("sketch")).alias("approx_hour_voters"),
        _estimate_distinct_count(col("so_far")).alias("approx_voters_so_far"),
    )


def approx_voters_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct voters per state and overall. Duplicate messages do not inflate the estimates."""
    return estimate_voters_by_state(scan_table(spark, data_dir, "vote_messages"))


def approx_cumulative_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct ballot senders using only the stored sketches."""
    store = ElectionStore.scratch(spark)
    sketch_senders(store, scan_table(spark, data_dir, "ballots"))
    return estimate_cumulative_senders(hourly_sketches_table(store).read())
