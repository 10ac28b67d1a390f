"""Monitor ballot ingestion with sketches of bounded size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from hustings.functions.times import HOUR, MICROS, floor_time, micros_between
from hustings.operators.bloom import (
    BLOOM_FILTER,
    build_bloom_filter,
    probe_bloom_filter,
)
from hustings.sources.datasets import scan_table
from hustings.sources.store import ElectionStore
from hustings.sources.tables import Table, new_label

DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
HEAVY_HITTER_MIN_SHARE = 0.005

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch of this size overcounts by less than 0.03% of all rows.
_MAX_TRACKED_IDS = 10_000
_MERGE_GROUPS = 256


def estimate_delay_quantiles(ballots: DataFrame) -> DataFrame:
    """Return the ballot count and approximate delivery delay quantiles, in seconds, for each hour of receipt."""
    timestamps = ballots.select("seq", "voting_time", "received_at").dropna().distinct()
    delay_seconds = micros_between("voting_time", "received_at") / MICROS
    quantiles = percentile_approx(
        delay_seconds, list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return timestamps.groupBy(floor_time("received_at", HOUR).alias("hour_start")).agg(
        count("*").alias("ballots_received"),
        *(quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)),
    )


def find_heavy_hitters(
    ballots: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find voter ids with at least ``min_share`` of all rows, in one scan that shuffles sketches instead of ids.

    The sketch never undercounts an id that it reports, so no heavy hitter is missed. Partial sketches are merged in two
    stages so that no single task has to merge them all.
    """
    sketch = call_function(
        "approx_top_k_accumulate", col("voter_id"), lit(_MAX_TRACKED_IDS)
    )
    merged = call_function("approx_top_k_combine", col("sketch"), lit(_MAX_TRACKED_IDS))
    top_k = call_function(
        "approx_top_k_estimate", merged, lit(math.ceil(2 / min_share))
    )
    return (
        ballots.dropna(subset=["voter_id"])
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant, because an ungrouped merge fails on a partition with no sketches.
        .groupBy(lit(True))
        .agg(top_k.alias("commonest"), F.sum("rows").alias("total_rows"))
        .select(inline("commonest").alias("voter_id", "approx_rows"), "total_rows")
        .filter(col("approx_rows") / col("total_rows") >= min_share)
    )


def voted_summary(store: ElectionStore) -> Table:
    """Return the table holding a Bloom filter of the ledger's voter ids, sized at two bytes per voter."""
    return store.table("voted_summary", BLOOM_FILTER)


def summarise_voted(store: ElectionStore) -> None:
    """Rebuild the stored Bloom filter from the current ledger."""
    voted_summary(store).replace(
        build_bloom_filter(store.ledger.read(), "voter_id"), new_label()
    )


def screen_ballots(ballots: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each sender's ballot count and whether they may have voted, with no false negatives."""
    with_voter_id = ballots.dropna(subset=["voter_id"])
    senders = with_voter_id.groupBy("voter_id").agg(
        count_distinct("seq").alias("ballots_sent")
    )
    return probe_bloom_filter(senders, bloom_filter, "voter_id", "maybe_voted")


def approx_delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly median and tail ballot delay, to help choose a watermark delay."""
    return estimate_delay_quantiles(scan_table(spark, data_dir, "ballots"))


def approx_heavy_ballot_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the voter ids that send a disproportionate share of ballots."""
    return find_heavy_hitters(scan_table(spark, data_dir, "ballots"))


def approx_already_voted_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen ballot senders against a stored Bloom filter of the ledger, as a polling site would."""
    store = ElectionStore.scratch(spark, data_dir)
    summarise_voted(store)
    return screen_ballots(
        scan_table(spark, data_dir, "ballots"), voted_summary(store).read()
    )
