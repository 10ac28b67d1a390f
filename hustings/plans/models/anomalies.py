"""Rank ballot senders by anomaly score.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). One histogram per feature is fitted over all
senders, and a sender's score is the sum of the surprisals of its bins. The method is unsupervised, and every score can
be explained by its top contributing feature.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    col,
    count_distinct,
    count_if,
    floor,
    get,
    greatest,
    lit,
    log2,
    map_from_arrays,
    when,
)

from hustings.functions.times import (
    MICROS,
    MINUTE,
    floor_time,
    micros_between,
    utc_hour,
)
from hustings.operators.joins import broadcast_if_small, flag_existing_keys, salted_join
from hustings.operators.ordered import OrderedGroups
from hustings.sources.datasets import scan_tables
from hustings.sources.scratch import materialize


def build_sender_features(
    ballots: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Build one feature row per sender, aggregating its retries, candidate choices and timing."""
    deduplicated = ballots.dropna(subset=["voter_id"]).distinct()
    delay_seconds = floor(micros_between("voting_time", "received_at") / MICROS)
    is_invalid = (
        ~col("on_roster") | ~col("vote").eqNullSafe(1) | col("voting_time").isNull()
    )
    minute_stats = (
        flag_existing_keys(
            deduplicated, broadcast_if_small(candidates), "candidate_id", "on_roster"
        )
        .groupBy(
            "voter_id",
            "candidate_id",
            floor_time("received_at", MINUTE).alias("minute"),
        )
        .agg(
            F.count("*").alias("ballots"),
            count_if(is_invalid).alias("spoilt"),
            F.max(delay_seconds).alias("longest"),
            F.min(delay_seconds).alias("shortest"),
        )
    )
    sender_stats = minute_stats.groupBy("voter_id").agg(
        F.sum("ballots").alias("ballots_sent"),
        F.max("ballots").alias("peak_retries_per_minute"),
        count_distinct("candidate_id").alias("candidates_named"),
        F.sum("spoilt").alias("spoilt_ballots"),
        greatest(F.max("longest"), lit(0)).alias("max_delay_seconds"),
        greatest(-F.min("shortest"), lit(0)).alias("max_clock_lead_seconds"),
        utc_hour(F.min("minute")).alias("first_hour"),
    )
    return flag_existing_keys(sender_stats, voters, "voter_id", "registered")


def _bin_features(features: DataFrame) -> dict[str, Column]:
    """Return a bin expression per feature. Counts and durations use log2 bins, so no feature has more than 64."""

    def bin_feature(name: str) -> Column:
        is_categorical = name in ("first_hour", "registered")
        return (
            col(name) if is_categorical else ceil(log2(greatest(col(name), lit(0.5))))
        ).cast("int")

    return {name: bin_feature(name) for name in features.columns if name != "voter_id"}


def _fit_surprisal_scores(features: DataFrame) -> dict[str, Column]:
    """For each feature, return the surprisal of a row's bin relative to the most frequent bin, in millibits."""
    bins = _bin_features(features)
    binned = features.withColumns(bins).unpivot([], list(bins), "feature", "bin")
    histograms: dict[str, dict[int, int]] = {name: {} for name in bins}
    for feature, bin_index, count in binned.groupBy("feature", "bin").count().collect():
        histograms[feature][bin_index] = count

    def score_feature(name: str, histogram: dict[int, int]) -> Column:
        surprisals = [
            int(1000 * math.log2(max(histogram.values()) / count))
            for count in histogram.values()
        ]
        lookup = map_from_arrays(
            lit(list(histogram)).cast("array<int>"), lit(surprisals).cast("array<int>")
        )
        return lookup[bins[name]]

    return {
        name: score_feature(name, histogram) for name, histogram in histograms.items()
    }


def rank_sender_anomalies(
    ballots: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each sender's ``anomaly_score`` in bits, ``rank`` (1 is most anomalous; ties share) and top feature."""
    features = materialize(build_sender_features(ballots, voters, candidates))
    surprisals = _fit_surprisal_scores(features)
    subscores = col("parts")
    top_feature = get(
        lit(list(surprisals)),
        (array_position(subscores, array_max(subscores)) - 1).cast("int"),
    )
    score = sum(subscores[index] for index in range(len(surprisals))) / 1000
    scored = materialize(
        features.withColumn("parts", array(*surprisals.values()))
        .withColumns(
            {
                "anomaly_score": score,
                "main_feature": when(array_max(subscores) > 0, top_feature),
            }
        )
        .drop("parts")
    )
    # Rank only the distinct scores, since there are far fewer of them than senders.
    score_counts = materialize(
        scored.groupBy("anomaly_score")
        .count()
        .withColumn("order", -col("anomaly_score"))
    )
    ranks = (
        OrderedGroups(score_counts, [], "order")
        .sum_before("ahead", col("count"))
        .rows()
    )
    ranks = materialize(ranks.select("anomaly_score", (col("ahead") + 1).alias("rank")))
    ranked = salted_join(scored, ranks, ["anomaly_score"], spread_by="voter_id")
    return ranked.select(
        "voter_id", "rank", "anomaly_score", "main_feature", *surprisals
    )


def ballot_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ballot senders by how anomalous their timing, retries and candidate choices are."""
    return rank_sender_anomalies(
        *scan_tables(spark, data_dir, "ballots", "voters", "candidates")
    )
