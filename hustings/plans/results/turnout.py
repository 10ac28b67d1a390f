"""Turnout as a share of the registered voters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lit,
    sqrt,
    try_divide,
)

from hustings.operators.ballots import flag_voted
from hustings.sources.datasets import scan_tables

OUTLIER_Z_THRESHOLD = 3


def _aggregate_turnout(
    voters: DataFrame, votes: DataFrame, *location_cols: str
) -> DataFrame:
    counts = [count("*").alias("registered"), count_if("voted").alias("voted")]
    return flag_voted(voters, votes).groupBy(*location_cols).agg(*counts)


def roll_up_turnout(voters: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute turnout by city, state, country and overall. The rollup runs on pre-aggregated city counts."""
    location_cols = ["address_country", "address_state", "address_city"]
    level = get(lit(["city", "state", "country", "all"]), bit_count(grouping_id()))
    rollup_counts = (
        _aggregate_turnout(voters, votes, *location_cols)
        .rollup(*location_cols)
        .agg(
            level.alias("level"),
            F.sum("registered").alias("registered"),
            F.sum("voted").alias("voted"),
        )
    )
    rate = col("voted") / col("registered")
    return rollup_counts.select(
        "level", *location_cols, "registered", "voted", rate.alias("turnout_rate")
    )


def score_turnout_outliers(voters: DataFrame, votes: DataFrame) -> DataFrame:
    """Compare each city's turnout with the rest of its state using a two-proportion z-score, and flag outliers."""
    location_cols = ["address_state", "address_city"]
    cities = _aggregate_turnout(
        voters.dropna(subset=location_cols), votes, *location_cols
    )
    state_window = Window.partitionBy("address_state")
    registered = col("registered")
    voted = col("voted")
    state_registered = F.sum(registered).over(state_window)
    state_voted = F.sum(voted).over(state_window)
    other_registered = state_registered - registered

    pooled_rate = state_voted / state_registered
    rate_diff = voted / registered - try_divide(state_voted - voted, other_registered)
    standard_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / registered + try_divide(lit(1), other_registered))
    )
    scored = cities.withColumn("z_score", try_divide(rate_diff, standard_error))
    is_outlier = F.round(F.abs("z_score"), 6) >= OUTLIER_Z_THRESHOLD
    return scored.withColumn("outlier", coalesce(is_outlier, lit(False)))


def turnout_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered voters, turnout count and turnout rate at four geographic levels."""
    return roll_up_turnout(*scan_tables(spark, data_dir, "voters", "votes"))


def city_turnout_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each city's turnout deviates from the rest of its state, to prioritise audits."""
    return score_turnout_outliers(*scan_tables(spark, data_dir, "voters", "votes"))
