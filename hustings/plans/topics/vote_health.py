"""Detect data quality issues in well-formed vote messages that distort the live tally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    unix_seconds,
)

from hustings.functions.votes import sum_or_zero
from hustings.operators.messages import parse_votes
from hustings.operators.ordered import OrderedGroups
from hustings.operators.tallies import LATENESS_ALLOWANCE_SECONDS
from hustings.schemas import CANDIDATE_LABELS_SCHEMA
from hustings.sources.datasets import scan_table
from hustings.sources.scratch import materialize


def find_label_splits(vote_messages: DataFrame) -> DataFrame:
    """Find candidates with inconsistent labels. The dashboard shows only the variant with the most votes."""
    variants = (
        parse_votes(vote_messages, *CANDIDATE_LABELS_SCHEMA.names, "vote")
        .dropna(subset=["candidate_id"])
        .groupBy(CANDIDATE_LABELS_SCHEMA.names)
        .agg(sum_or_zero("vote").alias("votes"), F.max("seq").alias("last_seq"))
    )
    candidates = variants.groupBy("candidate_id").agg(
        max_by("candidate_name", "last_seq").alias("candidate_name"),
        max_by("photo_url", "last_seq").alias("photo_url"),
        count("*").alias("variants"),
        F.sum("votes").alias("total_votes"),
        F.max("votes").alias("largest_variant_votes"),
        (F.sum("votes") - F.max("votes")).alias("hidden_votes"),
    )
    return candidates.filter(col("variants") > 1)


def compute_lateness_by_state(
    vote_messages: DataFrame, allowed_lateness_seconds: int = LATENESS_ALLOWANCE_SECONDS
) -> DataFrame:
    """Measure, per state, how far messages lag behind the maximum voting time seen earlier on the topic."""
    votes = parse_votes(vote_messages, "address_state", "voting_time").dropna(
        subset=["voting_time"]
    )
    event_times = votes.select(
        "seq",
        col("address_state").alias("state"),
        unix_seconds("voting_time").alias("time"),
    )
    with_max_time = (
        OrderedGroups(materialize(event_times), [], "seq")
        .max_before("newest", col("time"))
        .rows()
    )
    lag = greatest(col("newest") - col("time"), lit(0))
    return with_max_time.groupBy("state").agg(
        count("*").alias("messages"),
        count_if(lag > 0).alias("out_of_order"),
        count_if(lag > allowed_lateness_seconds).alias("late"),
        F.max(lag).alias("max_lag_seconds"),
    )


def candidate_label_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates whose live total is split by a change of name, party or photo."""
    return find_label_splits(scan_table(spark, data_dir, "vote_messages"))


def late_vote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the votes in each state that exceed the tally's allowed lateness."""
    return compute_lateness_by_state(scan_table(spark, data_dir, "vote_messages"))
