"""Validation outcomes and enrichment for incoming ballots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from hustings.functions.times import HOUR, floor_time
from hustings.operators.ballots import normalize_ballots, enrich_votes, validate_ballots
from hustings.schemas import VOTE_EVENT_SCHEMA
from hustings.sources.datasets import scan_tables


def classify_ballots(
    ballots: DataFrame, voters: DataFrame, candidates: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return each distinct ballot with a ``verdict``: its rejection reason, or ``accepted``."""
    validated = validate_ballots(ballots, voters, candidates, votes)
    return validated.withColumn("verdict", coalesce("reason", lit("accepted")))


def ballot_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of each ballot's verdict under the key constraints and the one-vote-per-voter rule."""
    ballots, *tables = scan_tables(
        spark, data_dir, "ballots", "voters", "candidates", "votes"
    )
    id_cols = ["seq", "voter_id", "candidate_id"]
    return classify_ballots(ballots.select(id_cols), *tables).select(
        *id_cols, "verdict", "standing_seq"
    )


def ballot_verdicts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each verdict's count and share per hour of receipt, to show when a failure began."""
    classified = classify_ballots(
        *scan_tables(spark, data_dir, "ballots", "voters", "candidates", "votes")
    )
    hour = floor_time("received_at", HOUR).alias("hour_start")
    counts = classified.groupBy(hour, "verdict").agg(count("*").alias("ballots"))
    return counts.withColumn(
        "share",
        col("ballots") / F.sum("ballots").over(Window.partitionBy("hour_start")),
    )


def enrich_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich ballots that have a known voter and candidate into full vote events, including repeat votes."""
    ballots, voters, candidates = scan_tables(
        spark, data_dir, "ballots", "voters", "candidates"
    )
    events = enrich_votes(
        normalize_ballots(ballots).distinct(), voters, candidates, sample_from=ballots
    )
    return events.select("seq", *VOTE_EVENT_SCHEMA.names)
