"""The dashboard and other reports built from the changelogs that the live tallies publish."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, row_number, struct, when

from hustings.functions.times import HOUR, floor_time
from hustings.operators.ordered import OrderedGroups
from hustings.operators.periods import forward_fill
from hustings.operators.tallies import (
    parse_candidate_changelog,
    get_latest_totals,
    get_leading_candidate,
    row_count_subquery,
    candidate_rank_order,
    parse_turnout_changelog,
)
from hustings.schemas import CANDIDATE_LABELS_SCHEMA, TALLY_MESSAGE_SCHEMA
from hustings.sources.datasets import scan_table, scan_tables
from hustings.sources.scratch import materialize


def get_current_totals(tally_messages: DataFrame) -> DataFrame:
    """Return the message with the highest published total for each candidate."""
    changelog = parse_candidate_changelog(
        tally_messages, *CANDIDATE_LABELS_SCHEMA.names[1:]
    )
    return get_latest_totals(
        changelog.select(*TALLY_MESSAGE_SCHEMA.names, "seq"), ["candidate_id"]
    )


def dashboard(
    voters: DataFrame, candidates: DataFrame, tally_messages: DataFrame
) -> DataFrame:
    """Return one row with the voter count, candidate count and leader (null until a total is published)."""
    leader = get_leading_candidate(get_current_totals(tally_messages)).select(
        struct(*TALLY_MESSAGE_SCHEMA.names)
    )
    metrics = voters.agg(count("*").alias("total_voters")).withColumns(
        {"total_candidates": row_count_subquery(candidates), "leader": leader.scalar()}
    )
    return metrics.select("total_voters", "total_candidates", "leader.*")


def compute_hourly_totals(tally_messages: DataFrame) -> DataFrame:
    """Compute each candidate's running maximum total, gain and leader flag for every hour with a message."""
    hour = floor_time("published_at", HOUR).alias("hour_start")
    candidate_window = Window.partitionBy("candidate_id").orderBy("hour_start")
    hourly_totals = (
        parse_candidate_changelog(tally_messages)
        .groupBy(hour, "candidate_id")
        .agg(F.max("total_votes").alias("total_votes"))
        .withColumn("total_votes", F.max("total_votes").over(candidate_window))
        .withColumn(
            "gain",
            col("total_votes") - lag("total_votes", default=0).over(candidate_window),
        )
    )
    rank = row_number().over(
        Window.partitionBy("hour_start").orderBy(*candidate_rank_order())
    )
    return forward_fill(
        materialize(hourly_totals), "candidate_id", "hour_start"
    ).select(
        "hour_start",
        "candidate_id",
        "total_votes",
        when(col("carried"), 0).otherwise(col("gain")).alias("gain"),
        (rank == 1).alias("is_leader"),
    )


def find_total_regressions(tally_messages: DataFrame) -> DataFrame:
    """Return messages whose total is lower than one previously published for the same candidate."""
    changelog = OrderedGroups(
        materialize(parse_candidate_changelog(tally_messages)), ["candidate_id"], "seq"
    )
    total = col("total_votes")
    previous_max = col("previous_high")
    regressions = (
        changelog.max_before("previous_high", total).rows().filter(total < previous_max)
    )
    return regressions.select(
        "seq",
        "candidate_id",
        "published_at",
        total,
        previous_max,
        (previous_max - total).alias("shortfall"),
    )


def results_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for the results page."""
    return dashboard(
        *scan_tables(spark, data_dir, "voters", "candidates", "tally_messages")
    )


def latest_candidate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the tally changelog to one total per candidate."""
    return get_current_totals(scan_table(spark, data_dir, "tally_messages"))


def latest_turnout_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the turnout changelog to one count per state. Messages with a null state form their own group."""
    changelog = parse_turnout_changelog(scan_table(spark, data_dir, "turnout_messages"))
    return get_latest_totals(
        changelog.select("state", "total_votes", "seq", "published_at"), ["state"]
    )


def published_totals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's candidate totals as of the end of each hour."""
    return compute_hourly_totals(scan_table(spark, data_dir, "tally_messages"))


def changelog_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals that decreased, which indicates out-of-order messages or a tally restarted from stale state."""
    return find_total_regressions(scan_table(spark, data_dir, "tally_messages"))
