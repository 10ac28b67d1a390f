"""Aggregate votes and read the published totals back from their changelogs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bitwise_not, coalesce, col, count, desc, struct

from hustings.operators.messages import parse_messages
from hustings.operators.ranking import first_match, last_per_key
from hustings.schemas import (
    CANDIDATE_LABELS_SCHEMA,
    TALLY_MESSAGE_SCHEMA,
    TURNOUT_MESSAGE_SCHEMA,
)

# Watermark delay: how far a vote may lag the latest event time before it is considered late.
LATENESS_ALLOWANCE_SECONDS = 60


def watermark_votes(
    votes: DataFrame, delay_seconds: int = LATENESS_ALLOWANCE_SECONDS
) -> DataFrame:
    """Set an event-time watermark on ``voting_time``. Only aggregations that group by time drop late votes."""
    return votes.withWatermark("voting_time", f"{delay_seconds} seconds")


def votes_per_candidate(events: DataFrame) -> DataFrame:
    """Sum ``vote`` per candidate, in batch or streaming mode. A changed label starts a new total."""
    return events.groupBy(CANDIDATE_LABELS_SCHEMA.names).agg(
        F.sum("vote").alias("total_votes")
    )


def turnout_by_location(events: DataFrame) -> DataFrame:
    """Count vote events per state, in batch or streaming mode."""
    return events.groupBy(col("address_state").alias("state")).agg(
        count("*").alias("total_votes")
    )


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery, for use as a column of another DataFrame."""
    return df.agg(count("*")).scalar()


def parse_candidate_changelog(messages: DataFrame, *label_cols: str) -> DataFrame:
    """Parse published totals with the requested ``label_cols``, dropping rows with a null candidate id or total."""
    totals = parse_messages(
        messages, TALLY_MESSAGE_SCHEMA, "candidate_id", *label_cols, "total_votes"
    )
    return totals.dropna(subset=["candidate_id", "total_votes"])


def parse_turnout_changelog(messages: DataFrame) -> DataFrame:
    """Parse published turnout counts, falling back to the ``count`` field used by older producers."""
    counts = parse_messages(
        messages, TURNOUT_MESSAGE_SCHEMA, *TURNOUT_MESSAGE_SCHEMA.names
    )
    totals = counts.withColumn("total_votes", coalesce("total_votes", "count")).drop(
        "count"
    )
    return totals.dropna(subset=["total_votes"])


def get_latest_totals(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the message with the highest total for each key, breaking ties by lowest ``seq``.

    Totals are cumulative, so the highest is the latest even if messages were reordered or redelivered.
    """
    return last_per_key(changelog, keys, struct("total_votes", bitwise_not("seq")))


def candidate_rank_order(total_col: str = "total_votes") -> list[Column]:
    """Return the sort order shared by all candidate rankings: votes descending, then id ascending."""
    return [desc(total_col), asc("candidate_id")]


def get_leading_candidate(totals: DataFrame) -> DataFrame:
    """Return the leading candidate's row, or an empty DataFrame if there are no totals."""
    return first_match(totals, col("candidate_id").isNotNull(), candidate_rank_order())
