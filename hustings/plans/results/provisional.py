"""Provisional results that include pending ballots, computed without writing any data.

Runs the live tally's aggregations in batch mode.
"""

from pyspark.sql import DataFrame, SparkSession

from hustings.operators.ballots import normalize_ballots, enrich_votes, with_candidates
from hustings.operators.ranking import first_per_key
from hustings.operators.tallies import (
    get_leading_candidate,
    turnout_by_location,
    votes_per_candidate,
)
from hustings.schemas import VOTES_SCHEMA
from hustings.sources.datasets import scan_tables

_TABLES = ("ballots", "voters", "candidates", "votes")


def build_provisional_events(
    ballots: DataFrame, voters: DataFrame, candidates: DataFrame, votes: DataFrame
) -> DataFrame:
    """Build an enriched vote event for each valid ledger row and each pending ballot that would be accepted."""
    first_valid_ballots = first_per_key(
        normalize_ballots(with_candidates(ballots, candidates)), ["voter_id"]
    )
    pending_votes = first_valid_ballots.join(votes, "voter_id", "left_anti").select(
        VOTES_SCHEMA.names
    )
    return enrich_votes(
        votes.unionByName(pending_votes), voters, candidates, sample_from=votes
    )


def provisional_votes_per_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's total across recorded votes and pending ballots."""
    return votes_per_candidate(
        build_provisional_events(*scan_tables(spark, data_dir, *_TABLES))
    )


def provisional_turnout_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's vote count across recorded votes and pending ballots."""
    return turnout_by_location(
        build_provisional_events(*scan_tables(spark, data_dir, *_TABLES))
    )


def provisional_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate who will lead once the pending ballots are recorded."""
    return get_leading_candidate(provisional_votes_per_candidate(spark, data_dir))
