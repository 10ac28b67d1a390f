"""Candidate registration and the election readiness check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, greatest, lit

from hustings.operators.integrity import MIN_CANDIDATES, accepted
from hustings.operators.joins import broadcast_if_small, flag_existing_keys
from hustings.operators.profiles import flatten_candidates
from hustings.operators.ranking import first_per_key
from hustings.operators.tallies import row_count_subquery
from hustings.schemas import CANDIDATES_SCHEMA
from hustings.sources.datasets import scan_table, scan_tables
from hustings.sources.store import ElectionStore
from hustings.sources.tables import Table, new_label

# Default number of candidates for a new election.
TARGET_ROSTER_SIZE = 3


def count_distinct_candidates(candidates: DataFrame) -> DataFrame:
    """Return a single row with the number of distinct candidate ids."""
    return candidates.agg(count_distinct("candidate_id").alias("distinct_candidates"))


def top_up_roster(
    roster: Table, responses: DataFrame, target_size: int = TARGET_ROSTER_SIZE
) -> None:
    """Append the earliest usable profiles until the roster has ``target`` candidates or the profiles run out."""
    roster.create()
    existing = roster.read()
    num_needed = (
        target_size - count_distinct_candidates(existing).first().distinct_candidates
    )
    if num_needed > 0:
        valid_profiles = accepted(flatten_candidates(responses)).select(
            "seq", *CANDIDATES_SCHEMA.names
        )
        new_profiles = valid_profiles.join(
            broadcast_if_small(existing), "candidate_id", "left_anti"
        )
        roster.append(
            first_per_key(new_profiles, ["candidate_id"])
            .orderBy("seq")
            .limit(num_needed),
            new_label(),
        )


def check_readiness(
    candidates: DataFrame, voters: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return a single row with candidate, voter and vote counts, and whether the roster meets ``MIN_CANDIDATES``.

    The vote casting jobs enforce the same minimum through ``integrity.require_candidates``.
    """
    counts = count_distinct_candidates(candidates).select(
        row_count_subquery(voters).alias("total_voters"),
        row_count_subquery(candidates).alias("total_candidates"),
        "distinct_candidates",
        greatest(TARGET_ROSTER_SIZE - col("distinct_candidates"), lit(0)).alias(
            "candidates_needed"
        ),
        row_count_subquery(votes).alias("recorded_votes"),
        row_count_subquery(voters.join(votes, "voter_id", "left_anti")).alias(
            "outstanding_voters"
        ),
    )
    return counts.withColumn("ready", col("total_candidates") >= MIN_CANDIDATES)


def register_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial roster for a new election from the landed candidate profiles."""
    roster = ElectionStore.scratch(spark).roster
    top_up_roster(roster, scan_table(spark, data_dir, "candidate_profiles"))
    return roster.read()


def top_up_candidate_roster(
    spark: SparkSession, data_dir: str, target_size: int = 20
) -> DataFrame:
    """Extend the existing roster to ``target_size`` candidates and return it with new rows flagged as ``added``."""
    roster = ElectionStore.scratch(spark, data_dir).roster
    top_up_roster(
        roster, scan_table(spark, data_dir, "candidate_profiles"), target_size
    )
    return flag_existing_keys(roster.read(), roster.written(), "candidate_id", "added")


def election_readiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether voting can start or resume, and how many voters have yet to vote."""
    return check_readiness(
        *scan_tables(spark, data_dir, "candidates", "voters", "votes")
    )
