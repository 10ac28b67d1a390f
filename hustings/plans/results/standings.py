"""Results aggregated from the vote ledger, independently of the live tally."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, try_divide, when, zeroifnull

from hustings.functions.votes import (
    ELECTION_DAY,
    PARTY_GROUPS,
    age_on,
    party_group,
    sum_or_zero,
)
from hustings.operators.ballots import with_candidates, with_voters
from hustings.operators.ranking import top_per_group
from hustings.operators.tallies import candidate_rank_order
from hustings.sources.datasets import scan_tables


def recount_votes(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate's total, share and rank. Votes are pre-aggregated, so only roster rows are ranked."""
    totals = votes.groupBy("candidate_id").agg(
        count("*").alias("rows"), F.sum("vote").alias("vote")
    )
    roster_totals = candidates.join(totals, "candidate_id", "left").select(
        "candidate_id",
        "candidate_name",
        "party_affiliation",
        zeroifnull("rows").alias("ledger_rows"),
        zeroifnull("vote").alias("total_votes"),
    )
    rank_window = Window.orderBy(*candidate_rank_order())
    global_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = col("total_votes")
    return roster_totals.withColumns(
        {
            "share": try_divide(total, F.sum(total).over(global_window)),
            "place": row_number().over(rank_window),
            "behind_leader": F.max(total).over(global_window) - total,
        }
    )


def pivot_party_votes(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Pivot vote totals to one row per state and one column per party."""
    enriched_votes = with_voters(
        with_candidates(votes, candidates, "party_affiliation"), voters, "address_state"
    )
    party_totals = [
        sum_or_zero(when(party_group() == party, col("vote"))).alias(
            f"{party.lower()}_votes"
        )
        for party in PARTY_GROUPS
    ]
    return enriched_votes.groupBy("address_state").agg(
        *party_totals, sum_or_zero("vote").alias("total_votes")
    )


def winners(votes: DataFrame, voters: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each state's winner, runner-up and margin of victory."""
    votes_with_state = with_voters(votes, voters, "address_state")
    totals = votes_with_state.groupBy("address_state", "candidate_id").agg(
        sum_or_zero("vote").alias("total_votes")
    )
    totals_with_names = with_candidates(totals, candidates, "candidate_name")

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("place") == rank, col(column)))

    return (
        top_per_group(totals_with_names, ["address_state"], candidate_rank_order(), 2)
        .groupBy("address_state")
        .agg(
            value_at_rank(1, "candidate_id").alias("winner_id"),
            value_at_rank(1, "candidate_name").alias("winner_name"),
            value_at_rank(1, "total_votes").alias("winner_votes"),
            value_at_rank(2, "candidate_id").alias("runner_up_id"),
            value_at_rank(2, "total_votes").alias("runner_up_votes"),
            (
                value_at_rank(1, "total_votes")
                - zeroifnull(value_at_rank(2, "total_votes"))
            ).alias("margin"),
        )
    )


def aggregate_by_demographic(
    votes: DataFrame,
    voters: DataFrame,
    candidates: DataFrame,
    as_of_date: date = ELECTION_DAY,
) -> DataFrame:
    """Return each party's votes and share by gender and age band, using voter age on ``as_of_date``."""
    age = age_on(as_of_date)
    age_band = (
        when(age < 18, "under_18")
        .when(age < 30, "18_29")
        .when(age < 45, "30_44")
        .when(age < 65, "45_64")
        .when(age >= 65, "65_plus")
        .otherwise("unknown")
    )
    group_cols = ["gender", "age_band"]
    votes_with_party = with_candidates(votes, candidates, "party_affiliation")
    enriched_votes = with_voters(
        votes_with_party, voters.withColumn("age_band", age_band), *group_cols
    )
    totals = enriched_votes.groupBy(*group_cols, "party_affiliation").agg(
        sum_or_zero("vote").alias("total_votes")
    )
    group_total = F.sum("total_votes").over(Window.partitionBy(*group_cols))
    return totals.withColumn("share", try_divide("total_votes", group_total))


def recount_from_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the official result: each candidate's total, share and rank."""
    return recount_votes(*scan_tables(spark, data_dir, "votes", "candidates"))


def party_results_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recorded votes by state and party."""
    return pivot_party_votes(
        *scan_tables(spark, data_dir, "votes", "voters", "candidates")
    )


def state_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's winner and margin of victory."""
    return winners(*scan_tables(spark, data_dir, "votes", "voters", "candidates"))


def party_votes_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recorded votes by gender, age band and party."""
    return aggregate_by_demographic(
        *scan_tables(spark, data_dir, "votes", "voters", "candidates")
    )
