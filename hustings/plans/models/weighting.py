"""Reweighting of recorded votes to account for non-voters and those who have yet to vote."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    try_divide,
    year,
    zeroifnull,
)

from hustings.functions.votes import ELECTION_DAY, age_on
from hustings.operators.ballots import with_candidates
from hustings.operators.joins import null_safe_join
from hustings.sources.datasets import scan_tables
from hustings.sources.scratch import IterationCheckpointer, materialize

RAKING_ITERATIONS = 20


def compute_raking_weights(
    cells: DataFrame, dimensions: Sequence[str], sweeps: int = RAKING_ITERATIONS
) -> DataFrame:
    """Compute each cell's per-respondent ``weight`` by iterative proportional fitting (raking).

    ``cells`` has one row per combination of ``dimensions``, with ``registered`` and ``respondents`` counts. Each step
    rescales the weights so that the marginal totals of one dimension match the voter roll.
    """
    checkpointer = IterationCheckpointer()
    cells = checkpointer.materialize(cells.withColumn("weight", lit(1.0)))
    factor = try_divide(F.sum("registered"), F.sum(col("respondents") * col("weight")))
    for _ in range(0 if cells.isEmpty() else sweeps):
        for dimension in dimensions:
            factors = cells.groupBy(dimension).agg(
                coalesce(factor, lit(1.0)).alias("factor")
            )
            scaled = null_safe_join(cells, factors, [dimension]).withColumn(
                "weight", col("weight") * col("factor")
            )
            cells = scaled.drop("factor")
        cells = checkpointer.materialize(cells)
    return cells.select(*dimensions, "weight")


def compute_raked_shares(voters: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute each candidate's vote share, both unweighted and raked to the demographics of the voter roll."""
    dimensions = ["gender", "birth_decade", "address_state"]
    voters_with_decade = voters.withColumn(
        "birth_decade", floor(year("date_of_birth") / 10)
    )
    counts = materialize(
        voters_with_decade.join(votes, "voter_id", "left")
        .groupBy(*dimensions, "candidate_id")
        .count()
    )
    count = col("count")
    responded = col("candidate_id").isNotNull()
    cells = counts.groupBy(dimensions).agg(
        F.sum(count).alias("registered"),
        F.sum(count * responded.cast("int")).alias("respondents"),
    )
    totals = (
        null_safe_join(
            counts.filter(responded),
            compute_raking_weights(cells, dimensions),
            dimensions,
        )
        .groupBy("candidate_id")
        .agg(
            F.sum(count).alias("respondents"),
            F.sum(count * col("weight")).alias("weighted_votes"),
        )
    )

    # Use a scalar subquery rather than a global window, since the ledger may have any number of unknown candidate ids.
    def share_of_total(column: str) -> Column:
        return col(column) / totals.agg(F.sum(column)).scalar()

    return totals.select(
        "candidate_id",
        "respondents",
        share_of_total("respondents").alias("raw_share"),
        "weighted_votes",
        share_of_total("weighted_votes").alias("weighted_share"),
    )


def project_final_shares(
    votes: DataFrame,
    voters: DataFrame,
    candidates: DataFrame,
    as_of_date: date = ELECTION_DAY,
    weight_exponent: float = 0.5,
) -> DataFrame:
    """Return each candidate's share at the end of ``as_of_date``, projected final share and actual final share.

    Older voters vote earlier than younger ones. Early turnout is estimated for each ten-year age group on the roll, and
    the group's votes are weighted by the inverse of that rate raised to ``weight_exponent``. An exponent of 0 assumes
    turnout gaps persist and 1 assumes they close; the default attributes half of a gap to later voting and half to
    lower turnout. Votes after ``as_of_date`` only affect ``final_share``.
    """
    cutoff = datetime.combine(as_of_date + timedelta(days=1), time(), UTC)
    counts = (
        voters.join(with_candidates(votes, candidates), "voter_id", "left")
        .groupBy(floor(age_on(as_of_date) / 10).alias("age_group"), "candidate_id")
        .agg(
            F.count("*").alias("rows"),
            count_if(col("voting_time") < cutoff).alias("early"),
        )
    )
    age_window = Window.partitionBy("age_group")
    early_rate = (F.sum("early").over(age_window) + 1) / (
        F.sum("rows").over(age_window) + 2
    )
    totals = (
        counts.withColumn("weighted", col("early") / F.pow(early_rate, weight_exponent))
        .groupBy("candidate_id")
        .agg(*(F.sum(name).alias(name) for name in ("early", "weighted", "rows")))
    )
    return candidates.join(totals, "candidate_id", "left").select(
        "candidate_id",
        _share(zeroifnull("early")).alias("early_share"),
        # Add a pseudocount of 0.5 per candidate so that the projection is uniform when there are no early votes.
        _share(zeroifnull("weighted") + 0.5).alias("projected_share"),
        _share(zeroifnull("rows")).alias("final_share"),
    )


def _share(value: Column) -> Column:
    """Divide ``value`` by its global sum, or return null if the sum is 0. Expects one row per roster candidate."""
    return try_divide(value, F.sum(value).over(Window.partitionBy()))


def rake_result_to_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the result under uniform turnout across gender, age and state."""
    return compute_raked_shares(*scan_tables(spark, data_dir, "voters", "votes"))


def project_final_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final shares projected from the first day's votes, alongside the actual shares."""
    return project_final_shares(
        *scan_tables(spark, data_dir, "votes", "voters", "candidates")
    )
