"""Estimate early results from a random sample of the ledger."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt, try_divide, zeroifnull

from hustings.functions.draws import uniform_index
from hustings.sources.datasets import scan_tables

# Must differ from the seed that picks each voter's candidate in a simulated election, or the sample would be biased.
SAMPLE_SEED = 7
_Z_95_PERCENT = 1.96


def estimate_vote_shares(
    votes: DataFrame,
    candidates: DataFrame,
    num_buckets: int = 10,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Estimate each candidate's share and 95% margin of error by sampling one of ``num_buckets`` voter id buckets."""
    counts = (
        votes.filter(uniform_index("voter_id", num_buckets, seed) == 0)
        .groupBy("candidate_id")
        .count()
    )
    candidate_counts = candidates.join(counts, "candidate_id", "left").select(
        "candidate_id",
        F.sum(zeroifnull("count")).over(Window.partitionBy()).alias("sample_size"),
        zeroifnull("count").alias("sample_votes"),
    )
    share = try_divide("sample_votes", "sample_size")
    margin = _Z_95_PERCENT * sqrt(try_divide(share * (1 - share), "sample_size"))
    return candidate_counts.withColumns({"estimated_share": share, "margin": margin})


def quick_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's vote share from a 10% sample of the ledger."""
    return estimate_vote_shares(*scan_tables(spark, data_dir, "votes", "candidates"))
