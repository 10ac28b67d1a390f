"""Predict voter turnout and party choice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit

from hustings.functions.votes import PARTY_GROUPS, party_group
from hustings.operators.ballots import flag_voted, with_candidates
from hustings.plans.models.classifier import predict_out_of_fold, build_voter_features
from hustings.sources.datasets import scan_tables


def predict_turnout_probabilities(voters: DataFrame, votes: DataFrame) -> DataFrame:
    """Return whether each voter voted, with their out-of-fold predicted probability of voting."""
    examples = flag_voted(build_voter_features(voters), votes).withColumn(
        "label", col("voted").cast("int")
    )
    return predict_out_of_fold(examples, classes=2).select(
        "voter_id",
        (col("label") == 1).alias("voted"),
        col("chances")[1].alias("probability"),
    )


def predict_party_probabilities(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each recorded vote's actual party, with the out-of-fold predicted probability of every party."""
    parties = lit(list(PARTY_GROUPS))
    labels = with_candidates(votes, candidates, "party_affiliation").select(
        "voter_id",
        (array_position(parties, party_group()) - 1).cast("int").alias("label"),
    )
    probability_cols = (
        col("chances")[label].alias(f"p_{party.lower()}")
        for label, party in enumerate(PARTY_GROUPS)
    )
    predictions = predict_out_of_fold(
        labels.join(build_voter_features(voters), "voter_id"), classes=len(PARTY_GROUPS)
    )
    return predictions.select(
        "voter_id", get(parties, "label").alias("party"), *probability_cols
    )


def turnout_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each voter's probability of voting, for planning reminders and capacity."""
    return predict_turnout_probabilities(
        *scan_tables(spark, data_dir, "voters", "votes")
    )


def party_choice_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict party probabilities for each recorded vote. Summing them over any group gives its expected result."""
    return predict_party_probabilities(
        *scan_tables(spark, data_dir, "votes", "voters", "candidates")
    )
