"""Reports on repeat ballot senders and voters with no recorded vote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from hustings.operators.joins import broadcast_if_small, flag_existing_keys
from hustings.sources.datasets import scan_tables


def _deduplicate_sender_ballots(ballots: DataFrame) -> DataFrame:
    """Drop ballots with a null ``voter_id`` and deduplicate redelivered rows."""
    return (
        ballots.select("seq", "voter_id", "candidate_id", "received_at")
        .dropna(subset=["voter_id"])
        .distinct()
    )


def find_repeat_senders(ballots: DataFrame, voters: DataFrame) -> DataFrame:
    """Return voter ids with multiple ballots. A single distinct candidate indicates retries, not double voting."""
    sender_stats = (
        _deduplicate_sender_ballots(ballots)
        .groupBy("voter_id", "candidate_id")
        .agg(
            count("*").alias("ballots"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min("received_at").alias("earliest"),
            F.max("received_at").alias("latest"),
        )
        .groupBy("voter_id")
        .agg(
            F.sum("ballots").alias("ballots_sent"),
            count("candidate_id").alias("candidates_named"),
            min_by("candidate_id", "first_seq").alias("first_candidate_id"),
            max_by("candidate_id", "last_seq").alias("last_candidate_id"),
            F.min("earliest").alias("first_received_at"),
            F.max("latest").alias("last_received_at"),
        )
    )
    repeat_senders = flag_existing_keys(
        sender_stats.filter(col("ballots_sent") > 1), voters, "voter_id", "registered"
    )
    return repeat_senders.select("voter_id", "registered", *sender_stats.columns[1:])


def outstanding_voters(
    voters: DataFrame, votes: DataFrame, ballots: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return voters without a recorded vote, with a status of ``no_ballot``, ``waiting`` or ``needs_correction``."""
    sender_stats = (
        flag_existing_keys(
            _deduplicate_sender_ballots(ballots),
            broadcast_if_small(candidates),
            "candidate_id",
            "on_roster",
        )
        .groupBy("voter_id")
        .agg(
            count("*").alias("ballots"),
            when(bool_or("on_roster"), "waiting")
            .otherwise("needs_correction")
            .alias("status"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    contact_cols = ["voter_id", "voter_name", "address_state", "email"]
    outstanding = voters.select(contact_cols).join(votes, "voter_id", "left_anti")
    return outstanding.join(sender_stats, "voter_id", "left").select(
        *contact_cols,
        zeroifnull("ballots").alias("ballots_sent"),
        coalesce("status", lit("no_ballot")).alias("status"),
        "last_received_at",
    )


def repeat_ballot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every voter id that sent more than one ballot, with its first and last candidate."""
    return find_repeat_senders(*scan_tables(spark, data_dir, "ballots", "voters"))


def voters_yet_to_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report voters with no recorded vote, to identify who needs a reminder or must send a corrected ballot."""
    return outstanding_voters(
        *scan_tables(spark, data_dir, "voters", "votes", "ballots", "candidates")
    )
