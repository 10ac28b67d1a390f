"""Voter roll audits: detect duplicate registrations and clusters of related registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
)

from hustings.functions.text import fold_name, fold_text, phone_digits
from hustings.operators.ballots import flag_voted
from hustings.operators.blocking import find_similar_records
from hustings.operators.components import connected_components
from hustings.operators.joins import salted_join
from hustings.sources.datasets import scan_tables
from hustings.sources.scratch import materialize

CROWDED_ADDRESS_MIN_VOTERS = 10


def find_duplicate_pairs(voters: DataFrame, votes: DataFrame) -> DataFrame:
    """Return pairs of voters with the same birth date and postcode whose names are within edit distance 2."""
    block_keys = ["date_of_birth", "address_postcode"]
    normalized = voters.select(
        "voter_id", *block_keys, fold_name("voter_name").alias("name")
    )
    normalized = normalized.dropna().filter(col("address_postcode") != "")
    blocks = normalized.groupBy(block_keys).count().filter(col("count") > 1)
    records = flag_voted(
        salted_join(
            normalized, blocks, block_keys, spread_by="voter_id", sample_from=voters
        ),
        votes,
    )
    records = materialize(
        records.select(*block_keys, "name", struct("voter_id", "voted").alias("person"))
    )
    return find_similar_records(records, block_keys, "name", "person").select(
        least("a.voter_id", "b.voter_id").alias("voter_id_a"),
        greatest("a.voter_id", "b.voter_id").alias("voter_id_b"),
        col("distance").alias("name_distance"),
        (col("a.voted") & col("b.voted")).alias("both_voted"),
    )


def find_crowded_addresses(
    voters: DataFrame, votes: DataFrame, min_voters: int = CROWDED_ADDRESS_MIN_VOTERS
) -> DataFrame:
    """Return addresses with at least ``min_voters`` voters, ignoring case and leading or trailing spaces."""
    address_cols = ["address_street", "address_city", "address_postcode"]
    normalized = voters.withColumns(
        {name: fold_text(name) for name in address_cols}
    ).dropna(subset=address_cols)
    address_counts = (
        flag_voted(normalized, votes)
        .groupBy(address_cols)
        .agg(
            count("*").alias("registered"),
            count_if("voted").alias("voted"),
            count_if(col("registered_age") == 0).alias("newly_registered"),
        )
    )
    return address_counts.filter(col("registered") >= min_voters)


def cluster_by_shared_contact(voters: DataFrame, votes: DataFrame) -> DataFrame:
    """Cluster voters that are transitively linked by shared email addresses or phone numbers.

    The lowest voter id for each shared contact is its hub. Connected components runs only on the hubs, with edges from
    the few voters who share both their contacts, so a contact with millions of users collapses to a single node.
    """
    voter_hubs = materialize(flag_voted(_get_voter_hubs(voters), votes))
    components = connected_components(voter_hubs, "node", "other_hub")
    nodes = voter_hubs.groupBy("node").agg(
        count("*").alias("voters"), count_if("voted").alias("voted")
    )
    nodes = nodes.join(components, "node", "left").withColumn(
        "cluster_id", coalesce("component", "node")
    )
    nodes = materialize(nodes)
    clusters = nodes.groupBy("cluster_id").agg(
        F.sum("voters").alias("size"), F.sum("voted").alias("votes")
    )
    node_clusters = salted_join(
        nodes.select("node", "cluster_id"), clusters, ["cluster_id"], spread_by="node"
    )
    voter_clusters = salted_join(
        voter_hubs.select("voter_id", "node"),
        node_clusters,
        ["node"],
        spread_by="voter_id",
    )
    return (
        flag_voted(voters, votes)
        .join(voter_clusters, "voter_id", "left")
        .select(
            "voter_id",
            coalesce("cluster_id", "voter_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
            coalesce("votes", col("voted").cast("bigint")).alias("cluster_votes"),
        )
    )


def _get_voter_hubs(voters: DataFrame) -> DataFrame:
    """For each voter with a shared contact, return their lowest hub id as ``node`` and highest as ``other_hub``."""
    contact_keys = ["kind", "contact"]
    normalized = voters.withColumns(
        {"email": fold_text("email"), "phone": phone_digits("phone_number")}
    )
    unpivoted = normalized.unpivot("voter_id", ["email", "phone"], *contact_keys)
    contacts = unpivoted.dropna()
    hubs = contacts.groupBy(contact_keys).agg(
        F.min("voter_id").alias("hub"), count("*").alias("users")
    )
    shared = salted_join(
        contacts,
        hubs.filter(col("users") > 1),
        contact_keys,
        spread_by="voter_id",
        sample_from=unpivoted,
    )
    return shared.groupBy("voter_id").agg(
        F.min("hub").alias("node"), F.max("hub").alias("other_hub")
    )


def duplicate_registration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely duplicate registration pairs, allowing for typos, and whether both voted."""
    return find_duplicate_pairs(*scan_tables(spark, data_dir, "voters", "votes"))


def crowded_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report addresses with implausibly many registered voters, and how many of them voted."""
    return find_crowded_addresses(*scan_tables(spark, data_dir, "voters", "votes"))


def shared_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registrations by shared contact details to expose duplicates and fraud rings."""
    return cluster_by_shared_contact(*scan_tables(spark, data_dir, "voters", "votes"))
