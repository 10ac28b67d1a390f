"""Voter address history derived from the voter topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from hustings.operators.joins import salted_join
from hustings.operators.messages import parse_messages
from hustings.operators.ordered import OrderedGroups
from hustings.schemas import ADDRESS_COLUMNS, VOTER_MESSAGE_SCHEMA
from hustings.sources.datasets import scan_table, scan_tables
from hustings.sources.scratch import materialize


def _parse_addresses(voter_messages: DataFrame, *fields: str) -> DataFrame:
    parsed = parse_messages(voter_messages, VOTER_MESSAGE_SCHEMA, "voter_id", *fields)
    return materialize(parsed.dropna(subset=["voter_id"]))


def build_address_history(voter_messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row and validity period per run of a voter's messages with the same address."""
    address = struct(*ADDRESS_COLUMNS)
    previous_address = col("previous.address")
    address_changed = ~address.eqNullSafe(previous_address)
    messages = (
        OrderedGroups(
            _parse_addresses(voter_messages, *ADDRESS_COLUMNS), ["voter_id"], "seq"
        )
        .max_before("previous", struct("seq", address.alias("address")))
        .sum_before("earlier_moves", address_changed.cast("int"))
        .rows()
    )
    version = (col("earlier_moves") + address_changed.cast("int")).cast("int")

    def build_entry(role: str, entry_version: Column, entry_address: Column) -> Column:
        return struct(
            lit(role).alias("role"),
            entry_version.alias("version"),
            entry_address.alias("address"),
        )

    # Emit each address change for both the old and new version, so one aggregation yields valid_from and valid_to.
    entries = when(
        address_changed,
        array(
            build_entry("opens", version, address),
            build_entry("closes", version - 1, previous_address),
        ),
    )
    entries = entries.otherwise(array(build_entry("repeats", version, address)))
    role = col("role")
    published_at = col("published_at")
    return (
        messages.select("voter_id", published_at, inline(entries))
        .filter(col("version") > 0)
        .groupBy(
            "voter_id", "version", *(f"address.{name}" for name in ADDRESS_COLUMNS)
        )
        .agg(
            F.max(when(role == "opens", published_at)).alias("valid_from"),
            F.max(when(role == "closes", published_at)).alias("valid_to"),
            count_if(role != "closes").alias("messages"),
        )
    )


def count_state_moves(voter_messages: DataFrame) -> DataFrame:
    """Count moves and distinct voters per origin and destination state, from each voter's consecutive messages."""
    voter_states = _parse_addresses(voter_messages, "address_state").dropna(
        subset=["address_state"]
    )
    transitions = (
        OrderedGroups(voter_states, ["voter_id"], "seq")
        .max_before("previous", struct("seq", "address_state"))
        .rows()
    )
    from_state = col("previous.address_state")
    to_state = col("address_state")
    return (
        transitions.filter(from_state != to_state)
        .groupBy(from_state.alias("from_state"), to_state.alias("to_state"))
        .agg(count("*").alias("moves"), count_distinct("voter_id").alias("voters"))
    )


def compute_turnout_at_voting_time(
    votes: DataFrame, voter_messages: DataFrame, voters: DataFrame
) -> DataFrame:
    """Count votes by the state in each voter's latest message as of the voting time.

    Falls back to the state on the roll if there is no such message. Each voter has one vote, so this as-of join needs
    no sort: the voting time is joined to the voter's messages, and an aggregation picks the latest at or before it.
    """
    messages = _parse_addresses(voter_messages, "address_state")
    as_of_messages = (
        salted_join(messages, votes.select("voter_id", "voting_time"), ["voter_id"])
        .filter(col("published_at") <= col("voting_time"))
        .groupBy("voter_id")
        .agg(F.max(struct("published_at", "seq", "address_state")).alias("message"))
    )
    enriched_votes = votes.join(as_of_messages, "voter_id", "left").join(
        voters, "voter_id", "left"
    )
    has_message = col("message").isNotNull()
    roll_state = col("address_state")
    state = when(has_message, col("message.address_state")).otherwise(roll_state)
    return enriched_votes.groupBy(state.alias("state")).agg(
        count("*").alias("total_votes"),
        count_if(has_message).alias("from_topic"),
        count_if(~state.eqNullSafe(roll_state)).alias("moved"),
    )


def voter_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each voter's address history from the voter topic."""
    return build_address_history(scan_table(spark, data_dir, "voter_messages"))


def voter_moves_between_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voter moves between states, so that state offices know which rolls to reconcile."""
    return count_state_moves(scan_table(spark, data_dir, "voter_messages"))


def turnout_by_state_at_voting_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recorded votes by the voter's state of residence at voting time."""
    return compute_turnout_at_voting_time(
        *scan_tables(spark, data_dir, "votes", "voter_messages", "voters")
    )
