"""Reconcile the ledger and the vote topic, which should hold the same votes, and repair either from the other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when, zeroifnull

from hustings.functions.votes import sum_or_zero
from hustings.operators.ballots import ledger_messages, project_ledger
from hustings.operators.integrity import (
    accepted,
    check_ids_not_null,
    check_lengths,
    default_vote,
    apply_rejection_rules,
    filter_rejected,
)
from hustings.operators.joins import broadcast_if_small, flag_existing_keys
from hustings.operators.messages import decode_messages, decode_payload, parse_votes
from hustings.operators.ranking import first_per_key
from hustings.schemas import (
    MESSAGES_SCHEMA,
    TEXT,
    VOTE_MESSAGE_SCHEMA,
    VOTES_SCHEMA,
    struct,
)
from hustings.sources.datasets import scan_table, scan_tables
from hustings.sources.scratch import cached, materialized
from hustings.sources.store import VOTE_TOPIC, ElectionStore
from hustings.sources.tables import new_label


def reconcile_ledger_with_topic(
    votes: DataFrame, vote_messages: DataFrame
) -> DataFrame:
    """Return ledger/topic discrepancies per voter: ``unpublished``, ``unrecorded``, ``mismatch`` or ``repeated``.

    All of a voter's messages match the ledger row if and only if their minimum and maximum do. The topic can therefore
    be aggregated to one row per voter before the join, however many messages a voter has.
    """
    vote_struct = F.struct("candidate_id", "voting_time", "vote")
    published = (
        parse_votes(vote_messages, *VOTES_SCHEMA.names)
        .dropna(subset=["voter_id"])
        .groupBy("voter_id")
        .agg(
            count("*").alias("messages"),
            min_by("candidate_id", "seq").alias("topic_candidate_id"),
            F.min(vote_struct).alias("lowest"),
            F.max(vote_struct).alias("highest"),
        )
    )
    ledger_vote = col("recorded")
    message_count = col("messages")
    status = (
        when(message_count.isNull(), "unpublished")
        .when(ledger_vote.isNull(), "unrecorded")
        .when(
            (col("lowest") != ledger_vote) | (col("highest") != ledger_vote), "mismatch"
        )
        .when(message_count > 1, "repeated")
    )
    joined = votes.select("voter_id", vote_struct.alias("recorded")).join(
        published, "voter_id", "full"
    )
    return joined.filter(status.isNotNull()).select(
        "voter_id",
        status.alias("status"),
        zeroifnull(message_count).alias("messages"),
        ledger_vote["candidate_id"].alias("ledger_candidate_id"),
        "topic_candidate_id",
    )


def compute_tally_drift(votes: DataFrame, vote_messages: DataFrame) -> DataFrame:
    """Break down the difference between each candidate's live total and ledger total.

    For each candidate, ``live_votes = ledger_votes - unpublished + unrecorded + surplus``, where ``surplus`` comes
    from recorded votes that were published more than once or with a different weight.
    """
    join_keys = ["voter_id", "candidate_id"]
    published = (
        parse_votes(vote_messages, *join_keys, "vote")
        .groupBy(join_keys)
        .agg(sum_or_zero("vote").alias("live"))
    )
    joined = votes.select(*join_keys, zeroifnull("vote").alias("recorded")).join(
        published, join_keys, "full"
    )
    live_votes = col("live")
    ledger_votes = col("recorded")
    return joined.groupBy("candidate_id").agg(
        sum_or_zero(ledger_votes).alias("ledger_votes"),
        sum_or_zero(when(live_votes.isNull(), ledger_votes)).alias("unpublished"),
        sum_or_zero(when(ledger_votes.isNull(), live_votes)).alias("unrecorded"),
        sum_or_zero(live_votes - ledger_votes).alias("surplus"),
        sum_or_zero(live_votes).alias("live_votes"),
    )


def republish_votes(store: ElectionStore, vote_messages: DataFrame) -> None:
    """Publish the ledger rows that have no well-formed message in ``vote_messages``.

    Rows with an unknown voter or candidate cannot be converted to messages and go to the ``republish`` quarantine.
    """
    voters = store.roll.read()
    candidates = store.roster.read()
    label = new_label()
    published_voter_ids = (
        parse_votes(vote_messages, "voter_id").select("voter_id").distinct()
    )
    unpublished = (
        store.ledger.read()
        .select(VOTES_SCHEMA.names)
        .join(published_voter_ids, "voter_id", "left_anti")
    )
    unpublished = flag_existing_keys(unpublished, voters, "voter_id", "on_roll")
    unpublished = flag_existing_keys(
        unpublished, broadcast_if_small(candidates), "candidate_id", "on_roster"
    )
    with cached(
        apply_rejection_rules(
            unpublished,
            unknown_voter=~col("on_roll"),
            unknown_candidate=~col("on_roster"),
        )
    ) as validated:
        store.quarantine("republish", VOTES_SCHEMA).replace(
            filter_rejected(validated), label
        )
        store.topic(VOTE_TOPIC).publish(
            ledger_messages(accepted(validated), voters, candidates), label
        )


def rebuild_ledger(store: ElectionStore, vote_messages: DataFrame) -> None:
    """Overwrite the ledger with each voter's first valid message, writing the rest to the ``rebuild`` quarantine."""
    quarantine = store.quarantine("rebuild", struct(MESSAGES_SCHEMA, VOTES_SCHEMA))
    label = new_label()
    decoded = decode_messages(
        vote_messages, VOTE_MESSAGE_SCHEMA, *VOTES_SCHEMA.names
    ).select("seq", *VOTES_SCHEMA.names, "reason")
    with materialized(
        check_lengths(check_ids_not_null(decoded, "voter_id", "candidate_id"))
    ) as votes:
        store.ledger.replace(
            default_vote(first_per_key(project_ledger(accepted(votes)), ["voter_id"])),
            label,
        )
        # Join on seq to avoid skew: unlike voter_id, it is never a hot key.
        rejected = apply_rejection_rules(
            votes.join(store.ledger.read(), "seq", "left_anti"), second_vote=lit(True)
        )
        quarantine.replace(vote_messages.join(rejected, "seq"), label)


def ledger_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return votes that are unpublished, unrecorded, mismatched or published more than once."""
    return reconcile_ledger_with_topic(
        *scan_tables(spark, data_dir, "votes", "vote_messages")
    )


def live_tally_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each candidate's official total with the live tally."""
    return compute_tally_drift(*scan_tables(spark, data_dir, "votes", "vote_messages"))


def republish_missing_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger votes missing from the vote topic and read the new messages back."""
    store = ElectionStore.scratch(spark, data_dir)
    republish_votes(store, scan_table(spark, data_dir, "vote_messages"))
    fields = ["candidate_id", "candidate_name", "address_state", "voting_time", "vote"]
    messages = decode_messages(
        store.topic(VOTE_TOPIC).read(),
        struct(VOTE_MESSAGE_SCHEMA, voting_time=TEXT),
        *fields
    )
    return messages.select("msg_key", decode_payload().alias("payload"), *fields)


def rebuild_ledger_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost ledger from the vote topic and return it."""
    store = ElectionStore.scratch(spark)
    rebuild_ledger(store, scan_table(spark, data_dir, "vote_messages"))
    return store.ledger.read().select(VOTES_SCHEMA.names)
