"""Streaming vote tallies: running totals per candidate and per state, published as changelogs."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from hustings.operators.messages import decode_messages
from hustings.operators.tallies import (
    turnout_by_location,
    votes_per_candidate,
    watermark_votes,
)
from hustings.schemas import (
    BIGINT,
    CANDIDATE_LABELS_SCHEMA,
    MESSAGES_SCHEMA,
    TALLY_MESSAGE_SCHEMA,
    TEXT,
    TURNOUT_MESSAGE_SCHEMA,
    VOTE_MESSAGE_SCHEMA,
    struct,
)
from hustings.session import run_concurrently
from hustings.sources.scratch import counted
from hustings.sources.store import TALLY_TOPIC, TURNOUT_TOPIC, ElectionStore
from hustings.streaming.changelogs import read_last_published, write_changelog
from hustings.streaming.decoding import DecodedVotes
from hustings.streaming.replay import run_backfill, replay
from hustings.streaming.service import StreamingService, StateSize
from hustings.streaming.totals import RunningTotals


def tally_input(store: ElectionStore, with_voter: bool = False) -> DecodedVotes:
    """Return the decoding stage that extracts the fields the tallies need and quarantines malformed messages."""
    fields = [*CANDIDATE_LABELS_SCHEMA.names, "address_state", "voting_time", "vote"]
    return DecodedVotes(
        store, "tally_input", [*fields, "voter_id"] if with_voter else fields
    )


def start_tallies(
    service: StreamingService,
    store: ElectionStore,
    vote_messages: DataFrame,
    *,
    drop_copies: bool = False
) -> None:
    """Start the per-candidate and per-state tallies, each with its own checkpoint and changelog.

    JSON parsing dominates the cost, so one query parses for both tallies and quarantines malformed messages.
    All other messages are counted, however late they arrive. ``drop_copies`` deduplicates by voter ID. Use it when
    the topic is fed from the ledger with at-least-once delivery, so that all of a voter's messages are identical.
    """
    votes = tally_input(store, with_voter=drop_copies)
    votes.start(service, vote_messages)
    service.next_stage()
    # Deduplicate before setting the watermark, otherwise dropDuplicates would also drop late votes.
    events = watermark_votes(
        votes.stream().dropDuplicates(["voter_id"]) if drop_copies else votes.stream()
    )

    def start_changelog(name: str, totals: DataFrame, topic: str, key: str) -> None:
        write_changelog(
            service,
            name,
            totals,
            store.topic(topic),
            key,
            StateSize.LARGE if drop_copies else StateSize.SMALL,
        )

    start_changelog(
        "votes_per_candidate", votes_per_candidate(events), TALLY_TOPIC, "candidate_id"
    )
    start_changelog(
        "turnout_by_location", turnout_by_location(events), TURNOUT_TOPIC, "state"
    )


def start_candidate_tally(
    service: StreamingService, store: ElectionStore, vote_messages: DataFrame
) -> None:
    """Start only the per-candidate tally. Malformed messages go to the ``candidate_tally`` quarantine."""
    votes = decode_messages(
        vote_messages, VOTE_MESSAGE_SCHEMA, *CANDIDATE_LABELS_SCHEMA.names, "vote"
    )
    _start_single_tally(
        service,
        store,
        "candidate_tally",
        votes,
        CANDIDATE_LABELS_SCHEMA,
        F.sum("vote"),
        TALLY_TOPIC,
    )


def start_turnout_tally(
    service: StreamingService, store: ElectionStore, vote_messages: DataFrame
) -> None:
    """Start only the per-state tally. Malformed messages go to the ``turnout_tally`` quarantine."""
    votes = decode_messages(
        vote_messages, VOTE_MESSAGE_SCHEMA, "address_state"
    ).withColumnRenamed("address_state", "state")
    _start_single_tally(
        service,
        store,
        "turnout_tally",
        votes,
        struct(state=TEXT),
        count("*"),
        TURNOUT_TOPIC,
    )


def _start_single_tally(
    service: StreamingService,
    store: ElectionStore,
    name: str,
    votes: DataFrame,
    key_schema: StructType,
    agg_expr: Column,
    topic: str,
) -> None:
    """Parse and aggregate votes in one query, since a single consumer gains nothing from storing the parsed votes.

    Each malformed message passes through the aggregation as its own group, which avoids parsing twice.
    """
    quarantine = store.quarantine(name, MESSAGES_SCHEMA)
    schema = struct(key_schema, total_votes=BIGINT)
    totals = RunningTotals(
        store.spark,
        service.state_folder(name),
        schema,
        key_schema.names,
        store.topic(topic),
    )
    malformed_col = when(
        col("reason").isNotNull(), F.struct(quarantine.schema.names)
    ).alias("unreadable")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        with counted(
            batch_df.groupBy(*key_schema.names, "unreadable").agg(
                agg_expr.alias("total_votes")
            )
        ) as agg_df:
            increments_df = agg_df.filter(isnull("unreadable"))
            malformed_df = agg_df.filter(isnotnull("unreadable"))
            run_concurrently(
                store.spark,
                partial(totals.add, increments_df.drop("unreadable"), batch_label),
                partial(
                    quarantine.append, malformed_df.select("unreadable.*"), batch_label
                ),
            )

    service.each_backlog(
        name,
        votes.select("*", malformed_col).drop(*quarantine.schema.names),
        process_batch,
    )


def read_candidate_totals(store: ElectionStore) -> DataFrame:
    """Return the latest published total for each candidate."""
    return read_last_published(
        store.topic(TALLY_TOPIC),
        TALLY_MESSAGE_SCHEMA,
        CANDIDATE_LABELS_SCHEMA.names,
        "total_votes",
    )


def read_state_totals(store: ElectionStore) -> DataFrame:
    """Return the latest published vote count for each state."""
    return read_last_published(
        store.topic(TURNOUT_TOPIC), TURNOUT_MESSAGE_SCHEMA, ["state"], "total_votes"
    )


def live_votes_per_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the streaming tally from the vote topic and return each candidate's total."""
    return read_candidate_totals(
        run_backfill(spark, data_dir, start_candidate_tally, "vote_messages")
    )


def live_turnout_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the streaming tally from the vote topic and return each state's vote count."""
    return read_state_totals(
        run_backfill(spark, data_dir, start_turnout_tally, "vote_messages")
    )


def live_tallies_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals of both tallies after a replay that is stopped midway and restarted."""
    store = replay(spark, data_dir, start_tallies, "vote_messages")
    candidates = read_candidate_totals(store).withColumn("tally", lit("candidate"))
    states = read_state_totals(store).withColumn("tally", lit("state"))
    combined_df = candidates.unionByName(states, allowMissingColumns=True)
    return combined_df.select(
        "tally", *CANDIDATE_LABELS_SCHEMA.names, "state", "total_votes"
    )
