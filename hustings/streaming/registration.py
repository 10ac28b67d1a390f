"""Ingest voters into the voter roll from the profile service and the voter topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hustings.functions.times import leading_date
from hustings.operators.integrity import (
    accepted,
    check_ids_not_null,
    check_lengths,
    nullify_unless_rejected,
    filter_rejected,
)
from hustings.operators.messages import decode_messages, encode_messages
from hustings.operators.profiles import claim_ids, flatten_voters, resolve_applications
from hustings.operators.ranking import last_per_key
from hustings.schemas import (
    MESSAGES_SCHEMA,
    RESPONSES_SCHEMA,
    TEXT,
    VOTER_MESSAGE_SCHEMA,
    VOTERS_SCHEMA,
    struct,
)
from hustings.sources.scratch import counted
from hustings.sources.store import VOTER_TOPIC, ElectionStore
from hustings.streaming.replay import run_backfill, replay
from hustings.streaming.service import StreamingService


def start_registration(
    service: StreamingService, store: ElectionStore, responses: DataFrame
) -> None:
    """Append new voters from the profile ``responses`` to the voter roll, then publish each to the voter topic.

    Rejected responses go to the ``registration`` quarantine table. Voters are published from the stored rows, so if a
    batch fails between the two writes, the retry skips the append and only publishes.
    """
    store.create_tables()
    quarantine = store.quarantine(
        "registration", struct(RESPONSES_SCHEMA, voter_id=TEXT)
    )
    topic = store.topic(VOTER_TOPIC)

    def register_batch(raw_batch: DataFrame, label: str) -> None:
        if not store.roll.has(label):
            with (
                counted(flatten_voters(raw_batch)) as batch,
                counted(claim_ids(batch, store.roll.matching(batch))) as claims,
            ):
                validated = resolve_applications(batch, claims)
                rejected = (
                    filter_rejected(validated)
                    .select(quarantine.schema.names)
                    .distinct()
                )
                new_voters = (
                    accepted(validated)
                    .select(*VOTERS_SCHEMA.names, col("seq").alias("profile_seq"))
                    .distinct()
                )
                store.roll.append(
                    new_voters, label, after=partial(quarantine.append, rejected, label)
                )
        topic.publish(
            encode_messages(store.roll.written(label), "voter_id", VOTERS_SCHEMA.names),
            label,
        )
        store.roll.fold()

    service.each_range("registration", responses, register_batch)


def start_roll_sync(
    service: StreamingService, store: ElectionStore, voter_messages: DataFrame
) -> None:
    """Sync the voter roll with the voter topic by upserting each voter's latest message.

    A batch writes only its own voters and never rewrites the whole roll. The highest ``seq`` wins, so batch order does
    not matter. Invalid messages go to the ``roll_sync`` quarantine table.
    """
    quarantine = store.quarantine("roll_sync", MESSAGES_SCHEMA)

    def upsert_batch(raw_batch: DataFrame, label: str) -> None:
        voters = decode_messages(raw_batch, VOTER_MESSAGE_SCHEMA, *VOTERS_SCHEMA.names)
        voters = voters.withColumn("date_of_birth", leading_date(col("date_of_birth")))
        with counted(
            nullify_unless_rejected(
                check_lengths(check_ids_not_null(voters, "voter_id")), "payload"
            )
        ) as batch:
            quarantine.append(filter_rejected(batch), label)
            store.roll.upsert(
                last_per_key(
                    accepted(batch).select(*VOTERS_SCHEMA.names, "seq"), ["voter_id"]
                ),
                label,
            )

    service.each_range("roll_sync", voter_messages, upsert_batch)


def register_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register voters from the received profile responses and return the rows added to the voter roll."""
    store = run_backfill(spark, data_dir, start_registration, "voter_profiles")
    return store.roll.written().select(VOTERS_SCHEMA.names)


def upsert_voters_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the entire voter topic into the voter roll and return the updated roll."""
    return (
        replay(spark, data_dir, start_roll_sync, "voter_messages")
        .roll.read()
        .select(*VOTERS_SCHEMA.names, "seq")
    )
