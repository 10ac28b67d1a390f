"""Record votes in the ledger and publish them to the vote topic.

The two writes cannot share a transaction, so the ledger is written first, under the batch label, and the messages are
built from the stored rows. This makes retries idempotent: a retried batch writes no duplicates, changes no recorded
vote, and still publishes.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hustings.operators.ballots import (
    apply_ballot_rules,
    assign_uniform,
    normalize_ballots,
    encode_votes,
    look_up_voter_status,
    project_ledger,
    stamp_votes,
    with_voters,
)
from hustings.operators.integrity import (
    accepted,
    check_ids_not_null,
    check_lengths,
    claim_votes,
    enforce_one_vote_per_voter,
    filter_rejected,
    require_candidates,
)
from hustings.operators.messages import decode_messages, parse_votes
from hustings.schemas import (
    BALLOTS_SCHEMA,
    MESSAGES_SCHEMA,
    TEXT,
    VOTER_MESSAGE_SCHEMA,
    VOTERS_SCHEMA,
    struct,
)
from hustings.sources.scratch import counted
from hustings.sources.store import VOTE_TOPIC, ElectionStore
from hustings.streaming.replay import run_backfill
from hustings.streaming.service import StreamingService


def start_ballot_recording(
    service: StreamingService, store: ElectionStore, ballots: DataFrame
) -> None:
    """Record and publish each registered voter's first valid ballot.

    All other ballots go to the ``ballots`` quarantine table. The candidate roster is read once at startup; the voter
    roll is read for every batch, so registration can continue during voting.
    """
    candidates = store.roster.read()
    require_candidates(candidates)
    quarantine = store.quarantine("ballots", BALLOTS_SCHEMA)
    topic = store.topic(VOTE_TOPIC)

    def record_ballots(raw_batch: DataFrame, label: str) -> None:
        if not store.ledger.has(label):
            with counted(raw_batch) as batch:
                voters = store.roll.matching(batch)
                ledger = store.ledger.matching(batch)
                with counted(
                    look_up_voter_status(batch, voters, candidates, ledger)
                ) as voter_status:
                    validated = apply_ballot_rules(batch, voter_status, candidates)
                    write_rejected = partial(
                        quarantine.append, filter_rejected(validated), label
                    )
                    store.ledger.append(
                        project_ledger(normalize_ballots(accepted(validated))),
                        label,
                        after=write_rejected,
                    )
        votes = store.ledger.written(label)
        events = with_voters(
            votes, store.roll.matching(votes), *VOTERS_SCHEMA.names[1:]
        )
        topic.publish(encode_votes(events, candidates), label)
        store.ledger.fold()

    service.each_range("ballot_recording", ballots, record_ballots)


def start_voter_casting(
    service: StreamingService, store: ElectionStore, voter_messages: DataFrame
) -> None:
    """Cast one vote for every voter on the voter topic, for a candidate sampled uniformly from the roster.

    This load-tests the ledger, tallies and reports before real ballots exist. Messages that produce no vote go to the
    ``casting`` quarantine table.
    """
    candidates = store.roster.read()
    require_candidates(candidates)
    quarantine = store.quarantine("casting", struct(MESSAGES_SCHEMA, voter_id=TEXT))
    topic = store.topic(VOTE_TOPIC)

    def cast_votes(raw_batch: DataFrame, label: str) -> None:
        voters = decode_messages(raw_batch, VOTER_MESSAGE_SCHEMA, *VOTERS_SCHEMA.names)
        with counted(
            check_lengths(check_ids_not_null(voters, "voter_id"), ["voter_id"])
        ) as batch:
            if not store.ledger.has(label):
                with counted(
                    claim_votes(batch, store.ledger.matching(batch))
                ) as claims:
                    validated = enforce_one_vote_per_voter(
                        batch.select(*MESSAGES_SCHEMA.names, "voter_id", "reason"),
                        claims,
                    )
                    write_rejected = partial(
                        quarantine.append, filter_rejected(validated), label
                    )
                    assigned = assign_uniform(
                        accepted(validated),
                        "voter_id",
                        candidates.select("candidate_id"),
                    )
                    store.ledger.append(
                        project_ledger(stamp_votes(assigned, "published_at")),
                        label,
                        after=write_rejected,
                    )
            votes = store.ledger.written(label).join(
                batch.select("seq", *VOTERS_SCHEMA.names[1:]), "seq"
            )
            topic.publish(encode_votes(votes, candidates), label)
        store.ledger.fold()

    service.each_range("voter_casting", voter_messages, cast_votes)


def record_and_publish_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all received ballots, record and publish the valid ones, and return the ledger."""
    return run_backfill(
        spark, data_dir, start_ballot_recording, "ballots"
    ).ledger.read()


def cast_votes_from_voter_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast votes for the voters on the voter topic and return each new ledger row joined to its published message."""
    store = run_backfill(spark, data_dir, start_voter_casting, "voter_messages")
    voter_columns = ["voter_name", "address_state"]
    candidate_columns = ["candidate_id", "candidate_name", "party_affiliation"]
    published = parse_votes(
        store.topic(VOTE_TOPIC).read(), "voter_id", *voter_columns, *candidate_columns
    ).drop("seq")
    votes = store.ledger.written().join(published, ["voter_id", "candidate_id"])
    return votes.select(
        "voter_id", "seq", *voter_columns, *candidate_columns, "voting_time", "vote"
    )
