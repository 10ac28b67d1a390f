"""Tests for registration, vote casting and live tallies across micro-batches."""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from hustings.operators.ballots import enrich_votes
from hustings.plans.topics.published_totals import dashboard
from hustings.schemas import (
    BALLOTS_SCHEMA,
    CANDIDATES_SCHEMA,
    MESSAGES_SCHEMA,
    RESPONSES_SCHEMA,
    VOTE_EVENT_SCHEMA,
    VOTERS_SCHEMA,
)
from hustings.sources.store import TALLY_TOPIC, TURNOUT_TOPIC, VOTE_TOPIC, VOTER_TOPIC
from hustings.sources.topics import FolderTopic
from hustings.streaming.casting import start_ballot_recording, start_voter_casting
from hustings.streaming.election import read_standings, start_election
from hustings.streaming.registration import start_registration, start_roll_sync
from hustings.streaming.service import StreamingService
from hustings.streaming.tallies import (
    read_candidate_totals,
    read_state_totals,
    start_candidate_tally,
    start_tallies,
    tally_input,
)
from tests.builders import (
    at,
    ballot,
    candidate,
    make_dataframe,
    message,
    response,
    vote,
    voter,
)
from tests.comparison import tuples


@pytest.fixture(autouse=True)
def roster(spark, store):
    store.roster.append(
        make_dataframe(spark, CANDIDATES_SCHEMA, map(candidate, ["c0", "c1", "c2"])),
        "roster",
    )


def read_published_messages(store, topic):
    """Return the key and parsed JSON payload of each message, in sequence order."""
    return [
        (key, json.loads(payload))
        for _, key, payload, _ in tuples(store.topic(topic).read())
    ]


def test_election_handles_late_vote_duplicate_vote_and_tie(store, inbox, run):
    responses = inbox(RESPONSES_SCHEMA)
    ballots = inbox(BALLOTS_SCHEMA)
    states = {"v1": "Kent", "v2": "Kent", "v3": "Fife", "v4": None, "v5": "Fife"}
    responses.land(
        *(
            response(seq, id_, location={"state": states[id_]})
            for seq, id_ in enumerate(states)
        )
    )
    for batch in [
        [ballot(1, "v1", "c0", voting_time=at(hours=10))],
        [ballot(2, "v2", "c1", voting_time=at(hours=11))],
        [ballot(3, "v3", "c1", voting_time=at(hours=11, seconds=10))],
        [
            ballot(4, "v4", "c0", voting_time=at(hours=9)),
            ballot(5, "v1", "c1", voting_time=at(hours=12)),
        ],
        [],
    ]:
        ballots.land(*batch)
        run(start_election, responses, ballots)

    changelog = [
        (key, payload["total_votes"])
        for key, payload in read_published_messages(store, TALLY_TOPIC)
    ]
    assert changelog == [("c0", 1), ("c1", 1), ("c1", 2), ("c0", 2)]
    assert [key for key, _ in read_published_messages(store, TURNOUT_TOPIC)] == [
        "Kent",
        "Kent",
        "Fife",
        None,
    ]
    assert tuples(read_state_totals(store)) == [("Fife", 1), ("Kent", 2), (None, 1)]
    assert tuples(read_standings(store), "candidate_id", "is_leader") == [
        ("c0", True),
        ("c1", False),
    ]
    assert tuples(
        store.quarantine("ballots", BALLOTS_SCHEMA).read(), "seq", "reason"
    ) == [(5, "already_voted")]
    assert [
        (key, list(payload))
        for key, payload in read_published_messages(store, VOTE_TOPIC)
    ] == [(id_, VOTE_EVENT_SCHEMA.names) for id_ in ["v1", "v2", "v3", "v4"]]
    metrics = dashboard(
        store.roll.read(), store.roster.read(), store.topic(TALLY_TOPIC).read()
    )
    assert tuples(
        metrics, "total_voters", "total_candidates", "candidate_id", "total_votes"
    ) == [(5, 3, "c0", 2)]


def test_registration_deduplicates_voters_even_after_checkpoint_loss(store, inbox, run):
    responses = inbox(RESPONSES_SCHEMA)
    responses.land(
        response(2, "v1", nat="XB"),
        response(1, "v1", nat="XA"),
        response(1, "v1", nat="XA"),
    )
    responses.land(response(3, "v2", status_code=503))
    run(start_registration, responses)
    quarantined = store.quarantine("registration", RESPONSES_SCHEMA).read()
    assert tuples(quarantined, "seq", "reason") == [
        (2, "duplicate"),
        (3, "failed_call"),
    ]
    assert tuples(quarantined.filter("seq = 2"), "body") == [
        (response(2, "v1", nat="XB")["body"],)
    ]

    responses.land(response(4, "v2"))
    run(start_registration, responses, checkpoint="new")
    assert tuples(store.roll.read(), "voter_id", "nationality") == [
        ("v1", "XA"),
        ("v2", None),
    ]
    messages = read_published_messages(store, VOTER_TOPIC)
    assert [(key, list(payload)) for key, payload in messages] == [
        ("v1", VOTERS_SCHEMA.names),
        ("v2", VOTERS_SCHEMA.names),
    ]


def test_file_with_old_modification_time_is_ingested(store, inbox, run):
    responses = inbox(RESPONSES_SCHEMA)
    responses.land(response(1, "v1"))
    run(start_registration, responses)
    os.utime(responses.land(response(2, "v2")), (1e9, 1e9))
    run(start_registration, responses)
    assert tuples(store.roll.read(), "voter_id") == [("v1",), ("v2",)]


def test_small_batch_is_written_to_single_file(
    spark, store, inbox, run, tmp_path, large_table_plans
):
    store.roll.append(
        make_dataframe(spark, VOTERS_SCHEMA, [voter(f"v{seq}") for seq in range(200)]),
        "roll",
    )
    ballots = inbox(BALLOTS_SCHEMA)
    ballots.land(*(ballot(seq, f"v{seq}", f"c{seq % 3}") for seq in range(200)))
    run(start_election, inbox(RESPONSES_SCHEMA), ballots)
    for table in ("votes", f"topics/{TALLY_TOPIC}"):
        assert len(list((tmp_path / "store" / table).rglob("*.parquet"))) == 1


def test_votes_recorded_before_crash_are_published_unchanged_on_restart(
    spark, store, inbox, run, monkeypatch
):
    def fail_publish(*_):
        raise RuntimeError("broker away")

    voters = inbox(MESSAGES_SCHEMA)
    voters.land(
        *(message(seq, voter(f"v{seq}")) for seq in range(30)),
        message(30, b"{"),
        message(31, voter("v0")),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="broker away"
    ):
        patch.setattr(FolderTopic, "publish", fail_publish)
        run(start_voter_casting, voters)
    recorded_votes = tuples(store.ledger.read(), "voter_id", "candidate_id")
    assert (
        len(recorded_votes) == 30 and read_published_messages(store, VOTE_TOPIC) == []
    )

    store.roster.append(
        make_dataframe(spark, CANDIDATES_SCHEMA, [candidate("a late entry")]), "late"
    )
    run(start_voter_casting, voters)
    assert tuples(store.ledger.read(), "voter_id", "candidate_id") == recorded_votes
    assert (
        sorted(
            (key, payload["candidate_id"])
            for key, payload in read_published_messages(store, VOTE_TOPIC)
        )
        == recorded_votes
    )
    quarantined = tuples(
        store.quarantine("casting", MESSAGES_SCHEMA).read(), "seq", "reason", "payload"
    )
    assert quarantined == [
        (30, "not_json_object", b"{"),
        (31, "second_vote", b'{"voter_id": "v0"}'),
    ]


def test_newly_registered_voter_can_vote_without_service_restart(
    spark, store, inbox, tmp_path
):
    ballots = inbox(BALLOTS_SCHEMA)
    with StreamingService(
        spark, str(tmp_path / "checkpoint"), interval="50 milliseconds"
    ) as service:
        start_ballot_recording(service, store, ballots.stream)
        start_tallies(service, store, store.topic(VOTE_TOPIC).stream())
        for seq in (1, 2):
            ballots.land(ballot(seq, "v1", "c0"))
            for query in service.queries:
                query.processAllAvailable()
            store.roll.append(
                make_dataframe(spark, VOTERS_SCHEMA, [voter("v1")]), "registration"
            )
        service.stop()
    assert tuples(store.ledger.read(), "seq") == [(2,)]
    assert tuples(read_candidate_totals(store), "candidate_id", "total_votes") == [
        ("c0", 1)
    ]


def test_turnout_tally_failure_stops_long_running_service(
    spark, store, inbox, tmp_path
):
    votes = inbox(MESSAGES_SCHEMA)
    votes.land(message(1, vote("v1", "c0")))
    topic_path = tmp_path / "store" / "topics" / TURNOUT_TOPIC
    topic_path.parent.mkdir()
    topic_path.write_text("a file where the topic's folder belongs")
    with pytest.raises(StreamingQueryException), StreamingService(
        spark, str(tmp_path / "checkpoint"), "1 second"
    ) as service:
        start_tallies(service, store, votes.stream)
    assert spark.streams.active == []


def test_candidate_tally_resumes_publishes_only_changes_and_quarantines_malformed_messages(
    store, inbox, run
):
    votes = inbox(MESSAGES_SCHEMA)
    null_vote = vote("v2", "c1", vote=None)
    late_vote = vote("v3", "c0", voting_time=at(hours=-5))
    for batch in [
        [message(1, vote("v1", "c0")), message(2, null_vote), message(3, b"{")],
        [message(4, late_vote)],
    ]:
        votes.land(*batch)
        run(start_candidate_tally, votes)
    changelog = [
        (key, payload["total_votes"])
        for key, payload in read_published_messages(store, TALLY_TOPIC)
    ]
    assert sorted(changelog[:2]) + changelog[2:] == [("c0", 1), ("c1", None), ("c0", 2)]
    assert tuples(
        store.quarantine("candidate_tally", MESSAGES_SCHEMA).read(), "seq", "payload"
    ) == [(3, b"{")]


def test_optional_deduplication_drops_duplicates_but_keeps_late_votes(
    store, inbox, run
):
    votes = inbox(MESSAGES_SCHEMA)
    first_vote = vote("v1", "c0", voting_time=at(hours=9))
    late_vote = vote("v2", "c0", voting_time=at(hours=1))
    for batch in [
        [message(1, first_vote)],
        [message(2, first_vote), message(3, b"\xff")],
        [message(4, late_vote)],
    ]:
        votes.land(*batch)
        run(start_tallies, votes, drop_copies=True)
    assert tuples(read_candidate_totals(store), "candidate_id", "total_votes") == [
        ("c0", 2)
    ]
    assert tuples(tally_input(store).quarantined(), "seq", "payload", "reason") == [
        (3, b"\xff", "bad_encoding")
    ]


def test_election_deduplicates_votes_under_at_least_once_delivery(
    store, inbox, run, monkeypatch
):
    original_publish = FolderTopic.publish

    def publish_twice(topic, messages, label):
        for attempt in ("first", "second"):
            original_publish(topic, messages, f"{label}-{attempt}")

    monkeypatch.setattr(FolderTopic, "publish", publish_twice)
    monkeypatch.setattr(FolderTopic, "exactly_once", False)
    responses = inbox(RESPONSES_SCHEMA)
    ballots = inbox(BALLOTS_SCHEMA)
    responses.land(response(1, "v1"))
    ballots.land(ballot(1, "v1", "c0"))
    run(start_election, responses, ballots)
    assert len(read_published_messages(store, VOTE_TOPIC)) == 2
    assert tuples(read_standings(store), "candidate_id", "total_votes") == [("c0", 1)]


def test_stale_voter_message_does_not_overwrite_newer_record(spark, store, inbox, run):
    existing_voters = [
        voter("v1", email="old", gender="male"),
        voter("v2", email="kept"),
    ]
    store.roll.append(make_dataframe(spark, VOTERS_SCHEMA, existing_voters), "roll")
    voters = inbox(MESSAGES_SCHEMA)
    for batch in [
        [message(9, voter("v1", email="new"))],
        [message(3, voter("v1", email="stale")), message(4, {})],
    ]:
        voters.land(*batch)
        run(start_roll_sync, voters)
    assert tuples(store.roll.read(), "email", "gender", "seq") == [
        ("kept", None, None),
        ("new", None, 9),
    ]
    assert tuples(
        store.quarantine("roll_sync", MESSAGES_SCHEMA).read(), "payload", "reason"
    ) == [(b"{}", "missing_id")]


def test_enrich_votes_supports_streaming_input(spark, store, inbox, run):
    ballots = inbox(BALLOTS_SCHEMA)
    events = store.table("events", VOTE_EVENT_SCHEMA)
    voters = make_dataframe(spark, VOTERS_SCHEMA, [voter("v1", address_state="Kent")])

    def start_enrichment(service, _, stream):
        service.each_batch(
            "enrich", enrich_votes(stream, voters, store.roster.read()), events.append
        )

    ballots.land(ballot(1, "v1", "c0"), ballot(2, "v2", "c0"))
    run(start_enrichment, ballots)
    assert tuples(events.read(), "address_state", "candidate_name") == [
        ("Kent", "Name of c0")
    ]
