import json

import pytest

from hustings.plans.topics.payloads import (
    profile_payload_keys,
    quarantine_table,
    quarantine_malformed_messages,
)
from hustings.plans.topics.repair import (
    rebuild_ledger,
    republish_missing_votes,
    republish_votes,
)
from hustings.schemas import (
    BIGINT,
    CANDIDATES_SCHEMA,
    MESSAGES_SCHEMA,
    TURNOUT_MESSAGE_SCHEMA,
    VOTERS_SCHEMA,
    VOTES_SCHEMA,
    struct,
)
from hustings.sources.store import VOTE_TOPIC
from hustings.sql_text import load_sql
from tests.builders import candidate, make_dataframe, message, read_rows, vote, voter
from tests.comparison import records, run_sql, tuples


@pytest.mark.parametrize("tables", ["sample_dir", "unruly_dir"])
def test_republished_votes_include_all_voter_and_candidate_fields(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    voters = {row["voter_id"]: row for row in read_rows(data_dir, "voters")}
    candidates = {row["candidate_id"]: row for row in read_rows(data_dir, "candidates")}
    published_ids = {
        row["voter_id"]
        for row in run_sql(data_dir, load_sql("decoded_votes")).to_pylist()
        if not row["reason"]
    }
    events = [
        voters[row["voter_id"]] | candidates[row["candidate_id"]] | row
        for row in read_rows(data_dir, "votes")
        if row["voter_id"] in voters
        and row["voter_id"] not in published_ids
        and row["candidate_id"] in candidates
    ]
    expected = {
        event["voter_id"]: json.loads(message(0, event)["payload"]) for event in events
    }

    messages = records(republish_missing_votes(spark, data_dir))
    assert messages and sorted(row["msg_key"] for row in messages) == sorted(expected)
    for row in messages:
        payload = json.loads(row.pop("payload"))
        assert (
            payload == expected[row.pop("msg_key")] and row.items() <= payload.items()
        )


def test_republish_votes_is_idempotent(spark, store):
    store.roster.append(
        make_dataframe(spark, CANDIDATES_SCHEMA, [candidate("c0")]), "roster"
    )
    store.roll.append(
        make_dataframe(spark, VOTERS_SCHEMA, [voter("v1"), voter("v2")]), "roll"
    )
    store.ledger.append(
        make_dataframe(
            spark, VOTES_SCHEMA, [vote("v1", "c0"), vote("v2", "c9"), vote("v3", "c0")]
        ),
        "ledger",
    )
    topic = store.topic(VOTE_TOPIC)
    for _ in range(2):
        republish_votes(store, topic.read())
    assert tuples(topic.read(), "msg_key") == [("v1",)]
    quarantined = tuples(
        store.quarantine("republish", VOTES_SCHEMA).read(), "voter_id", "reason"
    )
    assert quarantined == [("v2", "unknown_candidate"), ("v3", "unknown_voter")]


def test_rebuild_ledger_records_or_quarantines_every_message(spark, store):
    payloads = [
        vote("v1", None),
        vote("v1", "x" * 256),
        vote("v1", "c0", vote=None),
        vote("v1", "c1"),
        b"",
        b"17",
    ]
    rebuild_ledger(
        store,
        make_dataframe(
            spark,
            MESSAGES_SCHEMA,
            [message(seq, payload) for seq, payload in enumerate(payloads)],
        ),
    )
    assert tuples(store.ledger.read(), "seq", "candidate_id", "vote") == [(2, "c0", 1)]
    reasons_by_seq = dict(
        tuples(store.quarantine("rebuild", struct(seq=BIGINT)).read())
    )
    assert reasons_by_seq == {
        0: "missing_id",
        1: "too_long",
        3: "second_vote",
        4: "empty",
        5: "not_json_object",
    }
    quarantined = tuples(
        store.quarantine("rebuild", MESSAGES_SCHEMA).read(), "seq", "payload"
    )
    assert quarantined == [
        (seq, message(seq, payloads[seq])["payload"]) for seq in reasons_by_seq
    ]


def test_quarantine_preserves_raw_bytes_and_validates_against_topic_schema(
    spark, store
):
    # These payloads are intentionally malformed.
    messages = make_dataframe(
        spark, MESSAGES_SCHEMA, [message(1, b"\xff\x00{"), message(2, {"count": "3"})]
    )
    for _ in range(2):
        quarantine_malformed_messages(
            store, {"vote_messages": messages, "turnout_messages": messages}
        )
    assert tuples(quarantine_table(store).read(), "topic", "payload", "reason") == [
        ("turnout_messages", b'{"count": "3"}', "wrong_type"),
        ("turnout_messages", b"\xff\x00{", "bad_encoding"),
        ("vote_messages", b"\xff\x00{", "bad_encoding"),
    ]


def test_duplicate_json_key_is_counted_once_with_last_value(spark):
    payloads = [
        b'{"state": 1, "state": null}',
        b'{"state": null, "state": "null", "a.b": {"count": 1}}',
        b"{}",
        b"[]",
    ]
    messages = make_dataframe(
        spark,
        MESSAGES_SCHEMA,
        [message(seq, payload) for seq, payload in enumerate(payloads)],
    )
    assert tuples(profile_payload_keys(messages, TURNOUT_MESSAGE_SCHEMA)) == [
        ("a.b", False, 1, 0, 2, 1, 1),
        ("count", True, 0, 0, 3, None, None),
        ("state", True, 2, 1, 1, 0, 1),
        ("total_votes", True, 0, 0, 3, None, None),
    ]
