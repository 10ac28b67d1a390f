"""Tests for incremental window and alert output across micro-batches."""

import json
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from hustings.schemas import (
    BALLOTS_SCHEMA,
    CANDIDATES_SCHEMA,
    MESSAGES_SCHEMA,
    VOTERS_SCHEMA,
)
from hustings.sql_text import load_sql
from hustings.streaming.activity import (
    read_bursts,
    start_ballot_bursts,
    start_state_silences,
    state_silences,
)
from hustings.streaming.archive import start_archive, vote_archive
from hustings.streaming.conversion import read_conversion, start_conversion
from hustings.streaming.first_votes import (
    FIRST_VOTE_TOPIC,
    conflict_alerts,
    late_first_votes,
    start_conflict_alerts,
    start_first_vote_tally,
)
from hustings.streaming.leaders import leaderboard_table, start_state_leaders
from hustings.streaming.milestones import start_turnout_milestones, turnout_milestones
from hustings.streaming.windows import (
    SLIDING_TURNOUT_TOPIC,
    closed_minutes,
    start_closed_minutes,
    start_sliding_turnout,
    stream_closed_minute_counts,
)
from tests.builders import at, ballot, candidate, make_dataframe, message, vote, voter
from tests.comparison import run_sql, tuples


def make_timed_message(seq, **offset):
    return message(seq, {"voting_time": at(**offset)})


def test_closed_minute_windows_are_not_updated(store, inbox, run):
    votes = inbox(MESSAGES_SCHEMA)
    for batch, expected in [
        ([make_timed_message(1, seconds=5), make_timed_message(2, seconds=119)], []),
        (
            [make_timed_message(3, seconds=59), make_timed_message(4, seconds=120)],
            [(at(), 2)],
        ),
        (
            [make_timed_message(5, seconds=6), make_timed_message(6, seconds=180)],
            [(at(), 2), (at(minutes=1), 1)],
        ),
    ]:
        votes.land(*batch)
        run(start_closed_minutes, votes)
        assert tuples(closed_minutes(store).read()) == expected


@pytest.mark.parametrize("tables", ["sample_dir", "unruly_dir"])
def test_closed_minute_windows_count_all_on_time_messages(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    minute = timedelta(minutes=1)
    decoded = sorted(
        run_sql(data_dir, load_sql("decoded_votes")).to_pylist(),
        key=lambda row: row["seq"],
    )
    event_times = [
        row["voting_time"]
        for row in decoded
        if row["voting_time"] and not row["reason"]
    ]
    max_event_time, on_time_counts, total_counts = event_times[0], Counter(), Counter()
    for event_time in event_times:
        total_counts[event_time.replace(second=0)] += 1
        on_time_counts[event_time.replace(second=0)] += (
            event_time > max_event_time - minute
        )
        max_event_time = max(max_event_time, event_time)

    counts = tuples(stream_closed_minute_counts(spark, data_dir))
    closed_windows = {
        start for start in total_counts if start + 2 * minute <= max_event_time
    }
    assert len(dict(counts)) == len(counts) and dict(counts).keys() <= closed_windows
    assert all(
        on_time_counts[start] <= dict(counts).get(start, 0) <= total_counts[start]
        for start in closed_windows
    )


def test_sliding_turnout_publishes_only_updated_windows(store, inbox, run):
    votes = inbox(MESSAGES_SCHEMA)
    for row in [
        make_timed_message(1, hours=9),
        make_timed_message(2, hours=8, minutes=15),
    ]:
        votes.land(row)
        run(start_sliding_turnout, votes)
    messages = tuples(store.topic(SLIDING_TURNOUT_TOPIC).read(), "seq", "payload")
    totals = [json.loads(payload)["total_votes"] for _, payload in messages]
    assert (totals[:4], sorted(totals[4:])) == ([1, 1, 1, 1], [1, 1, 1, 2])


def test_bursts_merge_on_late_ballot_and_deduplicate_across_batches(store, inbox, run):
    ballots = inbox(BALLOTS_SCHEMA)
    rows = [
        ballot(seq, "v1", "c0", received_at=at(minutes=minute))
        for seq, minute in enumerate([0, 1, 2, 12, 13, 14])
    ]
    ballots.land(*rows)
    run(start_ballot_bursts, ballots)
    assert tuples(read_bursts(store), "burst_start", "ballots_sent") == [
        (at(), 3),
        (at(minutes=12), 3),
    ]

    ballot_after_gap = ballot(8, "v1", "c2", received_at=at(minutes=19, microseconds=1))
    ballots.land(
        ballot(7, "v1", "c1", received_at=at(minutes=7)), ballot_after_gap, rows[0]
    )
    run(start_ballot_bursts, ballots)
    assert tuples(read_bursts(store)) == [("v1", at(), at(minutes=14), 7, 2)]


def test_inactivity_gap_is_reported_while_open_and_shortened_by_late_message(
    store, inbox, run
):
    votes = inbox(MESSAGES_SCHEMA)
    steps = [
        ("Kent", 0, []),
        ("Fife", 31, [("Kent", at(), None)]),
        ("Kent", 61, [("Kent", at(), at(minutes=61))]),
        ("Kent", 30, [("Kent", at(minutes=30), at(minutes=61))]),
    ]
    for seq, (state, minutes, expected) in enumerate(steps):
        votes.land(message(seq, {"address_state": state}, at(minutes=minutes)))
        run(start_state_silences, votes)
        assert tuples(state_silences(store).read()) == expected


def test_first_vote_tally_ignores_repeat_voters_and_publishes_only_updated_candidates(
    store, inbox, run
):
    votes = inbox(MESSAGES_SCHEMA)
    for seq, choice in enumerate([("v1", "c0"), ("v1", "c1"), ("v2", "c2")]):
        votes.land(message(seq, vote(*choice)))
        run(start_first_vote_tally, votes)
    assert [
        key for _, key in tuples(store.topic(FIRST_VOTE_TOPIC).read(), "seq", "msg_key")
    ] == ["c0", "c2"]


def test_late_first_vote_is_recorded_once_without_changing_tally(store, inbox, run):
    votes = inbox(MESSAGES_SCHEMA)
    for candidates_by_seq in (
        {5: "c0"},
        {5: "c0", 6: "c1"},
        {4: "c1"},
        {4: "c1", 7: "c2"},
    ):
        votes.land(
            *(
                message(seq, vote("v1", candidate_id))
                for seq, candidate_id in candidates_by_seq.items()
            )
        )
        run(start_first_vote_tally, votes)
    assert tuples(late_first_votes(store).read()) == [(4, "v1", "c1")]
    (total,) = [
        json.loads(payload)
        for (payload,) in tuples(store.topic(FIRST_VOTE_TOPIC).read(), "payload")
    ]
    assert (total["candidate_id"], total["voters"]) == ("c0", 1)


def test_conflict_alert_is_emitted_once_on_first_conflicting_vote(store, inbox, run):
    votes = inbox(MESSAGES_SCHEMA)
    alert = ("v1", 0, "c0", 2, "c1")
    for seq, (candidate_id, expected) in enumerate(
        [("c0", []), ("c0", []), ("c1", [alert]), ("c2", [alert])]
    ):
        votes.land(message(seq, vote("v1", candidate_id)))
        run(start_conflict_alerts, votes)
        assert tuples(conflict_alerts(store).read()) == expected


def test_turnout_milestone_is_emitted_in_batch_that_reaches_threshold(
    spark, store, inbox, run
):
    store.roll.append(
        make_dataframe(
            spark, VOTERS_SCHEMA, [voter(f"v{number}") for number in range(4)]
        ),
        "roll",
    )
    votes, expected = inbox(MESSAGES_SCHEMA), []
    for seq, (voter_id, milestones) in enumerate(
        [("v0", [10, 25]), ("v0", []), ("v1", [50])]
    ):
        votes.land(message(seq, vote(voter_id, "c0", address_state="not the roll's")))
        run(start_turnout_milestones, votes)
        expected += [(None, milestone, seq) for milestone in milestones]
        assert (
            tuples(
                turnout_milestones(store).read(), "address_state", "milestone", "seq"
            )
            == expected
        )


def test_leaderboard_removes_overtaken_candidate(spark, store, inbox, run):
    store.roster.append(
        make_dataframe(spark, CANDIDATES_SCHEMA, map(candidate, ["c0", "c1"])), "roster"
    )
    votes = inbox(MESSAGES_SCHEMA)
    for seq, leader in enumerate(["c0", "c1"]):
        votes.land(message(seq, vote("v1", leader, vote=seq + 1)))
        run(start_state_leaders, votes, places=1)
        assert tuples(leaderboard_table(store).read(), "place", "candidate_id") == [
            (1, leader)
        ]


def test_conversion_joins_votes_to_voters_regardless_of_arrival_order(
    store, inbox, run
):
    voters = inbox(MESSAGES_SCHEMA)
    votes = inbox(MESSAGES_SCHEMA)
    votes.land(
        message(1, vote("v1", "c0"), at(hours=47)),
        message(2, vote("v1", "c0"), at(hours=47, microseconds=1)),
    )
    voters.land(message(1, voter("v2"), at(hours=23)))
    run(start_conversion, voters, votes)
    assert tuples(read_conversion(store), "voter_id", "vote_seq") == [("v2", None)]

    voters.land(message(2, voter("v1"), at(hours=23)))
    run(start_conversion, voters, votes)
    votes.land(message(3, vote("v2", "c1"), at(hours=24, seconds=0.9)))
    run(start_conversion, voters, votes)
    assert tuples(read_conversion(store)) == [
        (1, 3, "v2", "c1", 3600),
        (2, 1, "v1", "c0", 86_400),
    ]


def test_archive_partitions_by_voting_hour_and_preserves_nested_and_flat_addresses(
    store, inbox, run
):
    votes = inbox(MESSAGES_SCHEMA)
    mixed_address_message = message(
        3, {"address": {"state": "Nested"}, "address_state": "Flat"}
    )
    wrong_type_message = message(2, {"vote": "1", "voting_time": at()})
    for batch in [
        [make_timed_message(1, hours=47), wrong_type_message],
        [mixed_address_message, make_timed_message(4, hours=1)],
    ]:
        votes.land(*batch)
        run(start_archive, votes)

    archive = vote_archive(store)
    root = Path(store.root, "vote_archive", "status=readable")
    assert tuples(archive.read(), "seq", "voting_hour") == [(1, 23), (3, None), (4, 1)]
    assert tuples(
        archive.read().filter("seq = 3"), "address.state", "address_state"
    ) == [("Nested", "Flat")]
    assert tuples(archive.quarantined(), "seq", "reason") == [(2, "wrong_type")]
    assert (root / "voting_date=2024-03-13" / "voting_hour=23").is_dir()
