"""Edge cases for tie-breaking and null handling, with hand-computed expected results."""

from datetime import date

from hustings.plans.audits.registrations import duplicate_registration_pairs
from hustings.plans.ballots.intake import ballot_verdicts_by_hour
from hustings.plans.roll.history import voter_moves_between_states
from hustings.plans.topics.published_totals import changelog_regressions
from hustings.plans.topics.repair import ledger_topic_reconciliation, live_tally_drift
from tests.builders import at, ballot, candidate, message, vote, voter, write_dataset
from tests.comparison import tuples


def make_out_of_order_messages(*payloads):
    """Build messages with seq in argument order, but with row order and publish timestamps reversed."""
    return [
        message(seq, payload, at(minutes=-seq)) for seq, payload in enumerate(payloads)
    ][::-1]


def test_verdicts_are_grouped_by_received_hour_and_decided_by_arrival_order(
    spark, tmp_path
):
    ballots = [
        ballot(1, "v1", "c0", received_at=at(hours=1)),
        *[ballot(2, "v1", "c0", received_at=at(hours=1, microseconds=-1))] * 2,
        ballot(3, None, "c0"),
        ballot(4, "v1", None),
        ballot(5, "v9", "c0", voting_time=at(hours=7)),
    ]
    data_dir = write_dataset(
        tmp_path, ballots=ballots, voters=[voter("v1")], candidates=[candidate("c0")]
    )
    assert tuples(ballot_verdicts_by_hour(spark, data_dir)) == [
        (at(), "missing_id", 2, 0.5),
        (at(), "second_vote", 1, 0.25),
        (at(), "unknown_voter", 1, 0.25),
        (at(hours=1), "accepted", 1, 1.0),
    ]


def test_drift_reconciles_ledger_and_topic_totals_with_null_weights_as_zero(
    spark, tmp_path
):
    ledger_votes = [
        vote("twice", "c0"),
        vote("lost", "c0", vote=2),
        vote("moved", "c0"),
        vote("blank", "c0", vote=None),
    ]
    topic_votes = [
        *[vote("twice", "c0")] * 2,
        vote("moved", "c1"),
        vote("blank", "c0", vote=5),
        vote(None, "c0", vote=10),
    ]
    data_dir = write_dataset(
        tmp_path,
        votes=ledger_votes,
        vote_messages=make_out_of_order_messages(*topic_votes, vote("v9", None), b"{"),
    )
    assert tuples(live_tally_drift(spark, data_dir)) == [
        ("c0", 4, 3, 10, 6, 17),
        ("c1", 0, 0, 1, 0, 1),
        (None, 0, 0, 1, 0, 1),
    ]


def test_voter_moves_follow_arrival_order_and_skip_null_states(spark, tmp_path):
    states_by_voter = {
        "v1": ["Kent", None, "Fife", "Fife", "Kent", "Fife"],
        "v2": ["Kent", "Fife", "fife"],
        None: ["A", "B"],
    }
    payloads = [
        voter(id_, address_state=state)
        for id_, states in states_by_voter.items()
        for state in states
    ]
    moves = voter_moves_between_states(
        spark,
        write_dataset(tmp_path, voter_messages=make_out_of_order_messages(*payloads)),
    )
    assert tuples(moves) == [
        ("Fife", "Kent", 1, 1),
        ("Fife", "fife", 1, 1),
        ("Kent", "Fife", 3, 2),
    ]


def test_duplicates_match_within_edit_distance_two_and_require_birth_date_and_postcode(
    spark, tmp_path
):
    birth_date = date(1980, 1, 1)
    people = [
        ("b", "Ann Lee", birth_date, "1"),
        ("a", " ann   LEE ", birth_date, "1"),
        ("c", "Anna Lea", birth_date, "1"),
    ]
    people += [("d", "Anna Leah", birth_date, "1"), ("e", "Ann Lee", birth_date, "1 ")]
    for i, details in enumerate(
        [("Ann Lee", None, "1"), ("Ann Lee", birth_date, ""), (" ", birth_date, "1")]
    ):
        people += [(f"x{i}", *details), (f"y{i}", *details)]
    voters = [
        voter(id_, voter_name=name, date_of_birth=dob, address_postcode=postcode)
        for id_, name, dob, postcode in people
    ]
    data_dir = write_dataset(
        tmp_path, voters=voters, votes=[vote("a", "c0"), vote("c", "c0", vote=None)]
    )
    assert tuples(duplicate_registration_pairs(spark, data_dir)) == [
        ("a", "b", 0, False),
        ("a", "c", 2, True),
        ("b", "c", 2, False),
        ("c", "d", 1, False),
    ]


def test_changelog_regressions_use_running_max_and_ignore_repeated_totals(
    spark, tmp_path
):
    totals = [
        ("c0", 5),
        ("c0", 5),
        ("c0", None),
        ("c0", 2),
        ("c0", 4),
        ("c1", 1),
        (None, 9),
        (None, 3),
        ("c0", 6),
    ]
    payloads = [{"candidate_id": id_, "total_votes": total} for id_, total in totals]
    regressions = changelog_regressions(
        spark,
        write_dataset(tmp_path, tally_messages=make_out_of_order_messages(*payloads)),
    )
    assert tuples(regressions, "seq", "total_votes", "previous_high", "shortfall") == [
        (3, 2, 5, 3),
        (4, 4, 5, 1),
    ]


def test_reconciliation_is_null_safe_and_prioritizes_mismatches_over_duplicates(
    spark, tmp_path
):
    null_vote = vote("blank", "c0", voting_time=None, vote=None)
    ledger_votes = [
        null_vote,
        *(vote(id_, "c0") for id_ in ("lost", "twice", "changed", "weightless")),
    ]
    topic_votes = [
        null_vote,
        *[vote("twice", "c0")] * 2,
        vote("changed", "c1"),
        vote("changed", "c0"),
    ]
    topic_votes += [
        vote("weightless", "c0", vote=None),
        vote("extra", None),
        vote("extra", "c1"),
        vote(None, "c0"),
    ]
    data_dir = write_dataset(
        tmp_path,
        votes=ledger_votes,
        vote_messages=make_out_of_order_messages(*topic_votes),
    )
    assert tuples(ledger_topic_reconciliation(spark, data_dir)) == [
        ("changed", "mismatch", 2, "c0", "c1"),
        ("extra", "unrecorded", 2, None, None),
        ("lost", "unpublished", 0, "c0", None),
        ("twice", "repeated", 2, "c0", "c0"),
        ("weightless", "mismatch", 1, "c0", "c0"),
    ]
