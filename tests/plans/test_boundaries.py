"""Boundary tests for values at and adjacent to each report's threshold."""

from datetime import date

import pytest

from hustings.plans.audits.ledger import draw_audit_sample, find_ledger_anomalies
from hustings.plans.audits.registrations import find_crowded_addresses
from hustings.plans.results.standings import (
    aggregate_by_demographic,
    recount_votes,
    winners,
)
from hustings.plans.results.turnout import score_turnout_outliers
from hustings.plans.roll.history import compute_turnout_at_voting_time
from hustings.plans.topics.vote_health import compute_lateness_by_state
from hustings.schemas import (
    CANDIDATES_SCHEMA,
    MESSAGES_SCHEMA,
    VOTERS_SCHEMA,
    VOTES_SCHEMA,
)
from tests.builders import at, candidate, make_dataframe, message, vote, voter
from tests.comparison import tuples


@pytest.fixture
def roster(spark):
    return make_dataframe(spark, CANDIDATES_SCHEMA, map(candidate, "ba"))


def test_vote_exactly_one_minute_behind_is_out_of_order_but_not_late(spark):
    messages = [
        message(seq, {"voting_time": at(seconds=seconds)})
        for seq, seconds in enumerate([100, 100, 40, 39])
    ]
    assert tuples(
        compute_lateness_by_state(make_dataframe(spark, MESSAGES_SCHEMA, messages))
    ) == [(None, 4, 2, 1, 61)]


def test_crowded_address_threshold_is_ten_voters(spark):
    streets = ["1 Elm St", " 1 ELM ST "] * 5 + ["2 Elm St"] * 9 + ["2  Elm St"]
    location = {"address_city": "Deal", "address_postcode": "A1"}
    voters = make_dataframe(
        spark,
        VOTERS_SCHEMA,
        [
            voter(str(id_), address_street=street, **location)
            for id_, street in enumerate(streets)
        ],
    )
    assert tuples(
        find_crowded_addresses(
            voters, make_dataframe(spark, VOTES_SCHEMA, [vote("0", "a")])
        )
    ) == [("1 elm st", "deal", "a1", 10, 1, 0)]


def test_as_of_join_includes_message_at_exact_voting_time(spark):
    state_changes = [
        ("Before", at(hours=-1)),
        ("Overruled", at()),
        ("In force", at()),
        ("After", at(microseconds=1)),
    ]
    messages = [
        message(seq, voter("v1", address_state=state), timestamp)
        for seq, (state, timestamp) in enumerate(state_changes)
    ]
    turnout = compute_turnout_at_voting_time(
        make_dataframe(spark, VOTES_SCHEMA, [vote("v1", "a")]),
        make_dataframe(spark, MESSAGES_SCHEMA, messages),
        make_dataframe(spark, VOTERS_SCHEMA, [voter("v1")]),
    )
    assert tuples(turnout) == [("In force", 1, 1, 1)]


@pytest.mark.parametrize(("size", "outlier"), [(8, False), (9, True)])
def test_z_score_of_exactly_three_is_an_outlier(spark, size, outlier):
    # With 100% turnout in one city and 0% in the other, |z| is the square root of the voter count.
    voters = [
        voter(str(id_), address_state="Kent", address_city="Deal" if id_ < 4 else "Rye")
        for id_ in range(size)
    ]
    votes = make_dataframe(
        spark, VOTES_SCHEMA, [vote(str(id_), "a") for id_ in range(4)]
    )
    scores = tuples(
        score_turnout_outliers(make_dataframe(spark, VOTERS_SCHEMA, voters), votes),
        "z_score",
        "outlier",
    )
    assert scores == [
        (pytest.approx(-(size**0.5)), outlier),
        (pytest.approx(size**0.5), outlier),
    ]


def test_age_bands_start_on_birthday(spark, roster):
    birth_dates = [
        date(2024 - age, 3, day) for age in (18, 30, 45, 65) for day in (13, 12)
    ]
    voters = make_dataframe(
        spark,
        VOTERS_SCHEMA,
        [
            voter(str(id_), date_of_birth=birth_date)
            for id_, birth_date in enumerate(birth_dates)
        ],
    )
    votes = make_dataframe(
        spark,
        VOTES_SCHEMA,
        [vote(str(id_), "a", vote=2**id_) for id_ in range(len(birth_dates))],
    )
    totals = dict(
        tuples(
            aggregate_by_demographic(votes, voters, roster), "age_band", "total_votes"
        )
    )
    assert totals == {
        "under_18": 1,
        "18_29": 2 + 4,
        "30_44": 8 + 16,
        "45_64": 32 + 64,
        "65_plus": 128,
    }


def test_voter_reaches_voting_age_at_midnight_utc(spark, roster):
    voters = make_dataframe(
        spark,
        VOTERS_SCHEMA,
        [voter(id_, date_of_birth=date(2006, 3, 12)) for id_ in ("early", "in time")],
    )
    votes = make_dataframe(
        spark,
        VOTES_SCHEMA,
        [vote("early", "a", voting_time=at(seconds=-1)), vote("in time", "a")],
    )
    assert tuples(find_ledger_anomalies(votes, voters, roster)) == [
        ("early", "under_age", "a")
    ]


def test_zero_vote_tie_has_null_shares_and_lowest_id_wins(spark, roster):
    votes = make_dataframe(
        spark,
        VOTES_SCHEMA,
        [vote("v1", "b", vote=0), vote("v2", "a", vote=None), vote("v3", "unknown")],
    )
    voters = make_dataframe(spark, VOTERS_SCHEMA, map(voter, ["v1", "v2", "v3"]))
    assert tuples(recount_votes(votes, roster), "place", "candidate_id", "share") == [
        (1, "a", None),
        (2, "b", None),
    ]
    assert tuples(
        winners(votes, voters, roster), "winner_id", "runner_up_id", "margin"
    ) == [("a", "b", 0)]


def test_smaller_audit_sample_is_prefix_of_larger_sample(spark):
    ids = [f"v{i}" for i in range(30)]
    votes = make_dataframe(spark, VOTES_SCHEMA, [vote(id_, "a") for id_ in ids])
    voters = make_dataframe(spark, VOTERS_SCHEMA, map(voter, ids))
    small_sample, full_sample = (
        tuples(draw_audit_sample(votes, voters, size), "draw", "voter_id")
        for size in (5, 31)
    )
    assert len(full_sample) == 30 and full_sample[:5] == small_sample
