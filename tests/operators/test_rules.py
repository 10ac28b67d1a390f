from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from hustings.operators.ballots import (
    assign_uniform,
    normalize_ballots,
    enrich_votes,
    validate_ballots,
    stamp_votes,
)
from hustings.operators.edits import delete_rows, filter_rows, update_rows
from hustings.operators.integrity import (
    NotEnoughCandidatesError,
    accepted,
    check_lengths,
    enforce_primary_key,
    filter_rejected,
    require_candidates,
)
from hustings.operators.profiles import flatten_voters
from hustings.operators.ranking import first_match
from hustings.operators.tallies import (
    get_latest_totals,
    get_leading_candidate,
    turnout_by_location,
    votes_per_candidate,
)
from hustings.schemas import (
    BALLOTS_SCHEMA,
    BIGINT,
    CANDIDATES_SCHEMA,
    RESPONSES_SCHEMA,
    TALLY_MESSAGE_SCHEMA,
    VOTE_EVENT_SCHEMA,
    VOTERS_SCHEMA,
    VOTES_SCHEMA,
    struct,
)
from tests.builders import at, ballot, candidate, make_dataframe, response, vote, voter
from tests.comparison import tuples


def roster(spark, *ids):
    return make_dataframe(spark, CANDIDATES_SCHEMA, map(candidate, ids))


def roll(spark, *ids):
    return make_dataframe(spark, VOTERS_SCHEMA, map(voter, ids))


def test_length_check_counts_characters_in_bounded_columns(spark):
    rows = [
        voter("fits", email="\U0001f5f3" * 255, picture="x" * 999),
        voter("over", email="x" * 255 + " "),
    ]
    validated = check_lengths(make_dataframe(spark, VOTERS_SCHEMA, rows))
    assert tuples(accepted(validated), "voter_id") == [("fits",)]
    assert tuples(filter_rejected(validated), "voter_id", "reason") == [
        ("over", "too_long")
    ]


def test_composite_primary_key_keeps_first_valid_row(spark):
    rows = [
        ballot(1, "v1", "x" * 256),
        ballot(2, "v1", None),
        ballot(5, "v1", "c0"),
        ballot(3, "v1", "c0"),
    ]
    rows += [ballot(4, "v1", "c1"), ballot(6, "v2", "c0")]
    existing = make_dataframe(spark, VOTES_SCHEMA, [vote("v2", "c0")])
    validated = enforce_primary_key(
        check_lengths(make_dataframe(spark, BALLOTS_SCHEMA, rows)),
        existing,
        ["voter_id", "candidate_id"],
    )
    expected = ["too_long", "missing_id", None, None, "duplicate", "already_stored"]
    assert tuples(validated, "seq", "reason") == list(enumerate(expected, start=1))


def test_accepts_first_valid_ballot_per_voter_in_arrival_order(spark):
    ballots = [
        ballot(1, "v1", "nobody"),
        ballot(2, "v1", "c0", voting_time=at(hours=9)),
        ballot(2, "v1", "c0", voting_time=at(hours=9)),
        ballot(3, "v1", "c1", voting_time=at(hours=1)),
        ballot(4, "v2", "c0"),
        ballot(5, "V1", "nobody"),
        ballot(6, None, "c0"),
    ]
    ledger = make_dataframe(spark, VOTES_SCHEMA, [vote("v2", "c1")])
    validated = validate_ballots(
        make_dataframe(spark, BALLOTS_SCHEMA, ballots),
        roll(spark, "v1", "v2"),
        roster(spark, "c0", "c1"),
        ledger,
    )
    assert tuples(validated, "seq", "reason", "standing_seq") == [
        (1, "unknown_candidate", None),
        (2, None, 2),
        (3, "second_vote", 2),
        (4, "already_voted", None),
        (5, "unknown_voter", None),
        (6, "missing_id", None),
    ]


@pytest.mark.parametrize("ids", [[], ["c0"]])
def test_voting_requires_at_least_two_candidates(spark, ids):
    with pytest.raises(NotEnoughCandidatesError, match=f"the roster has {len(ids)}"):
        require_candidates(roster(spark, *ids))
    require_candidates(roster(spark, "c0", "c1"))


def test_ballot_time_and_weight_are_defaulted_only_when_null(spark):
    rows = [
        ballot(1, "v1", "c0", voting_time=None, vote=None, received_at=at(seconds=7.9)),
        ballot(2, "v2", "c0", voting_time=at(seconds=1.9), vote=0),
    ]
    normalized = normalize_ballots(make_dataframe(spark, BALLOTS_SCHEMA, rows))
    assert tuples(normalized, "seq", "voting_time", "vote") == [
        (1, at(seconds=7), 1),
        (2, at(seconds=1), 0),
    ]


def test_votes_get_current_timestamp_truncated_to_seconds(spark):
    ((voting_time, weight),) = tuples(
        stamp_votes(roll(spark, "v1")), "voting_time", "vote"
    )
    assert voting_time > at(days=3) and voting_time.microsecond == 0 and weight == 1


def test_uniform_assignment_is_balanced_and_independent_of_order_and_partitioning(
    spark,
):
    voters = roll(spark, *(f"v{i}" for i in range(3000)))
    assigned = tuples(
        assign_uniform(voters, "voter_id", roster(spark, "c0", "c1", "c2")),
        "voter_id",
        "candidate_id",
    )
    reassigned = assign_uniform(
        voters.repartition(5), "voter_id", roster(spark, "c2", "c0", "c1")
    )
    assert assigned == tuples(reassigned, "voter_id", "candidate_id")
    counts = Counter(candidate_id for _, candidate_id in assigned)
    assert counts.total() == 3000 and all(
        abs(count - 1000) < 130 for count in counts.values()
    )


def test_enrichment_drops_unmatched_ids(spark):
    ballots = make_dataframe(
        spark,
        BALLOTS_SCHEMA,
        [ballot(1, "v1", "c0"), ballot(2, "v9", "c0"), ballot(3, "v1", None)],
    )
    events = enrich_votes(ballots, roll(spark, "v1"), roster(spark, "c0"))
    assert set(VOTE_EVENT_SCHEMA.names) <= set(events.columns)
    assert tuples(events, "seq", "candidate_name") == [(1, "Name of c0")]


def test_candidate_tally_sums_votes_and_turnout_counts_rows(spark):
    rows = [vote("v1", "c0", vote=2, address_state="Kent"), vote("v2", "c1", vote=None)]
    events = make_dataframe(
        spark, VOTE_EVENT_SCHEMA, [*rows, vote("v3", "c0", photo_url="new")]
    )
    assert tuples(votes_per_candidate(events), "candidate_id", "total_votes") == [
        ("c0", 1),
        ("c0", 2),
        ("c1", None),
    ]
    assert tuples(turnout_by_location(events)) == [("Kent", 1), (None, 2)]


def test_highest_total_is_latest_and_lowest_id_breaks_ties(spark):
    totals = [("c1", 1), ("c1", 3), ("c1", 2), ("c1", 3), ("c0", 3), (None, 9)]
    rows = [
        {"seq": seq, "candidate_id": id_, "total_votes": total}
        for seq, (id_, total) in enumerate(totals)
    ]
    latest = get_latest_totals(
        make_dataframe(spark, struct(TALLY_MESSAGE_SCHEMA, seq=BIGINT), rows),
        ["candidate_id"],
    )
    assert tuples(latest, "candidate_id", "total_votes", "seq") == [
        ("c0", 3, 4),
        ("c1", 3, 1),
        (None, 9, 5),
    ]
    assert tuples(get_leading_candidate(latest), "candidate_id") == [("c0",)]
    assert tuples(get_leading_candidate(latest.limit(0))) == []


def test_edits_affect_only_first_match_for_duplicate_names(spark):
    rows = [
        voter("v2", voter_name="Ann", registered_age=5),
        voter("v1", voter_name="Ann"),
        voter("v3"),
    ]
    voters = make_dataframe(spark, VOTERS_SCHEMA, rows)
    matched = first_match(voters, col("voter_name") == "Ann", ["voter_id"])
    updated = update_rows(
        voters, matched.select("voter_id", lit(6).alias("registered_age")), ["voter_id"]
    )
    assert tuples(updated, "voter_id", "registered_age") == [
        ("v1", 6),
        ("v2", 5),
        ("v3", None),
    ]
    assert tuples(delete_rows(voters, matched, ["voter_id"]), "voter_id") == [
        ("v2",),
        ("v3",),
    ]
    assert tuples(
        filter_rows(voters, voter_name="Ann", registered_age=None), "voter_id"
    ) == [("v1",)]


def test_flatten_voters_handles_malformed_response_bodies(spark):
    # Synthetic responses, some deliberately malformed.
    expected_by_body = {
        '{"results": [{"login": {"uuid": 7}}, {"login": {"uuid": "second"}}]}': (
            "7",
            None,
        ),
        '{"results": [{"login": {"uuid": "a"}}, {"registered": {"age": "3"}}]}': (
            None,
            "bad_body",
        ),
        '{"results": [{"login": {"uuid": "a"}, "name": "Ann"}]}': (None, "bad_body"),
        '{"results": {"login": {"uuid": "a"}}}': (None, "bad_body"),
        '{"results": [{"login": {"uuid": "a"}}]} and more': (None, "bad_body"),
        '{"error": "try later"}': (None, "bad_body"),
        '{"results": [{}]}': (None, "missing_id"),
    }
    rows = [
        response(seq, None) | {"body": body}
        for seq, body in enumerate(expected_by_body)
    ]
    flattened = tuples(
        flatten_voters(make_dataframe(spark, RESPONSES_SCHEMA, rows)),
        "seq",
        "voter_id",
        "reason",
    )
    assert [row[1:] for row in flattened] == list(expected_by_body.values())
