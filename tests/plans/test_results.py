"""Close races, in which the shortcuts of the timeline reports have most to get wrong."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from hustings.plans.audits.registrations import shared_contact_clusters
from hustings.plans.results.timeline import (
    lead_changes,
    race_timeline,
    state_decided_time,
)
from tests.brute_force import reference_connected_components
from tests.builders import at, candidate, read_rows, vote, voter, write_dataset
from tests.comparison import assert_matches_sql, tuples


@pytest.mark.parametrize("seed", [1, 2])
def test_timelines_of_a_neck_and_neck_race(spark, tmp_path, seed):
    draw = random.Random(seed)
    ids = [f"v{number}" for number in range(500)]

    def cast(voter_id):
        time = at(
            minutes=draw.randrange(-60, 240, 3), seconds=draw.choice([0, 0, -0.5, 0.5])
        )
        return vote(
            voter_id,
            draw.choice("bcd"),
            voting_time=time,
            vote=draw.choice([1, 1, 1, 2, -1, -4, 0, None]),
        )

    voters = [voter(id_, address_state=f"state {draw.randrange(30)}") for id_ in ids]
    data_dir = write_dataset(
        tmp_path, candidates=map(candidate, "abcd"), voters=voters, votes=map(cast, ids)
    )
    for query in (lead_changes, race_timeline, state_decided_time):
        assert_matches_sql(query(spark, data_dir), data_dir, query.__name__)


def test_a_candidate_without_votes_leads_when_the_others_fall_to_zero(spark, tmp_path):
    votes = [vote("v1", "b"), vote("v2", "b", vote=-1, voting_time=at(hours=5))]
    data_dir = write_dataset(tmp_path, candidates=map(candidate, "ab"), votes=votes)
    assert tuples(lead_changes(spark, data_dir)) == [
        (at(), "b", 1, None),
        (at(hours=5), "a", 0, "b"),
    ]


@pytest.mark.parametrize("tables", ["large_dir", "unruly_dir"])
def test_contact_clusters_equal_a_search_in_memory(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    voters = read_rows(data_dir, "voters")
    users = defaultdict(list)
    for row in voters:
        email = (row["email"] or "").strip(" ").lower()
        phone = re.sub("[^0-9]", "", row["phone_number"] or "")
        if email:
            users["email", email].append(row["voter_id"])
        if phone.strip("0"):
            users["phone", phone].append(row["voter_id"])
    linked = reference_connected_components(
        link for ids in users.values() for link in pairwise(ids)
    )
    clusters = {row["voter_id"]: row["voter_id"] for row in voters} | linked
    sizes = Counter(clusters.values())
    votes = Counter(
        clusters.get(row["voter_id"]) for row in read_rows(data_dir, "votes")
    )

    expected = sorted(
        (id_, cluster, sizes[cluster], votes[cluster])
        for id_, cluster in clusters.items()
    )
    assert tuples(shared_contact_clusters(spark, data_dir)) == expected
