"""Evaluate the models on held-out rows or on synthetic cases with known answers."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from hustings.plans.models.anomalies import rank_sender_anomalies, ballot_anomaly_scores
from hustings.plans.models.behaviour import (
    party_choice_model,
    turnout_propensity,
    predict_turnout_probabilities,
)
from hustings.plans.models.linkage import match_records
from hustings.plans.models.segments import city_voting_segments
from hustings.plans.models.weighting import (
    project_final_result,
    project_final_shares,
    compute_raking_weights,
    rake_result_to_roll,
)
from hustings.schemas import (
    BALLOTS_SCHEMA,
    BIGINT,
    CANDIDATES_SCHEMA,
    PARTIES,
    RESPONSES_SCHEMA,
    TEXT,
    VOTERS_SCHEMA,
    struct,
)
from hustings.sources.datasets import scan_tables
from tests.builders import (
    at,
    ballot,
    candidate,
    make_dataframe,
    read_rows,
    response,
    vote,
    voter,
    write_dataset,
)
from tests.comparison import assert_same_table, records, tuples


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_turnout_probabilities_rank_voters_and_are_calibrated(spark, sample_dir):
    scored = to_pandas(turnout_propensity(spark, sample_dir))
    roll, voted = (
        {row["voter_id"] for row in read_rows(sample_dir, name)}
        for name in ("voters", "votes")
    )
    assert (
        sorted(scored.voter_id) == sorted(roll)
        and set(scored.voter_id[scored.voted]) == roll & voted
    )
    positives = scored.voted.sum()
    negatives = (~scored.voted).sum()
    roc_auc = (
        scored.probability.rank()[scored.voted].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert roc_auc > 0.72
    assert scored.probability.between(0, 1).all()
    assert scored.probability.mean() == pytest.approx(scored.voted.mean(), abs=0.01)


def test_own_vote_does_not_leak_into_turnout_probability(spark, unruly_dir):
    voters, votes = scan_tables(spark, unruly_dir, "voters", "votes")
    is_target_voter = col("voter_id") == read_rows(unruly_dir, "votes")[0]["voter_id"]
    (with_vote,) = records(
        predict_turnout_probabilities(voters, votes).where(is_target_voter)
    )
    (without_vote,) = records(
        predict_turnout_probabilities(voters, votes.where(~is_target_voter)).where(
            is_target_voter
        )
    )
    assert (with_vote["voted"], without_vote["voted"]) == (True, False)
    assert with_vote["probability"] == pytest.approx(
        without_vote["probability"], abs=1e-6
    )


def test_party_model_beats_baseline_log_loss(spark, sample_dir):
    rows = records(party_choice_model(spark, sample_dir))
    party_counts = Counter(row["party"] for row in rows)
    model_loss = -sum(math.log(row[f"p_{row['party'].lower()}"]) for row in rows)
    baseline_loss = -sum(
        math.log(party_counts[row["party"]] / len(rows)) for row in rows
    )
    assert model_loss < 0.9 * baseline_loss
    assert all(
        row["p_bear"] + row["p_tiger"] + row["p_eagle"] + row["p_other"]
        == pytest.approx(1)
        for row in rows
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_segments_explain_most_variance_between_cities(spark, request, tables):
    def weighted_sum_of_squares(cities):
        shares = cities.filter(like="_share").to_numpy()
        weights = cities.ledger_rows.to_numpy()
        return weights @ (
            (shares - np.average(shares, axis=0, weights=weights)) ** 2
        ).sum(axis=1)

    cities = to_pandas(city_voting_segments(spark, request.getfixturevalue(tables)))
    assert set(cities.segment) == {0, 1, 2, 3}
    assert sum(
        weighted_sum_of_squares(segment) for _, segment in cities.groupby("segment")
    ) < 0.45 * weighted_sum_of_squares(cities)


@pytest.mark.parametrize("mixes", [1, 2, 4])
def test_few_party_distributions_each_get_a_segment_regardless_of_weight(
    spark, tmp_path, mixes
):
    parties = [*PARTIES, "none"][:mixes]
    choices = [(f"{party} {suffix}", party) for party in parties for suffix in "ab"] + [
        ("Bear a", "Bear")
    ] * 500
    data_dir = write_dataset(
        tmp_path,
        candidates=[candidate(party, party_affiliation=party) for party in parties],
        voters=[
            voter(str(id_), address_state="Kent", address_city=city)
            for id_, (city, _) in enumerate(choices)
        ],
        votes=[vote(str(id_), party) for id_, (_, party) in enumerate(choices)],
    )
    segments = dict(
        tuples(city_voting_segments(spark, data_dir), "address_city", "segment")
    )
    assert set(segments.values()) == set(range(mixes))
    assert all(segments[f"{party} a"] == segments[f"{party} b"] for party in parties)


@pytest.mark.parametrize("tables", ["sample_dir", "unruly_dir"])
def test_raking_matches_per_respondent_reweighting(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    demographics = {
        row["voter_id"]: (
            row["gender"],
            row["date_of_birth"] and row["date_of_birth"].year // 10,
            row["address_state"],
        )
        for row in read_rows(data_dir, "voters")
    }
    ledger = read_rows(data_dir, "votes")
    choices = {
        row["voter_id"]: row["candidate_id"]
        for row in ledger
        if row["voter_id"] in demographics
    }
    weights = dict.fromkeys(choices, 1.0)
    for dimension in [0, 1, 2] * 20:
        target_totals = Counter(values[dimension] for values in demographics.values())
        current_totals = defaultdict(float)
        for id_, weight in weights.items():
            current_totals[demographics[id_][dimension]] += weight
        for id_ in weights:
            weights[id_] *= (
                target_totals[demographics[id_][dimension]]
                / current_totals[demographics[id_][dimension]]
            )

    expected = []
    for choice, count in sorted(Counter(choices.values()).items()):
        total = sum(weight for id_, weight in weights.items() if choices[id_] == choice)
        expected.append(
            pytest.approx(
                (
                    choice,
                    count,
                    count / len(choices),
                    total,
                    total / sum(weights.values()),
                )
            )
        )
    assert tuples(rake_result_to_roll(spark, data_dir)) == expected


def test_single_raking_iteration_matches_hand_computed_weights(spark):
    schema = struct(a=TEXT, b=BIGINT, registered=BIGINT, respondents=BIGINT)
    rows = [
        ("x", 1, 8, 2),
        ("x", None, 4, 4),
        (None, 1, 13, 1),
        (None, None, 3, 3),
        ("silent", 2, 4, 0),
    ]
    cells = make_dataframe(
        spark, schema, [dict(zip(schema.names, row)) for row in rows]
    )
    weights = [
        weight
        for *_, weight in tuples(compute_raking_weights(cells, ["a", "b"], sweeps=1))
    ]
    assert weights == pytest.approx([1, 2 * 21 / 8, 2 * 7 / 20, 4 * 21 / 8, 4 * 7 / 20])


def test_projection_is_more_accurate_than_early_count(spark, large_dir):
    shares = to_pandas(project_final_result(spark, large_dir))
    assert (
        shares.projected_share.sum() == pytest.approx(1)
        and shares.projected_share.between(0, 1).all()
    )
    projection_error, early_error = (
        (shares[name] - shares.final_share).abs().max()
        for name in ("projected_share", "early_share")
    )
    assert projection_error < early_error / 2


def test_projection_ignores_votes_after_cutoff(spark, sample_dir):
    votes, voters, candidates = scan_tables(
        spark, sample_dir, "votes", "voters", "candidates"
    )
    is_early = col("voting_time") < at(days=1)

    def forecast(ledger):
        return (
            project_final_shares(ledger, voters, candidates)
            .select("candidate_id", "projected_share")
            .toArrow()
        )

    assert_same_table(forecast(votes), forecast(votes.where(is_early)))
    assert forecast(votes.where(~is_early))[
        "projected_share"
    ].to_pylist() == pytest.approx([1 / 12] * 12)


def test_injected_anomalies_rank_first_with_expected_main_feature(spark):
    rng = random.Random(0)

    def make_ballot(voter_id, candidate_id="c0", minute=None, delay=None):
        received_at = at(
            hours=9, minutes=rng.randrange(480) if minute is None else minute
        )
        delay = timedelta(seconds=rng.randint(1, 8) if delay is None else delay)
        return ballot(
            rng.getrandbits(60),
            voter_id,
            candidate_id,
            received_at=received_at,
            voting_time=received_at - delay,
        )

    ballots = [make_ballot(f"v{i}") for i in range(600)] + [
        make_ballot(f"v{i}") for i in range(60)
    ]
    ballots += [make_ballot("script", minute=minute) for minute in range(90)] + [
        make_ballot("fast clock", delay=-7200)
    ]
    voters = make_dataframe(
        spark,
        VOTERS_SCHEMA,
        [voter(id_) for id_ in {row["voter_id"] for row in ballots}],
    )
    ranking = rank_sender_anomalies(
        make_dataframe(spark, BALLOTS_SCHEMA, ballots),
        voters,
        make_dataframe(spark, CANDIDATES_SCHEMA, [candidate("c0")]),
    )
    top = tuples(ranking.where("rank <= 2"), "voter_id", "main_feature")
    assert top == [("fast clock", "max_clock_lead_seconds"), ("script", "ballots_sent")]


def test_anomaly_ranks_follow_scores_and_cover_all_senders(spark, sample_dir):
    ranking = to_pandas(ballot_anomaly_scores(spark, sample_dir))
    counts = Counter(
        row["voter_id"]
        for row in read_rows(sample_dir, "ballots")
        if row["voter_id"] is not None
    )
    assert sorted(ranking.voter_id) == sorted(counts)
    assert (
        ranking["rank"] == ranking.anomaly_score.rank(method="min", ascending=False)
    ).all()
    assert counts.most_common(1)[0][0] in set(ranking.voter_id[ranking["rank"] <= 5])


def test_linkage_ignores_coincidental_matches(spark):
    rng = random.Random(0)

    def make_random_voter(index):
        # Given names and birth dates have low cardinality, so hundreds of pairs share both.
        name = f"{rng.choice('abcdefghij') * 5} {rng.getrandbits(64):x}"
        birth_date = date(1980, 1, 1) + timedelta(days=rng.randrange(300))
        return voter(
            f"v{index}",
            voter_name=name,
            date_of_birth=birth_date,
            email=f"{rng.getrandbits(64):x}@post.example",
        )

    people = [make_random_voter(i) for i in range(2000)]
    duplicates = [
        person | {"voter_id": f"{person['voter_id']} again", "email": None}
        for person in people[:20]
    ]
    matches = match_records(
        make_dataframe(spark, VOTERS_SCHEMA, people + duplicates),
        make_dataframe(spark, RESPONSES_SCHEMA, []),
    )
    assert tuples(matches, "voter_id_b") == sorted(
        (person["voter_id"],) for person in duplicates
    )


def test_linkage_matches_typos_at_any_address_block_size_and_assigns_person_id(spark):
    rng, people = random.Random(0), []
    for resident_count in (32, 33, 5000):
        address = {
            "address_street": f"{rng.getrandbits(64):x} road",
            "address_postcode": "1",
        }
        for i in range(resident_count - 2):
            name = f"{rng.getrandbits(40):x} {rng.getrandbits(40):x}"
            birth_date = date.fromordinal(rng.randint(700_000, 730_000))
            people.append(
                voter(
                    f"{resident_count}-{i}",
                    voter_name=name,
                    date_of_birth=birth_date,
                    email=name,
                    **address,
                )
            )
        surname = f"{rng.getrandbits(40):x}"
        year = 1900 + resident_count % 31 * 11
        for id_, given_name, day in (
            ("a", "jonathan peter", 1),
            ("b", "jonathon peter", 2),
        ):
            details = {
                "date_of_birth": date(year, 5, day),
                "email": f"{surname}{day}@post.example",
            }
            people.append(
                voter(
                    f"{resident_count}{id_}",
                    voter_name=f"{given_name} {surname}",
                    **details,
                    **address,
                )
            )
    people.append(people[-1] | {"voter_id": "5000c"})
    people.append(
        people[-1] | {"voter_id": "5000d", "voter_name": f"jonathon pete {surname}"}
    )

    matches = match_records(
        make_dataframe(spark, VOTERS_SCHEMA, people),
        make_dataframe(spark, RESPONSES_SCHEMA, []),
    )
    assert tuples(matches, "voter_id_a", "voter_id_b", "given_name", "person_id") == [
        ("32a", "32b", "close", "32a"),
        ("33a", "33b", "close", "33a"),
        ("5000a", "5000b", "close", "5000a"),
        ("5000a", "5000d", "close", "5000a"),
        ("5000b", "5000c", "same", "5000a"),
        ("5000b", "5000d", "close", "5000a"),
    ]


def test_linkage_matches_typos_and_address_changes_but_not_household_members(spark):
    rng = random.Random(0)

    def make_word():
        return "".join(rng.choices("abcdefghijklmnop", k=7))

    def make_contact_details():
        return {
            "address_street": make_word(),
            "address_postcode": make_word(),
            "phone_number": str(rng.getrandbits(40)),
        }

    # Synthetic two-person households whose members share a surname, address and phone number.
    people = []
    for household in range(400):
        surname = make_word()
        contact_details = make_contact_details()
        for member in "ab":
            birth_date = date(1950, 1, 1) + timedelta(days=rng.randrange(18_000))
            personal_details = {
                "voter_name": f"{make_word()} {surname}",
                "date_of_birth": birth_date,
                "email": f"{make_word()}@post.example",
            }
            people.append(
                voter(f"{household}{member}", **personal_details, **contact_details)
            )
    misspelt = [
        person | {"voter_name": f"x{person['voter_name']}", "email": None}
        for person in people[:40]
    ]
    moved = [person | make_contact_details() for person in people[40:80]]
    duplicates = [
        person | {"voter_id": f"{person['voter_id']} again"}
        for person in misspelt + moved + people[80:90]
    ]
    first_name, last_name = people[90]["voter_name"].upper().split()
    details = {
        "name": {"first": first_name, "last": last_name},
        "dob": {"date": str(people[90]["date_of_birth"])},
    }
    applications = [response(1, "45a again", **details), response(2, "45a", **details)]

    matches = match_records(
        make_dataframe(spark, VOTERS_SCHEMA, people + duplicates),
        make_dataframe(spark, RESPONSES_SCHEMA, applications),
    )
    expected = [
        (person["voter_id"], f"{person['voter_id']} again", "roll")
        for person in people[:90]
    ]
    expected.append(("45a", "45a again", "application"))
    assert tuples(matches, "voter_id_a", "voter_id_b", "source_b") == sorted(expected)
