"""Check that each estimate is within its stated error bound of the exact result."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, regexp_replace, when

from hustings.operators.ballots import assign_uniform
from hustings.plans.estimates.ballot_traffic import (
    DELAY_QUANTILES,
    approx_already_voted_screen,
    approx_delivery_delay_quantiles,
    approx_heavy_ballot_senders,
    find_heavy_hitters,
)
from hustings.plans.estimates.distinct_voters import (
    approx_cumulative_voters,
    approx_voters_by_state,
    estimate_cumulative_senders,
    hourly_sketches_table,
    sketch_senders,
    estimate_voters_by_state,
)
from hustings.plans.estimates.sampling import quick_count, estimate_vote_shares
from hustings.schemas import CANDIDATES_SCHEMA
from hustings.session import session_settings
from hustings.sources.datasets import scan_table
from hustings.sql_text import load_sql
from tests.builders import candidate, make_dataframe, read_rows
from tests.comparison import run_sql, tuples


@pytest.fixture(params=["large_dir", "unruly_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_distinct_ballots(data_dir):
    return {row["seq"]: row for row in read_rows(data_dir, "ballots")}.values()


def get_received_hour(row):
    return row["received_at"].replace(minute=0, second=0, microsecond=0)


def approx_count(count):
    return pytest.approx(count, rel=0.03, abs=1)


def test_voters_by_state(spark, data_dir):
    senders = defaultdict(list)
    for row in run_sql(data_dir, load_sql("decoded_votes")).to_pylist():
        if row["reason"] is None and row["voter_id"] is not None:
            senders["state", row["address_state"]].append(row["voter_id"])
            senders["all", None].append(row["voter_id"])
    actual = {
        row[:2]: row[2:] for row in tuples(approx_voters_by_state(spark, data_dir))
    }
    assert actual == {
        group: (len(ids), approx_count(len(set(ids)))) for group, ids in senders.items()
    }


def test_estimate_is_invariant_to_duplicates_order_and_partitioning(spark, large_dir):
    messages = scan_table(spark, large_dir, "vote_messages")
    columns = ["level", "state", "approx_voters"]
    single_state = messages.withColumn(
        "payload", regexp_replace("payload", 'state"', 'region"').cast("binary")
    )
    shuffled_with_duplicates = single_state.union(
        single_state.sample(0.5, seed=1)
    ).repartition(5)
    assert tuples(
        estimate_voters_by_state(shuffled_with_duplicates), *columns
    ) == tuples(estimate_voters_by_state(single_state), *columns)


def test_cumulative_senders(spark, data_dir):
    senders_by_hour = defaultdict(set)
    cumulative_senders = set()
    expected = []
    for row in read_distinct_ballots(data_dir):
        if row["voter_id"]:
            senders_by_hour[get_received_hour(row)].add(row["voter_id"])
    for hour in sorted(senders_by_hour):
        cumulative_senders |= senders_by_hour[hour]
        expected.append(
            (
                hour,
                approx_count(len(senders_by_hour[hour])),
                approx_count(len(cumulative_senders)),
            )
        )
    assert tuples(approx_cumulative_voters(spark, data_dir)) == expected


def test_sketches_support_overlapping_batches(spark, store, unruly_dir):
    ballots = scan_table(spark, unruly_dir, "ballots")
    sketch_senders(store, ballots.filter("seq < 3000"))
    sketch_senders(store, ballots.filter("seq > 1000"))
    incremental = estimate_cumulative_senders(hourly_sketches_table(store).read())
    assert tuples(incremental) == tuples(approx_cumulative_voters(spark, unruly_dir))


def test_delay_quantiles(spark, data_dir):
    delays_by_hour = defaultdict(list)
    for row in read_distinct_ballots(data_dir):
        if row["voting_time"]:
            delays_by_hour[get_received_hour(row)].append(
                (row["received_at"] - row["voting_time"]).total_seconds()
            )
    actual = tuples(approx_delivery_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (hour, len(delays_by_hour[hour])) for hour in sorted(delays_by_hour)
    ]
    for hour, count, *estimates in actual:
        delays = sorted(delays_by_hour[hour])
        for quantile, estimate in zip(DELAY_QUANTILES.values(), estimates):
            low = math.floor((quantile - 0.002) * count) - 1
            high = math.ceil((quantile + 0.002) * count)
            assert delays[max(low, 0)] <= estimate <= delays[min(high, count - 1)]


def test_heavy_hitters(spark, data_dir):
    counts = Counter(
        row["voter_id"]
        for row in read_rows(data_dir, "ballots")
        if row["voter_id"] is not None
    )
    total = counts.total()
    actual = tuples(approx_heavy_ballot_senders(spark, data_dir))
    assert {id_ for id_, count in counts.items() if count >= 0.005 * total} <= {
        id_ for id_, _, _ in actual
    }
    assert all(
        row_count == total and 0 <= estimate - counts[id_] <= 0.0003 * total
        for id_, estimate, row_count in actual
    )


@pytest.mark.parametrize("coalescing", ["true", "false"])
def test_detects_heavy_hitter_at_exact_threshold_among_infrequent_senders(
    spark, coalescing
):
    row_id = col("id")
    sender = (
        when(row_id % 200 == 0, "at it")
        .when(row_id % 260 == 1, "below")
        .otherwise(row_id.cast("string"))
    )
    ballots = spark.range(400_000, numPartitions=7).select(sender.alias("voter_id"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalescing}
    ):
        assert tuples(find_heavy_hitters(ballots), "voter_id") == [("at it",)]


def test_already_voted_screen_has_no_false_negatives(spark, data_dir):
    voted = {row["voter_id"] for row in read_rows(data_dir, "votes")}
    ballot_counts = Counter(
        row["voter_id"]
        for row in read_distinct_ballots(data_dir)
        if row["voter_id"] is not None
    )
    actual = tuples(approx_already_voted_screen(spark, data_dir))
    flagged = {id_ for id_, _, maybe_voted in actual if maybe_voted}
    assert [row[:2] for row in actual] == sorted(ballot_counts.items())
    assert voted & ballot_counts.keys() <= flagged
    assert len(flagged - voted) <= 1 + 0.005 * len(ballot_counts.keys() - voted)


def test_quick_count(spark, data_dir):
    roster = {row["candidate_id"] for row in read_rows(data_dir, "candidates")}
    vote_counts = Counter(
        row["candidate_id"]
        for row in read_rows(data_dir, "votes")
        if row["candidate_id"] in roster
    )
    actual = tuples(quick_count(spark, data_dir))
    sample_size = sum(row[2] for row in actual)
    assert [row[:2] for row in actual] == [(id_, sample_size) for id_ in sorted(roster)]
    assert abs(sample_size - vote_counts.total() / 10) <= 1.5 * math.sqrt(
        vote_counts.total()
    )
    for id_, _, sampled_votes, share, margin in actual:
        assert (
            share
            == sampled_votes / sample_size
            == pytest.approx(
                vote_counts[id_] / vote_counts.total(), abs=2.5 / math.sqrt(sample_size)
            )
        )
        assert margin == pytest.approx(
            1.96 * math.sqrt(share * (1 - share) / sample_size)
        )


def test_sampling_is_independent_of_simulated_vote_assignment(spark):
    candidates = make_dataframe(spark, CANDIDATES_SCHEMA, map(candidate, "ab"))
    votes = assign_uniform(
        spark.range(20_000).selectExpr("string(id) AS voter_id"), "voter_id", candidates
    )
    assert all(
        abs(share - 0.5) < 0.05
        for (share,) in tuples(
            estimate_vote_shares(votes, candidates), "estimated_share"
        )
    )
