"""Tests that splitting a hot key redistributes rows across partitions without changing results."""

import random
from bisect import bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from hustings.operators.joins import (
    broadcast_if_small,
    prefilter_for_join,
    salted_join,
    tiled_join,
)
from hustings.operators.ordered import OrderedGroups
from hustings.operators.skew import range_bucket_index
from hustings.schemas import BIGINT, TEXT, struct
from hustings.session import session_settings
from tests.builders import make_dataframe
from tests.comparison import physical_plan, tuples

pytestmark = pytest.mark.usefixtures("large_table_plans")

EVENTS_SCHEMA = struct(key=TEXT, seq=BIGINT, name=TEXT, value=BIGINT)


def make_skewed_events(count, seed=0):
    """Generate events where about a third have the key ``hot`` and a sixth have a null key."""
    rng = random.Random(seed)
    return [
        {
            "key": rng.choice(
                ["hot", "hot", None, *(f"k{rng.randrange(400)}" for _ in range(3))]
            ),
            "seq": seq,
            "name": f"{rng.choice('aZé𝒳ｚ')}{seq}",
            "value": rng.choice([None, rng.randint(-999, 999)]),
        }
        for seq in rng.sample(range(-(2**62), 2**62 - 1), count)
    ]


def largest_partition_share(spark, build_df):
    """Return the largest partition's fraction of non-null ``out`` rows, with AQE off to preserve shuffle partitions."""
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        partition_sizes = [
            size
            for (size,) in tuples(
                build_df().groupBy(spark_partition_id()).agg(F.count("out")),
                "count(out)",
            )
        ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("cut_count", [0, 1, 2, 7, 8])
def test_range_bucket_index_matches_bisect_right(spark, cut_count):
    boundaries = list(range(0, 3 * cut_count, 3))
    actual = tuples(
        spark.range(-2, 30).select("id", range_bucket_index(col("id"), boundaries))
    )
    assert actual == [
        (value, bisect_right(boundaries, value)) for value in range(-2, 30)
    ]


@pytest.mark.parametrize(
    ("keys", "order"), [(["key"], "seq"), (["key"], "name"), ([], "seq")]
)
def test_running_aggregates_match_sequential_reference(spark, keys, order):
    events = make_skewed_events(3000)
    values_by_group, expected = defaultdict(list), []
    for event in sorted(events, key=lambda event: event[order]):
        preceding_values = values_by_group[tuple(event[key] for key in keys)]
        non_null_values = [value for value in preceding_values if value is not None]
        expected.append(
            (
                event["seq"],
                max(non_null_values, default=None),
                sum(non_null_values),
                len(preceding_values),
            )
        )
        preceding_values.append(event["value"])

    groups = OrderedGroups(make_dataframe(spark, EVENTS_SCHEMA, events), keys, order)
    result_df = (
        groups.max_before("high", col("value"))
        .sum_before("sum", col("value"))
        .count_before("rows")
        .rows()
    )
    assert tuples(result_df, "seq", "high", "sum", "rows") == sorted(expected)


def test_running_aggregates_spread_hot_key_across_partitions(spark):
    events_df = make_dataframe(spark, EVENTS_SCHEMA, make_skewed_events(6000))

    def compute_running_max():
        return (
            OrderedGroups(events_df, ["key"], "seq")
            .max_before("out", col("seq"))
            .rows()
        )

    assert largest_partition_share(spark, compute_running_max) < 0.1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(spark, how):
    events_df = make_dataframe(spark, EVENTS_SCHEMA, make_skewed_events(3000))
    rows = [
        {"key": key, "detail": i}
        for i, key in enumerate(["hot", "hot", None, "k1", "absent"])
    ]
    lookup_df = make_dataframe(spark, struct(key=TEXT, detail=BIGINT), rows)
    assert tuples(salted_join(events_df, lookup_df, ["key"], how)) == tuples(
        events_df.join(lookup_df, "key", how)
    )


def test_salted_join_rejects_mismatched_key_types(spark):
    events_df = spark.range(500).select(col("id").alias("seq"), lit(1).alias("key"))
    with pytest.raises(TypeError, match="same types"):
        salted_join(events_df, spark.range(3).toDF("key"), ["key"])


def test_salted_join_spreads_hot_key_across_partitions(spark):
    events_df = make_dataframe(spark, EVENTS_SCHEMA, make_skewed_events(6000))
    lookup_df = events_df.groupBy("key").agg(F.count("*").alias("out"))
    assert (
        largest_partition_share(spark, lambda: events_df.join(lookup_df, "key")) > 0.3
    )
    assert (
        largest_partition_share(
            spark, lambda: salted_join(events_df, lookup_df, ["key"])
        )
        < 0.1
    )


def test_tiled_join_matches_standard_join_and_spreads_pairs_across_partitions(spark):
    left_df = make_dataframe(spark, EVENTS_SCHEMA, make_skewed_events(600)).select(
        "key", "seq"
    )
    right_df = make_dataframe(
        spark, EVENTS_SCHEMA, make_skewed_events(600, seed=1)
    ).select("key", col("seq").alias("out"))
    assert tuples(tiled_join(left_df, right_df, ["key"], "seq", "out")) == tuples(
        left_df.join(right_df, "key")
    )
    assert (
        largest_partition_share(
            spark, lambda: tiled_join(left_df, right_df, ["key"], "seq", "out")
        )
        < 0.2
    )


def test_broadcasts_only_small_tables(spark):
    facts_df = spark.range(10**12)
    assert "BroadcastHashJoin" in physical_plan(
        facts_df.join(broadcast_if_small(spark.range(12)), "id")
    )
    assert "Broadcast" not in physical_plan(
        facts_df.join(broadcast_if_small(spark.range(10**9)), "id")
    )


def test_small_batch_prefilters_large_table_without_shuffle(spark):
    large_df = spark.range(10**12)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        plan = physical_plan(prefilter_for_join(large_df, spark.range(100), ["id"]))
        assert "BroadcastHashJoin LeftSemi" in plan and "hashpartitioning" not in plan
        assert prefilter_for_join(large_df, spark.range(10**9), ["id"]) is large_df
