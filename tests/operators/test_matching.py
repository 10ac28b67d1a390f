"""Tests comparing the graph and similarity operators with brute-force reference implementations."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import concat, lit, spark_partition_id

from hustings.operators.blocking import (
    BlockingRule,
    find_candidate_pairs,
    find_similar_records,
)
from hustings.operators.bloom import build_bloom_filter, probe_bloom_filter
from hustings.operators.components import connected_components
from hustings.operators.similarity import find_similar_texts
from hustings.schemas import BIGINT, TEXT, struct
from tests.brute_force import edit_distance, reference_connected_components
from tests.builders import make_dataframe
from tests.comparison import count_shuffled_rows, tuples


@pytest.mark.parametrize("block_size", [2, 50, 10**4, 10**9])
def test_finds_all_similar_texts_regardless_of_segmentation(spark, block_size):
    rng = random.Random(block_size)
    texts = ["a", "ab", "ann lee", "a\U0001f5f3b ab\U0001f5f3 abba baab"]
    while len(texts) < 250:
        text = rng.choice(texts)
        position = rng.randint(0, len(text))
        edited = (
            text[:position]
            + rng.choice(["", "a", "b", "\U0001f5f3"])
            + text[position + rng.randint(0, 1) :]
        )
        if edited and edited not in texts:
            texts.append(edited)
    rows = [{"block": 1, "name": text, "size": block_size} for text in texts] + [
        {"block": 2, "name": "aa", "size": 2}
    ]

    pairs_df = find_similar_texts(
        make_dataframe(spark, struct(block=BIGINT, name=TEXT, size=BIGINT), rows),
        ["block"],
        "name",
        "size",
    )
    distances = (
        (1, a, b, edit_distance(a, b))
        for a, b in combinations(sorted(texts), 2)
        if abs(len(a) - len(b)) <= 2
    )
    assert tuples(pairs_df) == [pair for pair in distances if pair[-1] <= 2]


@pytest.mark.usefixtures("large_table_plans")
def test_connected_components_on_chains_stars_and_random_graphs(spark):
    rng = random.Random(0)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    max_hub_star_edges = [(1999, leaf) for leaf in range(1700, 1999)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    edges = (
        chain_edges
        + max_hub_star_edges
        + random_edges
        + random_edges[:9]
        + [(5000, 5000)]
    )
    rows = [{"a": a, "b": b} for a, b in [*edges, (None, 1)]]

    components_df = connected_components(
        make_dataframe(spark, struct(a=BIGINT, b=BIGINT), rows), "a", "b"
    )
    assert tuples(components_df) == sorted(
        (node, component_id)
        for node, component_id in reference_connected_components(edges).items()
        if node != component_id
    )


def test_blocking_rule_finds_same_pairs_in_large_and_small_blocks(spark):
    rng = random.Random(0)
    hot_key_rows = [
        {"id": record_id, "phone": "switchboard", "name": f"{rng.getrandbits(64):x}"}
        for record_id in range(2000)
    ]
    injected_rows = [
        (phone, name)
        for phone in ("switchboard", "home", None)
        for name in ("jonathan", "jonathon", "ann")
    ]
    injected_rows = [
        {"id": record_id, "phone": phone, "name": name}
        for record_id, (phone, name) in enumerate(injected_rows, 2000)
    ]
    records_df = make_dataframe(
        spark, struct(id=BIGINT, phone=TEXT, name=TEXT), hot_key_rows + injected_rows
    )
    assert tuples(
        find_candidate_pairs(records_df, [BlockingRule(["phone"], close="name")])
    ) == [(2000, 2001), (2003, 2004)]


def test_large_block_pairs_spread_across_partitions_despite_small_row_share(spark):
    duplicate_count = 1500
    records_df = spark.range(200_000).selectExpr(
        "id", f"greatest(id, {duplicate_count - 1}) AS block", "'ann' AS name"
    )
    pairs_df = find_similar_records(records_df, ["block"], "name", "id")
    partition_sizes = [
        count
        for (count,) in tuples(pairs_df.groupBy(spark_partition_id()).count(), "count")
    ]
    assert (
        sum(partition_sizes)
        == pairs_df.filter("a < b").distinct().count()
        == duplicate_count * (duplicate_count - 1) // 2
    )
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("block_size", [2, 1000])
def test_shuffled_row_count_is_bounded_regardless_of_block_size(spark, block_size):
    name_expr = "concat(md5(string(id DIV 2)), id % 2)"
    records_df = spark.range(2000).selectExpr(
        "id", f"id DIV {block_size} AS block", f"{name_expr} AS name"
    )
    pairs_df = find_similar_records(records_df, ["block"], "name", "id")
    assert 0 < count_shuffled_rows(pairs_df) <= 2 * 2000
    assert tuples(pairs_df) == [
        (record_id, record_id + 1, 1) for record_id in range(0, 2000, 2)
    ]


@pytest.mark.usefixtures("large_table_plans")
def test_similar_records_match_brute_force_for_small_large_and_repetitive_blocks(spark):
    rng = random.Random(0)
    # Synthetic names with random typos.
    texts = [
        "",
        "a",
        "ann lee",
        "ann lee",
        "zo\u00eb \U0001f5f3 quixley",
        f"{rng.getrandbits(264):x}",
    ]
    while len(texts) < 150:
        text = rng.choice(texts)
        position = rng.randint(0, len(text))
        texts.append(
            text[:position]
            + rng.choice(["", "a", "w", "\U0001f5f3"])
            + text[position + rng.randint(0, 1) :]
        )
    unrelated_texts = [f"{rng.getrandbits(96):x}" for _ in range(10_000)]
    blocks = {
        "small": texts,
        "large": texts + unrelated_texts,
        "repetitive": texts + ["not yet known"] * 130,
        None: texts,
    }
    rows = [
        {"id": f"{block} {i:05}", "block": block, "name": name}
        for block, names in blocks.items()
        for i, name in enumerate([*names, None, None])
    ]

    pairs_df = find_similar_records(
        make_dataframe(spark, struct(id=TEXT, block=TEXT, name=TEXT), rows),
        ["block"],
        "name",
        "id",
    )
    sorted_indices = sorted(range(len(texts)), key=texts.__getitem__)
    distances = [
        (a, b, edit_distance(texts[a], texts[b]))
        for a, b in combinations(sorted_indices, 2)
    ]
    expected = [
        (block, *pair)
        for block in blocks
        if block
        for pair in distances
        if pair[-1] <= 2
    ]
    expected += [("repetitive", a, b, 0) for a, b in combinations(range(150, 280), 2)]
    assert tuples(pairs_df) == sorted(
        (f"{block} {a:05}", f"{block} {b:05}", distance)
        for block, a, b, distance in expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(120_000).select("id", concat(lit("v"), "id").alias("key"))
    bloom_filter = build_bloom_filter(keys_df.filter("id < 20000"), "key")
    matched_df = probe_bloom_filter(keys_df, bloom_filter, "key", "passed").filter(
        "passed"
    )
    assert matched_df.filter("id < 20000").count() == 20_000
    assert matched_df.filter("id >= 20000").count() < 300
    assert bloom_filter.count() <= 20_000 / 16
