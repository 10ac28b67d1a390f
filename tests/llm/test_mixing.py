import random
from collections import Counter

import pytest

from hustings.llm.mixing import SourceMix
from hustings.llm.queries import source_mix
from tests.comparison import physical_plan, records, tuples
from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows


def reference_mix_targets(source_sizes, budget=1.5):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = budget * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | allocations
        capped_targets |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_on_target(report, rows):
    doc_sizes = {doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows}
    doc_sources = {doc_id: source for doc_id, _, source in rows}
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc_id, source in doc_sources.items():
        source_sizes[source] += doc_sizes[doc_id]
        max_doc_sizes[source] = max(max_doc_sizes[source], doc_sizes[doc_id])
    targets = reference_mix_targets(source_sizes)
    for row in records(report):
        source, size = doc_sources[row["doc_id"]], doc_sizes.pop(row["doc_id"])
        assert (row["size"], row["source_size"]) == (size, source_sizes[source])
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] in (0, size, 2 * size)
        sampled_sizes[source] += row["taken"]
    assert not doc_sizes
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1e-6
        for source, target in targets.items()
    )


def make_skewed_rows(count):
    rng = random.Random(0)
    sources = rng.choices(
        ["Z", "a", "hot", "é", "", None], [1, 10, 60, 15, 2, 12], k=count
    )
    rows = [
        (doc_id, "w w " * rng.randint(0, 3), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (count, None, "silent")]


@pytest.mark.usefixtures("large_table_plans")
def test_large_buckets_are_refined_to_single_document_granularity(spark):
    rows = make_skewed_rows(40_000)
    assert_on_target(SourceMix(documents(spark, rows)).report(), rows)


def test_smaller_budget_mix_is_subset_of_larger_budget_mix(spark):
    budgets = (0.2, 0.9, 5)
    mix = SourceMix(documents(spark, make_skewed_rows(500)), budgets=budgets)
    small, medium, large = (
        Counter(tuples(mix.documents(budget), "doc_id")) for budget in budgets
    )
    assert small and small < medium < large
    assert large == {(doc_id,): 2 for doc_id in range(500)}


def test_edge_case_rows_are_sampled_intact_and_match_report(spark):
    docs = documents(spark, make_edge_case_rows())
    mix = SourceMix(docs)
    assert mix.report().count() == len(make_edge_case_rows())
    assert mix.documents().columns == docs.columns
    assert set(tuples(mix.documents())) <= set(tuples(docs))
    word_count = sum(
        len((text or "").encode().split())
        for (text,) in tuples(mix.documents(), "text")
    )
    assert word_count == sum(
        sampled_size for (sampled_size,) in tuples(mix.report(), "taken")
    )
    assert tuples(SourceMix(docs.repartition(7)).report()) == tuples(mix.report())


def test_empty_input_returns_no_rows(spark):
    mix = SourceMix(documents(spark, []))
    assert tuples(mix.report()) == tuples(mix.documents()) == []


def test_query_meets_all_targets_without_sorting(spark, sample_dir):
    report = source_mix(spark, sample_dir)
    assert "Sort" not in physical_plan(report)
    assert_on_target(
        report, read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    )
