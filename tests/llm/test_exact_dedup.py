import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from hustings.llm.exact_dedup import drop_copies, mark_exact_duplicates, misra_gries
from hustings.llm.queries import exact_copies
from tests.comparison import assert_matches_sql, physical_plan, tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    make_edge_case_rows,
    table,
)


def reference_mark_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def make_duplicate_heavy_rows():
    hot_key_rows = [(doc_id, "hot") for doc_id in range(100, 300)] + [(299, "hot")] * 3
    return (
        make_edge_case_rows()
        + hot_key_rows
        + [(doc_id, f"text {doc_id % 150}") for doc_id in range(300, 600)]
    )


@pytest.mark.parametrize("counters", [4, 4096])
def test_marks_duplicates_of_both_frequent_and_rare_texts(spark, counters):
    rows = make_duplicate_heavy_rows()
    assert tuples(mark_exact_duplicates(documents(spark, rows), counters)) == sort_rows(
        reference_mark_duplicates(rows)
    )


@pytest.mark.parametrize("counters", [4, 4096])
def test_deduplication_keeps_one_complete_row_per_text(spark, counters):
    docs = documents(spark, make_duplicate_heavy_rows())
    deduplicated_df = drop_copies(docs, counters)
    assert deduplicated_df.columns == docs.columns
    assert tuples(deduplicated_df, "doc_id") == sort_rows(
        (row[0],)
        for row in reference_mark_duplicates(make_duplicate_heavy_rows())
        if row[3]
    )
    assert set(tuples(deduplicated_df, *CONFLICTING_COLUMN_NAMES)) == {
        tuple(f"own {name}" for name in CONFLICTING_COLUMN_NAMES)
    }


def test_merged_misra_gries_summaries_keep_heavy_hitters_within_error_bound(spark):
    keys = [1] * 700 + [2] * 510 + [3] * 100 + list(range(10, 700))
    random.Random(0).shuffle(keys)
    keys_df = table(
        spark, pa.schema({"row": pa.int64(), "key": pa.int64()}), enumerate(keys)
    )
    summary = dict(tuples(misra_gries(keys_df, len(keys), counters=3)))
    counts = Counter(keys)
    assert {1, 2} <= summary.keys() and len(summary) <= 3
    assert all(
        counts[key] - len(keys) / 4 <= weight <= counts[key]
        for key, weight in summary.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        tuples(mark_exact_duplicates(documents(spark, [])))
        == tuples(drop_copies(documents(spark, [])))
        == []
    )


def test_query_matches_sql_without_python_udfs(spark, sample_dir):
    result = exact_copies(spark, sample_dir)
    assert "Python" not in physical_plan(result)
    assert_matches_sql(result, sample_dir, "exact_copies")
