import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hustings.llm.blocks import TextBlocks
from hustings.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from hustings.llm.prefixes import Similarity, choose_required_matches
from hustings.llm.queries import near_duplicates
from tests.comparison import tuples
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def reference_jaccard_groups(rows, similarity=Similarity()):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        return {b" ".join(words[start : start + similarity.words]) for start in starts}

    shingle_sets, labels = [get_shingles(row[1]) for row in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and labels[a] != labels[b]
            and overlap >= similarity.threshold * len(shingle_sets[a] | shingle_sets[b])
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for row, shingles, label in zip(rows, shingle_sets, labels):
        ids = [
            other[0] for other, other_label in zip(rows, labels) if other_label == label
        ]
        yield row[0], len(shingles), min(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        ), len(ids)


def assert_groups_match_reference(spark, rows, similarity=Similarity(), **options):
    actual = near_duplicate_groups(documents(spark, rows), similarity, **options)
    assert tuples(actual) == sort_rows(reference_jaccard_groups(rows, similarity))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [
        (3, " ".join(words[:13])),
        (2, " ".join(words[:16])),
        (1, "\n".join(words[:20]).upper()),
    ]
    rows += [(4, " ".join(words[:26])), (5, "É b"), (6, "é b"), (7, "é  B ")]
    actual = tuples(
        near_duplicate_groups(documents(spark, rows)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == [
        (1, 16, 1),
        (2, 12, 1),
        (3, 9, 1),
        (4, 22, 4),
        (5, 1, 5),
        (6, 1, 6),
        (7, 1, 6),
    ]


@pytest.mark.usefixtures("large_table_plans")
def test_edge_cases_and_large_cluster_near_threshold_match_reference(spark):
    original = generate_text(5, 120)
    boilerplate = generate_text(6, 30)
    rows = make_edge_case_rows() + [
        (doc_id, replace_random_words(original, doc_id, doc_id % 6))
        for doc_id in range(100, 450)
    ]
    rows += [(doc_id, boilerplate) for doc_id in range(500, 700)]
    rows += [
        (doc_id, f"{boilerplate} {generate_text(doc_id, doc_id % 20)}")
        for doc_id in range(700, 760)
    ]
    assert_groups_match_reference(spark, rows, block_bytes=60_000)


@pytest.mark.parametrize(
    "similarity",
    [Similarity(1, Fraction(3, 4)), Similarity(2, Fraction(1, 2), max_matches=3)],
)
def test_dense_random_overlaps_match_reference(spark, similarity):
    rng = random.Random(0)
    alphabet = "abcdefghijklmnopqrst"[: 20 // similarity.words**2]
    rows = [
        (doc_id, " ".join(rng.choices(alphabet, k=rng.randrange(18))))
        for doc_id in range(400)
    ]
    assert_groups_match_reference(spark, rows, similarity, block_bytes=4000)


def test_prefix_is_extended_only_while_it_reduces_cost():
    all_rare = [40, 41, 42, 43]
    rare_then_frequent = [40, 41, 9000, 18_000]
    single_shingle = [1, 1, 1, 1]
    entries = np.array([all_rare, rare_then_frequent, single_shingle])
    assert choose_required_matches(
        entries, np.array([400, 400, 1]), np.array([300, 300, 1])
    ).tolist() == [4, 2, 1]


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = make_edge_case_rows() + [(20, generate_text(20, 50), "a")] * 3
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert not Counter(tuples(deduplicated_df)) - Counter(tuples(docs))
    assert [doc_id for (doc_id,) in tuples(deduplicated_df, "doc_id")] == [
        -8,
        1,
        2,
        3,
        4,
        6,
        6,
        9,
        20,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert tuples(near_duplicate_groups(documents(spark, []))) == []


def test_heavily_duplicated_text_does_not_skew_blocks(spark):
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 3 else 0, 20))
        for doc_id in range(3000)
    ]
    blocks = TextBlocks(documents(spark, rows), block_bytes=20_000)
    sizes = [
        size
        for (size,) in tuples(
            blocks.map(lambda block: pa.table({"n": [len(block.rows)]}), "n long")
        )
    ]
    assert sum(sizes) == 3000 and max(sizes) < 2 * 3000 / blocks.count < 500


def test_query_matches_brute_force(spark, sample_dir):
    expected = reference_jaccard_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert tuples(near_duplicates(spark, sample_dir)) == sort_rows(expected)
