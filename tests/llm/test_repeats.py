import hashlib
import os
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from hustings.llm.queries import repeated_passages
from hustings.llm.repeats import remove_repeats
from hustings.llm.suffix_array import permuted_lcp, suffix_array
from tests.comparison import tuples
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def reference_remove_repeats(rows, length=50):
    encoded_docs = [
        (doc_id, np.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    min_rank_by_ngram = {}
    for _, rank, data in sorted(encoded_docs, key=lambda row: -row[1]):
        min_rank_by_ngram.update(
            (data[offset : offset + length], rank)
            for offset in range(len(data) - length + 1)
        )
    for doc_id, rank, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if min_rank_by_ngram[data[offset : offset + length]] < rank:
                duplicate_mask[offset : offset + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], retained_bytes


def assert_removal_matches_reference(spark, rows, length=50, **options):
    result_rows = remove_repeats(documents(spark, rows), length, **options).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(retained_bytes))
        for doc_id, size, spans, retained_bytes in result_rows
    ]
    assert sort_rows(actual) == sort_rows(reference_remove_repeats(rows, length))


@settings(max_examples=300, deadline=None)
@given(
    st.binary(min_size=1) | st.text("\0ab", min_size=1, max_size=60).map(str.encode),
    st.integers(1, 6),
)
@example(b"mississippi", 1)
@example(b"\xff", 40)
def test_suffix_array_and_lcp_match_naive_sort(pattern, repeats):
    text = pattern * repeats
    expected_suffixes = sorted(range(len(text)), key=lambda offset: text[offset:])
    data = np.frombuffer(text, np.uint8)
    suffixes = suffix_array(data)
    assert suffixes.tolist() == expected_suffixes
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise(expected_suffixes)
    ]
    assert permuted_lcp(data, suffixes)[suffixes].tolist() == [0, *expected_lcp]


def test_removal_respects_50_byte_minimum_and_document_boundaries(spark):
    passage = "".join(random.Random(0).choices("abcdefghij", k=50))
    rows = [
        (1, passage[:25]),
        (2, passage[25:]),
        (3, passage),
        (4, f"<{passage[:49]}>"),
        (5, f"[{passage}]{passage}"),
    ]
    assert tuples(remove_repeats(documents(spark, rows)), "doc_id", "kept") == [
        *((doc_id, text.encode()) for doc_id, text in rows[:4]),
        (5, b"[]"),
    ]


@pytest.mark.usefixtures("large_table_plans")
def test_handles_edge_case_rows_and_heavily_duplicated_text_across_blocks(spark):
    shared_passage = generate_text(7, 30)
    rows = make_edge_case_rows() + [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {replace_random_words(shared_passage, doc_id, 1)}",
        )
        for doc_id in range(100, 200)
    ]
    rows += [(doc_id, shared_passage) for doc_id in range(200, 400)]
    rows += [
        (400, "a" * 3000),
        (401, "a" * 70 + "b" + "a" * 50),
        (402, "la " * 900),
        (403, " la" * 40),
    ]
    assert_removal_matches_reference(spark, rows, block_bytes=30_000)


@pytest.mark.parametrize("length", [8, 17])
def test_removes_random_repeats_in_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.randrange(150), "".join(rng.choices("ab", k=rng.randrange(80))))
        for _ in range(200)
    ]
    assert_removal_matches_reference(spark, rows, length, block_bytes=1500)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")], [(1, generate_text(1, 40))]]
)
def test_handles_input_without_repeats(spark, rows):
    assert_removal_matches_reference(spark, rows)


def test_repeated_passages_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_remove_repeats(
            read_sample_rows(sample_dir, "documents", "doc_id", "text")
        )
    ]
    assert tuples(repeated_passages(spark, sample_dir)) == sort_rows(expected)
