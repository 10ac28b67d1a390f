import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from hustings.llm.quality import Ftrl, train_quality_model
from hustings.llm.queries import read_corpus_table, quality_model, quality_scores
from tests.comparison import records, tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def test_ftrl_updates_match_hand_computed_values():
    optimizer = Ftrl(alpha=1, beta=1, l1=0.25, l2=0.5)
    state = np.zeros((2, 3))
    optimizer.update(state, np.array([0, 1]), np.array([2.0, 0.25]), 1)
    assert state.tolist() == [[-1, -0.125, 0], [1, 0.015625, 0]]
    assert optimizer.weights(*state).tolist() == [0.75 / 2.5, 0, 0]

    optimizer.update(state, np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + math.exp(-0.3))
    assert state[:, 0] == pytest.approx(
        [-1 + gradient - (math.hypot(1, gradient) - 1) * 0.3, 1 + gradient**2]
    )


def test_classifies_held_out_documents_accurately(spark, large_dir):
    labels = dict(read_sample_rows(large_dir, "labels", "doc_id", "quality"))
    rows = records(quality_scores(spark, large_dir))
    assert len(rows) == len(read_sample_rows(large_dir, "documents", "doc_id"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        label_matches = [
            row["predicted"] == label
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean(label_matches) >= min_recall


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "quality", expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    )
    weights = quality_model(docs_df, labels_df).weights
    assert np.array_equal(
        weights, quality_model(docs_df.repartition(5), flipped_labels_df).weights
    )
    assert np.mean(weights == 0) > 0.9


def test_handles_edge_case_rows_and_invalid_labels(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, 40), "a") for doc_id in range(100, 160)
    ]
    spam_rows = [
        (doc_id, generate_text(doc_id, 40).upper().replace(" ", "!! "), "a")
        for doc_id in range(200, 230)
    ]
    labels = [(row[0], 1) for row in clean_rows] + [
        (row[0], 0) for row in spam_rows[:20]
    ]
    labels += [
        (None, 0),
        (4, None),
        (9, 7),
        (5, 1),
        (5, 1),
        (6, 0),
        (6, 1),
        (1, 1),
        (999, 0),
    ]
    docs_df = documents(spark, clean_rows + spam_rows + make_edge_case_rows())
    model = train_quality_model(
        docs_df, table(spark, LABELS_SCHEMA, labels), max_examples=70
    )

    scored_rows = tuples(model.score(docs_df), "text", "score")
    scores = dict(scored_rows)
    assert len(scored_rows) == docs_df.count() and len(set(scored_rows)) == len(scores)
    assert 0 < scores[None] == scores[""] == scores[" \t\r\n"] < 1
    assert (
        max(scores[row[1]] for row in spam_rows)
        < 0.7
        < min(scores[row[1]] for row in clean_rows)
    )
    assert tuples(model.keep_good(docs_df)) == [
        row for row in tuples(docs_df) if scores[row[1]] >= 0.7
    ]


def test_model_without_training_examples_keeps_all_documents(spark):
    model = train_quality_model(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert tuples(model.score(documents(spark, []))) == []
    assert model.keep_good(documents(spark, make_edge_case_rows())).count() == len(
        make_edge_case_rows()
    )
