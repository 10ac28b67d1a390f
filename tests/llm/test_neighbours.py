import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hustings.llm.hilbert import hilbert_keys
from hustings.llm.neighbours import Search, nearest_neighbours
from hustings.llm.queries import embedding_neighbours
from tests.comparison import tuples
from tests.llm.corpus import read_sample_rows, table

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def recall(results, rows, every):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    hits = []
    for query_id, query in zip(ids[ids % every == 0], vectors[ids % every == 0]):
        distances = dict(zip(ids.tolist(), np.linalg.norm(vectors - query, axis=1)))
        exact_ids = sorted(
            distances.keys() - {query_id},
            key=lambda vec_id: (distances[vec_id], vec_id),
        )[:10]
        _, ranks, neighbour_ids, scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and query_id not in neighbour_ids
        assert scores == pytest.approx(
            [distances[vec_id] for vec_id in neighbour_ids], rel=1e-12
        )
        assert list(zip(scores, neighbour_ids)) == sorted(
            set(zip(scores, neighbour_ids))
        )
        hits += [vec_id in neighbour_ids for vec_id in exact_ids]
    return np.mean(hits)


@pytest.mark.parametrize(("axes", "bits"), [(1, 5), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert np.all(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1)


def test_embedding_neighbours_recall_is_at_least_90_percent(spark, large_dir):
    rows = read_sample_rows(large_dir, "embeddings", "vec_id", "embedding")
    assert (
        recall(tuples(embedding_neighbours(spark, large_dir)), rows, every=100) >= 0.9
    )


def test_window_fitted_on_query_sample_maintains_recall_on_skewed_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 24))[rng.integers(0, 60, 6000)] + 0.3 * rng.normal(
        size=(6000, 24)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, rows)
    neighbours_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 20 = 0"),
        Search(curves=6, min_window=11, fit_queries=60),
    )
    assert recall(tuples(neighbours_df), rows, every=20) >= 0.9


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (5, [1, 2]),
        (4, [1, -2]),
        (3, [1]),
        (6, [9, 0]),
        (6, [4, 4]),
        (None, [1, 0]),
    ]
    rows += enumerate(
        [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]], start=10
    )
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, rows).withColumns(
        {"score": lit("own"), "point": lit("own")}
    )
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert tuples(neighbours_df) == [
        (0, 1, 3, 0.0),
        (0, 2, 4, 2.0),
        (0, 3, 5, 2.0),
        (0, 4, 6, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_no_candidates(spark, rows):
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, rows)
    neighbours_df = nearest_neighbours(embeddings_df, embeddings_df)
    assert (
        neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
        and tuples(neighbours_df) == []
    )
