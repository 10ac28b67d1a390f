"""Approximate nearest neighbour search using shifted Hilbert curves.

Each vector and query gets a key on every curve. Spark range-partitions and sorts the keys to assign positions. A
query's candidates are the vectors within a window of its position on any curve. Candidates are reranked by exact
distance within each page of the sort order, and the per-page top-k results are merged.

The required window size depends on the data: narrow for clustered vectors, and a fixed fraction of all rows for
near-random ones. It is therefore calibrated on a sample of queries, whose ground-truth neighbours come from a single
brute-force scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    percentile,
    pmod,
    posexplode_outer,
    sequence,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from hustings.llm.arrays import flatten_list_column, list_column, ranges, run_offsets
from hustings.llm.hilbert import Curves
from hustings.llm.shipping import ship_library
from hustings.operators.ranking import top_per_group
from hustings.sources.scratch import materialize

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_COUNTS_SCHEMA = "point long, is_query boolean, curve int, range int, passed long"
_PAGE_ROWS = 4096
_QUERIES_PER_STEP = 256


@dataclass(frozen=True)
class Search:
    """Settings for a ``k``-nearest-neighbour search over ``curves`` Hilbert curves with ``axes`` dimensions each.

    The curves are fitted on at most ``fit_vectors`` vectors. The window extends at least ``min_window`` positions on
    each side and is widened as needed to reach the target ``recall`` on a sample of ``fit_queries`` queries.
    """

    k: int = 10
    curves: int = 16
    axes: int = 12
    recall: float = 0.96
    min_window: int = 64
    fit_vectors: int = 4096
    fit_queries: int = 128
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: Search = Search()
) -> DataFrame:
    """Return approximate neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (Euclidean distance).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and ties
    are broken by smaller id. Rows are dropped if the id is null or the vector is null, empty, all zeros, or contains a
    null or non-finite value. Short vectors are zero-padded. Duplicate ids count once, at their minimum distance. If
    either input is empty, no rows are returned.
    """
    ship_library(vectors.sparkSession)
    # Among identical vectors, only the lowest k + 1 ids can appear in any result, so drop the rest.
    pruned_vectors = top_per_group(
        _filter_valid_vectors(vectors), ["embedding"], ["vec_id"], config.k + 1
    ).drop("place")
    combined = pruned_vectors.unionByName(
        _filter_valid_vectors(queries).withColumn("is_query", lit(True)),
        allowMissingColumns=True,
    )
    points = materialize(
        combined.fillna({"is_query": False}).withColumn(
            "point", monotonically_increasing_id()
        )
    )
    num_points, num_queries, dim = points.agg(
        count("*"), count_if("is_query"), F.max(size("embedding"))
    ).first()
    num_vectors = num_points - num_queries
    if not num_vectors or not num_queries:
        return _top_k_per_query(
            points.sparkSession.createDataFrame([], _PAIRS_SCHEMA), config.k
        )

    sample = _to_matrix(
        _sample_points(points.filter(~col("is_query")), config.fit_vectors)[
            "embedding"
        ],
        dim,
    )
    positions = _compute_curve_positions(
        points,
        Curves.fit(sample, config.curves, config.axes, config.seed),
        dim,
        num_vectors,
    )
    window = max(
        _window_for_recall(points, positions, dim, config),
        config.min_window,
        config.k + 1,
    )

    def rerank(page: pa.Table) -> pa.Table:
        is_query = page["is_query"].to_numpy()
        return _exact_nearest(
            page.filter(is_query), page.filter(~is_query), dim, config.k
        )

    pages = (
        _assign_pages(positions, window, num_vectors)
        .join(points, "point")
        .select(*points.columns, inline("visits"))
    )
    return _top_k_per_query(
        pages.groupBy("curve", "page", "tile").applyInArrow(rerank, _PAIRS_SCHEMA),
        config.k,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return df.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    ).distinct()


def _sample_points(points: DataFrame, sample_size: int) -> pa.Table:
    return points.orderBy(xxhash64("vec_id", "embedding")).limit(sample_size).toArrow()


def _compute_curve_positions(
    points: DataFrame, curves: Curves, dim: int, num_vectors: int
) -> DataFrame:
    """Compute the ``position`` of each ``point`` on each ``curve``: the number of non-query vectors preceding it."""

    @arrow_udf("array<long>")
    def compute_keys(embeddings: pa.Array) -> pa.Array:
        keys = curves.keys(_to_matrix(embeddings, dim))
        return list_column(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    def count_preceding_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_count = 0
        for batch in batches:
            is_vector = ~batch["is_query"].to_numpy(zero_copy_only=False)
            yield batch.append_column(
                "passed", pa.array(running_count + np.cumsum(is_vector) - is_vector)
            )
            running_count += is_vector.sum()

    sort_cols = ["curve", "key", "tie", "is_query", "vec_id"]
    keyed = points.select(
        "*", xxhash64("embedding").alias("tie"), compute_keys("embedding").alias("keys")
    )
    entries = keyed.select(
        "point",
        "is_query",
        "vec_id",
        "tie",
        posexplode_outer("keys").alias("curve", "key"),
    )
    ordered = entries.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    partitioned = ordered.select(
        "point", "is_query", "curve", spark_partition_id().alias("range")
    )
    local_counts = materialize(
        partitioned.mapInArrow(count_preceding_vectors, _COUNTS_SCHEMA)
    )
    # One row per shuffle partition, which keeps both the unpartitioned window and the broadcast small.
    partition_sizes = local_counts.groupBy("range").agg(
        count_if(~col("is_query")).alias("size")
    )
    offsets = partition_sizes.select(
        "range",
        (F.sum("size").over(Window.orderBy("range")) - col("size")).alias("start"),
    )
    position = col("start") + col("passed") - col("curve").cast("long") * num_vectors
    return local_counts.join(broadcast(offsets), "range").select(
        "point", "is_query", "curve", position.alias("position")
    )


def _window_for_recall(
    points: DataFrame, positions: DataFrame, dim: int, config: Search
) -> int:
    """Return the smallest window that reaches the target recall on the sampled queries."""
    sample_queries = _sample_points(points.filter("is_query"), config.fit_queries)

    def brute_force_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_nearest(
                sample_queries, pa.table(batch), dim, config.k
            ).to_batches()

    candidates = points.filter(~col("is_query")).mapInArrow(
        brute_force_scan, _PAIRS_SCHEMA
    )
    ground_truth = materialize(
        top_per_group(candidates, ["query_id"], ["score", "vec_id"], config.k)
    )

    def get_positions(is_query: bool, id_col: str) -> DataFrame:
        point_ids = points.filter(col("is_query") == is_query).select(
            "point", col("vec_id").alias(id_col)
        )
        matched = positions.join(
            materialize(point_ids.join(broadcast(ground_truth), id_col)), "point"
        )
        return matched.select(
            "query_id", "vec_id", "curve", col("position").alias(f"{id_col}_position")
        )

    pairs = get_positions(True, "query_id").join(
        get_positions(False, "vec_id"), ["query_id", "vec_id", "curve"]
    )
    gap = F.abs(col("query_id_position") - col("vec_id_position"))
    min_gaps = pairs.groupBy("query_id", "vec_id").agg(F.min(gap).alias("gap"))
    return min_gaps.agg(ceil(percentile("gap", config.recall))).first()[0] or 0


def _assign_pages(positions: DataFrame, window: int, num_vectors: int) -> DataFrame:
    """List each point's pages in ``visits``: one per curve for a vector, and all that overlap a query's windows.

    Pages with many queries are split into tiles, each holding all of the page's vectors and a subset of its queries.
    """

    def page_at(offset: Column) -> Column:
        clamped = greatest(
            lit(0), least(lit(num_vectors - 1), col("position") + offset)
        )
        return call_function("div", clamped, lit(min(window, _PAGE_ROWS)))

    radius = col("is_query").cast("long") * window
    assignments = positions.withColumn(
        "page", explode(sequence(page_at(-radius), page_at(radius)))
    )
    tile_counts = (
        assignments.filter("is_query")
        .groupBy("curve", "page")
        .agg(ceil(count("*") / _PAGE_ROWS).alias("tiles"))
    )
    num_tiles = coalesce("tiles", lit(1))
    query_tiles = when(col("is_query"), array(pmod(xxhash64("point"), num_tiles)))
    assignments = assignments.join(
        materialize(tile_counts.filter(col("tiles") > 1)), ["curve", "page"], "left"
    )
    assignments = assignments.withColumn(
        "tile", explode(query_tiles.otherwise(sequence(lit(0), num_tiles - 1)))
    )
    return assignments.groupBy("point").agg(
        collect_list(struct("curve", "page", "tile")).alias("visits")
    )


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    deduped = pairs.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = top_per_group(deduped, ["query_id"], ["score", "vec_id"], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values, offsets = flatten_list_column(embeddings)
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


def _exact_nearest(queries: pa.Table, vectors: pa.Table, dim: int, k: int) -> pa.Table:
    """Return each query's ``k`` nearest ``vectors``, prefiltered by a matrix product with a rounding-error margin."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["embedding"], dim)
    vec_matrix = _to_matrix(vectors["embedding"], dim)
    results = [
        pa.table(
            {"query_id": query_ids[:0], "vec_id": vec_ids[:0], "score": np.zeros(0)}
        )
    ]
    for start in range(
        0, len(query_matrix) if len(vec_matrix) else 0, _QUERIES_PER_STEP
    ):
        batch_ids = query_ids[start : start + _QUERIES_PER_STEP]
        batch = query_matrix[start : start + _QUERIES_PER_STEP]
        sq_norms = (batch**2).sum(axis=1)[:, None] + (vec_matrix**2).sum(axis=1)
        is_not_self = batch_ids[:, None] != vec_ids
        sq_dists = np.where(is_not_self, sq_norms - 2 * batch @ vec_matrix.T, np.inf)
        margin = sq_norms * (dim * 1e-15)
        kth = min(k, len(vec_matrix)) - 1
        upper_bound = np.partition(sq_dists + margin, kth, axis=1)[:, kth, None]
        rows, cols = np.nonzero(is_not_self & (sq_dists - margin <= upper_bound))
        scores = np.sqrt(((batch[rows] - vec_matrix[cols]) ** 2).sum(axis=1))
        top_k = np.lexsort((vec_ids[cols], scores, rows))[
            ranges(0, np.diff(run_offsets(rows))) < k
        ]
        results.append(
            pa.table(
                {
                    "query_id": batch_ids[rows[top_k]],
                    "vec_id": vec_ids[cols[top_k]],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)
