"""Generate candidate pairs of shingle sets for verification, using prefix filtering.

The sets come from ``prefixes.build_prefix_sets``, each with a unique ``node``. A shingle's *posting list* holds its
entries from all prefixes. A pair must co-occur in at least as many posting lists as its lower ``matches`` threshold.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from hustings.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    chunk_slices,
    ranges,
    run_offsets,
)
from hustings.llm.prefixes import Numbers, Similarity
from hustings.operators.joins import salted_join
from hustings.sources.scratch import materialize

_CELL_ENTRIES = 1 << 14
_COMPARISONS_PER_STEP = 1 << 18
_ENTRY_COLUMNS = ["shingle", "node", "size", "matches", "position"]


def leader_candidates(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return at most one candidate per set: the most frequent leader (highest ``typicality``) of its posting lists."""
    index = _build_prefix_index(sets)
    leader = max_by(struct(*_ENTRY_COLUMNS), struct("typicality", "node")).alias("b")
    joined = index.select("shingle", struct(*_ENTRY_COLUMNS).alias("a")).join(
        index.groupBy("shingle").agg(leader), "shingle"
    )
    a = col("a")
    b = col("b")
    min_matches = least("a.matches", "b.matches")
    pairs = (
        joined.filter(
            (a["node"] != b["node"]) & _is_prefix_match(a, b, min_matches, similarity)
        )
        .groupBy(
            a["node"].alias("node"),
            b["node"].alias("other"),
            min_matches.alias("asked"),
        )
        .count()
        .filter(col("count") >= col("asked"))
    )
    return pairs.groupBy("node").agg(
        max_by("other", struct("count", "other")).alias("other")
    )


def cross_component_candidates(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return all candidate pairs whose sets differ in ``component``. ``weight`` measures a component's size.

    Posting lists that span multiple components are partitioned into cells by set. Each entry probes every cell where a
    larger component has its shingle. All matches for a pair are thus counted in one task, which emits only candidates.
    """
    index = _build_prefix_index(sets)
    component_rank = struct("weight", "component")
    shingle_stats = index.groupBy("shingle").agg(
        F.max(component_rank), F.min(component_rank), count("*")
    )
    shared_shingles = shingle_stats.toDF("shingle", "top", "bottom", "length").filter(
        col("bottom") < col("top")
    )
    entries = materialize(
        index.select(*_ENTRY_COLUMNS, "weight", "component").join(
            shared_shingles, "shingle"
        )
    )
    build_side = entries.select(*_ENTRY_COLUMNS, "weight", "component").join(
        _assign_cells(entries), "node"
    )
    cell_index = build_side.groupBy("shingle", "cell").agg(
        F.max(component_rank).alias("top"), F.min("size").alias("smallest")
    )
    may_match = similarity.in_prefix(
        *map(col, ("size", "position", "smallest", "matches"))
    )
    probe_side = (
        build_side.drop("cell")
        .join(cell_index, "shingle")
        .filter((component_rank < col("top")) & may_match)
    )
    cell_entries = build_side.withColumn("is_visitor", lit(False)).unionByName(
        probe_side.select(*build_side.columns, lit(True).alias("is_visitor"))
    )
    prefixes = cell_entries.groupBy(
        "cell", "is_visitor", "node", "size", "matches", "weight", "component"
    ).agg(collect_list(struct("shingle", "position")).alias("entries"))
    sorted_prefixes = prefixes.repartition("cell").sortWithinPartitions(
        "cell", "is_visitor"
    )
    return sorted_prefixes.mapInArrow(
        lambda batches: _search_cells(batches, similarity), "node long, other long"
    )


def _build_prefix_index(sets: DataFrame) -> DataFrame:
    """Explode each prefix into one row per ``shingle``, with its ``position`` in the set."""
    entries = sets.select("*", posexplode("prefix").alias("position", "shingle"))
    return entries.withColumn("position", col("unshared") + col("position"))


def _is_prefix_match(
    a: Column | dict, b: Column | dict, min_matches: Numbers, similarity: Similarity
) -> Numbers:
    """Check whether two entries of a posting list both fall within the prefixes required by their set sizes."""
    in_a_prefix = similarity.in_prefix(a["size"], a["position"], b["size"], min_matches)
    return in_a_prefix & similarity.in_prefix(
        b["size"], b["position"], a["size"], min_matches
    )


def _assign_cells(entries: DataFrame) -> DataFrame:
    """Assign each set a ``cell``, colocating where possible sets whose longest posting lists share a top component."""
    top_component = max_by("top.component", struct("length", "shingle")).alias("family")
    node_groups = materialize(
        entries.groupBy("node").agg(top_component, count("*").alias("entries"))
    )
    tile_counts = node_groups.groupBy("family").agg(
        ceil(F.sum("entries") / _CELL_ENTRIES).alias("tiles")
    )
    tile_hash = xxhash64("family", pmod(xxhash64("node"), "tiles"))
    cell = pmod(tile_hash, lit(entries.count() // _CELL_ENTRIES + 1)).alias("cell")
    return materialize(
        salted_join(node_groups, tile_counts, ["family"], spread_by="node").select(
            "node", cell
        )
    )


def _search_cells(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Buffer each cell's build side, which is sorted first, then stream a probe side of any size against it."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            run_offsets(
                np.asarray(batch["cell"]), np.asarray(batch["is_visitor"])
            ).tolist()
        )
    )
    build_side: dict[str, np.ndarray] = {}
    for (_, is_probe), chunks in groupby(
        runs, lambda chunk: (chunk["cell"][0], chunk["is_visitor"][0].as_py())
    ):
        if is_probe:
            for chunk in chunks:
                yield from _count_matches(*_entries(chunk), build_side, similarity)
        else:
            entries, _ = _entries(pa.concat_batches(chunks))
            build_side = _take(entries, np.argsort(entries["shingle"]))


def _entries(sets: pa.RecordBatch) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the entries of ``sets`` as flat columns, including each entry's parent ``row``, and the set offsets."""
    offsets = lengths_to_offsets(sets["entries"].value_lengths().to_numpy())
    flat = sets["entries"].flatten()
    row_ids = segment_ids(offsets)
    columns = {
        name: sets[name].to_numpy()[row_ids]
        for name in ("node", "size", "matches", "weight", "component")
    }
    return (
        columns
        | {name: flat.field(name).to_numpy() for name in ("shingle", "position")}
        | {"row": row_ids},
        offsets,
    )


def _take(entries: dict[str, np.ndarray], indices: np.ndarray) -> dict[str, np.ndarray]:
    return {name: values[indices] for name, values in entries.items()}


def _count_matches(
    probe_side: dict[str, np.ndarray],
    offsets: np.ndarray,
    build_side: dict[str, np.ndarray],
    similarity: Similarity,
) -> Iterator[pa.RecordBatch]:
    """Pair probe sets with build sets of larger components whose prefix overlap meets the pair's lower threshold."""
    starts = np.searchsorted(build_side["shingle"], probe_side["shingle"])
    lengths = (
        np.searchsorted(build_side["shingle"], probe_side["shingle"], "right") - starts
    )
    for chunk in chunk_slices(
        lengths_to_offsets(lengths)[offsets], _COMPARISONS_PER_STEP
    ):
        probe_idx = np.arange(offsets[chunk.start], offsets[chunk.stop])
        a = _take(probe_side, np.repeat(probe_idx, lengths[probe_idx]))
        b = _take(build_side, ranges(starts[probe_idx], lengths[probe_idx]))
        min_matches = np.minimum(a["matches"], b["matches"])
        is_larger = np.where(
            a["weight"] == b["weight"],
            a["component"] < b["component"],
            a["weight"] < b["weight"],
        )
        match_idx = np.flatnonzero(
            is_larger & _is_prefix_match(a, b, min_matches, similarity)
        )
        _, pair_idx, counts = np.unique(
            a["row"][match_idx] << 32 | b["row"][match_idx],
            return_index=True,
            return_counts=True,
        )
        candidate_idx = match_idx[pair_idx[counts >= min_matches[match_idx[pair_idx]]]]
        yield pa.record_batch(
            {"node": a["node"][candidate_idx], "other": b["node"][candidate_idx]}
        )
