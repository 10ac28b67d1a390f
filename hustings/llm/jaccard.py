"""Near-duplicate detection by Jaccard similarity of word shingles, using an exact join with adaptive prefix filtering.

Two passes avoid all-pairs comparison within large clusters. The first verifies each document against a single leader,
the most representative document in its posting lists. The second runs the full search, but matches each document only
against components larger than its own. A cluster's main component therefore does no probing, yet no edge that could
change a group is missed. Documents outside it still scan their full posting lists, as any exact search requires.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from hustings.llm.blocks import BLOCK_BYTES, TextBlocks
from hustings.llm.candidates import leader_candidates, cross_component_candidates
from hustings.llm.columns import text_or_empty
from hustings.llm.prefixes import Similarity, build_prefix_sets
from hustings.operators.components import connected_components
from hustings.operators.joins import salted_join
from hustings.sources.scratch import materialize, materialized


def near_duplicate_groups(
    docs: DataFrame, config: Similarity = Similarity(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (lowest id in the component) and ``group_size`` per row.

    ASCII letters are lowercased and shingles are compared by 64-bit hash; texts are never truncated. A text shorter
    than the shingle size forms one shingle; a null text or one without words has none and matches nothing. Each row is
    a separate document, even if its id is duplicated. Null ids match normally but are skipped when labelling a group,
    so ``component_id`` is null if all its ids are null. Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_groups(docs, config, block_bytes)
    return members.select(
        "doc_id", "n_shingles", col("head.doc_id").alias("component_id"), "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep the row with the lowest id in each group from ``near_duplicate_groups``, preserving all columns."""
    doc_key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    duplicates = _assign_groups(docs, config, block_bytes).filter(col("group_size") > 1)
    key_counts = duplicates.groupBy(
        struct("doc_id", "text_hash").alias("identity"), "head"
    ).count()
    is_head = col("identity") == col("head")
    duplicate_keys = materialize(
        key_counts.filter(~is_head | (col("count") > 1)).select(
            "identity", is_head.alias("is_head")
        )
    )
    rows = docs.select(doc_key.alias("identity"), struct("*").alias("columns"))
    deduped = rows.join(duplicate_keys, "identity", "left_anti")
    duplicate_heads = duplicate_keys.filter("is_head")
    if not duplicate_heads.isEmpty():
        deduped = deduped.unionByName(
            rows.join(duplicate_heads, "identity", "left_semi").dropDuplicates(
                ["identity"]
            )
        )
    return deduped.select("columns.*")


def _assign_groups(docs: DataFrame, config: Similarity, block_bytes: int) -> DataFrame:
    """Label each row with its group's representative, ``head``: the lowest (``doc_id``, ``text_hash``) pair."""
    prefix_sets = build_prefix_sets(TextBlocks(docs, block_bytes), config)
    with materialized(
        prefix_sets.withColumn("node", monotonically_increasing_id())
    ) as shingle_sets:
        texts = shingle_sets.select(
            "node", "doc_ids", "text_hash", col("size").alias("n_shingles")
        )
        texts = _with_component(texts, _find_components(shingle_sets, config))
        rows = materialize(
            texts.select(
                "component",
                explode("doc_ids").alias("doc_id"),
                "text_hash",
                "n_shingles",
            )
        )
    doc_key = struct("doc_id", "text_hash")
    head = min_by(doc_key, struct(isnull("doc_id"), doc_key)).alias("head")
    groups = (
        rows.filter(col("n_shingles") > 0)
        .groupBy("component")
        .agg(head, count("*").alias("group_size"))
    )
    joined = salted_join(
        rows,
        groups.filter(col("group_size") > 1),
        ["component"],
        "left",
        spread_by="doc_id",
    )
    return joined.withColumns(
        {
            "head": coalesce("head", doc_key),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def _find_components(shingle_sets: DataFrame, config: Similarity) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a lower id."""
    shingle_sets = shingle_sets.filter(col("size") > col("unshared"))
    with materialized(leader_candidates(shingle_sets, config)) as candidates:
        initial_components = connected_components(
            _verify_candidates(candidates, shingle_sets, config), "node", "other"
        )
    component_sizes = initial_components.groupBy("component").agg(
        count("*").alias("weight")
    )
    nodes = _with_component(shingle_sets.select("node"), initial_components)
    weighted_nodes = materialize(
        salted_join(
            nodes, component_sizes, ["component"], "left", spread_by="node"
        ).fillna({"weight": 0})
    )
    with materialized(
        cross_component_candidates(shingle_sets.join(weighted_nodes, "node"), config)
    ) as candidates:
        cross_edges = _verify_candidates(candidates, shingle_sets, config)
        return connected_components(
            initial_components.toDF("node", "other").unionByName(cross_edges),
            "node",
            "other",
        )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, config: Similarity
) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the similarity threshold."""
    full_sets = shingle_sets.select("node", "size", concat("prefix", "suffix"))
    pairs = candidates
    for side, other_side in (("node", "other"), ("other", "node")):
        side_sets = full_sets.toDF(side, f"{side}_size", f"{side}_shingles")
        pairs = salted_join(
            pairs, side_sets, [side], spread_by=other_side, sample_from=candidates
        )
    overlap = size(array_intersect("node_shingles", "other_shingles")).cast("long")
    return pairs.filter(
        config.suffices(overlap, col("node_size") + col("other_size"))
    ).select("node", "other")
