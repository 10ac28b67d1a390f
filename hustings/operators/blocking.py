"""Blocking for record linkage: generate candidate pairs using the same rules regardless of block size."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hustings.operators.joins import broadcast_if_small, salted_join
from hustings.operators.similarity import (
    MAX_EDITS,
    find_similar_texts,
    fingerprint,
    may_be_similar,
)
from hustings.session import get_shuffle_partitions
from hustings.sources.scratch import materialize

_RECORDS_PER_TILE = 128
# Maximum block size for pairwise comparison within a single task.
_RECORDS_PER_TASK = 10_000


class BlockingRule(NamedTuple):
    """Pairs records that match on all ``equal`` fields and are within edit distance 2 on ``close``."""

    equal: Sequence[str]
    close: str


def find_candidate_pairs(
    records: DataFrame, rules: Sequence[BlockingRule]
) -> DataFrame:
    """Return the distinct id pairs ``a`` < ``b`` that match any of ``rules``. Nulls never match."""

    def build_block_entry(rule_index: int, rule: BlockingRule) -> Column:
        all_not_null = reduce(
            and_, (col(name).isNotNull() for name in (*rule.equal, rule.close))
        )
        block_key = xxhash64(lit(rule_index), *rule.equal)
        return when(
            all_not_null,
            struct(block_key.alias("block"), col(rule.close).alias("text")),
        )

    entries = records.select(
        "id",
        inline(array(*(build_block_entry(i, rule) for i, rule in enumerate(rules)))),
    )
    pairs = find_similar_records(entries, ["block"], "text", "id")
    return pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def find_similar_records(
    df: DataFrame, block_keys: Sequence[str], text_col: str, id_col: str
) -> DataFrame:
    """Return the pairs in each block whose texts are within edit distance 2, as ``a``, ``b`` and ``distance``.

    ``a`` and ``b`` are values of ``id_col``, which must be unique. Each block is compared within one task, so the
    number of shuffles does not depend on its size. Blocks that are too large, or have too many rows with the same text,
    are distributed across tasks instead. Both strategies produce the same pairs.
    """
    df = df.select(*block_keys, text_col, id_col).dropna(subset=[*block_keys, text_col])
    sizes = df.groupBy(*block_keys).count()
    large_blocks = broadcast_if_small(
        materialize(sizes.filter(col("count") > _RECORDS_PER_TASK).select(*block_keys))
    )
    block_window = Window.partitionBy(*block_keys)
    small_block_rows = materialize(
        df.join(large_blocks, list(block_keys), "left_anti")
        .withColumn("block_size", count("*").over(block_window))
        .filter(col("block_size") > 1)
        .withColumn(
            "bearers", count("*").over(Window.partitionBy(*block_keys, text_col))
        )
        .withColumn(
            "repetitive", F.max("bearers").over(block_window) > _RECORDS_PER_TILE
        )
        .select(*df.columns, "repetitive", fingerprint(text_col).alias("fingerprint"))
    )
    pairs = _pairs_within_tasks(
        small_block_rows.filter(~col("repetitive")), block_keys, text_col, id_col
    )

    repetitive_rows = small_block_rows.filter("repetitive").select(df.columns)
    if large_blocks.isEmpty() and repetitive_rows.isEmpty():
        return pairs
    skewed_rows = materialize(
        df.join(large_blocks, list(block_keys), "left_semi").unionByName(
            repetitive_rows
        )
    )
    return pairs.union(_pairs_across_tasks(skewed_rows, block_keys, text_col, id_col))


def _pairs_within_tasks(
    df: DataFrame, block_keys: Sequence[str], text_col: str, id_col: str
) -> DataFrame:
    """Self-join each block, computing edit distance only for pairs that pass the fingerprint filter."""

    def select_side(side: str) -> DataFrame:
        return df.select(*block_keys, text_col, "fingerprint", id_col).toDF(
            *block_keys, f"text_{side}", f"bits_{side}", side
        )

    text_a, text_b = col("text_a"), col("text_b")
    is_ordered = (text_a < text_b) | ((text_a == text_b) & (col("a") < col("b")))
    return (
        select_side("a")
        .join(select_side("b").hint("merge"), list(block_keys))
        .filter(may_be_similar(col("bits_a"), col("bits_b")) & is_ordered)
        .select("a", "b", levenshtein(text_a, text_b, MAX_EDITS).alias("distance"))
        .filter(col("distance") >= 0)
    )


def _pairs_across_tasks(
    df: DataFrame, block_keys: Sequence[str], text_col: str, id_col: str
) -> DataFrame:
    """Match the distinct texts in each block, then expand the matches into record pairs.

    Each match expands to the Cartesian product of its two sets of records, so the work is split into tiles using exact
    record counts, even for texts that make up a small fraction of the input.
    """
    text_keys = [*block_keys, text_col]
    text_counts = materialize(df.groupBy(text_keys).agg(count("*").alias("bearers")))
    block_sizes = text_counts.groupBy(*block_keys).agg(count("*").alias("block_size"))
    text_stats = salted_join(text_counts, block_sizes, block_keys, spread_by=text_col)
    text_stats = text_stats.withColumn(
        "tiles", ceil(col("bearers") / _RECORDS_PER_TILE)
    )
    texts = materialize(
        text_stats.filter((col("block_size") > 1) | (col("bearers") > 1))
    )
    exact_matches = texts.filter(col("bearers") > 1).select(
        *block_keys, text_col, text_col, lit(0)
    )
    pairs = find_similar_texts(
        texts.filter(col("block_size") > 1), block_keys, text_col, "block_size"
    ).union(exact_matches)

    with_tile_counts = salted_join(df, texts, text_keys, spread_by=id_col)
    tiles = with_tile_counts.groupBy(*text_keys, pmod(xxhash64(id_col), "tiles")).agg(
        collect_list(id_col)
    )
    tiles = materialize(tiles.toDF(*text_keys, "tile", "records"))
    for side in "ab":
        tile_counts = texts.select(
            *block_keys, col(text_col).alias(f"text_{side}"), "tiles"
        )
        tile_id = explode(sequence(lit(0), col("tiles") - 1))
        pairs = (
            pairs.join(tile_counts, [*block_keys, f"text_{side}"])
            .withColumn(f"tile_{side}", tile_id)
            .drop("tiles")
        )
    for side in "ab":
        join_keys = [*block_keys, f"text_{side}", f"tile_{side}"]
        pairs = pairs.join(tiles.toDF(*join_keys, side), join_keys)
    # Set the partition count explicitly, or Spark would coalesce these small partitions before the explode.
    repartitioned = pairs.repartition(
        get_shuffle_partitions(df.sparkSession),
        *block_keys,
        "text_a",
        "text_b",
        "tile_a",
        "tile_b",
    )
    exploded = repartitioned.withColumn("a", explode("a")).withColumn("b", explode("b"))
    return exploded.filter((col("distance") > 0) | (col("a") < col("b"))).select(
        "a", "b", "distance"
    )
