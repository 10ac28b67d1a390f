"""Partition a corpus into task-sized blocks and count keys across all blocks.

One Spark row per shingle or byte position would be too expensive. Instead, each block pre-aggregates its keys and emits
one row of short fingerprints per hash bucket. Even a hot key is therefore shuffled only once per block. Only
fingerprints that occur more than once are returned to the blocks.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, when, xxhash64

from hustings.llm.arrays import (
    flatten_list_column,
    list_column,
    segment_ids,
    run_offsets,
)
from hustings.llm.columns import select_id_and_text
from hustings.llm.shipping import ship_library
from hustings.operators.joins import salted_join
from hustings.session import get_shuffle_partitions
from hustings.sources.scratch import materialize, materialized

BLOCK_BYTES = 4 << 20
_ROW_BYTES = 32
_BLOCKS_PER_BUCKET = 2


@dataclass(frozen=True)
class Block:
    """A block's sorted, distinct ``texts``. The rows with text ``t`` are ``rows[offsets[t]:offsets[t + 1]]``."""

    number: int
    texts: pa.Array
    rows: pa.Table
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        texts = rows["text"].combine_chunks()
        ranks = pc.rank(texts, tiebreaker="dense").to_numpy()
        order = np.argsort(ranks)
        offsets = run_offsets(ranks[order])
        row_keys = rows.select(["doc_id", "text_hash"]).take(order).combine_chunks()
        return cls(
            rows["block"][0].as_py(), texts.take(order[offsets[:-1]]), row_keys, offsets
        )


class TextBlocks:
    """A corpus partitioned into ``count`` blocks of about ``block_bytes`` each.

    Block assignment depends only on row content, so it is stable across passes and task retries. Duplicates of a text
    share a block unless they would cause skew, in which case they are salted by document id across all blocks.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        ship_library(docs.sparkSession)
        hashed_docs = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
        text_sizes = hashed_docs.groupBy("text_hash").agg(
            F.sum(octet_length("text") + _ROW_BYTES).alias("bytes")
        )
        with materialized(text_sizes) as sizes:
            self.count = (sizes.agg(F.sum("bytes")).first()[0] or 0) // block_bytes + 1
            skewed_keys = materialize(
                sizes.filter(col("bytes") > block_bytes // 4).hint("rebalance")
            )
        salt = when(col("bytes").isNotNull(), col("doc_id"))
        block_id = pmod(xxhash64("text_hash", salt), lit(self.count)).alias("block")
        joined = salted_join(
            hashed_docs, skewed_keys, ["text_hash"], "left", spread_by="doc_id"
        )
        self._rows = self.deal(
            joined.select(block_id, "doc_id", "text_hash", "text"), "block"
        )

    def deal(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition by ``key`` with an explicit partition count, as Spark's sizing by bytes underestimates the work."""
        return df.repartition(
            min(self.count, get_shuffle_partitions(df.sparkSession)), key
        )

    def map(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the combined rows."""
        return self._rows.groupBy("block").applyInArrow(
            lambda rows: func(Block.of(rows)), schema
        )

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``side_input`` on the ``block`` column and apply ``func`` to each group."""
        cogrouped = self._rows.groupBy("block").cogroup(
            self.deal(side_input, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda rows, side_rows: func(Block.of(rows), side_rows), schema
        )

    def map_with_counts(
        self,
        extract_keys: Callable[[Block], np.ndarray],
        func: Callable[[Block, Callable[[np.ndarray], np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the 64-bit hashes from ``extract_keys`` globally, then pass ``func`` each block and its count lookup.

        A key's count is the same in every block and is never underestimated. Fingerprint collisions inflate about one
        count in three thousand, regardless of corpus size.
        """
        num_buckets = -(-self.count // _BLOCKS_PER_BUCKET)

        def count_block_keys(block: Block) -> pa.Table:
            slots = np.sort(_slots(extract_keys(block), num_buckets))
            runs = run_offsets(slots)
            distinct = slots[runs[:-1]]
            offsets = run_offsets(distinct >> 32)
            bucket_ids = distinct[offsets[:-1]] >> 32
            return _build_counts_table(
                np.full(len(bucket_ids), block.number),
                bucket_ids,
                distinct,
                np.diff(runs),
                offsets,
            )

        def apply_with_counts(block: Block, totals: pa.Table) -> pa.Table:
            totals = totals.sort_by("bucket")
            fingerprints, offsets = flatten_list_column(totals["prints"])
            repeated_slots = np.append(
                totals["bucket"].to_numpy()[segment_ids(offsets)] << 32
                | fingerprints.view(np.uint32),
                -1,
            )
            counts = np.append(flatten_list_column(totals["counts"])[0], 1)

            def lookup_counts(keys: np.ndarray) -> np.ndarray:
                slots = _slots(keys, num_buckets)
                indices = np.searchsorted(repeated_slots[:-1], slots)
                return np.where(repeated_slots[indices] == slots, counts[indices], 1)

            return func(block, lookup_counts)

        counts_schema = "block long, bucket long, prints array<int>, counts array<int>"
        global_counts = (
            self.deal(self.map(count_block_keys, counts_schema), "bucket")
            .groupBy("bucket")
            .applyInArrow(_sum_fingerprint_counts, counts_schema)
        )
        return self.map_with(global_counts, apply_with_counts, schema)


def _slots(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each key's high 32 bits to a bucket id, keeping its low 32 bits as the fingerprint."""
    return (((keys >> 32) * num_buckets >> 32) << 32 | keys & 0xFFFFFFFF).view(np.int64)


def _sum_fingerprint_counts(reports: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return, per block, the totals of fingerprints that occur more than once."""
    fingerprints, offsets = flatten_list_column(reports["prints"])
    sorted_keys = np.sort(
        fingerprints.astype(np.int64) << 32 | np.arange(len(fingerprints))
    )
    order = sorted_keys & 0xFFFFFFFF
    runs = run_offsets(sorted_keys >> 32)
    sums = np.add.reduceat(
        flatten_list_column(reports["counts"])[0][order], runs[:-1], dtype=np.int64
    )
    totals = np.empty(len(fingerprints), np.int64)
    totals[order] = np.repeat(sums, np.diff(runs))
    repeated_idx = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(repeated_idx, offsets)
    result = _build_counts_table(
        reports["block"],
        reports["bucket"],
        fingerprints[repeated_idx],
        totals[repeated_idx],
        offsets,
    )
    return result.filter(np.diff(offsets) > 0)


def _build_counts_table(
    block_ids: np.ndarray,
    bucket_ids: np.ndarray,
    fingerprints: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "block": block_ids,
            "bucket": bucket_ids,
            "prints": list_column(fingerprints.astype(np.int32), offsets),
            "counts": list_column(
                np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32), offsets
            ),
        }
    )
