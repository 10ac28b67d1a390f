"""A distributed Bloom filter, stored as a table so it can be built and probed without collecting it to one node.

This is a blocked Bloom filter: each key sets two bits in each of the four 64-bit words of a single row. At 16 bits per
key, the false positive rate is about 1 in 700.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from hustings.schemas import BIGINT, struct

BITS_PER_KEY = 16

_WORDS = [f"word_{i}" for i in range(4)]
BLOOM_FILTER = struct(blocks=BIGINT, block=BIGINT, **dict.fromkeys(_WORDS, BIGINT))


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over the ``key`` column, with one row per non-empty block."""
    num_blocks = lit(
        max(1, math.ceil(df.count() * BITS_PER_KEY / (64 * len(_WORDS))))
    ).cast("bigint")
    words = [bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    return (
        df.groupBy(_block_index(key, num_blocks).alias("block"))
        .agg(*words)
        .withColumn("blocks", num_blocks)
    )


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if ``key`` may be in the filter. False positives are possible; false negatives are not."""
    first_row = bloom_filter.select("blocks").first()
    block_index = _block_index(key, lit(first_row.blocks if first_row else 1))
    all_bits_set = reduce(
        and_,
        (col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks(key).items()),
    )
    probed = df.withColumn("block", block_index).join(bloom_filter, "block", "left")
    return probed.select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias(flag_col)
    )


def _block_index(key: str, num_blocks: Column) -> Column:
    return pmod(xxhash64(key), num_blocks)


def _bit_masks(key: str) -> dict[str, Column]:
    key_hash = xxhash64(lit("bits"), key)

    def bit_mask(index: int) -> Column:
        position = shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(_WORDS)
    }
