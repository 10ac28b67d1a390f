"""Similarity join that finds all strings within edit distance 2 without comparing every pair.

Each string is split into segments. Two edits affect at most two segments, so a match contains all the others unchanged,
offset by the length changes of the edited ones. For every choice of two segments, each string is indexed by a hash of
the remainder and probes that index at every possible offset. Only hits are compared, and there are no false negatives.
Larger blocks use more segments, which keeps false positive candidates rare.

This shuffles dozens of rows per string. When a block fits in one task, ``fingerprint`` prunes pairs far more cheaply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    log10,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from hustings.operators.joins import tiled_join

MAX_EDITS = 2
_FINGERPRINT_BITS = 64

# Possible length changes of the two edited segments in the longer string of a pair.
_LENGTH_DELTAS = [
    (first, second)
    for first in range(-MAX_EDITS, MAX_EDITS + 1)
    for second in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(first) + abs(second) <= MAX_EDITS and first + second >= 0
]


def find_similar_texts(
    df: DataFrame, block_keys: Sequence[str], text_col: str, block_size_col: str
) -> DataFrame:
    """Return the pairs of distinct strings in the same block with an edit distance of at most 2.

    ``df`` must have one row per block and string. The result contains ``block_keys``, ``text_a``, ``text_b`` and their
    ``distance``, with ``text_a < text_b``.
    """
    num_segments = floor(log10(block_size_col)).cast("int") + MAX_EDITS + 1
    segment_pairs = (
        df.select(
            *block_keys, col(text_col).alias("text"), num_segments.alias("pieces")
        )
        .withColumn("second", explode(sequence(lit(1), col("pieces") - 1)))
        .withColumn("first", explode(sequence(lit(0), col("second") - 1)))
    )
    index = segment_pairs.select(
        *block_keys, col("text").alias("other"), _remainder_hash(lit(0), lit(0))
    )
    deltas = col("growth")
    probes = segment_pairs.withColumn(
        "growth", explode(lit([list(pair) for pair in _LENGTH_DELTAS]))
    ).select(*block_keys, "text", _remainder_hash(deltas[0], deltas[1]))
    # Force a sort-merge join: Spark's size estimate ignores the explodes above, so it might otherwise broadcast a side.
    candidate_pairs = tiled_join(
        probes, index.hint("merge"), ["remainder", *block_keys], "text", "other"
    )
    pairs = candidate_pairs.filter(col("text") != col("other")).select(
        *block_keys,
        least("text", "other").alias("text_a"),
        greatest("text", "other").alias("text_b"),
        levenshtein("text", "other", MAX_EDITS).alias("distance"),
    )
    return pairs.filter(col("distance") > 0).distinct()


def fingerprint(text_col: str) -> Column:
    """Hash a string's character bigrams into a bitmask. Only a prefix is used, to avoid saturating the mask."""

    def add_bigram(acc: Column, position: Column) -> Column:
        bit = pmod(F.hash(substring(text_col, position, 2)), _FINGERPRINT_BITS)
        return acc.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))

    positions = sequence(lit(1), least(length(text_col), lit(_FINGERPRINT_BITS)))
    return aggregate(positions, lit(0).cast("long"), add_bigram)


def may_be_similar(a: Column, b: Column) -> Column:
    """Prefilter two fingerprints with no false negatives: each edit clears at most two bits and sets at most two."""
    common = a.bitwiseAND(b)
    return (bit_count(a.bitwiseXOR(common)) <= 2 * MAX_EDITS) & (
        bit_count(b.bitwiseXOR(common)) <= 2 * MAX_EDITS
    )


def _remainder_hash(first_delta: Column, second_delta: Column) -> Column:
    """Hash the string without segments ``first`` and ``second``, assuming their lengths changed by the given deltas."""
    text = col("text")
    first = col("first")
    second = col("second")
    base_length = length(text) - first_delta - second_delta

    def segment_start(segment: Column) -> Column:
        return floor(segment * base_length / col("pieces")).cast("int")

    def slice_text(start: Column, end: Column, offset: Column) -> Column:
        return substring(text, start + offset + 1, end - start)

    prefix = slice_text(lit(0), segment_start(first), lit(0))
    middle = slice_text(segment_start(first + 1), segment_start(second), first_delta)
    suffix = slice_text(
        segment_start(second + 1), base_length, first_delta + second_delta
    )
    return xxhash64(base_length, first, second, prefix, middle, suffix).alias(
        "remainder"
    )
