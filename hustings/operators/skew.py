"""Detect skewed groups that are too large for one task, using a sample of bounded size.

The sample only affects how work is partitioned, never which rows appear in a result.
"""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, lit, when, xxhash64

from hustings.session import get_shuffle_partitions

# Work is measured in splits, a few per shuffle partition. This many sampled rows represent one split.
SAMPLES_PER_SPLIT = 24
_SPLITS_PER_PARTITION = 4
_MAX_SPLITS = 1 << 17


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the grouping keys to a single 64-bit value. Keys may be of any type and may be null."""
    return xxhash64(lit(0), *keys)


def sample_rows(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect ``columns`` from a uniform sample sized by the shuffle partition count rather than the data volume."""
    num_splits = min(
        get_shuffle_partitions(df.sparkSession) * _SPLITS_PER_PARTITION, _MAX_SPLITS
    )
    fraction = min(1.0, num_splits * SAMPLES_PER_SPLIT / max(df.count(), 1))
    sample = df.sample(fraction, seed=0).select(*columns).toArrow()
    return list(zip(*(column.to_pylist() for column in sample.columns)))


def find_skewed_groups(sampled_hashes: Iterable[int]) -> dict[int, int]:
    """Return the split count of each group large enough to fill at least two splits."""
    split_counts = {
        group: count // SAMPLES_PER_SPLIT
        for group, count in Counter(sampled_hashes).items()
    }
    return {group: count for group, count in split_counts.items() if count > 1}


def range_bucket_index(
    value: Column, boundaries: Sequence[int | float | str]
) -> Column:
    """Return the number of sorted ``boundaries`` at or below ``value``, using binary search."""
    if not boundaries:
        return lit(0)
    boundary_array = lit(list(boundaries))
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
