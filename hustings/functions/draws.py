"""Deterministic, hash-based pseudorandom values.

Each value is a hash of a seed and the row's key. Unlike ``rand()``, it does not depend on partitioning, so it is stable
across task retries and batch replays and can be reproduced with external tools.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    pmod,
    sha2,
    substring,
    xxhash64,
)

PUBLIC_SEED = 42


def _seeded_key(key: Column | str, seed: int) -> Column:
    return concat(lit(f"{seed}:"), key)


def uniform_index(
    key: Column | str, num_choices: int, seed: int = PUBLIC_SEED
) -> Column:
    """Return a uniformly distributed integer from 0 to ``num_choices - 1``."""
    hash_value = conv(substring(md5(_seeded_key(key, seed)), 1, 8), 16, 10).cast(
        "bigint"
    )
    return (hash_value % num_choices).cast("int")


def lottery_ticket(key: Column | str, seed: int = PUBLIC_SEED) -> Column:
    """Return the SHA-256 hex digest of ``seed:key``, a sort key that gives an unbiased random order."""
    return sha2(_seeded_key(key, seed), 256)


def hash_bucket(key: Column | str, num_buckets: int, seed: int = PUBLIC_SEED) -> Column:
    """Hash ``key`` to a bucket. Much cheaper than ``uniform_index``; use when only Spark must reproduce the result."""
    return pmod(xxhash64(lit(seed), key), lit(num_buckets))
