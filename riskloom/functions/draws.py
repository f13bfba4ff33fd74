"""Deterministic pseudo-random values derived from a row's key and a seed.

``rand`` and ``randomSplit`` depend on file layout and row order, so a row's result can differ between jobs or task
retries. Hashing the key makes the result reproducible.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def random_sort_key(key: Column, salt: str, seed: int = SEED) -> Column:
    """Hash an integer key to a uniformly distributed 64-bit value. Different salts give independent values."""
    return F.xxhash64(F.lit(salt), F.lit(seed).cast("bigint"), key.cast("bigint"))


def uniform(key: Column, salt: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed value in [0, 1) for each key."""
    return F.shiftrightunsigned(random_sort_key(key, salt, seed), 11) / 2.0**53


def assign_random_bucket(
    key: Column, n_buckets: int, salt: str, seed: int = SEED
) -> Column:
    """Assign each key to a bucket from 1 to ``n_buckets`` with equal probability."""
    return (uniform(key, salt, seed) * n_buckets).cast("int") + 1
