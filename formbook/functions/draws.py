"""Deterministic pseudo-random values derived from a seed and a key.

``rand()`` depends on partitioning, so a task retry or a different file layout can change its output.
Hashing the key avoids this. Each caller passes a ``purpose`` that salts the hash, so assignments made
from the same seed and key (hold-out, tuning fold, calibration fold) are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.numeric import ColumnOrName


def random_sort_key(purpose: str, seed: int, *keys: ColumnOrName) -> Column:
    """Return a 64-bit hash to use as a pseudo-random sort key."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *keys)


def random_uniform(purpose: str, seed: int, *keys: ColumnOrName) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(random_sort_key(purpose, seed, *keys), 11) / float(
        2**53
    )


def random_bucket(
    purpose: str, seed: int, num_buckets: int, *keys: ColumnOrName
) -> Column:
    """Return a uniformly distributed bucket id in ``0 .. num_buckets - 1``."""
    return F.pmod(random_sort_key(purpose, seed, *keys), F.lit(num_buckets)).cast("int")
