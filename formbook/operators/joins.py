"""Joins and deduplication that handle skewed keys."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS_PER_SALT = 1_000
_MAX_HOT_KEYS = 1_000
_HOT_KEY_SAMPLE_FRACTION = 0.02
_MAX_HASH_JOIN_BYTES = 48 * 2**20
_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp_ntz"}


def lookup(df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have at most one row per key.

    Null keys match each other, as in a window or ``groupBy``. The null-safe comparison also forces
    a separate shuffle of ``lookup_df``, even if it was just aggregated by the same keys. This matters
    because adaptive query execution only splits a skewed join when both sides are plain shuffles.
    """
    return _null_safe_join(df, lookup_df, join_keys, "left")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column,
    key_source_df: DataFrame | None = None,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Run :func:`lookup` with hot keys salted by ``salt_by``, which should vary among rows with the same key.

    Hot keys are detected by sampling, so ``df`` is read twice. The sample only affects the plan, and any key beyond
    the hot key limit holds under 0.1% of the rows. ``key_source_df`` is a cheaper source of the same keys to sample,
    such as the input before earlier joins. If ``lookup_bytes`` shows that each lookup partition fits in a task's hash
    table, a shuffle hash join is used so that ``df`` is streamed without sorting or spilling.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def with_join_hint(build_df: DataFrame) -> DataFrame:
        fits_in_memory = (
            lookup_bytes is not None
            and lookup_bytes <= num_partitions * _MAX_HASH_JOIN_BYTES
        )
        return build_df.hint("shuffle_hash") if fits_in_memory else build_df

    salt_count_col, salt_col = (
        f"_{name}_{uuid.uuid4().hex}" for name in ("salts", "salt")
    )
    required_salts = F.ceil(F.count("*") / (_HOT_KEY_SAMPLE_FRACTION * _ROWS_PER_SALT))
    source_df = df if key_source_df is None else key_source_df
    salt_counts_df = (
        source_df.select(*join_keys)
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(*join_keys)
        .agg(required_salts.alias(salt_count_col))
    )
    hot_keys = (
        salt_counts_df.where(F.col(salt_count_col) > 1)
        .orderBy(F.desc(salt_count_col), *join_keys)
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    if not len(hot_keys):
        return lookup(df, with_join_hint(lookup_df), join_keys)
    hot_keys_df = F.broadcast(
        df.sparkSession.createDataFrame(hot_keys, salt_counts_df.schema)
    )
    num_salts = F.least(F.coalesce(salt_count_col, F.lit(1)), F.lit(num_partitions))
    salted_df = lookup(df, hot_keys_df, join_keys).withColumn(
        salt_col, F.pmod(F.xxhash64(salt_by), num_salts)
    )
    replicated_df = lookup(lookup_df, hot_keys_df, join_keys).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup(
        salted_df.drop(salt_count_col),
        with_join_hint(replicated_df.drop(salt_count_col)),
        [*join_keys, salt_col],
    ).drop(salt_col)


def latest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Deduplicate to the latest row per key by ``order_by``. Tied rows must be exact duplicates.

    Uses an aggregation rather than a window, so partial aggregation removes duplicates before the shuffle.
    """
    value_dtypes = {name: dtype for name, dtype in df.dtypes if name not in keys}
    if len(order_by) == 1 and set(value_dtypes.values()) <= _FIXED_WIDTH_TYPES:
        # Fixed-width buffers let Spark use hash aggregation instead of sort aggregation.
        latest_df = df.groupBy(*keys).agg(
            *(F.max_by(name, order_by[0]).alias(name) for name in value_dtypes)
        )
    else:
        latest_struct = F.max_by(F.struct(*value_dtypes), F.struct(*order_by)).alias(
            "_latest"
        )
        latest_df = df.groupBy(*keys).agg(latest_struct).select(*keys, "_latest.*")
    return latest_df.select(*df.columns)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key appears in ``keys_df``, for example the runners in a set of races."""
    return _null_safe_join(df, keys_df, keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return _null_safe_join(df, keys_df, keys_df.columns, "left_anti")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())
