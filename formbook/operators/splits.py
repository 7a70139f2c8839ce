"""Deterministic holdout splits, folds and samples.

Random assignments are a function of the seed and a key, so splitting by group needs no
shuffle, and a group stays in the same split as the table grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.draws import random_bucket, random_sort_key, random_uniform
from formbook.operators.groups import Groups, apply_per_group
from formbook.operators.joins import semi_join
from formbook.operators.ordering import number_rows
from formbook.sources.small import broadcast_if_small

HOLDOUT_FRACTION = 0.2


def is_holdout(key_col: str, seed: int, fraction: float = HOLDOUT_FRACTION) -> Column:
    """Return a condition that is true for a random ``fraction`` of the values of ``key_col``."""
    return random_uniform("holdout", seed, key_col) < fraction


def assign_fold(key_col: str, salt: str, num_folds: int, seed: int) -> Column:
    """Assign a random fold to each value of ``key_col``. Different salts give independent assignments."""
    return random_bucket(f"{salt} fold", seed, num_folds, key_col)


def hold_out_within_groups(
    df: DataFrame,
    group_col: str,
    key_col: str,
    seed: int,
    fraction: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Flag ``fraction`` of each group as ``is_holdout``, using stochastic rounding for the row count."""

    def flag_holdout(df: DataFrame, groups: Groups) -> DataFrame:
        df = groups.totals(df, {"_size": F.count("*")})
        df = groups.numbered(
            df, [random_sort_key("within group", seed, key_col), key_col], "_place"
        )
        holdout_size = F.floor(
            fraction * F.col("_size") + random_uniform("quota", seed, group_col)
        )
        return df.withColumn("is_holdout", F.col("_place") <= holdout_size).drop(
            "_size", "_place"
        )

    return apply_per_group(df, [group_col], flag_holdout)


def stratified_folds(
    df: DataFrame, label_col: str, order_col: str, num_folds: int
) -> DataFrame:
    """Add ``fold`` by splitting each label's rows, ordered by ``order_col``, into equal contiguous folds."""
    numbered_df = number_rows(
        df, [label_col], [order_col], "_place", size="_label_rows"
    )
    fold = F.expr(f"CAST({num_folds} * (_place - 1) DIV _label_rows AS int)")
    return numbered_df.withColumn("fold", fold).drop("_place", "_label_rows")


def sample_rows(df: DataFrame, key_col: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, using a per-partition top-k instead of a global sort."""
    return df.orderBy(random_sort_key("row sample", seed, key_col), key_col).limit(size)


def sample_group(
    df: DataFrame, group_col: str, seed: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return all rows of one group for each value of ``per``, sampled uniformly regardless of group size."""
    sampled_keys_df = df.groupBy(*per).agg(
        F.min_by(
            group_col, random_sort_key("group sample", seed, *per, group_col)
        ).alias(group_col)
    )
    return semi_join(df, broadcast_if_small(sampled_keys_df))
