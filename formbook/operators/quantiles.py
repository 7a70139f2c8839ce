"""Exact quantiles without a global sort or collecting a column's values in one task.

Spark's exact ``percentile`` merges all distinct values of a column in one task. This module uses
iterative histogram refinement instead. The first pass counts values in narrow logarithmic buckets
to find the bucket containing each target rank. Later passes split only those buckets, until each
contains a single distinct value. Each pass is one scan that shuffles only bucket counts. Two
passes are typical, and the precision of a double limits the worst case to five.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from formbook.functions.numeric import ColumnOrName
from formbook.operators.reshape import unpivot_numeric
from formbook.sources.small import create_small_table

_BUCKETS_PER_LOG_UNIT = 256
_SPLITS_PER_BUCKET = 65_536
_BUCKET_SCHEMA = "index int, count bigint, places array<bigint>, below bigint, size bigint, low double, high double"


class OrderStatistics(NamedTuple):
    """A column's value count and its values at the requested ranks."""

    count: int
    values: list[float]


def order_statistics(
    long_df: DataFrame, ranks_fn: Callable[[Column], Sequence[Column]]
) -> dict[int, OrderStatistics]:
    """Return the values at the requested ranks for each ``index`` of a long-format DataFrame.

    ``ranks_fn`` maps the value count to the target ranks, which are zero-based positions in sorted order.
    """
    buckets = _build_initial_buckets(long_df.where(~F.isnan("value")), ranks_fn)
    resolved: dict[int, list[Row]] = defaultdict(list)
    while buckets:
        for bucket in buckets:
            if bucket.low == bucket.high:
                resolved[bucket["index"]].append(bucket)
        unresolved = [bucket for bucket in buckets if bucket.low != bucket.high]
        buckets = _split_buckets(long_df, unresolved) if unresolved else []
    return {
        index: _extract_order_statistics(column_buckets)
        for index, column_buckets in resolved.items()
    }


def quantiles_by_index(
    long_df: DataFrame, probabilities: Sequence[float]
) -> dict[int, list[float]]:
    """Return linearly interpolated quantiles for each ``index`` of a long-format DataFrame."""

    def get_bounding_ranks(count: Column) -> list[Column]:
        return [
            round_fn((count - 1) * p)
            for p in probabilities
            for round_fn in (F.floor, F.ceil)
        ]

    def interpolate(stats: OrderStatistics) -> list[float]:
        weights = (math.modf((stats.count - 1) * p)[0] for p in probabilities)
        return [
            low if low == high else low * (1 - weight) + high * weight
            for weight, low, high in zip(weights, stats.values[::2], stats.values[1::2])
        ]

    return {
        index: interpolate(stats)
        for index, stats in order_statistics(long_df, get_bounding_ranks).items()
    }


def exact_quantiles(
    df: DataFrame, columns: Sequence[ColumnOrName], probabilities: Sequence[float]
) -> list[list[float | None]]:
    """Return the exact quantiles of each column. Every quantile is None for a column with no values."""
    quantiles = quantiles_by_index(unpivot_numeric(df, columns), probabilities)
    return [
        quantiles.get(index, [None] * len(probabilities))
        for index in range(len(columns))
    ]


def exact_medians(df: DataFrame, columns: Sequence[ColumnOrName]) -> list[float | None]:
    return [median for (median,) in exact_quantiles(df, columns, [0.5])]


def _build_initial_buckets(
    long_df: DataFrame, ranks_fn: Callable[[Column], Sequence[Column]]
) -> list[Row]:
    log_bucket = F.floor(F.log(F.abs("value")) * _BUCKETS_PER_LOG_UNIT)
    buckets_df = (
        long_df.groupBy("index", F.signum("value"), log_bucket)
        .agg(*_bucket_aggregates())
        .withColumn("count", F.sum("size").over(Window.partitionBy("index")))
        .withColumns(
            {"places": F.array(*ranks_fn(F.col("count"))), "outside": F.lit(0)}
        )
    )
    return _collect_target_buckets(buckets_df)


def _split_buckets(long_df: DataFrame, buckets: list[Row]) -> list[Row]:
    # Safe to broadcast: at most one row per column and target rank, regardless of input size.
    parents_df = F.broadcast(
        create_small_table(long_df.sparkSession, buckets, _BUCKET_SCHEMA)
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    sub_bucket_key = F.when(F.col("size") <= _SPLITS_PER_BUCKET, value).otherwise(
        F.floor((value - low) / (high - low) * _SPLITS_PER_BUCKET)
    )
    sub_buckets_df = (
        long_df.join(parents_df.drop("count", "places"), "index")
        .where(value.between(low, high))
        .groupBy("index", "below", sub_bucket_key)
        .agg(*_bucket_aggregates())
        .join(
            parents_df.select("index", "below", "count", "places"), ["index", "below"]
        )
    )
    return _collect_target_buckets(sub_buckets_df.withColumnRenamed("below", "outside"))


def _bucket_aggregates() -> list[Column]:
    return [
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _collect_target_buckets(buckets_df: DataFrame) -> list[Row]:
    """Collect the buckets that contain a target rank. ``outside`` counts the values below the parent bucket."""
    window = Window.partitionBy("index", "outside").orderBy("low")
    start_rank, size = F.col("below"), F.col("size")
    return (
        buckets_df.withColumn(
            "below", F.col("outside") + F.sum(size).over(window) - size
        )
        .where(
            F.exists(
                "places", lambda rank: (rank >= start_rank) & (rank < start_rank + size)
            )
        )
        .select("index", "count", "places", "below", "size", "low", "high")
        .collect()
    )


def _extract_order_statistics(buckets: list[Row]) -> OrderStatistics:
    values = [
        next(
            bucket.low
            for bucket in buckets
            if bucket.below <= rank < bucket.below + bucket.size
        )
        for rank in buckets[0].places
    ]
    return OrderStatistics(buckets[0]["count"], values)
