"""Preprocessed training examples, partitioned for MLlib's many short passes over the data."""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass
from enum import StrEnum

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.sources.workspace import checkpoint

FEATURES = "_features"
LABEL = "target"
PROBABILITY = "_probability"
ROW_BYTES = 400
"""Bytes read from MLlib's caches per pass for a row with few features, mostly object header overhead."""

_MIN_ROWS_PER_TASK = 40_000
_MAX_BYTES_PER_TASK = 160_000_000
_MAX_SMALL_TASKS = 16
_MAX_CONCURRENT_FITS = 20
_FITS_TO_SATURATE_CORES = 4
_FLOAT32_MAX = 3.4e38


class VectorLayout(StrEnum):
    """How preprocessed values are assembled into a model's feature vector."""

    PLAIN = "plain"
    SINGLE_PRECISION = "single_precision"
    """For tree models, which must not split on floating-point rounding differences."""
    WITH_CONSTANT = "with_constant"
    """Appends a constant 1, whose coefficient is the intercept."""

    @property
    def largest(self) -> float:
        """The maximum finite feature value. Standardized training values, and hence tree splits, are far below it."""
        return (
            _FLOAT32_MAX
            if self is VectorLayout.SINGLE_PRECISION
            else sys.float_info.max
        )

    def values(self, slots: Column) -> Column:
        if self is VectorLayout.SINGLE_PRECISION:
            return slots.cast("array<float>")
        return (
            F.array_append(slots, 1.0) if self is VectorLayout.WITH_CONSTANT else slots
        )

    def vector(self, slots: Column) -> Column:
        return array_to_vector(self.values(slots))


@dataclass(frozen=True)
class Examples:
    """Feature vectors and labels, with their row count and win count."""

    rows: DataFrame
    count: int
    wins: int
    row_bytes: int = ROW_BYTES

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.wins < self.count

    @property
    def smoothed_win_rate(self) -> float:
        """The Laplace-smoothed win rate, used as a fallback when no model can be fitted. Never 0 or 1."""
        return (self.wins + 1) / (self.count + 2)


def vector_as_array(vector_column: str) -> Column:
    """Convert a vector column to an array. Dense vectors reuse their values array to avoid a per-row conversion."""
    vector_struct = F.unwrap_udt(vector_column)
    return F.when(
        F.isnull(vector_struct["indices"]), vector_struct["values"]
    ).otherwise(vector_to_array(vector_column))


def lay_out(df: DataFrame, vector: Column, key: str, num_partitions: int) -> DataFrame:
    """Checkpoint feature vectors and labels, partitioned and sorted by ``key``.

    MLlib samples per partition, so a seed only reproduces a model if partitioning and row order are
    deterministic. The checkpoint also truncates the lineage, keeping the feature plan out of MLlib's tasks.
    """
    return checkpoint(
        df.repartition(num_partitions, key)
        .sortWithinPartitions(key)
        .select(vector.alias(FEATURES), LABEL)
    )


def choose_task_count(
    num_rows: int, effort: int = 1, row_bytes: int = ROW_BYTES
) -> int:
    """Choose the task count per pass so that tasks justify their launch overhead but stay small enough to cache.

    The result is independent of the core count, so a seed gives the same model on any cluster.
    """
    preferred_tasks = min(
        _MAX_SMALL_TASKS, math.ceil(num_rows * effort / _MIN_ROWS_PER_TASK)
    )
    return max(
        1, preferred_tasks, math.ceil(num_rows * row_bytes / _MAX_BYTES_PER_TASK)
    )


def choose_fit_parallelism(
    spark: SparkSession, num_rows: int, row_bytes: int = ROW_BYTES
) -> int:
    """Choose how many fits to run concurrently. Each caches its own copy of the data, so large fits run serially.

    Even a fit with one task per core leaves cores idle between passes. A few such fits can also run concurrently,
    as long as their combined data does not exceed two maximum-size tasks per core.
    """
    task_budget = 2 * spark.sparkContext.defaultParallelism
    cacheable_fits = min(
        _FITS_TO_SATURATE_CORES,
        task_budget * _MAX_BYTES_PER_TASK // max(1, num_rows * row_bytes),
    )
    return max(
        1,
        cacheable_fits,
        min(_MAX_CONCURRENT_FITS, task_budget // choose_task_count(num_rows)),
    )
