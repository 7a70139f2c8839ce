"""Sorted, range-partitioned Parquet files with min/max key statistics for file pruning."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GAP = "key_gap"


class KeyRange(NamedTuple):
    """A file's minimum and maximum key and its path. Both bounds are None if all its keys are null."""

    low: Any
    high: Any
    path: str


def write_ranges(
    df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    rows_per_file: int,
    existing_ranges: Sequence[KeyRange] = (),
) -> None:
    """Write ``df`` sorted by ``keys``, so that no file's range of the first key spans any of ``existing_ranges``."""
    start_index, end_index = _bisect_ranges(_sort_ranges(existing_ranges), df, keys[0])
    gap_id = F.when(F.isnull(keys[0]), -1).otherwise(start_index + end_index)
    sorted_df = (
        df.repartitionByRange(*keys)
        .withColumn(_GAP, gap_id)
        .sortWithinPartitions(_GAP, *keys)
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        output_dir, partitionBy=_GAP
    )


def compute_key_ranges(df: DataFrame, key: str) -> list[KeyRange]:
    """Compute the key range of each source file of ``df``. The key must be an integer or string column."""
    file_stats = df.groupBy("_metadata.file_path").agg(F.min(key), F.max(key)).collect()
    return [KeyRange(low, high, unquote(path)) for path, low, high in file_stats]


def find_matching_ranges(
    ranges: Sequence[KeyRange], df: DataFrame, key: str
) -> list[KeyRange]:
    """Return the ranges containing any key in ``df``, plus null-key ranges. Only range indices are collected."""
    sorted_ranges = _sort_ranges(ranges)
    index_bounds = (
        df.select(*_bisect_ranges(sorted_ranges, df, key)).distinct().collect()
    )
    matched_indices = {
        index for start, end in index_bounds for index in range(start, end)
    }
    return [
        *(key_range for key_range in ranges if key_range.low is None),
        *(sorted_ranges[index] for index in sorted(matched_indices)),
    ]


def _sort_ranges(ranges: Sequence[KeyRange]) -> list[KeyRange]:
    return sorted(key_range for key_range in ranges if key_range.low is not None)


def _bisect_ranges(
    sorted_ranges: Sequence[KeyRange], df: DataFrame, key: str
) -> tuple[Column, Column]:
    """Return binary search expressions counting the ranges with ``high < key`` and those with ``low <= key``."""
    steps = F.lit(
        [2**power for power in reversed(range(len(sorted_ranges).bit_length() + 1))]
    )

    def count_matching(bounds: list, predicate: Callable[[Column], Column]) -> Column:
        bounds_array = F.from_json(
            F.lit(json.dumps(bounds)), f"array<{dict(df.dtypes)[key]}>"
        )

        def advance(acc: Column, step: Column) -> Column:
            return F.when(
                predicate(F.get(bounds_array, acc + step - 1)), acc + step
            ).otherwise(acc)

        return F.aggregate(steps, F.lit(0), advance)

    if not sorted_ranges:
        return F.lit(0), F.lit(0)
    return (
        count_matching(
            [key_range.high for key_range in sorted_ranges],
            lambda high: high < F.col(key),
        ),
        count_matching(
            [key_range.low for key_range in sorted_ranges],
            lambda low: low <= F.col(key),
        ),
    )
