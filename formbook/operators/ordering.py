"""Distributed row numbers and running sums for groups too large for a single task.

A window function sends a whole group to one task. These operators instead range-partition the rows,
process each partition (slice) independently, then join an offset table with one row per group and
partition that holds the totals of the preceding partitions.

``order_by`` should be unique within a group, because tied rows land in the same partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formbook.functions.numeric import ColumnOrName
from formbook.operators.joins import lookup, salted_lookup
from formbook.sources.small import broadcast_if_small
from formbook.sources.workspace import checkpoint

_SLICE = "_slice"
_ROWS_PER_CHUNK = 1_000


class ContextMeasure(NamedTuple):
    """A measure computed with the ``context`` columns as additional grouping keys."""

    measure: Column
    context: tuple[str, ...]


Measures = Mapping[str, Column | ContextMeasure]


def group_measures_by_context(
    measures: Measures,
) -> dict[tuple[str, ...], dict[str, Column]]:
    """Group named measures by context so that each context is computed in a single pass."""
    measures_by_context: dict[tuple[str, ...], dict[str, Column]] = {}
    for name, measure in measures.items():
        value, context = (
            measure if isinstance(measure, ContextMeasure) else (measure, ())
        )
        measures_by_context.setdefault(context, {})[name] = value
    return measures_by_context


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order_by``. With no keys, number the whole table.

    ``size`` optionally names an extra column for the group's row count.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    partitioned_df = checkpoint(
        sorted_df.withColumns(
            {
                _SLICE: F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, _SLICE)
        .agg(F.count("*").alias("_rows"), F.min("_position").alias("_first"))
        .select(
            *keys,
            _SLICE,
            (_sum_preceding_slices("_rows", keys) - F.col("_first") + 1).alias(
                "_shift"
            ),
            F.sum("_rows").over(Window.partitionBy(*keys)).alias(size or "_group_rows"),
        )
    )
    return (
        lookup(partitioned_df, broadcast_if_small(offsets_df), [*keys, _SLICE])
        .withColumn(output_col, F.col("_position") + F.col("_shift"))
        .select(*df.columns, output_col, *([size] if size else []))
    )


def add_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    output_cols: Sequence[str],
) -> DataFrame:
    """Add one per-group lag of ``value`` for each entry in ``output_cols``, at offsets 1, 2 and so on.

    Rows are numbered and split into overlapping chunks so that lags are correct at chunk boundaries.
    """
    chunk_id = F.floor(F.col("_row") / _ROWS_PER_CHUNK)
    last_chunk_id = F.floor((F.col("_row") + len(output_cols)) / _ROWS_PER_CHUNK)
    chunk_window = Window.partitionBy(*keys, "_stretch").orderBy("_row")
    return (
        number_rows(df, keys, order_by, "_row")
        .withColumn("_stretch", F.explode(F.sequence(chunk_id, last_chunk_id)))
        .withColumns(
            {
                name: F.lag(value, offset).over(chunk_window)
                for offset, name in enumerate(output_cols, 1)
            }
        )
        .where(F.col("_stretch") == chunk_id)
        .drop("_row", "_stretch")
    )


def running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], sums: Measures
) -> DataFrame:
    """Add the per-group cumulative sum of each measure, including the current row. Nulls count as 0."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    measures_by_context = group_measures_by_context(sums)

    result_df = partitioned_df.repartitionById(
        max(1, partitioned_df.rdd.getNumPartitions()), _SLICE
    )
    for context, measures in measures_by_context.items():
        window = (
            Window.partitionBy(_SLICE, *keys, *context)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        result_df = result_df.withColumns(
            {
                name: F.zeroifnull(F.sum(value).over(window))
                for name, value in measures.items()
            }
        )

    for context, measures in measures_by_context.items():
        group_keys = [*keys, *context]
        offset_cols = {name: f"_carried_{name}" for name in measures}
        offsets_df = (
            partitioned_df.groupBy(*group_keys, _SLICE)
            .agg(
                *(
                    F.sum(value).alias(offset_cols[name])
                    for name, value in measures.items()
                )
            )
            .withColumns(
                {
                    offset_col: _sum_preceding_slices(offset_col, group_keys)
                    for offset_col in offset_cols.values()
                }
            )
        )
        result_df = (
            lookup(result_df, broadcast_if_small(offsets_df), [*group_keys, _SLICE])
            .withColumns(
                {
                    name: F.col(name) + F.col(offset_col)
                    for name, offset_col in offset_cols.items()
                }
            )
            .drop(*offset_cols.values())
        )
    return result_df.drop(_SLICE)


def max_over_preceding_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, value_cols: Sequence[str]
) -> DataFrame:
    """Replace each of ``value_cols`` with its per-group running maximum, excluding the current row."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(_SLICE, *keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_cols = {name: f"_carried_{name}" for name in value_cols}
    prior_max_df = (
        partitioned_df.groupBy(*keys, _SLICE)
        .agg(*(F.max(name).alias(name) for name in value_cols))
        .select(
            *keys,
            _SLICE,
            *(
                F.max(name)
                .over(_preceding_slices_window(keys))
                .alias(prior_max_cols[name])
                for name in value_cols
            ),
        )
    )
    local_max_df = partitioned_df.repartitionById(
        max(1, partitioned_df.rdd.getNumPartitions()), _SLICE
    ).withColumns({name: F.max(name).over(preceding_window) for name in value_cols})
    joined_df = lookup(local_max_df, broadcast_if_small(prior_max_df), [*keys, _SLICE])
    return joined_df.withColumns(
        {name: F.greatest(name, prior_max_cols[name]) for name in value_cols}
    ).select(*df.columns)


def rank_rows(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a global rank: 1 plus the number of rows with a lower ``value_col``. Null values get a null rank."""
    counts_df = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(F.count("*").alias("_tied"))
    )
    cumulative_df = running_sums(
        counts_df, [], [value_col], {"_at_most": F.col("_tied")}
    )
    ranks_df = cumulative_df.select(
        value_col, (F.col("_at_most") - F.col("_tied") + 1).alias(output_col)
    )
    return salted_lookup(df, ranks_df, [value_col], F.col(df.columns[0]))


def rank_report(
    report_df: DataFrame, output_col: str, *order_by: ColumnOrName
) -> DataFrame:
    """Add row numbers to a small report whose row count depends on a feature list, not on data volume."""
    return report_df.withColumn(
        output_col, F.row_number().over(Window.orderBy(*order_by))
    )


def _sum_preceding_slices(total_col: str, group_keys: Sequence[str]) -> Column:
    return F.zeroifnull(F.sum(total_col).over(_preceding_slices_window(group_keys)))


def _preceding_slices_window(group_keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
