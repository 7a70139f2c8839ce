"""Column profiling: counts, quantiles, frequent values, histograms and densities.

Each function shares its scans across all requested columns and returns a small result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.numeric import ColumnOrName
from formbook.operators.quantiles import exact_quantiles, order_statistics
from formbook.operators.reshape import (
    unpivot_columns,
    unpivot_numeric,
    unpivot_text,
    name_at,
)
from formbook.sources.small import create_small_table

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# Binning at 1/64 of a bandwidth and truncating the kernel at 9 bandwidths give a combined error
# below 0.4% of the peak density, for up to 10^12 values.
_BINS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 9
_SAFE_SQUARE_LIMIT = 1e100
# A power of two, so scaling by this factor or its reciprocal is exact.
_LARGE_SCALE_FACTOR = 2.0**600


def numeric_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's type, counts, mean, sample standard deviation, min, max and exact quartiles."""
    dtypes = dict(rows.dtypes)
    quartiles = exact_quantiles(rows, columns, list(QUARTILES.values()))
    quartiles_df = create_small_table(
        rows.sparkSession,
        [
            (index, name, dtypes[name], *quartiles[index])
            for index, name in enumerate(columns)
        ],
        "index int, column_name string, data_type string, q25 double, q50 double, q75 double",
    )
    long_df = unpivot_columns(rows, columns, "double")
    stats_df = long_df.groupBy("index").agg(
        F.count("value").alias("value_count"),
        F.count_if(F.isnull("value")).alias("null_count"),
        _aggregate_with_safe_scale(lambda value, scale: F.avg(value) * scale).alias(
            "mean_value"
        ),
        _aggregate_with_safe_scale(
            lambda value, scale: F.stddev_samp(value) * scale
        ).alias("std_dev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    count_cols = ["value_count", "null_count"]
    return (
        _join_column_statistics(quartiles_df, stats_df)
        .fillna(0, count_cols)
        .select(
            "column_name",
            "data_type",
            *count_cols,
            "mean_value",
            "std_dev",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def approximate_quartiles(
    rows: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Return each column's exact count, min and max, and its quartiles within ``rank_error``, in one scan."""
    estimates = F.percentile_approx(
        "value", list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    stats_df = (
        unpivot_numeric(rows, columns)
        .groupBy("index")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            estimates.alias("estimates"),
            F.max("value").alias("max_value"),
        )
    )
    quartiles = [
        F.col("estimates")[position].alias(name)
        for position, name in enumerate(QUARTILES)
    ]
    return (
        _join_column_statistics(_build_column_index(rows, columns), stats_df)
        .fillna(0, ["value_count"])
        .select("column_name", "value_count", "min_value", *quartiles, "max_value")
    )


def text_summary(rows: DataFrame, columns: Sequence[ColumnOrName]) -> DataFrame:
    """Return counts and the mode of each text column, keyed by ``index``. Ties go to the lowest value."""
    long_df = unpivot_columns(rows, columns, "string")
    is_not_null = F.isnotnull("value")
    count = F.col("count")
    summary_df = (
        long_df.groupBy("index", "value")
        .count()
        .groupBy("index")
        .agg(
            F.sum(F.when(is_not_null, count)).alias("value_count"),
            F.sum(F.when(~is_not_null, count)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.min(
                F.when(is_not_null, F.struct((-count).alias("fewest"), "value"))
            ).alias("top"),
        )
    )
    return summary_df.withColumns(
        {"top_value": F.col("top.value"), "top_count": -F.col("top.fewest")}
    ).drop("top")


def text_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, null count, exact distinct count and mode."""
    profile_df = _join_column_statistics(
        _build_column_index(rows, columns), text_summary(rows, columns)
    )
    return profile_df.fillna(0, ["value_count", "null_count", "distinct_count"]).drop(
        "index"
    )


def compute_modes(rows: DataFrame, columns: Sequence[ColumnOrName]) -> list[str | None]:
    modes = dict(text_summary(rows, columns).select("index", "top_value").collect())
    return [modes.get(index) for index in range(len(columns))]


def estimate_distinct_counts(
    rows: DataFrame, group_col: str, columns: Mapping[str, str], total_label: str
) -> DataFrame:
    """Return exact row counts and approximate distinct counts per ``group_col``, plus a grand total.

    ``columns`` maps output names to the columns to count. The total merges the per-group HLL sketches.
    """
    # Hash first so the sketch counts empty strings, which it would otherwise skip.
    hashed_cols = {
        name: F.when(F.isnotnull(source), F.xxhash64(source))
        for name, source in columns.items()
    }
    sketches_df = rows.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in hashed_cols.items()
        ),
    )
    total_df = sketches_df.agg(
        F.lit(total_label).alias(group_col),
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in columns),
    )
    return sketches_df.unionByName(total_df).withColumns(
        {name: F.hll_sketch_estimate(name) for name in columns}
    )


def frequent_values(
    rows: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Return the values that make up at least ``min_support`` of a column's non-null values, with counts.

    A fixed-size sketch finds candidates with no false negatives, and a second scan counts
    only those. No step stores or shuffles all of a column's distinct values.
    """
    frequent_items = (
        rows.select(*columns).stat.freqItems(list(columns), min_support * 0.8).first()
    )
    candidates_df = create_small_table(
        rows.sparkSession,
        [
            (index, value, value)
            for index, values in enumerate(frequent_items)
            for value in values or ()
        ],
        "index int, value string, frequent_value string",
    )
    counts_df = (
        unpivot_text(rows, columns)
        .join(F.broadcast(candidates_df), ["index", "value"], "left")
        .groupBy("index", "frequent_value")
        .agg(F.count("*").alias("estimated_count"))
        .withColumn(
            "value_count", F.expr("SUM(estimated_count) OVER (PARTITION BY index)")
        )
    )
    is_frequent = F.isnotnull("frequent_value") & (
        F.col("estimated_count") / F.col("value_count") >= min_support
    )
    return counts_df.where(is_frequent).select(
        name_at(columns).alias("column_name"),
        "frequent_value",
        "estimated_count",
        "value_count",
    )


def equal_width_histograms(
    rows: DataFrame, columns: Sequence[str], bins: int = 30
) -> DataFrame:
    """Count values in ``bins`` equal-width bins between each column's min and max, including empty bins."""
    long_df = unpivot_numeric(rows, columns)
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds_df = long_df.groupBy("index").agg(
        F.min("value") - padding, F.max("value") + padding, _safe_scale_factor()
    )
    ranges_df = _materialize(
        bounds_df, "index int, low double, high double, unit double"
    )
    scale = F.col("unit")
    bin_number = F.col("bin_number")
    value, low, high = (F.col(name) / scale for name in ("value", "low", "high"))
    width = high - low
    # The epsilon puts a value on a bin edge in the upper bin, even if the division rounds down slightly.
    assigned_bin = F.least(
        F.floor(F.try_divide(bins * (value - low), width) + 1e-9), F.lit(bins - 1)
    )
    counts_df = (
        long_df.join(F.broadcast(ranges_df), "index")
        .groupBy("index", assigned_bin.cast("int").alias("bin_number"))
        .agg(F.count("*").alias("value_count"))
    )
    all_bins_df = ranges_df.withColumn(
        "bin_number", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins_df.join(
        F.broadcast(counts_df), ["index", "bin_number"], "left"
    ).select(
        name_at(columns).alias("column_name"),
        bin_number,
        ((low + bin_number * width / bins) * scale).alias("bin_low"),
        (F.least(low + (bin_number + 1) * width / bins, high) * scale).alias(
            "bin_high"
        ),
        F.zeroifnull("value_count").alias("value_count"),
    )


def kernel_densities(
    rows: DataFrame, columns: Sequence[str], points: int = 200
) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate (Scott's rule) at ``points`` grid points per column.

    Values are first aggregated into narrow bins, so the kernel is evaluated per bin and nearby grid
    point instead of per row and grid point. Constant columns are omitted.
    """
    long_df = unpivot_numeric(rows, columns)
    count = F.col("count")
    low = F.col("low")
    high = F.col("high")
    bandwidth = F.col("bandwidth")
    stats_df = long_df.groupBy("index").agg(
        F.count("*").alias("count"),
        (F.min("value") / _safe_scale_factor()).alias("low"),
        (F.max("value") / _safe_scale_factor()).alias("high"),
        _aggregate_with_safe_scale(lambda value, _: F.stddev_samp(value))
        * F.pow(F.count("*"), -0.2),
        _safe_scale_factor(),
    )
    schema = "index int, count bigint, low double, high double, bandwidth double, unit double"
    stats_df = _materialize(stats_df.where(low < high), schema)
    scale = F.col("unit")
    offset_from_min = F.col("value") / scale - low
    binned_df = (
        long_df.join(F.broadcast(stats_df), "index")
        .groupBy("index", F.floor(offset_from_min / bandwidth * _BINS_PER_BANDWIDTH))
        .agg(F.count("*").alias("weight"), F.avg(offset_from_min).alias("offset"))
    )

    step = (high - low) / (points - 1)
    offset = F.col("offset")
    point = F.col("point_number")
    first_point = F.greatest(
        F.floor((offset - _KERNEL_RADIUS * bandwidth) / step), F.lit(0)
    )
    last_point = F.least(
        F.ceil((offset + _KERNEL_RADIUS * bandwidth) / step), F.lit(points - 1)
    )
    distance = (point * step - offset) / bandwidth
    kernel = F.exp(-distance * distance / 2) / (math.sqrt(2 * math.pi) * bandwidth)
    densities_df = (
        binned_df.join(F.broadcast(stats_df), "index")
        .withColumn(
            "point_number",
            F.explode(F.sequence(first_point.cast("int"), last_point.cast("int"))),
        )
        .groupBy("index", point)
        .agg(F.sum(F.col("weight") / count * kernel).alias("density"))
    )
    grid_df = stats_df.withColumn(
        "point_number", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    return grid_df.join(
        F.broadcast(densities_df), ["index", "point_number"], "left"
    ).select(
        name_at(columns).alias("column_name"),
        point,
        (F.when(point == points - 1, high).otherwise(low + point * step) * scale).alias(
            "grid_value"
        ),
        (F.zeroifnull("density") / scale).alias("density"),
    )


def population_stability(
    baseline_df: DataFrame, new_df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Return each column's null rate in both DataFrames and the population stability index (PSI) between them.

    Bin edges are exact quantiles of ``baseline_df``, with an extra bin for nulls. To keep the PSI finite, 0.5 is
    added to both counts of every bin that either input uses. The PSI is null if either input is empty.
    """
    if bins < 2:
        raise ValueError("comparing distributions needs at least two bins")
    bin_edges = order_statistics(
        unpivot_numeric(baseline_df, columns),
        lambda count: [F.floor((count - 1) * i / bins) for i in range(1, bins)],
    )

    def assign_bin(index: int, name: str) -> Column:
        edges = bin_edges[index].values if index in bin_edges else []
        return F.when(
            F.isnotnull(name),
            sum(((F.col(name) > edge).cast("int") for edge in edges), F.lit(0)),
        )

    combined_df = baseline_df.select(*columns, F.lit(False).alias("_is_new")).union(
        new_df.select(*columns, F.lit(True))
    )
    counts_df = (
        unpivot_columns(
            combined_df,
            [assign_bin(index, name) for index, name in enumerate(columns)],
            "int",
            "_is_new",
        )
        .groupBy("index", "value")
        .agg(
            F.count_if(~F.col("_is_new")).alias("past"),
            F.count_if("_is_new").alias("new"),
        )
    )
    sides = ("past", "new")
    proportions = {
        f"{side}_share": F.expr(
            f"({side} + 0.5D) / SUM({side} + 0.5D) OVER (PARTITION BY index)"
        )
        for side in sides
    }
    psi = F.expr("SUM((new_share - past_share) * LN(new_share / past_share))")
    stats_df = (
        counts_df.withColumns(proportions)
        .groupBy("index")
        .agg(
            *(
                F.expr(
                    f"TRY_DIVIDE(SUM(IF(value IS NULL, {side}, 0)), SUM({side})) AS {side}_missing"
                )
                for side in sides
            ),
            F.when((F.sum("past") > 0) & (F.sum("new") > 0), psi).alias(
                "stability_index"
            ),
        )
    )
    return _join_column_statistics(
        _build_column_index(baseline_df, columns), stats_df
    ).drop("index")


def _aggregate_with_safe_scale(agg_fn: Callable[[Column, float], Column]) -> Column:
    """Apply ``agg_fn(value / scale, scale)`` with a scale that avoids overflow and underflow in sums and squares."""
    scaled_down, unscaled, scaled_up = (
        agg_fn(F.col("value") * (1 / scale), scale)
        for scale in (_LARGE_SCALE_FACTOR, 1.0, 1 / _LARGE_SCALE_FACTOR)
    )
    max_abs = F.greatest(-F.min("value"), F.max("value"))
    return (
        F.when(max_abs > _SAFE_SQUARE_LIMIT, scaled_down)
        .when(max_abs < 1 / _SAFE_SQUARE_LIMIT, scaled_up)
        .otherwise(unscaled)
    )


def _safe_scale_factor() -> Column:
    return _aggregate_with_safe_scale(lambda _, scale: F.lit(scale))


def _build_column_index(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return create_small_table(
        rows.sparkSession, enumerate(columns), "index int, column_name string"
    )


def _join_column_statistics(columns_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Left join statistics to the column list, keeping columns that have no statistics."""
    return columns_df.join(F.broadcast(stats_df), "index", "left")


def _materialize(stats_df: DataFrame, schema: str) -> DataFrame:
    """Collect per-column statistics into a small table so that downstream uses share one scan."""
    return create_small_table(stats_df.sparkSession, stats_df.collect(), schema)
