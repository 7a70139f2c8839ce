"""Mutual information between features and a binary (0/1) label, computed from exact bin counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.operators.joins import union_all
from formbook.operators.ordering import rank_report
from formbook.operators.quantiles import order_statistics
from formbook.operators.reshape import (
    unpivot_numeric,
    unpivot_text,
    name_at,
    typed_array,
    explode_with_position,
)
from formbook.sources.small import create_small_table

NUMERIC_BINS = 10


def rank_features_by_mutual_information(
    df: DataFrame,
    label: str,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str] = (),
) -> DataFrame:
    """Rank features by their mutual information with ``label``, in nats.

    Numeric features use equal-frequency bins, with ties in the same bin. Text features use one bin
    per distinct value. Missing values are excluded separately for each feature.
    """
    bin_counts_df = _numeric_bins(unpivot_numeric(df, numeric_cols, label), label)
    score_dfs = [
        _mutual_information(bin_counts_df).withColumn("feature", name_at(numeric_cols))
    ]
    if text_cols:
        bin_counts_df = _count_labels(
            unpivot_text(df, text_cols, label), F.col("value"), label
        )
        score_dfs.append(
            _mutual_information(bin_counts_df).withColumn("feature", name_at(text_cols))
        )
    return _rank_by_information(
        union_all(score_dfs).select("feature", "bins", "information"), "feature"
    )


def rank_products_by_mutual_information(
    df: DataFrame, label: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Rank pairwise products of ``feature_cols``, including squares, without materializing the products."""
    num_features = len(feature_cols)
    # Explode twice instead of using one expression per product, which makes the generated method
    # too large for the JVM to JIT-compile and runs dozens of times slower.
    factors_df = df.select(label, typed_array(feature_cols, "double").alias("factors"))
    left_factors_df = explode_with_position(
        factors_df, "factors", label, "factors", place="left", value="left_factor"
    )
    products_df = (
        explode_with_position(
            left_factors_df,
            "factors",
            label,
            "left",
            "left_factor",
            place="right",
            value="right_factor",
        )
        .where("left <= right AND left_factor IS NOT NULL AND right_factor IS NOT NULL")
        .selectExpr(
            f"`{label}`",
            f"left * {num_features} + right AS index",
            "left_factor * right_factor AS value",
        )
    )
    scores_df = _mutual_information(_numeric_bins(products_df, label)).select(
        name_at(feature_cols, F.floor(F.col("index") / num_features)).alias(
            "left_feature"
        ),
        name_at(feature_cols, F.col("index") % num_features).alias("right_feature"),
        "information",
    )
    return _rank_by_information(scores_df, "left_feature", "right_feature")


def _numeric_bins(values_df: DataFrame, label: str) -> DataFrame:
    """Count labels per quantile bin. A value greater than k of the n values falls in bin ``10k // n``.

    A value is in bin j or higher if and only if it exceeds the value at sorted index
    ``ceil(jn / 10) - 1``, so nine order statistics are enough and the rows need not be ranked.
    """
    edge_indices = range(1, NUMERIC_BINS)
    edges = order_statistics(
        values_df,
        lambda count: [F.ceil(count * j / NUMERIC_BINS) - 1 for j in edge_indices],
    )
    edges_df = create_small_table(
        values_df.sparkSession,
        [(index, *stats.values) for index, stats in edges.items()],
        "index int, " + ", ".join(f"edge_{j} double" for j in edge_indices),
    )
    bin_index = sum(
        (F.col("value") > F.col(f"edge_{j}")).cast("int") for j in edge_indices
    )
    return _count_labels(
        values_df.join(F.broadcast(edges_df), "index"), bin_index, label
    )


def _count_labels(values_df: DataFrame, bin_expr: Column, label: str) -> DataFrame:
    return values_df.groupBy("index", bin_expr.alias("bin")).agg(
        F.count("*").alias("rows"), F.sum(label).alias("ones")
    )


def _mutual_information(bin_counts_df: DataFrame) -> DataFrame:
    """Compute the label's entropy minus its conditional entropy given the bin."""
    label_entropy = _total_entropy(F.sum("rows"), F.sum("ones"))
    conditional_entropy = F.sum(_total_entropy(F.col("rows"), F.col("ones")))
    mutual_info = F.greatest(
        (label_entropy - conditional_entropy) / F.sum("rows"), F.lit(0.0)
    )
    return bin_counts_df.groupBy("index").agg(
        F.count("*").alias("bins"), mutual_info.alias("information")
    )


def _total_entropy(row_count: Column, positive_count: Column) -> Column:
    # Spark returns null for log(0). Replace the term with 0, the limit of x * log(x) as x approaches 0.
    return -sum(
        F.zeroifnull(count * F.log(count / row_count))
        for count in (positive_count, row_count - positive_count)
    )


def _rank_by_information(scores_df: DataFrame, *tie_break_cols: str) -> DataFrame:
    return rank_report(
        scores_df, "information_rank", F.round("information", 9).desc(), *tie_break_cols
    )
