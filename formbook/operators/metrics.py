"""Row-level and group-level evaluation metrics for probability forecasts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.numeric import ColumnOrName, flag
from formbook.functions.probability import (
    log_loss,
    squared_error,
    negative_log_likelihood,
)
from formbook.operators.groups import Groups, Step


def forecast_metrics(
    scored_df: DataFrame,
    probabilities: Mapping[str, ColumnOrName],
    *,
    tie_break: str,
    by: Sequence[str] = (),
    means: Mapping[str, ColumnOrName] | None = None,
    group: str = "race_id",
    label: str = "target",
) -> DataFrame:
    """Compute metrics for several forecasts of the same rows, overall or grouped by the ``by`` columns.

    ``probabilities`` maps a column prefix to a forecast. Each produces ``<prefix>log_loss`` and
    ``<prefix>brier_score`` (averaged over rows) and ``<prefix>top_pick_accuracy`` (the fraction of groups
    won by the top-ranked row, with ties broken by the lowest ``tie_break``). ``uniform_log_loss`` is the
    baseline for uniform probabilities within each group, and ``means`` names extra values to average over
    rows. Both levels use plain aggregations, so skewed group sizes are not a problem.
    """
    row_metrics = dict(means or {})
    top_pick_metrics = {}
    for prefix, probability in probabilities.items():
        row_metrics[f"{prefix}log_loss"] = log_loss(probability, label)
        row_metrics[f"{prefix}brier_score"] = squared_error(probability, label)
        top_pick_metrics[f"{prefix}top_pick_accuracy"] = F.min_by(
            label, F.struct(F.negative(probability), tie_break)
        )
    group_stats_df = scored_df.groupBy(*by, group).agg(
        F.count("*").alias("size"),
        F.sum(label).alias("winners"),
        *(F.sum(metric).alias(name) for name, metric in row_metrics.items()),
        *(metric.alias(name) for name, metric in top_pick_metrics.items()),
    )
    size, winners = F.col("size"), F.col("winners")
    uniform_loss = winners * negative_log_likelihood(1 / size) + (
        size - winners
    ) * negative_log_likelihood(1 - 1 / size)
    return group_stats_df.groupBy(*by).agg(
        F.count("*").alias("races"),
        F.zeroifnull(F.sum(size)).alias("runner_count"),
        (F.sum(uniform_loss) / F.sum(size)).alias("uniform_log_loss"),
        *((F.sum(name) / F.sum(size)).alias(name) for name in row_metrics),
        *(F.avg(name).alias(name) for name in top_pick_metrics),
    )


def check_top_flag(score_col: str, output_col: str, label: str = "target") -> Step:
    """Return a step that adds 1 where the top-score flag (including ties) matches the label, else 0.

    The mean of this column is the row-level accuracy. Most rows are true negatives, so it is far higher
    than top-pick accuracy (the fraction of groups won by the top pick) and must not be confused with it.
    """

    def step(df: DataFrame, groups: Groups) -> DataFrame:
        is_top = flag(F.col(score_col) == F.col("_best"))
        return (
            groups.totals(df, {"_best": F.max(score_col)})
            .withColumn(output_col, flag(is_top == F.col(label)))
            .drop("_best")
        )

    return step
