"""``Grouping`` steps that normalize scores into probabilities summing to 1 within each group."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.numeric import ColumnOrName, column
from formbook.operators.groups import Groups, Step


def normalize_weights(weights: Mapping[str, ColumnOrName]) -> Step:
    """Return a step that divides each weight by its group sum, giving null if the weight is null or the sum is 0."""

    def step(df: DataFrame, groups: Groups) -> DataFrame:
        group_sums = {f"_sum_{name}": F.sum(weight) for name, weight in weights.items()}
        normalized_cols = {
            name: F.try_divide(weight, f"_sum_{name}")
            for name, weight in weights.items()
        }
        return (
            groups.totals(df, group_sums).withColumns(normalized_cols).drop(*group_sums)
        )

    return step


def softmax(
    score: ColumnOrName, output_col: str, inverse_temperature: float = 1.0
) -> Step:
    """Return a step that adds the softmax of ``score``, subtracting the group maximum to avoid ``exp`` overflow."""

    def step(df: DataFrame, groups: Groups) -> DataFrame:
        df = groups.totals(df, {"_best": F.max(score)})
        weight = F.exp(inverse_temperature * (column(score) - F.col("_best")))
        return normalize_weights({output_col: weight})(df, groups).drop("_best")

    return step
