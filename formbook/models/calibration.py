"""Calibrators that map model scores to win probabilities."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    IsotonicRegression,
    IsotonicRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.probability import sigmoid
from formbook.models.examples import LABEL, choose_task_count
from formbook.sources.workspace import checkpoint, scratch_path


@dataclass(frozen=True)
class Sigmoid:
    """Platt scaling: ``1 / (1 + exp(-(slope * score + intercept)))``."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scored_df: DataFrame, score_column: str) -> Sigmoid | None:
        """Fit an unregularized logistic regression to Platt's soft targets. Return None if the input is empty.

        Targets strictly between 0 and 1 keep the slope finite even if the scores perfectly separate the classes.
        """
        df = checkpoint(scored_df.select(score_column, LABEL))
        count, wins, score_mean, score_range = df.agg(
            F.count("*"),
            F.sum(LABEL),
            F.avg(score_column),
            F.max(score_column) - F.min(score_column),
        ).first()
        if not count:
            return None
        soft_target = F.when(F.col(LABEL) == 1, (wins + 1) / (wins + 2)).otherwise(
            1 / (count - wins + 2)
        )
        if not score_range:
            target_mean = F.avg(soft_target)
            return cls(0.0, df.agg(F.log(target_mean / (1 - target_mean))).first()[0])
        scaled_score = array_to_vector(
            F.array((F.col(score_column) - score_mean) / score_range)
        )
        regression = GeneralizedLinearRegression(
            family="binomial", tol=1e-9, maxIter=100
        )
        model = regression.fit(
            df.select(scaled_score.alias("features"), soft_target.alias("label"))
        )
        slope = float(model.coefficients[0]) / score_range
        return cls(slope, model.intercept - slope * score_mean)

    def apply(self, df: DataFrame, score_column: str, output_column: str) -> DataFrame:
        return df.withColumn(
            output_column, sigmoid(self.slope * F.col(score_column) + self.intercept)
        )

    def save(self, path: str) -> dict[str, Any]:
        return {"method": "sigmoid", "slope": self.slope, "intercept": self.intercept}

    @classmethod
    def load(cls, path: str, metadata: dict[str, Any]) -> Sigmoid:
        return cls(metadata["slope"], metadata["intercept"])


@dataclass(frozen=True)
class Isotonic:
    """Isotonic calibration: a non-decreasing least-squares fit, interpolated between the training scores."""

    model: IsotonicRegressionModel

    @classmethod
    def fit(cls, scored_df: DataFrame, score_column: str) -> Isotonic | None:
        counts_df = checkpoint(aggregate_scores(scored_df, score_column))
        num_scores = counts_df.count()
        return (
            cls.fit_tallies(counts_df, score_column, num_scores) if num_scores else None
        )

    @classmethod
    def fit_tallies(
        cls, counts_df: DataFrame, score_column: str, num_scores: int
    ) -> Isotonic:
        """Fit on ``num_scores`` weighted rows, one per distinct score, so frequent scores do not cause skew."""
        # MLlib sorts each partition in memory and preserves the input partition count.
        num_partitions = choose_task_count(num_scores)
        win_rates_df = counts_df.withColumn(
            "win_rate", F.col("wins") / F.col("runner_count")
        ).repartition(num_partitions)
        return cls(
            IsotonicRegression(
                featuresCol=score_column, labelCol="win_rate", weightCol="runner_count"
            ).fit(win_rates_df)
        )

    def apply(self, df: DataFrame, score_column: str, output_column: str) -> DataFrame:
        calibrated_df = self.model.transform(
            df,
            {self.model.featuresCol: score_column, self.model.predictionCol: "_mapped"},
        )
        return calibrated_df.withColumn(output_column, F.col("_mapped")).drop("_mapped")

    def corners(self, spark: SparkSession) -> DataFrame:
        """Return ``boundaries`` and ``predictions``, read from the saved model to avoid passing through Python."""
        path = scratch_path(spark, "isotonic")
        self.model.save(path)
        return spark.read.parquet(f"{path}/data").select(
            F.inline(F.arrays_zip("boundaries", "predictions"))
        )

    def save(self, path: str) -> dict[str, Any]:
        self.model.save(path)
        return {"method": "isotonic"}

    @classmethod
    def load(cls, path: str, metadata: dict[str, Any]) -> Isotonic:
        return cls(IsotonicRegressionModel.load(path))


Calibrator = Sigmoid | Isotonic
CALIBRATORS: dict[str, type[Calibrator]] = {"sigmoid": Sigmoid, "isotonic": Isotonic}


def aggregate_scores(scored_df: DataFrame, *keys: str) -> DataFrame:
    return scored_df.groupBy(*keys).agg(
        F.count("*").alias("runner_count"), F.sum(LABEL).alias("wins")
    )
