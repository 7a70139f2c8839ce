"""The market stacker: a meta-model that blends the base model's win score with the market probability."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.concurrency import map_concurrently
from formbook.features.sets import validate_features
from formbook.functions.probability import clip_probability, safe_log
from formbook.models.examples import (
    FEATURES,
    LABEL,
    VectorLayout,
    choose_fit_parallelism,
    lay_out,
    choose_task_count,
)
from formbook.operators.groups import Groups
from formbook.operators.joins import union_all
from formbook.operators.metrics import forecast_metrics, check_top_flag
from formbook.operators.normalize import normalize_weights
from formbook.operators.quantiles import exact_medians
from formbook.operators.splits import assign_fold
from formbook.sources.parts import Parts
from formbook.sources.versions import (
    latest_version_path,
    load_document,
    mark_complete,
    new_version_path,
    save_document,
)

STACKER_INPUTS = (
    "raw_prob",
    "model_rank",
    "log_raw_prob",
    "market_prob",
    "market_rank",
)
STACKING_FOLDS = 2

normalize_stacked = normalize_weights({"stacked_probability": "meta_prob"})
check_stacked_top_flag = check_top_flag("meta_prob", "stacked_flag_is_right")


class StackerSettings(NamedTuple):
    """Stacker hyperparameters. The defaults are conservative because it only has to adjust two good forecasts."""

    extra_features: Sequence[str] = ()
    """Numeric columns to use as features in addition to the model and market scores."""
    trees: int = 50
    max_depth: int = 3
    learning_rate: float = 0.05
    min_leaf_rows: int = 50
    max_bins: int = 256
    """Strong favourites are rare, so with too few bins they would share a bin with much weaker runners."""


def with_stacker_inputs(rows: DataFrame, race: Groups) -> DataFrame:
    """Add the log of ``raw_prob`` and the descending per-race percentile ranks of ``raw_prob`` and ``market_prob``."""
    ranked_df = race.percentiles(
        rows,
        {
            "model_rank": F.negative("raw_prob"),
            "market_rank": F.negative("market_prob"),
        },
    )
    return ranked_df.withColumn("log_raw_prob", safe_log("raw_prob"))


@dataclass(frozen=True)
class Stacker:
    """A fitted meta-model. Falls back to the market probability if ``model`` is None (no training races).

    ``extra_fills`` maps each extra feature used in training to its median, for imputing nulls.
    """

    model: GBTRegressionModel | None = None
    extra_fills: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        key_col: str,
        settings: StackerSettings = StackerSettings(),
        seed: int = 19,
        count: int | None = None,
    ) -> Stacker:
        """Regress the label on the stacker's inputs. ``key_col`` is a unique row key; pass the row ``count`` if known."""
        extra_features = settings.extra_features
        validate_features([*STACKER_INPUTS, *extra_features], rows.columns)
        count = rows.count() if count is None else count
        if not count:
            return cls()
        medians = exact_medians(rows, extra_features) if extra_features else []
        fill_values = {
            name: median or 0.0 for name, median in zip(extra_features, medians)
        }
        regressor = GBTRegressor(
            featuresCol=FEATURES,
            labelCol=LABEL,
            predictionCol="_blend",
            maxIter=settings.trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.max_bins,
            seed=seed,
        )
        return cls(
            regressor.fit(
                lay_out(
                    rows,
                    _build_feature_vector(fill_values),
                    key_col,
                    choose_task_count(count),
                )
            ),
            fill_values,
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add ``meta_prob``, null where ``market_prob`` is null. Regression output can fall outside 0..1, so it is clipped."""
        if self.model is None:
            return rows.withColumn("meta_prob", clip_probability("market_prob"))
        blended_df = self.model.transform(
            rows.withColumn(FEATURES, _build_feature_vector(self.extra_fills))
        )
        meta_prob = F.when(F.isnotnull("market_prob"), clip_probability("_blend"))
        return blended_df.select(*rows.columns, meta_prob.alias("meta_prob"))

    def save(self, spark: SparkSession, model_dir: str) -> str:
        path = new_version_path(spark, model_dir)
        if self.model is not None:
            self.model.save(f"{path}/model")
        save_document(
            spark,
            {"has_model": self.model is not None, "extra_fills": self.extra_fills},
            f"{path}/manifest",
        )
        mark_complete(spark, path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Stacker:
        path = latest_version_path(spark, model_dir)
        manifest = load_document(spark, f"{path}/manifest")
        return cls(
            GBTRegressionModel.load(f"{path}/model") if manifest["has_model"] else None,
            manifest["extra_fills"],
        )


def cross_fit(
    rows: DataFrame,
    key_col: str,
    settings: StackerSettings = StackerSettings(),
    seed: int = 19,
    by: str | None = None,
) -> DataFrame:
    """Add out-of-fold ``meta_prob`` predictions, with folds grouped by race to avoid leakage in evaluation.

    Separate stackers are fitted for each value of the ``by`` column. Each reads only its own partitions.
    """
    fold = assign_fold("race_id", "stacking", STACKING_FOLDS, seed)
    partitions = Parts.of(rows, F.col(by) if by else F.lit(0), fold)

    def predict_out_of_fold(holdout_key: tuple) -> DataFrame:
        training_keys = [
            key
            for key in partitions.sizes
            if key[0] == holdout_key[0] and key != holdout_key
        ]
        stacker = Stacker.fit(
            partitions.read(*training_keys),
            key_col,
            settings,
            seed,
            sum(partitions.sizes[key] for key in training_keys),
        )
        return stacker.apply(partitions.read(holdout_key))

    parallelism = choose_fit_parallelism(
        rows.sparkSession, max(partitions.sizes.values(), default=0)
    )
    return union_all(
        map_concurrently(
            rows.sparkSession, predict_out_of_fold, partitions.sizes, parallelism
        )
        or [Stacker().apply(rows)]
    )


def stacking_metrics(
    stacked_df: DataFrame, tie_break: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics for the base model (no prefix), the market (``market_``) and the stacker (``stacked_``).

    Apply ``normalize_stacked`` and ``check_stacked_top_flag`` first.
    """
    return forecast_metrics(
        stacked_df,
        {
            "": "predicted_probability",
            "market_": "market_prob",
            "stacked_": "stacked_probability",
        },
        tie_break=tie_break,
        by=by,
        means={
            "mean_gap": F.abs(F.col("predicted_probability") - F.col("market_prob")),
            "stacked_mean_gap": F.abs(
                F.col("stacked_probability") - F.col("market_prob")
            ),
            "stacked_row_accuracy": "stacked_flag_is_right",
        },
    )


def _build_feature_vector(extra_fills: Mapping[str, float]) -> Column:
    fill_values = {**dict.fromkeys(STACKER_INPUTS, 0.0), **extra_fills}
    return VectorLayout.SINGLE_PRECISION.vector(
        F.array(*(F.coalesce(name, F.lit(fill)) for name, fill in fill_values.items()))
    )
