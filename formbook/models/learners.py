"""Model families that build MLlib classifiers from plain hyperparameter mappings."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.probability import log_loss
from formbook.models.examples import (
    FEATURES,
    LABEL,
    PROBABILITY,
    ROW_BYTES,
    Examples,
    VectorLayout,
)
from formbook.models.logistic import LogisticModel, fit_logistic
from formbook.sources.workspace import checkpoint

Params = Mapping[str, Any]
Grid = Mapping[str, Sequence[Any]]

_MAX_TREE_DEPTH = 30


class Learner(ABC):
    defaults: ClassVar[Params] = {}
    layout: ClassVar[VectorLayout] = VectorLayout.PLAIN
    effort: ClassVar[int] = 1
    """Relative compute cost per row per pass, used to choose the number of partitions."""
    size_parameter: ClassVar[str | None] = None
    """A hyperparameter whose candidate values can all be evaluated in a single fit."""
    may_be_certain: ClassVar[bool] = False
    """Whether a score of exactly 0 or 1 is a valid output (e.g. a vote fraction) rather than a rounding artefact."""

    @abstractmethod
    def fit(self, examples: Examples, params: Params, seed: int) -> Transformer:
        """Fit a model that can be passed to :func:`win_probability`."""

    def complete(self, params: Params) -> dict[str, Any]:
        """Merge ``params`` with the defaults, raising ``ValueError`` for unknown parameter names."""
        unknown = [name for name in params if name not in self.defaults]
        if unknown:
            raise ValueError(
                f"unknown parameter(s) {', '.join(unknown)}; choose from {', '.join(self.defaults)}"
            )
        return {**self.defaults, **params}

    def describe(self) -> str:
        return type(self).__name__

    def passes(self, params: Params) -> int:
        """Estimate a fit's cost relative to other fits of this learner, so the slowest can be scheduled first."""
        return 1

    def row_bytes(self, num_features: int, params: Params, grid: Grid) -> int:
        """Estimate the cached bytes read per row in one pass, for the largest configuration in the grid."""
        return ROW_BYTES + 8 * num_features

    def validation_losses(
        self,
        examples: Examples,
        validation_df: DataFrame,
        param_sets: Sequence[Params],
        seed: int,
    ) -> list[float]:
        """Return the validation log loss for each of ``param_sets``, which differ only in ``size_parameter``."""
        scored_dfs = (
            win_probability(self.fit(examples, params, seed), validation_df, "score")
            for params in param_sets
        )
        return [df.agg(F.avg(log_loss("score", LABEL))).first()[0] for df in scored_dfs]


class _TreeLearner(Learner):
    """Base class for tree ensembles. ``max_bins`` is the number of quantile bins per feature used to find splits."""

    layout = VectorLayout.SINGLE_PRECISION
    size_parameter = "trees"

    def passes(self, params):
        params = self.complete(params)
        return params["trees"] * params["max_depth"]


class BoostedTrees(_TreeLearner):
    """Gradient-boosted trees. Samples ``row_share`` of rows per tree and ``feature_share`` of features per split."""

    defaults = {
        "trees": 50,
        "max_depth": 3,
        "learning_rate": 0.1,
        "row_share": 1.0,
        "feature_share": 1.0,
        "min_leaf_rows": 20,
        "min_gain": 0.0,
        "max_bins": 32,
    }

    def fit(self, examples, params, seed):
        params = self.complete(params)
        booster = GBTClassifier(
            maxIter=params["trees"],
            maxDepth=params["max_depth"],
            stepSize=params["learning_rate"],
            subsamplingRate=params["row_share"],
            featureSubsetStrategy=(
                "all" if params["feature_share"] >= 1 else str(params["feature_share"])
            ),
            minInstancesPerNode=params["min_leaf_rows"],
            minInfoGain=params["min_gain"],
            maxBins=params["max_bins"],
            seed=seed,
        )
        return _fit_classifier(booster, examples)

    def validation_losses(self, examples, validation_df, param_sets, seed):
        """Evaluate all tree counts with one fit and one scan, since a smaller ensemble is a prefix of a larger one."""
        tree_counts = [self.complete(params)["trees"] for params in param_sets]
        deviances = self.fit(
            examples, {**param_sets[0], "trees": max(tree_counts)}, seed
        ).evaluateEachIteration(validation_df)
        return [deviances[num_trees - 1] / 2 for num_trees in tree_counts]


class RandomForest(_TreeLearner):
    """A random forest. A ``max_depth`` of None means 30, the maximum that MLlib supports.

    Deep trees grow with the data size. For example, a ``min_leaf_share`` of 1e-4 caps each tree at 10,000 leaves.
    """

    defaults = {
        "trees": 100,
        "max_depth": 8,
        "min_split_rows": 2,
        "min_leaf_share": 0.0,
        "max_bins": 32,
    }
    effort = 4
    may_be_certain = True

    def complete(self, params):
        params = super().complete(params)
        return {**params, "max_depth": params["max_depth"] or _MAX_TREE_DEPTH}

    def row_bytes(self, num_features, params, grid):
        """Include the bootstrap sample count and current node ID that each row stores per tree."""
        num_trees = max(grid.get("trees", [self.complete(params)["trees"]]))
        return super().row_bytes(num_features, params, grid) + 12 * num_trees

    def fit(self, examples, params, seed):
        params = self.complete(params)
        forest = RandomForestClassifier(
            numTrees=params["trees"],
            maxDepth=params["max_depth"],
            minInstancesPerNode=math.ceil(params["min_split_rows"] / 2),
            minWeightFractionPerNode=params["min_leaf_share"],
            maxBins=params["max_bins"],
            # Cache node IDs to avoid sending the whole forest to every task at every tree level.
            cacheNodeIds=True,
            seed=seed,
        )
        return _fit_classifier(forest, examples)

    def validation_losses(self, examples, validation_df, param_sets, seed):
        """Evaluate tree counts incrementally. Trees are independent, so each step fits only the additional trees."""
        tree_counts = [self.complete(params)["trees"] for params in param_sets]
        votes_df = validation_df.withColumn("votes", F.lit(0.0))
        num_fitted = 0
        losses = {}
        for num_trees in sorted(set(tree_counts)):
            model = self.fit(
                examples,
                {**param_sets[0], "trees": num_trees - num_fitted},
                seed + num_fitted,
            )
            votes = F.col("votes") + F.col("score") * (num_trees - num_fitted)
            votes_df = checkpoint(
                win_probability(model, votes_df, "score")
                .withColumn("votes", votes)
                .drop("score")
            )
            losses[num_trees] = votes_df.agg(
                F.avg(log_loss(F.col("votes") / num_trees, LABEL))
            ).first()[0]
            num_fitted = num_trees
        return [losses[num_trees] for num_trees in tree_counts]


class Logistic(Learner):
    """L2-regularised logistic regression.

    Minimises ``inverse_penalty`` times the summed log loss, plus half the sum of squared weights.
    Newton's method converges in about seven passes, whereas MLlib's ``LogisticRegression`` takes
    dozens and stops at six digits of precision.
    """

    defaults = {"inverse_penalty": 1.0, "max_iterations": 100}
    layout = VectorLayout.WITH_CONSTANT
    size_parameter = "inverse_penalty"

    def fit(self, examples, params, seed):
        return self._fit_each(examples, [params])[0]

    def validation_losses(self, examples, validation_df, param_sets, seed):
        """Fit all regularisation strengths in shared passes and evaluate them in one scan."""
        score_cols = [f"score_{i}" for i in range(len(param_sets))]
        for score_col, model in zip(score_cols, self._fit_each(examples, param_sets)):
            validation_df = win_probability(model, validation_df, score_col)
        return list(
            validation_df.agg(
                *(F.avg(log_loss(score_col, LABEL)) for score_col in score_cols)
            ).first()
        )

    def _fit_each(
        self, examples: Examples, param_sets: Sequence[Params]
    ) -> list[LogisticModel]:
        param_sets = [self.complete(params) for params in param_sets]
        return fit_logistic(
            examples,
            [1 / params["inverse_penalty"] for params in param_sets],
            param_sets[0]["max_iterations"],
        )


@dataclass(frozen=True)
class CustomClassifier(Learner):
    """Wraps any probabilistic MLlib classifier, tuned using its native parameter names."""

    template: Estimator

    def complete(self, params):
        unknown = [name for name in params if not self.template.hasParam(name)]
        if unknown:
            raise ValueError(
                f"{type(self.template).__name__} has no parameter(s) {', '.join(unknown)}"
            )
        return dict(params)

    def describe(self):
        explicit_params = filter(self.template.isSet, self.template.params)
        settings = {
            param.name: self.template.getOrDefault(param) for param in explicit_params
        }
        return f"{type(self.template).__name__}{sorted(settings.items())}"

    def fit(self, examples, params, seed):
        return _fit_classifier(self.template, examples, **params)


LEARNERS: Mapping[str, Learner] = {
    "logistic": Logistic(),
    "forest": RandomForest(),
    "boosted": BoostedTrees(),
}


def win_probability(model: Transformer, rows: DataFrame, name: str) -> DataFrame:
    """Add the predicted win probability as column ``name``. ``rows`` must contain the feature vector."""
    scored_df = model.transform(rows)
    is_vector = isinstance(scored_df.schema[PROBABILITY].dataType, VectorUDT)
    probability = vector_to_array(PROBABILITY)[1] if is_vector else F.col(PROBABILITY)
    return scored_df.select(*rows.columns, probability.alias(name))


def _fit_classifier(
    classifier: Estimator, examples: Examples, **params: Any
) -> Transformer:
    column_params = {
        "featuresCol": FEATURES,
        "labelCol": LABEL,
        "probabilityCol": PROBABILITY,
        "rawPredictionCol": "_margin",
        "predictionCol": "_class",
    }
    param_map = {
        classifier.getParam(name): value
        for name, value in (params | column_params).items()
    }
    return classifier.fit(examples.rows, param_map)
