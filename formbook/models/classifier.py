"""The fitted win classifier: a single model, or an ensemble that averages several calibrated models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import zip_longest
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.concurrency import map_concurrently
from formbook.functions.numeric import clip
from formbook.functions.probability import LOG_LOSS_EPSILON, clip_probability
from formbook.models.calibration import CALIBRATORS, Calibrator
from formbook.models.examples import (
    FEATURES,
    LABEL,
    VectorLayout,
    choose_fit_parallelism,
)
from formbook.models.folds import TrainingRaces, TrainingSet
from formbook.models.learners import Params, win_probability
from formbook.models.preparation import Preprocessor
from formbook.models.recipe import Recipe
from formbook.models.tuning import choose_params
from formbook.sources.workspace import checkpoint


@dataclass(frozen=True)
class EnsembleMember:
    """A single model with its own preprocessor and an optional calibrator.

    ``model`` is None if the training data did not contain both classes; every row then scores
    ``base_rate``. Unless ``may_be_certain`` is set, scores are clipped to lie strictly between 0 and 1.
    """

    preparation: Preprocessor
    layout: VectorLayout
    base_rate: float
    model: Transformer | None
    may_be_certain: bool = False
    calibrator: Calibrator | None = None

    def score(
        self, rows: DataFrame, name: str, slots: Column | None = None
    ) -> DataFrame:
        """Add the win score as column ``name``. If given, ``slots`` overrides the preprocessed feature values."""
        return self.finish(self.model_score(rows, name, slots), name)

    def model_score(
        self, rows: DataFrame, name: str, slots: Column | None = None
    ) -> DataFrame:
        """Add the raw model score, without clipping or calibration."""
        if self.model is None:
            return rows.withColumn(name, F.lit(self.base_rate))
        vector = (
            self.preparation.vector(self.layout)
            if slots is None
            else self.layout.vector(slots)
        )
        return win_probability(
            self.model, rows.withColumn(FEATURES, vector), name
        ).drop(FEATURES)

    def finish(self, scored_df: DataFrame, name: str) -> DataFrame:
        """Convert the raw model score to the win score by applying any calibration and clipping."""
        if self.calibrator is None:
            return (
                scored_df
                if self.may_be_certain
                else scored_df.withColumn(
                    name, clip(name, LOG_LOSS_EPSILON, 1 - LOG_LOSS_EPSILON)
                )
            )
        return self.calibrator.apply(scored_df, name, name).withColumn(
            name, clip_probability(name)
        )

    def save(self, path: str) -> dict[str, Any]:
        """Save the MLlib models under ``path`` and return the remaining state as JSON-serializable metadata."""
        if self.model is not None:
            PipelineModel([self.model]).save(f"{path}/model")
        return {
            "preparation": self.preparation.to_document(),
            "layout": self.layout,
            "base_rate": self.base_rate,
            "has_model": self.model is not None,
            "may_be_certain": self.may_be_certain,
            "calibrator": self.calibrator
            and self.calibrator.save(f"{path}/calibrator"),
        }

    @classmethod
    def load(cls, path: str, metadata: dict[str, Any]) -> EnsembleMember:
        calibrator = metadata["calibrator"]
        return cls(
            Preprocessor.from_document(metadata["preparation"]),
            VectorLayout(metadata["layout"]),
            metadata["base_rate"],
            (
                PipelineModel.load(f"{path}/model").stages[0]
                if metadata["has_model"]
                else None
            ),
            metadata.get("may_be_certain", False),
            calibrator
            and CALIBRATORS[calibrator["method"]].load(
                f"{path}/calibrator", calibrator
            ),
        )


@dataclass(frozen=True)
class Classifier:
    """An ensemble of members fitted with the same ``params`` on the same ``features``."""

    features: Sequence[str]
    params: Params
    members: Sequence[EnsembleMember]

    @classmethod
    def fit(cls, training: TrainingRaces, recipe: Recipe) -> Classifier:
        """Run the recipe's grid search, then fit on all training races.

        With calibration there is one member per fold of races: its model is fitted on the other
        folds, and its calibrator on that model's scores for the held-out fold.
        """
        params = choose_params(training, recipe)
        if recipe.calibration is None:
            return cls.fit_members([training.whole(recipe)], recipe, params)
        folds = training.folds(recipe, "calibration", recipe.calibration_folds)
        return cls.fit_members(folds, recipe, params).calibrated(
            folds, recipe.calibration
        )

    @classmethod
    def fit_members(
        cls, training_sets: Sequence[TrainingSet], recipe: Recipe, params: Params
    ) -> Classifier:
        """Fit one uncalibrated member per training set."""

        def fit_member(training_set: TrainingSet) -> EnsembleMember:
            examples = training_set.examples
            learner = recipe.learner
            model = (
                learner.fit(examples, params, recipe.seed)
                if examples.has_both_labels
                else None
            )
            base_rate = (
                examples.wins / max(1, examples.count)
                if learner.may_be_certain
                else examples.smoothed_win_rate
            )
            return EnsembleMember(
                training_set.preparation,
                learner.layout,
                base_rate,
                model,
                learner.may_be_certain,
            )

        spark = training_sets[0].left_out.sparkSession
        first_examples = training_sets[0].examples
        members = map_concurrently(
            spark,
            fit_member,
            training_sets,
            choose_fit_parallelism(
                spark, first_examples.count, first_examples.row_bytes
            ),
        )
        return cls(tuple(recipe.features), params, members)

    def calibrated(
        self, training_sets: Sequence[TrainingSet], method: str
    ) -> Classifier:
        """Return a copy with each member calibrated on the held-out rows of its training set."""
        return self.calibrated_each(training_sets, [method])[method]

    def calibrated_each(
        self, training_sets: Sequence[TrainingSet], methods: Sequence[str]
    ) -> dict[str, Classifier]:
        """Return a calibrated classifier for each of ``methods``, scoring the held-out rows only once."""

        def calibrate_member(index: int) -> list[EnsembleMember]:
            member = replace(self.members[index], calibrator=None)
            holdout_df = member.score(training_sets[index].left_out, "_score")
            if len(methods) > 1:
                holdout_df = checkpoint(holdout_df.select("_score", LABEL))
            return [
                replace(
                    member, calibrator=CALIBRATORS[method].fit(holdout_df, "_score")
                )
                for method in methods
            ]

        calibrated_members = map_concurrently(
            training_sets[0].left_out.sparkSession,
            calibrate_member,
            range(len(training_sets)),
        )
        return {
            method: replace(self, members=list(members))
            for method, members in zip(methods, zip(*calibrated_members))
        }

    @property
    def member_columns(self) -> list[str]:
        return [f"fold_prob_{number}" for number in range(1, len(self.members) + 1)]

    def score(
        self,
        rows: DataFrame,
        name: str = "raw_prob",
        keep_members: bool = False,
        slots: Sequence[Column] = (),
    ) -> DataFrame:
        """Add the mean member score, plus the per-member scores if ``keep_members`` is set. Requires no shuffle.

        If given, ``slots`` overrides the preprocessed feature values for each member.
        """
        return self.combine(self.model_scores(rows, slots), name, keep_members)

    def model_scores(self, rows: DataFrame, slots: Sequence[Column] = ()) -> DataFrame:
        """Add the raw model scores as :attr:`member_columns`. These do not depend on calibration."""
        for member, column, member_slots in zip_longest(
            self.members, self.member_columns, slots
        ):
            rows = member.model_score(rows, column, member_slots)
        return rows

    def combine(
        self, rows: DataFrame, name: str = "raw_prob", keep_members: bool = False
    ) -> DataFrame:
        """Like :meth:`score`, but for rows that already have raw model scores in :attr:`member_columns`."""
        for member, column in zip(self.members, self.member_columns):
            rows = member.finish(rows, column)
        scored_df = rows.withColumn(
            name, sum(map(F.col, self.member_columns)) / len(self.members)
        )
        return scored_df if keep_members else scored_df.drop(*self.member_columns)

    def save(self, path: str) -> dict[str, Any]:
        members = [
            member.save(f"{path}/member-{index}")
            for index, member in enumerate(self.members)
        ]
        return {
            "features": list(self.features),
            "params": dict(self.params),
            "members": members,
        }

    @classmethod
    def load(cls, path: str, metadata: dict[str, Any]) -> Classifier:
        members = [
            EnsembleMember.load(f"{path}/member-{index}", member)
            for index, member in enumerate(metadata["members"])
        ]
        return cls(tuple(metadata["features"]), metadata["params"], members)
