"""Training sets built from all training races, or with one fold held out."""

from __future__ import annotations

import threading
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from formbook.concurrency import map_concurrently, run_concurrently
from formbook.functions.draws import random_uniform
from formbook.models.examples import LABEL, Examples, lay_out, choose_task_count
from formbook.models.preparation import Preprocessor
from formbook.models.recipe import Recipe
from formbook.operators.splits import assign_fold
from formbook.schema import text_columns

INPUT_DIGEST = "_input_digest"
"""Training data column holding a hash of the row's original values in the history."""


@dataclass(frozen=True)
class TrainingSet:
    """Training examples, the preprocessor fitted only on those examples, and the held-out rows."""

    preparation: Preprocessor
    examples: Examples
    left_out: DataFrame


class TrainingRaces:
    """Training data, preprocessed according to ``recipe``.

    Preprocessors are fitted once per split and cached. Recipes that differ from this one only in their
    learner, or in using a subset of its features, reuse them without repeating those scans.
    """

    def __init__(self, rows: DataFrame, recipe: Recipe):
        self.rows = rows
        self._recipe = recipe
        self._fitted: dict[Hashable, tuple[list[Preprocessor], Row]] = {}
        self._samples: dict[int, TrainingRaces] = {}
        self._lock = threading.Lock()

    @cached_property
    def count(self) -> int:
        return self.rows.count()

    def at_most(self, rows: int | None) -> TrainingRaces:
        """Randomly sample whole races down to about ``rows`` rows, or return all races if within that limit."""
        if rows is None or self.count <= rows:
            return self
        sample_df = self.rows.where(
            random_uniform("tuning sample", self._recipe.seed, "race_id")
            < rows / self.count
        )
        return self._samples.setdefault(rows, TrainingRaces(sample_df, self._recipe))

    def whole(self, recipe: Recipe) -> TrainingSet:
        return self._sets(recipe, "whole", [F.lit(True)])[0]

    def folds(self, recipe: Recipe, purpose: str, count: int) -> list[TrainingSet]:
        """Build ``count`` training sets, each holding out a different fold. Folds are grouped by race."""
        fold = assign_fold("race_id", purpose, count, recipe.seed)
        return self._sets(
            recipe,
            (purpose, count, recipe.seed),
            [fold != holdout_fold for holdout_fold in range(count)],
        )

    def _sets(
        self, recipe: Recipe, split_key: Hashable, subsets: Sequence[Column]
    ) -> list[TrainingSet]:
        with self._lock:
            if split_key not in self._fitted:
                self._fitted[split_key] = self._fit(subsets)
        preprocessors, counts = self._fitted[split_key]

        def build_training_set(index: int) -> TrainingSet:
            preprocessor = preprocessors[index].limited_to(recipe.features)
            learner = recipe.learner
            vector = preprocessor.vector(learner.layout)
            count, wins = counts[index]
            row_bytes = learner.row_bytes(
                len(preprocessor.slot_names), recipe.params, recipe.grid
            )
            num_partitions = choose_task_count(count, learner.effort, row_bytes)
            train_df = lay_out(
                self.rows.where(subsets[index]), vector, "row_id", num_partitions
            )
            examples = Examples(train_df, count, wins, row_bytes)
            return TrainingSet(preprocessor, examples, self.rows.where(~subsets[index]))

        return map_concurrently(
            self.rows.sparkSession, build_training_set, range(len(subsets))
        )

    def _fit(self, subsets: Sequence[Column]) -> tuple[list[Preprocessor], Row]:
        """Fit a preprocessor and count the rows and wins for each subset."""
        recipe, is_win = self._recipe, F.col(LABEL) == 1
        categorical_columns = {*text_columns(self.rows), *recipe.categorical}
        numeric_features = [
            name for name in recipe.features if name not in categorical_columns
        ]
        categorical_features = [
            name for name in recipe.features if name in categorical_columns
        ]
        counts_df = self.rows.agg(
            *(
                F.array(F.count_if(subset), F.count_if(subset & is_win))
                for subset in subsets
            )
        )
        fit_preprocessors = partial(
            Preprocessor.fit_each,
            self.rows,
            subsets,
            numeric_features,
            categorical_features,
            recipe.fill_text,
        )
        return tuple(
            run_concurrently(self.rows.sparkSession, fit_preprocessors, counts_df.first)
        )
