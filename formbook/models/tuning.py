"""Random search over a hyperparameter grid, ranked by cross-validated log loss with folds grouped by race."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from collections.abc import Sequence
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.concurrency import map_concurrently
from formbook.functions.probability import log_loss
from formbook.models.examples import (
    FEATURES,
    LABEL,
    choose_fit_parallelism,
    choose_task_count,
)
from formbook.models.folds import INPUT_DIGEST, TrainingRaces, TrainingSet
from formbook.models.learners import Grid, Learner, Params
from formbook.models.recipe import Recipe
from formbook.sources.versions import load_or_compute_document
from formbook.sources.workspace import checkpoint


class Trial(NamedTuple):
    """A grid point and its mean loss across folds. The loss is None if there was no validation data."""

    params: Params
    cv_log_loss: float | None


def sample_grid_points(grid: Grid, num_samples: int, seed: int) -> list[Params]:
    """Sample up to ``num_samples`` distinct grid points uniformly, without replacement."""
    points = list(product(*(dict.fromkeys(choices) for choices in grid.values())))
    return [
        dict(zip(grid, point))
        for point in random.Random(seed).sample(points, min(num_samples, len(points)))
    ]


def group_by_shared_fit(
    learner: Learner, param_sets: Sequence[Params]
) -> list[list[int]]:
    """Group the indices of parameter sets that can share one fit, with the most expensive group first."""
    groups: dict[str, list[int]] = defaultdict(list)
    for i, params in enumerate(param_sets):
        groups[repr({**learner.complete(params), learner.size_parameter: None})].append(
            i
        )
    return sorted(
        groups.values(),
        key=lambda group: -max(learner.passes(param_sets[i]) for i in group),
    )


def search_grid(training: TrainingRaces, recipe: Recipe) -> list[Trial]:
    """Cross-validate sampled grid points on the same preprocessed folds and return the trials in sampling order."""
    spark, learner, training = (
        training.rows.sparkSession,
        recipe.learner,
        training.at_most(recipe.max_tuning_rows),
    )
    points = sample_grid_points(recipe.grid, recipe.draws, recipe.seed)
    param_sets = [{**recipe.params, **point} for point in points]
    folds = training.folds(recipe, "tuning", recipe.tuning_folds)
    folds = [fold for fold in folds if fold.examples.count < training.count]

    def prepare_validation_set(fold: TrainingSet) -> DataFrame:
        vector = fold.preparation.vector(learner.layout)
        num_partitions = choose_task_count(training.count - fold.examples.count)
        return checkpoint(
            fold.left_out.select(vector.alias(FEATURES), LABEL).coalesce(num_partitions)
        )

    validation_dfs = map_concurrently(spark, prepare_validation_set, folds)

    def evaluate(group: list[int], fold_idx: int) -> list[float]:
        examples = folds[fold_idx].examples
        if examples.has_both_labels:
            return learner.validation_losses(
                examples,
                validation_dfs[fold_idx],
                [param_sets[i] for i in group],
                recipe.seed,
            )
        (constant_loss,) = (
            validation_dfs[fold_idx]
            .agg(F.avg(log_loss(F.lit(examples.smoothed_win_rate), LABEL)))
            .first()
        )
        return [constant_loss] * len(group)

    log_dir = (
        recipe.search_log
        and f"{recipe.search_log}/{compute_run_fingerprint(training.rows, recipe)}"
    )

    def load_or_evaluate(job: tuple[list[int], int]) -> list[float]:
        group, fold_idx = job
        if not log_dir:
            return evaluate(group, fold_idx)
        logged_losses = load_or_compute_document(
            spark,
            f"{log_dir}/draw-{group[0] + 1}-fold-{fold_idx + 1}",
            lambda: evaluate(group, fold_idx),
        )
        # An older release may have logged these trials individually, so re-evaluate on a length mismatch.
        return (
            logged_losses
            if len(logged_losses) == len(group)
            else evaluate(group, fold_idx)
        )

    jobs = list(product(group_by_shared_fit(learner, param_sets), range(len(folds))))
    max_parallelism = min(
        (
            choose_fit_parallelism(spark, fold.examples.count, fold.examples.row_bytes)
            for fold in folds
        ),
        default=1,
    )
    parallelism = max(1, max_parallelism // learner.effort)
    losses: list[list[float]] = [[] for _ in param_sets]
    for (group, _), group_losses in zip(
        jobs, map_concurrently(spark, load_or_evaluate, jobs, parallelism)
    ):
        for i, loss in zip(group, group_losses):
            losses[i].append(loss)
    return [
        Trial(point, fmean(fold_losses) if fold_losses else None)
        for point, fold_losses in zip(points, losses)
    ]


def compute_run_fingerprint(df: DataFrame, recipe: Recipe) -> str:
    """Hash the recipe and training data so that a resumed search can locate its log.

    Rows are hashed by their input values, because floating-point rounding in derived means depends on summation order.
    """
    data_digest = tuple(df.agg(F.count("*"), F.bit_xor(INPUT_DIGEST)).first())
    return hashlib.sha256(f"{recipe.describe()} {data_digest}".encode()).hexdigest()[
        :16
    ]


def best_trial(trials: list[Trial]) -> Trial:
    """Return the trial with the lowest loss, breaking ties by sampling order."""
    return min(trials, key=lambda trial: trial.cv_log_loss or 0.0)


def choose_params(training: TrainingRaces, recipe: Recipe) -> Params:
    """Merge the recipe's fixed parameters with the best grid point, skipping the search if there is only one candidate."""
    points = sample_grid_points(recipe.grid, recipe.draws, recipe.seed)
    best_params = (
        points[0]
        if len(points) == 1
        else best_trial(search_grid(training, recipe)).params
    )
    return {**recipe.params, **best_params}
