"""Tests that each training task reads a bounded amount from MLlib's caches, regardless of history size."""

import pytest

from formbook.models import folds
from formbook.models.folds import TrainingRaces
from formbook.models.learners import RandomForest
from formbook.models.preparation import Preprocessor
from formbook.models.recipe import Recipe
from formbook.plans import training


@pytest.fixture
def rows_per_task(spark, monkeypatch):
    """Return a function that computes a recipe's rows per task for a mocked history row count."""

    def compute_rows_per_task(recipe, num_rows):
        preprocessor = Preprocessor(dict.fromkeys(recipe.features), {})
        monkeypatch.setattr(
            TrainingRaces, "_fit", lambda *_: ([preprocessor], [(num_rows, 1)])
        )
        monkeypatch.setattr(folds, "lay_out", lambda df, vector, key, tasks: tasks)
        return (
            num_rows / TrainingRaces(spark.range(1), recipe).whole(recipe).examples.rows
        )

    return compute_rows_per_task


@pytest.mark.parametrize("rows", [12_000_000, 72_000_000])
@pytest.mark.parametrize(
    ("recipe", "most"),
    [
        (training.FOREST_BASELINE, 100_000),
        (training.ON_ALL_RACES, 300_000),
    ],
)
def test_task_size_stays_bounded_as_history_grows(rows_per_task, recipe, most, rows):
    assert most / 2 < rows_per_task(recipe, rows) <= most


def test_largest_forest_in_grid_determines_task_size(rows_per_task):
    grid_recipe = Recipe(learner=RandomForest(), grid={"trees": (10, 300)})
    largest_recipe = Recipe(learner=RandomForest(), params={"trees": 300})
    assert (
        rows_per_task(grid_recipe, 12_000_000)
        == rows_per_task(largest_recipe, 12_000_000)
        < 40_000
    )
