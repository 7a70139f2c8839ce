"""Tests that pipeline steps reuse scores instead of applying the same model to the same rows again."""

from dataclasses import replace

import pytest

from formbook.features import sets
from formbook.models import classifier
from formbook.models.recipe import Recipe
from formbook.models.stacking import StackerSettings
from formbook.plans import training

QUICK_RECIPE = Recipe(
    ["age", "speed_previous_run"],
    sets.RAW,
    params={"trees": 2, "max_depth": 2},
    calibration_folds=2,
)


@pytest.fixture
def scorings(monkeypatch):
    """Spy on ``win_probability`` and record the model passed to each call."""
    models = []
    original_fn = classifier.win_probability
    monkeypatch.setattr(
        classifier,
        "win_probability",
        lambda model, *args: models.append(model) or original_fn(model, *args),
    )
    return models


def test_main_job_scores_holdout_and_cards_once_each(
    spark, small_data, tmp_path, scorings
):
    recipe = replace(QUICK_RECIPE, stacking=StackerSettings(trees=1))
    training.train_and_score_quick(spark, small_data, recipe=recipe, output=tmp_path)
    assert len(scorings) == 2
