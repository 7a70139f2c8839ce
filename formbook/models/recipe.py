"""Immutable configuration for a training run."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from formbook.features.sets import POINT_IN_TIME, PRODUCTION_FEATURES, FeatureSet
from formbook.models.calibration import CALIBRATORS
from formbook.models.learners import BoostedTrees, Grid, Learner, Params
from formbook.models.stacking import StackerSettings
from formbook.operators.splits import HOLDOUT_FRACTION

# Hyperparameter grids: the production grid, a small one for quick experiments and a large one for longer searches.
PRODUCTION_GRID: Grid = {
    "trees": (50, 100, 200),
    "max_depth": (3, 5, 7),
    "learning_rate": (0.01, 0.05, 0.1),
    "row_share": (0.6, 0.8, 1.0),
    "feature_share": (0.6, 0.8, 1.0),
}
BRIEF_GRID: Grid = {"trees": (20, 40), "max_depth": (2, 3), "learning_rate": (0.1, 0.2)}
WIDE_GRID: Grid = {
    "trees": (100, 300, 500),
    "max_depth": (3, 5, 7, 9),
    "learning_rate": (0.01, 0.05, 0.1, 0.2),
    "row_share": (0.6, 0.8, 1.0),
    "feature_share": (0.6, 0.8, 1.0),
    "min_leaf_rows": (5, 20, 100),
}
GRIDS = {"production": PRODUCTION_GRID, "brief": BRIEF_GRID, "wide": WIDE_GRID}


@dataclass(frozen=True)
class Recipe:
    """Feature, model and tuning settings for a training run. Derive variants with :func:`dataclasses.replace`."""

    features: Sequence[str] = PRODUCTION_FEATURES
    feature_set: FeatureSet = POINT_IN_TIME
    categorical: Sequence[str] = ()
    """Numeric features to one-hot encode. String features are always one-hot encoded."""
    fill_text: bool = False
    """Whether to impute null strings with the mode instead of encoding them as all zeros."""

    learner: Learner = BoostedTrees()
    params: Params = field(default_factory=dict)
    """Fixed hyperparameters. Any that also appear in ``grid`` are tuned instead."""
    grid: Grid = field(default_factory=dict)
    draws: int = 30
    tuning_folds: int = 2
    max_tuning_rows: int | None = None
    """If set, tune on a random sample of whole races totalling about this many rows. The final fit uses all rows."""
    search_log: str | None = None
    """Directory where each fit's loss is saved on completion, so that an interrupted search can resume."""

    calibration: str | None = None
    """``"sigmoid"``, ``"isotonic"`` or None."""
    calibration_folds: int = 3

    odds_column: str = "starting_price"
    """The decimal odds column that represents the market in validation and stacking."""
    stacking: StackerSettings = StackerSettings()

    holdout_share: float = HOLDOUT_FRACTION
    seed: int = 19

    def __post_init__(self) -> None:
        self.learner.complete({**self.params, **self.grid})
        if self.calibration is not None and self.calibration not in CALIBRATORS:
            raise ValueError(
                f"calibration must be one of {', '.join(CALIBRATORS)}, or None"
            )
        if self.draws < 1 or not all(self.grid.values()):
            raise ValueError(
                "a search needs at least one draw, and a value for each parameter of its grid"
            )
        if min(self.tuning_folds, self.calibration_folds) < 2:
            raise ValueError("cross-validation needs at least two folds")

    @property
    def inputs(self) -> tuple[str, ...]:
        """The model's features, followed by any additional stacker features."""
        return (
            *self.features,
            *(
                name
                for name in self.stacking.extra_features
                if name not in self.features
            ),
        )

    def describe(self) -> str:
        """Serialise the training settings to JSON that is stable across sessions. Code is identified by name only."""
        overrides = {
            "feature_set": self.feature_set.name,
            "learner": self.learner.describe(),
            "search_log": None,
        }
        return json.dumps(vars(self) | overrides, default=repr)


PRODUCTION = Recipe(grid=PRODUCTION_GRID, calibration="sigmoid")
