"""Tests for logistic regression, which should converge and share data passes across a regularization grid search."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from formbook.models.examples import FEATURES, LABEL, Examples
from formbook.models.learners import Logistic, win_probability
from formbook.models.tuning import group_by_shared_fit

PARAM_GRID = [{"inverse_penalty": value} for value in (0.01, 1, 100)]


@pytest.fixture(scope="module")
def runners():
    """Return features (one numeric, two indicators and an intercept) and win labels.

    Rows with the rare indicator always win, so a full optimizer step overshoots.
    """
    rng = np.random.default_rng(5)
    speed = rng.normal(size=600)
    is_rare = np.arange(600) < 3
    won = is_rare | (rng.random(600) < 1 / (1 + np.exp(4 - speed)))
    return np.column_stack([speed, is_rare, ~is_rare, np.ones(600)]), won.astype(int)


@pytest.fixture(scope="module")
def examples(spark, runners):
    features, labels = runners
    vectors = [
        Vectors.dense(row) if row[0] > 0 else Vectors.sparse(4, dict(enumerate(row)))
        for row in features
    ]
    df = (
        spark.createDataFrame(zip(vectors, labels.tolist()), [FEATURES, LABEL])
        .coalesce(2)
        .localCheckpoint()
    )
    return Examples(df, len(labels), int(labels.sum()))


def test_all_penalty_values_share_one_fit():
    assert group_by_shared_fit(Logistic(), [*PARAM_GRID, {"max_iterations": 5}]) == [
        [0, 1, 2],
        [3],
    ]
