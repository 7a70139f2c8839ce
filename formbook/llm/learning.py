"""Shared utilities for the text classifiers: bounded sampling of labelled rows and probability calibration."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.frames import store, sanitize_text

_CALIBRATION_SPLIT_DIVISOR = 4
_MAX_NEWTON_STEPS = 100


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Materialize up to ``max_rows`` labelled texts with columns ``doc``, ``text``, ``label`` and ``calibrates``.

    Ids are sampled by hash, so the result is independent of partitioning and row order. Labels other than
    0 and 1 and ids with conflicting labels are dropped. Rows are deduplicated by id, then by text and label.
    ``calibrates`` flags about a quarter of the texts as the calibration split.
    """
    doc_col = F.col(id_column).alias("doc")
    label_col = F.col(label_column).cast("double").alias("label")
    sampled_labels_df = (
        labels.select(doc_col, label_col)
        .where("doc IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc")
        .agg(F.avg("label").alias("label"))
        .where("label IN (0, 1)")
        .join(docs.select(doc_col), "doc", "left_semi")
        .orderBy(F.xxhash64("doc"), "doc")
        .limit(max_rows)
    )
    sample_df = (
        docs.select(doc_col, F.col(text_column).alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc")
        .groupBy("doc", "label")
        .agg(F.max(sanitize_text("text")).alias("text"))
        .groupBy("text", "label")
        .agg(F.min("doc").alias("doc"))
        .withColumn(
            "calibrates",
            F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_SPLIT_DIVISOR)) == 0,
        )
    )
    return store(sample_df, "labelled-sample")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_calibration(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, precision: float = 0.1
) -> np.ndarray:
    """Fit Platt scaling and return one logistic weight per feature, followed by the intercept.

    Label smoothing and a Gaussian ``prior`` with the given ``precision`` regularize the fit on small or
    separable samples. Features are centred during fitting so that a constant feature keeps its prior weight.
    """
    feature_means = features.sum(axis=0) / max(1, len(labels))
    features = np.column_stack([features - feature_means, np.ones(len(labels))])
    prior = np.append(prior[:-1], prior[-1] + prior[:-1] @ feature_means)
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = precision * np.sum((weights - prior) ** 2) / 2
        return np.sum(np.logaddexp(0, logits) - targets * logits) + penalty

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + precision * np.eye(
            len(weights)
        )
        return np.linalg.solve(
            hessian, features.T @ (probs - targets) + precision * (weights - prior)
        )

    weights = minimize(loss, newton_step, prior)
    return np.append(weights[:-1], weights[-1] - weights[:-1] @ feature_means)


def calibrated(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid((features * weights[:-1]).sum(axis=1) + weights[-1])


def minimize(
    loss: Callable[[np.ndarray], float],
    newton_step: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimize a convex loss with Newton's method, halving any step that would increase the loss."""
    weights = initial_weights.astype(float)
    for _ in range(_MAX_NEWTON_STEPS):
        step = newton_step(weights)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            break
    return weights
