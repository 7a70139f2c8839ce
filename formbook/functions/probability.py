"""Column functions for odds, probabilities and per-prediction losses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.numeric import ColumnOrName, clip, column, flag

PROBABILITY_FLOOR = 1e-6
LOG_EPSILON = 1e-8
LOG_LOSS_EPSILON = 2.0**-52


def win_label(position: ColumnOrName = "finish_position") -> Column:
    """Return 1 for winners (including dead heats) and 0 for all other runners (including non-finishers)."""
    return flag(column(position) == 1)


def valid_odds(odds: ColumnOrName) -> Column:
    """Return the decimal odds, or null for zero or negative prices, which indicate a suspended market."""
    return F.when(column(odds) > 0, column(odds))


def implied_probability(odds: ColumnOrName) -> Column:
    """Convert decimal odds to an implied probability, without removing the bookmaker's margin."""
    return 1 / valid_odds(odds)


def valid_probability(score: ColumnOrName) -> Column:
    return F.when(column(score).between(0, 1), column(score))


def clip_probability(score: ColumnOrName) -> Column:
    """Clip a score to lie strictly between 0 and 1, so no outcome is treated as impossible or certain."""
    return clip(score, PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)


def safe_log(probability: ColumnOrName) -> Column:
    return F.log(column(probability) + LOG_EPSILON)


def sigmoid(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))


def negative_log_likelihood(probability: Column) -> Column:
    """Return ``-log(probability)``, flooring the input so the result is finite at 0."""
    return -F.log(
        F.when(probability < LOG_LOSS_EPSILON, LOG_LOSS_EPSILON).otherwise(probability)
    )


def log_loss(probability: ColumnOrName, target: ColumnOrName = "target") -> Column:
    """Return the binary cross-entropy of the predicted win ``probability`` against ``target``."""
    probability = column(probability)
    return negative_log_likelihood(
        F.when(column(target) == 1, probability).otherwise(1 - probability)
    )


def squared_error(probability: ColumnOrName, target: ColumnOrName = "target") -> Column:
    error = column(probability) - column(target)
    return error * error
