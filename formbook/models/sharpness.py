"""Tune each forecaster's per-race softmax sharpness (inverse temperature).

At sharpness s, a runner's win probability is proportional to ``(raw_prob + 1e-8) ** s``. The winners'
mean log loss is convex in s, so it is minimised with a bracketed Newton's method. Each iteration
evaluates all forecasters in a single aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from formbook.functions.probability import safe_log
from formbook.operators.groups import Groups
from formbook.racing.forecasts import Forecasts, get_forecaster_names
from formbook.sources.small import create_small_table
from formbook.sources.workspace import checkpoint

FLATTEST, UNCHANGED, SHARPEST = 0.0, 1.0, 10.0

_TOLERANCE = 1e-7


class _Bracket(NamedTuple):
    """Interval ``low..high`` containing the minimum. ``at`` is the latest evaluation and ``moved`` its step size."""

    low: float
    high: float
    at: Row
    moved: float

    def advance(self, evaluation: Row) -> _Bracket:
        low, high = (
            (evaluation.sharpness, self.high)
            if evaluation.slope < 0
            else (self.low, evaluation.sharpness)
        )
        return _Bracket(
            low,
            high,
            evaluation,
            abs(evaluation.sharpness - self.at.sharpness) or self.moved,
        )

    def next_guess(self) -> float:
        """Take a Newton step if it stays in the bracket and is at most half the previous step; otherwise bisect."""
        if self.at.curvature > 0:
            step = -self.at.slope / self.at.curvature
            if (
                self.low <= self.at.sharpness + step <= self.high
                and abs(step) <= self.moved / 2
            ):
                return self.at.sharpness + step
        return (self.low + self.high) / 2


def fit_sharpness(forecasts: Forecasts, results_df: DataFrame) -> DataFrame:
    """Find each forecaster's optimal sharpness, using its fully scored races with exactly one winner."""
    valid_df = forecasts.beside_results(results_df, _log_score_gaps).where(
        "has_one_winner"
    )
    gaps_df = checkpoint(valid_df.select("forecaster", "race_id", "gap"))
    names = get_forecaster_names(gaps_df)
    initial_evals = _evaluate_loss(
        gaps_df,
        [
            (name, sharpness)
            for name in names
            for sharpness in (FLATTEST, UNCHANGED, SHARPEST)
        ],
    )

    best_evals: dict[str, Row] = {}
    brackets: dict[str, _Bracket] = {}
    for name in names:
        flattest, unchanged, sharpest = (
            initial_evals[name, sharpness]
            for sharpness in (FLATTEST, UNCHANGED, SHARPEST)
        )
        if flattest.curvature == 0:
            best_evals[name] = unchanged
        elif flattest.slope >= 0:
            best_evals[name] = flattest
        elif sharpest.slope <= 0:
            best_evals[name] = sharpest
        else:
            brackets[name] = _Bracket(
                FLATTEST, SHARPEST, unchanged, 2 * SHARPEST
            ).advance(unchanged)
    best_evals |= _refine_brackets(gaps_df, brackets)

    return create_small_table(
        gaps_df.sparkSession,
        [
            (
                name,
                row.races,
                row.sharpness,
                initial_evals[name, UNCHANGED].loss,
                row.loss,
            )
            for name, row in best_evals.items()
        ],
        "forecaster string, races bigint, sharpness double, loss_before double, loss_after double",
    )


def _refine_brackets(
    gaps_df: DataFrame, brackets: dict[str, _Bracket]
) -> dict[str, Row]:
    while True:
        guesses = [(name, bracket.next_guess()) for name, bracket in brackets.items()]
        unconverged = [
            (name, guess)
            for name, guess in guesses
            if abs(guess - brackets[name].at.sharpness) > _TOLERANCE
        ]
        if not unconverged:
            return {name: bracket.at for name, bracket in brackets.items()}
        for (name, _), evaluation in _evaluate_loss(gaps_df, unconverged).items():
            brackets[name] = brackets[name].advance(evaluation)


def _log_score_gaps(rows: DataFrame, race: Groups) -> DataFrame:
    """Subtract the winner's log score from each runner's, so that the race's loss is ``ln(sum(exp(s * gap)))``."""
    log_score = safe_log("raw_prob")
    aggregations = {
        "_complete": F.bool_and(F.isnotnull("raw_prob") & F.isnotnull("target")),
        "_winners": F.sum("target"),
        "_winning_score": F.max(F.when(F.col("target") == 1, log_score)),
    }
    return race.totals(rows, aggregations).withColumns(
        {
            "has_one_winner": F.col("_complete") & (F.col("_winners") == 1),
            "gap": log_score - F.col("_winning_score"),
        }
    )


def _evaluate_loss(
    gaps_df: DataFrame, trials: Iterable[tuple[str, float]]
) -> dict[tuple[str, float], Row]:
    """Compute the loss and its first two derivatives for each ``(forecaster, sharpness)``."""
    trials_df = F.broadcast(
        create_small_table(
            gaps_df.sparkSession, trials, "forecaster string, sharpness double"
        )
    )
    gap = F.col("gap")
    weight = F.exp(F.col("sharpness") * F.col("gap"))
    mean_gap = F.sum(weight * gap) / F.sum(weight)
    means_df = (
        gaps_df.join(trials_df, "forecaster")
        .groupBy("forecaster", "sharpness", "race_id")
        .agg(
            F.log(F.sum(weight)).alias("loss"),
            mean_gap.alias("slope"),
            (F.sum(weight * gap * gap) / F.sum(weight) - mean_gap * mean_gap).alias(
                "curvature"
            ),
        )
        .groupBy("forecaster", "sharpness")
        .agg(
            F.count("*").alias("races"),
            *(F.avg(name).alias(name) for name in ("loss", "slope", "curvature")),
        )
    )
    return {(row.forecaster, row.sharpness): row for row in means_df.collect()}
