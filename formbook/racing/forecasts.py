"""Normalize external forecasts per race and join them to results and prices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.probability import valid_odds, valid_probability, win_label
from formbook.operators.groups import Grouping, Groups, Step
from formbook.operators.joins import latest_per_key
from formbook.operators.normalize import normalize_weights
from formbook.racing.history import deduplicate_runners
from formbook.racing.market import remove_margin
from formbook.schema import ROW_KEYS, RUNNER_KEY
from formbook.sources.small import collect_at_most
from formbook.sources.tables import DataSource, read_results, read_table

FORECAST_RACE_KEY = ("forecaster", "race_id")
FORECAST_KEY = (*FORECAST_RACE_KEY, "horse")
RESULT_COLUMNS = (*RUNNER_KEY, "finish_position", "starting_price")
MAX_FORECASTERS = 10_000


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast for each forecaster and runner."""
    return latest_per_key(forecasts, FORECAST_KEY, "forecast_id")


def join_results(
    forecasts: DataFrame, results: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Left join the latest forecasts to ``target``, the validated ``starting_price`` and the ``carry`` columns.

    Both sides are deduplicated first to avoid join fan-out and skewed join keys.
    """
    price = valid_odds("starting_price").alias("starting_price")
    outcomes = deduplicate_runners(
        results.select(*ROW_KEYS, win_label().alias("target"), price, *carry)
    )
    return get_latest_forecasts(forecasts).join(
        outcomes.drop("row_id"), list(RUNNER_KEY), "left"
    )


def get_forecaster_names(df: DataFrame) -> list[str]:
    """Return the sorted, distinct forecaster names in ``df``, for jobs that fit one model per forecaster."""
    rows = collect_at_most(
        df.select("forecaster").distinct(), MAX_FORECASTERS, "forecasters"
    )
    return sorted(name for (name,) in rows)


def scale_scores(forecasts: DataFrame, race: Groups) -> DataFrame:
    """Set scores outside [0, 1] to null and normalize the rest per race as ``predicted_probability``."""
    validated = forecasts.withColumn("raw_prob", valid_probability("raw_prob"))
    return normalize_weights({"predicted_probability": "raw_prob"})(validated, race)


def flag_if_all_runners(name: str, condition: Column) -> Step:
    """Return a step that flags races in which ``condition`` is true for every runner."""
    return lambda df, race: race.totals(
        df, {name: F.bool_and(condition.eqNullSafe(True))}
    )


@dataclass(frozen=True)
class Forecasts:
    """A DataFrame of raw win scores, checked once for skewed race groups."""

    rows: DataFrame
    races: Grouping

    @classmethod
    def of(cls, df: DataFrame) -> Forecasts:
        return cls(df, Grouping.of(df, *FORECAST_RACE_KEY))

    def per_race(self, *steps: Step) -> DataFrame:
        """Apply ``steps`` to the latest forecasts, grouped by forecaster and race, in a single shuffle."""
        return self.races.apply(
            self.rows, lambda df, _: get_latest_forecasts(df), *steps
        )

    def beside_results(
        self, results: DataFrame, *steps: Step, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Join the latest forecasts to their results and add the predicted and market probabilities.

        ``target`` is null for unmatched forecasts. ``is_settled`` flags races in which every forecast
        has a probability and a result, and ``is_priced`` those in which every forecast has a valid price.
        ``carry`` lists additional result columns to keep, and ``steps`` run in the same shuffle.
        """
        joined = join_results(self.rows, results, carry)
        flag_settled = flag_if_all_runners(
            "is_settled", F.isnotnull("predicted_probability") & F.isnotnull("target")
        )
        return self.races.apply(
            joined, scale_scores, remove_margin("starting_price"), flag_settled, *steps
        )

    def settled(self, results: DataFrame, *steps: Step) -> DataFrame:
        """Return the forecasts for settled races, which can be evaluated against their results."""
        return self.beside_results(results, *steps).where("is_settled")

    def settled_and_priced(
        self, results: DataFrame, *steps: Step, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return the forecasts for settled, fully priced races, where model and market are directly comparable."""
        return self.beside_results(results, *steps, carry=carry).where(
            "is_settled AND is_priced"
        )


def read_forecasts_and_results(
    spark: SparkSession, data: DataSource, *columns: str
) -> tuple[Forecasts, DataFrame]:
    """Read the forecasts and the race results, selecting outcomes, prices and any additional ``columns``."""
    return Forecasts.of(read_table(spark, data, "forecasts")), read_results(
        spark, data, *RESULT_COLUMNS, *columns
    )
