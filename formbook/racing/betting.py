"""Backtesting of value bets based on each forecaster's win probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.calendar import coalesce_unknown, parse_race_time
from formbook.functions.probability import win_label
from formbook.racing.forecasts import FORECAST_RACE_KEY, Forecasts
from formbook.racing.history import deduplicate_runners
from formbook.schema import ROW_KEYS

# Edges below this threshold are floating-point rounding error.
MIN_EDGE = 1e-9


def daily_value_bet_summary(
    forecasts: Forecasts, results: DataFrame, min_edge: float = MIN_EDGE
) -> DataFrame:
    """Aggregate bet counts, actual and expected profit, cumulative profit and drawdown by forecaster and day.

    Stakes one unit on every runner whose edge (probability * price - 1) exceeds ``min_edge``. Dead-heat returns
    are divided by the number of winners. Races without a parseable time are grouped as a final day, "Unknown".
    """
    edge = F.col("predicted_probability") * F.col("starting_price") - 1
    is_bet = edge > min_edge
    is_winning_bet = is_bet & (F.col("target") == 1)
    bets_per_race = (
        forecasts.settled_and_priced(results)
        .groupBy(*FORECAST_RACE_KEY)
        .agg(
            F.count_if(is_bet).alias("bets"),
            F.count_if(is_winning_bet).alias("winning_bets"),
            F.sum(F.when(is_winning_bet, F.col("starting_price"))).alias(
                "winning_prices"
            ),
            F.sum(F.when(is_bet, edge).otherwise(0)).alias("edges"),
        )
    )
    outcomes = deduplicate_runners(
        results.select(
            *ROW_KEYS, win_label().alias("won"), parse_race_time().alias("time")
        )
    )
    races = outcomes.groupBy("race_id").agg(
        F.sum("won").alias("winners"), F.min("time").cast("date").alias("day")
    )
    daily_totals = (
        bets_per_race.join(races, "race_id")
        .groupBy("forecaster", "day")
        .agg(
            F.count("*").alias("races"),
            F.sum("bets").alias("bets"),
            F.sum("winning_bets").alias("winning_bets"),
            F.sum(
                F.zeroifnull(F.try_divide("winning_prices", "winners")) - F.col("bets")
            ).alias("profit"),
            F.sum("edges").alias("expected_profit"),
        )
    )
    # Window partitions stay small: each forecaster has one row per day, regardless of the number of races.
    cumulative_window = Window.partitionBy("forecaster").orderBy(
        F.asc_nulls_last("day")
    )
    peak = F.greatest(F.max("running_profit").over(cumulative_window), F.lit(0.0))
    return (
        daily_totals.withColumn(
            "running_profit", F.sum("profit").over(cumulative_window)
        )
        .withColumns(
            {
                "drawdown": peak - F.col("running_profit"),
                "day": coalesce_unknown(F.col("day").cast("string")),
            }
        )
        .withColumnRenamed("day", "race_day")
    )
