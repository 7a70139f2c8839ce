"""Betting market jobs: fair odds, the bookmaker's margin and market accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.racing import market
from formbook.schema import RUNNER_KEY
from formbook.sources.tables import (
    DataSource,
    read_cards,
    read_fields,
    read_results,
    read_table,
)
from formbook.sources.versions import output_folder, save_table


def fair_odds(
    spark: SparkSession,
    data: DataSource,
    *,
    odds_column: str = "starting_price",
    output: str | None = None,
) -> DataFrame:
    """Remove the bookmaker's margin from the odds and flag each race's favourite.

    Writes ``fair_odds``, with one row per runner.
    """
    fields = {
        "row_id": "bigint",
        "race_id": "bigint",
        "horse": "string",
        odds_column: "double",
    }
    fair_prices = market.compute_fair_prices(
        read_fields(spark, data, "race_results", fields), odds_column
    )
    return save_table(fair_prices, f"{output_folder(spark, output)}/fair_odds")


def overround_by_course_month(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate the bookmaker's margin (overround) by course and month."""
    results = read_results(
        spark, data, *RUNNER_KEY, "course", "race_time", "starting_price"
    )
    return market.margins_by_course_and_month(results)


def pre_race_market(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each entered horse's latest pre-race odds and its margin-free implied probability."""
    cards = read_cards(spark, data, *RUNNER_KEY, "race_time")
    return market.compute_market_at_start(
        cards, read_table(spark, data, "price_quotes")
    )


def market_baseline(spark: SparkSession, data: DataSource) -> DataFrame:
    """Evaluate market probabilities against uniform probabilities by year, as a baseline for models."""
    results = read_results(
        spark, data, *RUNNER_KEY, "race_time", "finish_position", "starting_price"
    )
    return market.market_accuracy_by_year(results).select(
        "year_label",
        "races",
        "runner_count",
        "market_log_loss",
        "market_brier_score",
        "uniform_log_loss",
        F.col("market_top_pick_accuracy").alias("favourite_win_share"),
    )
