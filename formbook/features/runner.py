"""Row-level runner features. None of them requires a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.calendar import parse_race_time, season, time_of_day
from formbook.functions.numeric import (
    band,
    safe_subtract,
    mean_ignore_nulls,
    safe_multiply,
    safe_divide,
)

YARDS_PER_FURLONG = 220
# Right-closed bins for race distance (furlongs) and time since the last run (days).
DISTANCE_EDGES = (0, 6, 10, 20)
DISTANCE_BANDS = ("Sprint", "Mid", "Stayer")
REST_EDGES = (0, 14, 30, 90, 365)

SPEED_COLUMNS = ("speed_previous_run", "speed_2nd_previous_run")
PAST_ODDS_COLUMNS = ("market_odds_previous_run", "market_odds_2nd_previous_run")

CALENDAR_FEATURES = (
    "race_time_parsed",
    "race_hour",
    "race_month",
    "time_of_day",
    "season",
)
RUNNER_FEATURES = (
    "distance_f",
    "distance_category",
    "avg_speed",
    "estimated_time",
    "speed_momentum",
    "trainer_jockey_strength",
    "delta_market_odds",
    "pct_change_market_odds",
    "odds_momentum",
    "prize_per_runner",
    "days_since_race_bin",
)


def distance_band() -> Column:
    return band(
        "distance_yards",
        [edge * YARDS_PER_FURLONG for edge in DISTANCE_EDGES],
        DISTANCE_BANDS,
    )


def recent_speed() -> Column:
    return mean_ignore_nulls(*SPEED_COLUMNS)


def speed_momentum() -> Column:
    return safe_subtract(*SPEED_COLUMNS)


def with_race_time(runners: DataFrame) -> DataFrame:
    """Add ``race_time_parsed`` if it is not already present."""
    if "race_time_parsed" in runners.columns:
        return runners
    return runners.withColumn("race_time_parsed", parse_race_time())


def with_calendar_features(runners: DataFrame) -> DataFrame:
    return (
        with_race_time(runners)
        .withColumns(
            {
                "race_hour": F.hour("race_time_parsed"),
                "race_month": F.month("race_time_parsed"),
            }
        )
        .withColumns(
            {"time_of_day": time_of_day("race_hour"), "season": season("race_month")}
        )
    )


def with_runner_features(runners: DataFrame) -> DataFrame:
    return runners.withColumns(
        {
            "distance_f": F.col("distance_yards") / YARDS_PER_FURLONG,
            "distance_category": distance_band(),
            "avg_speed": recent_speed(),
            "speed_momentum": speed_momentum(),
            "trainer_jockey_strength": safe_multiply("trainer_rating", "jockey_rating"),
            "delta_market_odds": safe_subtract(*PAST_ODDS_COLUMNS),
            "odds_momentum": safe_subtract(*reversed(PAST_ODDS_COLUMNS)),
            "prize_per_runner": safe_divide("prize", "runners"),
            "days_since_race_bin": band(
                "days_since_last_run", REST_EDGES, range(len(REST_EDGES) - 1)
            ),
        }
    ).withColumns(
        {
            "estimated_time": safe_divide("distance_f", "avg_speed"),
            "pct_change_market_odds": safe_divide(
                "delta_market_odds", "market_odds_2nd_previous_run"
            ),
        }
    )
