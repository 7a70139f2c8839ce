"""Edge case tests for the column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from formbook.features.runner import REST_EDGES, distance_band
from formbook.functions.calendar import parse_race_time, season, time_of_day
from formbook.functions.numeric import (
    band,
    clip,
    finite_or_null,
    mean_ignore_nulls,
    format_percent,
    safe_multiply,
    safe_divide,
)
from formbook.functions.probability import log_loss, win_label
from formbook.sources.small import create_small_table
from tests.support import settings


def evaluate_expression(spark, expression, data_type, values, column_name="x"):
    return [
        row[0]
        for row in create_small_table(spark, zip(values), f"{column_name} {data_type}")
        .select(expression)
        .collect()
    ]


def test_race_times_are_parsed_day_first(spark):
    time_strings = [
        "02/03/2024 13:05",
        "2/3/2024 9:05:07",
        "29/02/2024 0:00",
        "1/1/0001 23:59:59",
    ]
    assert evaluate_expression(
        spark, parse_race_time("x").cast("string"), "string", time_strings
    ) == [
        "2024-03-02 13:05:00",
        "2024-03-02 09:05:07",
        "2024-02-29 00:00:00",
        "0001-01-01 23:59:59",
    ]


def test_invalid_race_times_parse_to_null(spark):
    time_strings = [
        *(
            None,
            "",
            "junk",
            "31/02/2024 10:00",
            "29/02/2023 10:00",
            "03/14/2024 10:00",
            "1/1/0000 10:00",
        ),
        *(
            "1/1/2024 24:00",
            "1/1/2024 10:60",
            "1/1/2024 10:00:60",
            "1/1/2024 10:5",
            "1/1/24 10:00",
        ),
        *(
            " 1/1/2024 10:00",
            "1/1/2024 10:00\n",
            "1/1/2024  10:00",
            "2024-01-01 10:00",
            "١/1/2024 10:00",
        ),
    ]
    assert evaluate_expression(spark, parse_race_time("x"), "string", time_strings) == [
        None
    ] * len(time_strings)


def test_time_in_daylight_saving_gap_is_not_shifted(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/London"}):
        assert evaluate_expression(
            spark, parse_race_time("x"), "string", ["31/3/2024 1:30"]
        ) == [datetime(2024, 3, 31, 1, 30)]
        assert evaluate_expression(
            spark, F.hour(parse_race_time("x")), "string", ["31/3/2024 1:30"]
        ) == [1]


def test_calendar_labels_at_boundaries(spark):
    day_parts = evaluate_expression(
        spark, time_of_day("x"), "int", [11, 12, 17, 21, None]
    )
    assert day_parts == ["Morning", "Afternoon", "Evening", "Night", "Unknown"]
    seasons = evaluate_expression(spark, season("x"), "int", [12, 2, 3, 8, 9, 11, None])
    assert seasons == [
        "Winter",
        "Winter",
        "Spring",
        "Summer",
        "Autumn",
        "Autumn",
        "Unknown",
    ]


def test_bands_are_closed_on_the_right(spark):
    distance_bands = evaluate_expression(
        spark,
        distance_band(),
        "bigint",
        [0, 1320, 1321, 2200, 4400, 4401, None],
        "distance_yards",
    )
    assert distance_bands == [None, "Sprint", "Mid", "Mid", "Stayer", None, None]
    rest_bands = evaluate_expression(
        spark,
        band("x", REST_EDGES, range(4)),
        "double",
        [0.0, 14.0, 15.0, 90.0, 365.0, 366.0],
    )
    assert rest_bands == [None, 0, 1, 2, 3, None]


def test_non_finite_results_become_null(spark):
    assert evaluate_expression(
        spark, finite_or_null("x"), "double", [1.0, math.nan, math.inf, -math.inf]
    ) == [1.0, None, None, None]
    assert evaluate_expression(
        spark, safe_divide(F.lit(1.0), "x"), "double", [4.0, 0.0, 5e-324]
    ) == [0.25, None, None]
    assert evaluate_expression(
        spark, safe_multiply("x", "x"), "double", [3.0, 1e200]
    ) == [9.0, None]


def test_numeric_functions_handle_nulls(spark):
    assert evaluate_expression(
        spark, clip("x", 0.1, 0.9), "double", [0.0, 0.5, 1.0, None]
    ) == [0.1, 0.5, 0.9, None]
    assert evaluate_expression(
        spark, mean_ignore_nulls("x", F.lit(60.0)), "double", [70.0, None]
    ) == [65.0, 60.0]
    losses = evaluate_expression(
        spark, log_loss("x", F.lit(1)), "double", [0.0, 1.0, None]
    )
    assert losses == [pytest.approx(52 * math.log(2)), 0.0, None]


def test_win_label_is_one_only_for_first_place(spark):
    assert evaluate_expression(spark, win_label("x"), "int", [1, 1, 3, None]) == [
        1,
        1,
        0,
        0,
    ]


def test_format_percent_rounds_half_to_even(spark):
    fractions = [
        0.254,
        0.0,
        1.0,
        1 / 32,
        3 / 32,
        5081 / 20000,
        5083 / 20000,
        1 / 3,
        None,
    ]
    expected = [
        "25.40%",
        "0.00%",
        "100.00%",
        "3.12%",
        "9.38%",
        "25.40%",
        "25.42%",
        "33.33%",
        None,
    ]
    assert (
        evaluate_expression(spark, format_percent("x"), "double", fractions) == expected
    )
