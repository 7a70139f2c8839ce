"""Tests on small tables with hand-calculated results, covering ties, missing values and duplicate rows."""

from math import exp, log

import pytest

from formbook.catalog import jobs
from formbook.schema import NUMERIC_INPUTS, TEXT_INPUTS
from tests.support import write_tables

JOBS = jobs()


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def assert_rows(df, *expected):
    assert sorted(map(tuple, df.collect()), key=repr) == [
        pytest.approx(row) for row in sorted(expected, key=repr)
    ]


@pytest.fixture(scope="module")
def three_races(tmp_path_factory):
    """Write three races. Market probabilities are 50/50 in race 1 and 25/75 in race 2; the forecasts are vice versa."""
    results = table(
        "race_id horse course race_time runners finish_position nmfp starting_price",
        (1, "A", "Ayr", "31/12/2023 15:00", 2, 2, 0.0, 9.0),
        (1, "B", "Ayr", "31/12/2023 15:00", 2, 1, 0.5, 1.6),
        (1, "A", "Ayr", "1/1/2024 15:00", 2, 2, 0.0, 1.6),
        (2, "A", "Ayr", "5/12/2023 9:30:10", 2, 1, 0.5, 3.0),
        (2, "B", "Ayr", "5/12/2023 9:30:10", 2, None, None, 1.0),
        (3, "A", None, "TBA", 3, 2, 0.9, None),
        (3, "B", None, "30/2/2024 15:00", 2, None, None, 2.0),
    )
    forecasts = table(
        "forecaster race_id horse raw_prob",
        ("f", 1, "A", 0.9),
        ("f", 1, "B", 0.375),
        ("f", 1, "A", 0.125),
        ("f", 2, "A", 0.25),
        ("f", 2, "B", 0.25),
        ("f", 3, "A", None),
        ("f", 3, "B", 0.0),
    )
    return write_tables(
        tmp_path_factory.mktemp("three"), race_results=results, forecasts=forecasts
    )


def test_validate_races(spark, three_races):
    assert_rows(
        JOBS["validate_races"](spark, three_races),
        (1, 3, 2, 1, 1, 0, 0, 0, 0, True, False),
        (2, 2, 2, 0, 1, 0, 0, 0, 0, False, True),
        (3, 2, 2, 0, 0, 2, 1, 1, 1, True, False),
    )


def test_input_drift(spark, tmp_path):
    """The age bins (<= 3, > 3, null) have counts (3, 1, 0) in the history and (1, 2, 1) in the race cards."""
    history, cards = (
        [(1, "A", age) for age in ages] for ages in ([2, 3, 3, 9], [3, 4, 4, None])
    )
    tables = {
        "race_results": table("race_id horse age", *history),
        "race_cards": table("race_id horse age", *cards),
    }
    drift = JOBS["input_drift"](spark, write_tables(tmp_path, **tables), bins=2)
    psi = (4 * log(7 / 3) + 2 * log(5 / 3) + 2 * log(3)) / 11
    assert_rows(
        drift.where("column_name IN ('age', 'prize')"),
        ("age", 0.0, 0.25, psi),
        ("prize", 1.0, 1.0, 0.0),
    )


def test_market_baseline(spark, three_races):
    assert_rows(
        JOBS["market_baseline"](spark, three_races),
        ("2023", 2, 4, log(8) / 2, 13 / 32, log(2), 0.5),
    )


def test_overround_by_course_month(spark, three_races):
    assert_rows(
        JOBS["overround_by_course_month"](spark, three_races),
        ("Ayr", "2023-12", 2, 2, 7 / 24, 1 / 4, 1 / 3),
        ("Unknown", "Unknown", 1, 0, None, None, None),
    )


def test_top_picks(spark, three_races):
    assert_rows(
        JOBS["top_picks"](spark, three_races),
        ("f", 1, "B", 0.375, 1, 0.75),
        ("f", 2, "A", 0.25, 2, 0.5),
        ("f", 3, "B", 0.0, 1, None),
    )


@pytest.fixture(scope="module")
def one_career(tmp_path_factory):
    results = table(
        "race_id horse jockey race_time finish_position nmfp nmfplto",
        (1, "A", "J", "1/6/2023 12:00", 2, 0.1, None),
        (1, "A", "J", "1/6/2023 12:00", 1, 0.9, None),
        (3, "A", "J", "1/7/2023 12:00", 1, 0.8, 0.7),
        (2, "A", "J", "1/7/2023 12:00", None, None, 0.9),
        (4, "A", "J", "1/1/2024 12:00", 1, 0.6, 0.8),
        (5, "A", "J", "TBA", 2, 0.5, 0.6),
    )
    cards = table(
        "race_id horse jockey race_time",
        (9, "A", "J", "1/1/2025 12:00"),
        (9, "B", None, None),
    )
    return write_tables(
        tmp_path_factory.mktemp("career"), race_results=results, race_cards=cards
    )


def test_form_leakage_audit(spark, one_career):
    assert_rows(
        JOBS["form_leakage_audit"](spark, one_career),
        (2023, 3, 3, 2, 2, 2, 2 / 3),
        (2024, 1, 0, 0, 1, 0, 0.0),
    )


def test_recent_form_and_streaks(spark, one_career):
    assert_rows(
        JOBS["recent_form_and_streaks"](spark, one_career),
        ("race_results", 1, "A", 0, 0, None, None, 0, 0),
        ("race_results", 2, "A", 1, 1, 0.9, None, 1, 0),
        ("race_results", 3, "A", 1, 1, 0.9, None, 1, 0),
        ("race_results", 4, "A", 3, 2, 0.85, -0.1, 1, 0),
        ("race_results", 5, "A", 0, 0, None, None, 0, 0),
        ("race_cards", 9, "A", 3, 2, 0.7, -0.2, 2, 0),
        ("race_cards", 9, "B", 0, 0, None, None, None, None),
    )


@pytest.fixture(scope="module")
def four_complete_rows(tmp_path_factory):
    """Write rows where age fully predicts the target, going partly predicts it, and all other features are constant."""
    constant = (
        dict.fromkeys(NUMERIC_INPUTS, 2)
        | dict.fromkeys(TEXT_INPUTS, "same")
        | {"race_id": 1}
    )
    varying = table(
        "age going finish_position",
        (3, "x", 1),
        (3, "x", 1),
        (4, "x", 2),
        (5, "y", 3),
        (None, "z", 1),
    )
    return write_tables(
        tmp_path_factory.mktemp("four"),
        race_results=[constant | row for row in varying],
    )


def test_mutual_information(spark, four_complete_rows):
    assert_rows(
        JOBS["mutual_information"](spark, four_complete_rows).where(
            "information_rank IN (1, 2, 3, 22)"
        ),
        ("age", 3, log(2), 1),
        ("going", 2, log(4 / 3) / 2 + log(2 / 3) / 4 + log(2) / 4, 2),
        ("course", 1, 0.0, 3),
        ("trainer_rating", 1, 0.0, 22),
    )


def test_product_feature_search(spark, four_complete_rows):
    assert_rows(
        JOBS["product_feature_search"](spark, four_complete_rows).where(
            "information_rank IN (1, 2, 13, 15, 16)"
        ),
        ("age", "age", log(2), 1),
        ("age", "damsire_rating", log(2), 2),
        ("distance_yards", "age", log(2), 13),
        ("runners", "age", log(2), 15),
        ("damsire_rating", "damsire_rating", 0.0, 16),
    )


def test_histograms(spark, tmp_path):
    rows = table(
        "race_id horse prize age",
        *((1, "A", prize, 4) for prize in (0.0, 2.0, 2.0, 3.9, None, 60.0))
    )
    result = JOBS["histograms"](spark, write_tables(tmp_path, race_results=rows))
    assert result.count() == 60
    assert_rows(
        result.where("value_count > 0"),
        ("age", 15, 4.0, 4 + 1 / 30, 6),
        ("prize", 0, 0.0, 2.0, 1),
        ("prize", 1, 2.0, 4.0, 3),
        ("prize", 29, 58.0, 60.0, 1),
    )


def test_fair_odds_are_scale_invariant(spark, tmp_path):
    scales = enumerate([1e-295, 1e-310, 1.0, 1e300])
    prices = [
        (race, horse, price * scale)
        for race, scale in scales
        for horse, price in (("A", 1), ("B", 3))
    ]
    data = write_tables(
        tmp_path, race_results=table("race_id horse starting_price", *prices)
    )
    result = JOBS["fair_odds"](spark, data)
    assert_rows(
        result.select("horse", "market_prob", "fair_odds"),
        *[("A", 0.75, 4 / 3), ("B", 0.25, 4.0)] * 4
    )


def test_standardize_features_handles_extreme_magnitudes(spark, tmp_path):
    rows = table(
        "race_id horse prize sire_rating damsire_rating",
        (1, "A", 1.0, -1.7e308, 1e-300),
        (1, "A", 1e141, -1.7e308, 1e-300),
        (1, "A", 1e150, 1.7e308, 4e-300),
    )
    scaled = JOBS["standardize_features"](
        spark, write_tables(tmp_path, race_results=rows)
    )
    low, high = [-(0.5**0.5)] * 3, [2**0.5] * 3
    assert_rows(
        scaled.select("row_id", "prize", "sire_rating", "damsire_rating"),
        (1, *low),
        (2, *low),
        (3, *high),
    )
