"""Test features for data leakage, expected values and query plan structure."""

import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from formbook.features import sets
from formbook.features.going import fit_going_factors, with_going_adjustment
from formbook.functions.calendar import parse_race_time
from formbook.models.preparation import Preprocessor, fill_missing
from formbook.plans import encoding, features, features_sql
from formbook.racing.market import compute_fair_prices
from formbook.sources.small import create_small_table
from formbook.sources.tables import read_results
from formbook.sources.versions import load_document, load_table
from tests.support import assert_same_rows, to_pandas, run_sql, write_tables


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_form_features_match_hand_computed_values(spark, tmp_path):
    runs = [("A", 0.25), ("A", 0.75), ("A", None), ("A", 0.5), ("B", 1.0), ("B", 0.0)]
    rows = [
        dict(
            row_id=day,
            race_id=-day,
            race_time=f"{day}/1/2024 12:00",
            horse=horse,
            course="C",
            nmfplto=form,
        )
        for day, (horse, form) in enumerate(runs, 1)
    ]
    data_dir = write_tables(tmp_path, race_results=reversed(rows))

    def collect_column(job, name):
        return list(to_pandas(job(spark, data_dir)).sort_values("row_id")[name])

    assert collect_column(features.form_trend, "nmfplto_trend") == [
        0.25,
        0.25,
        0.5,
        0.75,
        1,
        1,
    ]
    assert (
        collect_column(features.horse_form_features, "avg_nmfplto_course") == [0.5] * 6
    )
    assert collect_column(features.horse_form_as_of, "avg_nmfplto_course") == [
        0.25,
        0.5,
        0.5,
        0.5,
        1,
        0.5,
    ]


def test_point_in_time_features_do_not_leak_future_races(spark, small_data):
    history = read_results(spark, small_data)
    future_races = history.where(
        parse_race_time() >= F.lit(datetime(2023, 1, 1)).cast("timestamp_ntz")
    ).select("race_id")

    def drop_future(df):
        return df.join(future_races, "race_id", "left_anti")

    assert_same_rows(
        drop_future(sets.POINT_IN_TIME.build(history)),
        sets.POINT_IN_TIME.build(drop_future(history)),
    )
    with pytest.raises(AssertionError):
        assert_same_rows(
            drop_future(sets.WHOLE_FILE.build(history)),
            sets.WHOLE_FILE.build(drop_future(history)),
        )


def test_feature_lists_have_expected_sizes():
    derived = (sets.BASIC_FEATURES, sets.EXPLORATORY_FEATURES, sets.FULL_FEATURES)
    assert [
        len(set(names))
        for names in (
            *derived,
            sets.PRODUCTION_FEATURES,
            sets.SEARCH_CANDIDATE_FEATURES,
        )
    ] == [7, 18, 40, 18, 39]


@pytest.mark.parametrize(
    "name",
    ["race_id", "horse", "target", "starting_price", "nmfp", "no_such_feature", "age"],
)
def test_rejects_invalid_feature_list(spark, small_data, name):
    with pytest.raises(ValueError):
        features.training_table(spark, small_data, features=["age", name])


def test_joins_saved_profiles_to_race_cards(spark, awkward_data, tmp_path):
    features.horse_profiles(spark, awkward_data, output=tmp_path)
    cards_only = {"race_cards": f"{awkward_data}/race_cards.parquet"}
    enriched_df = features.attach_profiles_to_cards(
        spark, cards_only, profiles=f"{tmp_path}/horse_profiles"
    )
    assert_same_rows(
        enriched_df, run_sql(awkward_data, features_sql.ATTACH_PROFILES_TO_CARDS)
    )


def test_full_feature_set_uses_two_shuffles_and_no_python_udfs(
    spark, small_data, capsys
):
    history = read_results(spark, small_data)
    features_df = with_going_adjustment(
        sets.WHOLE_FILE.build(history), fit_going_factors(history)
    )
    plan = get_query_plan(features_df.select(*sets.FULL_FEATURES), capsys)
    assert re.findall(r"- Exchange (\w+\(?\w*)", plan) == [
        "hashpartitioning(race_id",
        "hashpartitioning(horse",
    ]
    assert plan.count("FileScan") == 1
    assert "Python" not in plan and "starting_price" not in plan


def test_fair_odds_plan_shuffles_once_and_prunes_columns(spark, small_data, capsys):
    plan = get_query_plan(compute_fair_prices(read_results(spark, small_data)), capsys)
    assert plan.count("- Exchange") == 1
    assert (
        "ReadSchema: struct<row_id:bigint,race_id:bigint,horse:string,starting_price:double>"
        in plan
    )


def test_one_hot_vectors_match_reported_indices(spark, awkward_data, tmp_path):
    (vector_size,) = set(
        to_pandas(encoding.one_hot_encode(spark, awkward_data, output=tmp_path)).width
    )
    for card in load_table(spark, f"{tmp_path}/indicators").collect():
        nonzero_entries = {
            index: 1.0
            for index in (card.going_slot, card.course_slot)
            if index is not None
        }
        assert card.indicators == Vectors.sparse(vector_size, nonzero_entries)


def test_saved_preprocessor_scales_new_rows_by_population_stddev(spark, tmp_path):
    history = [{"race_id": 1, "horse": "A", "age": age} for age in (1, 2, 3, 10)]
    data_dir = write_tables(tmp_path / "in", race_results=history)
    encoding.standardize_features(spark, data_dir, output=tmp_path)
    preprocessor = Preprocessor.from_document(
        load_document(spark, f"{tmp_path}/preparation")
    )
    scaled_df = create_small_table(spark, zip([4, 11, None]), "age int").select(
        preprocessor.standardized()["age"].alias("age")
    )
    np.testing.assert_allclose(
        to_pandas(scaled_df).age, np.array([0, 7, -1.5]) / 3.535534, atol=1e-6
    )


def test_preprocessor_is_fitted_independently_per_fold(spark):
    rows = [(0, 1.0, "b"), (0, 3.0, "a"), (0, None, None), (1, 50.0, "z")]
    df = create_small_table(spark, rows, "fold int, x double, t string")
    first, second = Preprocessor.fit_each(
        df, [F.col("fold") == 0, F.col("fold") == 1], ["x"], ["t"], fill_text=True
    )
    assert (first.numbers["x"].fill, first.slot_names) == (2.0, ["x", "t=a", "t=b"])
    assert (second.numbers["x"].fill, second.slot_names) == (50.0, ["x", "t=z"])
    assert [row[0][1:] for row in df.select(first.slots()).collect()] == [
        [0, 1],
        [1, 0],
        [1, 0],
        [0, 0],
    ]


def test_fills_missing_values_from_another_column(spark):
    df = create_small_table(spark, [(None, 2.0), (1.0, None)], "x double, y double")
    assert [
        tuple(row) for row in fill_missing(df, {"x": F.col("y"), "y": 0.0}).collect()
    ] == [(2.0, 2.0), (1.0, 0.0)]
