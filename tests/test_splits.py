"""Tests that splits and samples are unbiased, complete and independent of input row order."""

import math
import random

import numpy as np
import pytest

from formbook.operators.groups import HOT_GROUP_SETTING
from formbook.plans import splits
from formbook.plans.forecasts import sample_one_race
from formbook.plans.forecasts_sql import EXPORT_PREDICTIONS_CSV
from formbook.sources.tables import read_results
from formbook.sources.versions import load_table
from tests.support import (
    assert_same_rows,
    to_pandas,
    read_pandas,
    read_rows,
    run_sql,
    settings,
    write_tables,
)


def assert_holdout_fraction(is_holdout):
    for subset in (is_holdout, is_holdout[: len(is_holdout) // 2]):
        assert abs(subset.sum() - 0.2 * len(subset)) <= 1 + 1.6 * math.sqrt(len(subset))


def test_split_by_race_holds_out_entire_races(spark, medium_data, tmp_path):
    holdout_by_race = (
        to_pandas(splits.split_by_race(spark, medium_data, output=tmp_path))
        .groupby("race_id")
        .is_holdout
    )
    assert (holdout_by_race.nunique() == 1).all()
    assert_holdout_fraction(holdout_by_race.first())
    written_df = load_table(spark, f"{tmp_path}/training").union(
        load_table(spark, f"{tmp_path}/holdout")
    )
    assert_same_rows(written_df, read_results(spark, medium_data))


def test_split_by_row_ignores_race_boundaries(spark, medium_data):
    rows = to_pandas(splits.split_by_row(spark, medium_data)).sort_values("row_id")
    assert_holdout_fraction(rows.is_holdout)
    assert (rows.groupby("race_id").is_holdout.nunique() == 2).mean() > 0.5


def test_split_within_races_holds_out_a_fifth_of_each_race(spark, medium_data):
    rows = to_pandas(splits.split_within_races(spark, medium_data))
    race_counts = rows.groupby("race_id").is_holdout.agg(["sum", "size"])
    assert (
        race_counts["sum"]
        .between(race_counts["size"] // 5, np.ceil(race_counts["size"] / 5))
        .all()
    )
    assert abs(race_counts["sum"].sum() - 0.2 * len(rows)) <= 1 + 2 * math.sqrt(
        len(race_counts)
    )
    assert_holdout_fraction(
        rows.sort_values("row_id").groupby("race_id").is_holdout.first()
    )


def test_split_within_races_is_unchanged_by_skew_handling(spark, awkward_data):
    expected_df = splits.split_within_races(spark, awkward_data)
    with settings(spark, {HOT_GROUP_SETTING: 40}):
        assert_same_rows(splits.split_within_races(spark, awkward_data), expected_df)


def test_tuning_and_calibration_folds_are_independent(spark, medium_data):
    races = to_pandas(splits.assign_race_folds(spark, medium_data))
    assert races.race_id.is_unique
    assert (races.tuning_fold.isna() == races.is_holdout).all()
    assert (races.calibration_fold.isna() == races.is_holdout).all()
    fold_pair_counts = races.groupby(["tuning_fold", "calibration_fold"]).size()
    assert len(fold_pair_counts) == 6
    assert (
        abs(fold_pair_counts - fold_pair_counts.mean())
        <= 1 + 2 * math.sqrt(fold_pair_counts.sum())
    ).all()


def test_sample_has_exact_requested_size(spark, medium_data, awkward_data):
    sample = to_pandas(splits.sample_runners(spark, medium_data))
    assert sample.row_id.nunique() == len(sample) == 300
    assert (
        110
        <= (
            sample.row_id <= read_pandas(medium_data, "race_results").row_id.median()
        ).sum()
        <= 190
    )
    full_sample_df = splits.sample_runners(spark, awkward_data, size=10_000)
    assert full_sample_df.count() == len(read_rows(awkward_data, "race_results"))


def test_samples_one_complete_race_per_forecaster(spark, awkward_data):
    sample = to_pandas(sample_one_race(spark, awkward_data))
    all_predictions = run_sql(awkward_data, EXPORT_PREDICTIONS_CSV).to_pandas()
    races = sample[["forecaster", "race_id"]].drop_duplicates()
    assert sorted(races.forecaster) == sorted(all_predictions.forecaster.unique())
    expected, sample = (
        rows.sort_values(["forecaster", "horse"])
        for rows in (all_predictions.merge(races), sample)
    )
    assert list(sample.horse) == list(expected.horse)
    np.testing.assert_allclose(
        sample.predicted_probability, expected.predicted_probability
    )
    has_predictions = (
        sample.groupby("forecaster").predicted_probability.transform("count") > 0
    )
    np.testing.assert_allclose(sample.race_total, np.where(has_predictions, 1, np.nan))


@pytest.mark.parametrize(
    "job",
    [
        splits.split_by_race,
        splits.split_by_row,
        splits.split_within_races,
        splits.assign_race_folds,
        splits.sample_runners,
    ],
)
def test_result_depends_on_seed_not_row_order(spark, small_data, tmp_path, job):
    rows = read_rows(small_data, "race_results")
    random.Random(0).shuffle(rows)
    baseline_df = job(spark, small_data)
    assert_same_rows(job(spark, write_tables(tmp_path, race_results=rows)), baseline_df)
    assert not job(spark, small_data, seed=1).exceptAll(baseline_df).isEmpty()
