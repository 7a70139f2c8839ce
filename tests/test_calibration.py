"""Test calibrators and softmax sharpness against reference solutions, and check stacker invariants."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from formbook.models.stacking import Stacker, StackerSettings, cross_fit
from formbook.plans import calibration
from formbook.plans.calibration_sql import STACKER_FEATURES
from formbook.plans.shared_sql import MATCHED_FORECASTS
from formbook.sources.versions import latest_version_path, load_table
from tests.support import (
    assert_same_rows,
    to_pandas,
    mean_log_loss,
    run_sql,
    uniform_log_loss,
    write_tables,
)


def write_forecast_tables(data_dir, races, quotes=()):
    """Write input tables from one ``(forecaster, [(raw_prob, finish_position, starting_price), ...])`` per race."""
    forecasts, results = [], []
    for race_id, (forecaster, runners) in enumerate(races):
        for i, (raw_prob, position, price) in enumerate(runners):
            runner_key = {"race_id": race_id, "horse": f"H{i}"}
            forecasts.append(
                {**runner_key, "forecaster": forecaster, "raw_prob": raw_prob}
            )
            if position:
                results.append(
                    {**runner_key, "finish_position": position, "starting_price": price}
                )
    return write_tables(
        data_dir, forecasts=forecasts, race_results=results, price_quotes=quotes
    )


@pytest.fixture(scope="module")
def extreme_data(tmp_path_factory):
    races = [
        *[("perfect", [(0.9, 1, 2.0), (0.001, 2, 2.0), (0.0, 3, 2.0)])] * 40,
        *[("backwards", [(0.1, 1, 2.0), (1.0, 2, 2.0)])] * 3,
        *[("timid", [(0.500001, 1, 2.0), (0.5, 2, 2.0)])] * 3,
        ("timid", [(0.5, 1, 2.0), (0.500001, 2, 2.0)]),
        *[("outlier", [(0.01, 2, 2.0), (0.011, 3, 2.0)])] * 200,
        ("outlier", [(1.0, 1, 2.0), (0.01, 2, 2.0)]),
        ("lone", [(0.3, 1, 2.0)]),
        ("winless", [(0.3, 2, 2.0), (0.6, 3, 2.0)]),
    ]
    return write_forecast_tables(tmp_path_factory.mktemp("extreme"), races)


@pytest.fixture(params=["small_data", "awkward_data", "extreme_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def matched(data):
    return run_sql(data, MATCHED_FORECASTS).to_pandas()


def fit_newton_logistic(features, targets):
    weights = np.zeros(features.shape[1])
    for _ in range(200):
        probs = 1 / (1 + np.exp(-features @ weights))
        weights -= (
            np.linalg.solve(
                features.T * (probs * (1 - probs)) @ features,
                features.T @ (probs - targets),
            )
            / 2
        )
    return weights


def test_sigmoid_calibration_minimizes_cross_entropy_against_soft_targets(
    spark, data, matched, tmp_path
):
    actual = to_pandas(calibration.calibrate_sigmoid(spark, data, output=tmp_path))
    scores = matched.dropna(subset="raw_prob")
    assert len(actual) == len(scores)
    assert (
        load_table(spark, f"{tmp_path}/sigmoids").count()
        == scores.dropna(subset="target").forecaster.nunique()
    )
    for _, group in scores.merge(actual).groupby("forecaster"):
        labeled = group.dropna(subset="target")
        if labeled.empty:
            assert (
                group[["slope", "intercept", "calibrated_prob"]].isna().all(axis=None)
            )
            continue
        wins = labeled.target.sum()
        mean_prob = labeled.raw_prob.mean()
        prob_range = np.ptp(labeled.raw_prob)
        soft_targets = np.where(
            labeled.target == 1, (wins + 1) / (wins + 2), 1 / (len(labeled) - wins + 2)
        )
        columns = (
            [np.ones(len(labeled)), (labeled.raw_prob - mean_prob) / prob_range]
            if prob_range
            else [np.ones(len(labeled))]
        )
        bias, *coefs = fit_newton_logistic(np.column_stack(columns), soft_targets)
        slope = coefs[0] / prob_range if coefs else 0.0
        np.testing.assert_allclose(group.slope, slope, rtol=1e-12, atol=1e-7)
        np.testing.assert_allclose(
            group.intercept, bias - slope * mean_prob, rtol=1e-12, atol=1e-7
        )
        expected = 1 / (1 + np.exp(-bias - slope * (group.raw_prob - mean_prob)))
        np.testing.assert_allclose(group.calibrated_prob, expected, atol=1e-8)


def test_isotonic_calibration_matches_min_max_formula(spark, data, matched):
    actual = to_pandas(calibration.calibrate_isotonic(spark, data)).sort_values(
        ["forecaster", "raw_prob"]
    )
    labeled = matched.dropna(subset=["raw_prob", "target"])
    counts = labeled.groupby(["forecaster", "raw_prob"]).target.agg(["size", "sum"])
    assert actual[["runner_count", "wins"]].values.tolist() == counts.values.tolist()
    for _, group in actual.groupby("forecaster"):
        cum_runs, cum_wins = (
            np.concatenate([[0], group[name].cumsum()])
            for name in ("runner_count", "wins")
        )
        start, end = np.indices((len(group), len(group)))
        win_rates = (cum_wins[end + 1] - cum_wins[start]) / np.maximum(
            cum_runs[end + 1] - cum_runs[start], 1
        )
        expected = [win_rates[: i + 1, i:].min(axis=1).max() for i in range(len(group))]
        np.testing.assert_allclose(group.calibrated_prob, expected, atol=1e-12)


def test_softmax_sharpness_matches_grid_search_optimum(spark, data, matched):
    def is_valid_race(race):
        return (
            race[["raw_prob", "target"]].notna().all(axis=None)
            and race.target.sum() == 1
        )

    valid_df = matched.groupby(["forecaster", "race_id"]).filter(is_valid_race)
    actual = to_pandas(calibration.fit_softmax_sharpness(spark, data))
    assert sorted(actual.forecaster) == sorted(valid_df.forecaster.unique())
    grid = np.linspace(0, 10, 200_001)
    for row in actual.itertuples():
        races = [
            race
            for _, race in valid_df[valid_df.forecaster == row.forecaster].groupby(
                "race_id"
            )
        ]
        losses = np.zeros_like(grid)
        for race in races:
            winner_prob = race.raw_prob[race.target == 1].item() + 1e-8
            loser_counts = race.raw_prob[race.target == 0].value_counts()
            losses += np.log1p(
                sum(
                    n * ((prob + 1e-8) / winner_prob) ** grid
                    for prob, n in loser_counts.items()
                )
            ) / len(races)
        assert row.races == len(races)
        assert row.sharpness == pytest.approx(
            grid[losses.argmin()] if np.ptp(losses) else 1, abs=1e-4
        )
        assert (row.loss_before, row.loss_after) == pytest.approx(
            (losses[20_000], losses.min()), abs=1e-7
        )


def test_stacked_log_loss_is_close_to_efficient_market(spark, tmp_path):
    rng, races = np.random.default_rng(0), []
    for _ in range(2000):
        true_probs = np.exp(rng.normal(0, 1, rng.integers(5, 15)))
        true_probs /= true_probs.sum()
        winner = rng.choice(len(true_probs), p=true_probs)
        noisy_probs = np.minimum(true_probs * rng.lognormal(0, 0.7, len(true_probs)), 1)
        races.append(
            (
                "noisy",
                [
                    (noisy_probs[n], 1 if n == winner else 2, 0.85 / true_probs[n])
                    for n in range(len(true_probs))
                ],
            )
        )
    stacked = to_pandas(
        calibration.stack_with_market(
            spark, write_forecast_tables(tmp_path / "in", races), output=tmp_path
        )
    )

    loss = mean_log_loss(stacked.stacked_probability, stacked.target)
    assert loss < min(
        uniform_log_loss(stacked),
        1.02 * mean_log_loss(stacked.market_prob, stacked.target),
    )
    np.testing.assert_allclose(stacked.groupby("race_id").stacked_probability.sum(), 1)
    (report,) = spark.read.json(
        latest_version_path(spark, f"{tmp_path}/stacking_metrics")
    ).collect()
    assert report.stacked_log_loss == pytest.approx(loss) and loss < report.log_loss


@pytest.fixture
def stacker_rows(spark, small_data):
    df = spark.createDataFrame(run_sql(small_data, STACKER_FEATURES))
    return df.withColumn("key", F.xxhash64("forecaster", "race_id", "horse"))


def test_cross_fit_does_not_leak_labels_within_a_race(stacker_rows):
    is_test_race = F.col("race_id") == stacker_rows.first().race_id
    flipped_df = stacker_rows.withColumn(
        "target", F.when(is_test_race, 1 - F.col("target")).otherwise(F.col("target"))
    )
    before, after = (
        cross_fit(df, "key").select("key", "race_id", "meta_prob")
        for df in (stacker_rows, flipped_df)
    )
    assert_same_rows(before.where(is_test_race), after.where(is_test_race))
    assert not before.exceptAll(after).isEmpty()


def test_extra_features_are_used_in_fitting_and_after_reloading(
    spark, stacker_rows, tmp_path
):
    train_df = stacker_rows.withColumn(
        "tip", F.when(F.col("key") % 7 != 0, F.col("target"))
    )
    Stacker.fit(train_df, "key", StackerSettings(["tip"])).save(spark, str(tmp_path))
    stacked = to_pandas(Stacker.load(spark, str(tmp_path)).apply(train_df))
    assert (
        stacked.meta_prob[stacked.tip == 1].min()
        > 0.9
        > stacked.meta_prob[stacked.tip != 1].max()
    )


def test_default_binning_separates_rare_strong_favourites(spark):
    df = spark.range(30_000).selectExpr(
        "id", "IF(id < 300, 0.8, 0.02) + id / 150000 AS market_prob"
    )
    df = df.withColumns(
        dict.fromkeys(
            ("raw_prob", "model_rank", "log_raw_prob", "market_rank"), F.lit(0.0)
        )
    )
    df = df.withColumn(
        "target", F.expr("INT(PMOD(HASH(id), 1000) < 1000 * market_prob)")
    )

    def mean_favourite_prob(settings):
        return (
            Stacker.fit(df, "id", settings)
            .apply(df.where("id < 300"))
            .agg(F.avg("meta_prob"))
            .first()[0]
        )

    fine = mean_favourite_prob(StackerSettings(trees=5))
    coarse = mean_favourite_prob(StackerSettings(trees=5, max_bins=32))
    assert fine == pytest.approx(0.8, abs=0.1) and coarse < fine - 0.2


def test_new_races_require_scores_and_odds_for_every_runner(spark, tmp_path):
    def make_quote(race_id, horse, odds, hour):
        return {
            "race_id": race_id,
            "horse": horse,
            "odds": odds,
            "quoted_at": datetime(2025, 1, 1, hour),
        }

    pending = [(0.0, None, None), (0.0, None, None)]
    races = [
        ("novice", pending),
        ("novice", pending),
        ("novice", [(1.5, None, None)]),
        ("novice", [(0.5, 1, None)]),
    ]
    quotes = [
        make_quote(0, "H0", 1.25, 9),
        make_quote(0, "H0", 9.0, 8),
        make_quote(0, "H1", 5.0, 8),
        make_quote(2, "H0", 2.0, 8),
    ]
    quotes += [
        make_quote(1, "H0", 2.0, 8),
        make_quote(1, "H1", 2.0, 8),
        make_quote(1, "H1", 0.0, 9),
        make_quote(3, "H0", 2.0, 8),
    ]
    stacked = calibration.stack_new_races(
        spark, write_forecast_tables(tmp_path / "in", races, quotes), output=tmp_path
    )
    assert [
        (row.race_id, row.horse, *row[3:]) for row in stacked.orderBy("horse").collect()
    ] == [
        (0, "H0", *[pytest.approx(0.8)] * 3),
        (0, "H1", *[pytest.approx(0.2)] * 3),
    ]
    (report,) = spark.read.json(
        latest_version_path(spark, f"{tmp_path}/race_coverage")
    ).collect()
    assert (
        report.new_races,
        report.races_without_usable_scores,
        report.races_without_usable_odds,
    ) == (3, 1, 1)


def test_new_race_probabilities_correlate_with_market_quotes(spark, medium_data):
    stacked = to_pandas(calibration.stack_new_races(spark, medium_data))
    np.testing.assert_allclose(
        stacked.groupby(["forecaster", "race_id"]).stacked_probability.sum(), 1
    )
    assert stacked.stacked_probability.corr(stacked.market_prob) > 0.7


@pytest.mark.parametrize(
    "job", [calibration.stack_with_market, calibration.stack_new_races]
)
def test_stacking_returns_empty_result_without_forecasts(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()
