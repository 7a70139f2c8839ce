"""Tests for exact quantiles and the error bounds of the approximate profiles."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formbook.operators.profile import (
    equal_width_histograms,
    kernel_densities,
    numeric_profile,
)
from formbook.operators.quantiles import exact_medians, exact_quantiles
from formbook.plans import exploration
from formbook.plans.features_sql import CALENDAR_FEATURES
from formbook.schema import NUMERIC_INPUTS, TEXT_INPUTS
from formbook.sources.small import create_small_table
from formbook.sources.versions import load_table
from tests.support import to_pandas, read_pandas, run_sql, write_tables

QUANTILES = [0, 0.25, 0.5, 0.9, 1]

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["medium_data", "awkward_data"]
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e300, 1e300) | st.sampled_from([0.0, -0.0, 1.0, 1.0 + 2**-52]),
        min_size=1,
        max_size=40,
    )
)
def test_quantiles_equal_numpy(spark, values):
    (actual,) = exact_quantiles(
        create_small_table(spark, zip([*values, None]), "x double"), ["x"], QUANTILES
    )
    np.testing.assert_allclose(
        actual,
        np.quantile(values, QUANTILES),
        rtol=1e-12,
        atol=1e-14 * max(map(abs, values)),
    )


def test_median_of_many_close_values_is_exact(spark):
    close_values_df = spark.range(300_001).select(
        (1e12 + F.col("id")).alias("x"), F.lit(None).cast("double").alias("empty")
    )
    assert exact_medians(close_values_df, ["x", "empty"]) == [1e12 + 150_000, None]


def test_median_of_even_count_averages_middle_values(spark):
    assert exact_medians(
        create_small_table(spark, zip([1, 2, 3, 10, None]), "x int"), ["x"]
    ) == [2.5]


@parametrize_datasets
def test_approx_quartiles_are_within_rank_error(spark, request, tables):
    data = request.getfixturevalue(tables)
    history = read_pandas(data, "race_results")
    actual = to_pandas(exploration.approx_quartiles(spark, data))
    assert len(actual) == 20
    for row in actual.itertuples():
        values = history[row.column_name].dropna()
        assert row.value_count == len(values)
        if values.empty:
            assert np.isnan([row.min_value, row.q50, row.max_value]).all()
            continue
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


@parametrize_datasets
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    data = request.getfixturevalue(tables)
    history = read_pandas(data, "race_results").merge(
        run_sql(data, CALENDAR_FEATURES).to_pandas()
    )
    years = history.race_time_parsed.dt.strftime("%Y").fillna("Unknown")
    history_by_year = {"All": history, **dict(list(history.groupby(years)))}
    actual = to_pandas(exploration.approx_distinct_counts(spark, data)).set_index(
        "year_label"
    )
    assert set(actual.index) == set(history_by_year)
    for label, group in history_by_year.items():
        assert actual.row_count[label] == len(group)
        for count_col, source_col in (
            ("races", "race_id"),
            ("horses", "horse"),
            ("jockeys", "jockey"),
            ("trainers", "trainer"),
        ):
            assert actual[count_col][label] == pytest.approx(
                group[source_col].nunique(), rel=0.05
            )


def test_empty_history_returns_only_zero_totals(spark, empty_data):
    assert exploration.approx_distinct_counts(spark, empty_data).collect() == [
        ("All", 0, 0, 0, 0, 0)
    ]
    assert exploration.approx_frequent_values(spark, empty_data).isEmpty()
    assert exploration.density_curves(spark, empty_data).isEmpty()


@parametrize_datasets
def test_frequent_values_match_exact_counts(spark, request, tables):
    data = request.getfixturevalue(tables)
    history = read_pandas(data, "race_results")
    expected = {
        (name, value, count, non_null_count)
        for name, non_null_count in history[list(TEXT_INPUTS)].count().items()
        for value, count in history[name].value_counts().items()
        if 200 * count >= non_null_count
    }
    assert {
        tuple(row) for row in exploration.approx_frequent_values(spark, data).collect()
    } == expected


def assert_densities_match_reference(spark, data):
    history = read_pandas(data, "race_results")
    actual = to_pandas(exploration.density_curves(spark, data))
    assert set(actual.column_name) == {
        name for name in NUMERIC_INPUTS if history[name].nunique() > 1
    }
    for name, curve in actual.sort_values("point_number").groupby("column_name"):
        values = history[name].dropna().to_numpy(float)
        grid = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        expected = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(curve.grid_value, grid, atol=1e-9)
        np.testing.assert_allclose(curve.density, expected, atol=0.004 * expected.max())


@parametrize_datasets
def test_densities_match_exact_kde(spark, request, tables):
    assert_densities_match_reference(spark, request.getfixturevalue(tables))


def test_densities_match_exact_kde_with_extreme_outliers(spark, tmp_path):
    prizes = [*np.random.default_rng(1).normal(0, 1, 20_000), -1e5, 1e5]
    rows = [{"race_id": 1, "horse": "A", "prize": prize} for prize in prizes]
    assert_densities_match_reference(spark, write_tables(tmp_path, race_results=rows))


def test_exploration_report_writes_and_lists_every_section(spark, small_data, tmp_path):
    report = to_pandas(
        exploration.exploration_report(spark, small_data, output=tmp_path)
    )
    assert not report.duplicated(["section", "subject", "measure"]).any()
    assert report.section.nunique() == 8
    for section, section_rows in report.groupby("section"):
        assert (
            section_rows.subject.nunique()
            == load_table(spark, f"{tmp_path}/{section}").count()
        )
    metrics = report.set_index(["section", "subject", "measure"]).number_value
    history = read_pandas(small_data, "race_results")
    assert metrics["cleaning_summary", "all_rows", "row_count"] == len(history)
    assert metrics["profile_numeric_columns", "prize", "q50"] == history.prize.median()


def test_profiles_handle_extreme_scales_without_overflow_or_underflow(spark):
    values = [-1.5, 0.25, 1.0, 1.5, 1.5]
    scales = {"plain": 1.0, "huge": 1e308, "tiny": 1e-300}
    scaled_rows = [[value * scale for scale in scales.values()] for value in values]
    df = create_small_table(
        spark, scaled_rows, "plain double, huge double, tiny double"
    )
    profiles, histograms, curves = (
        to_pandas(profile_fn(df, list(scales)).orderBy(2)).set_index("column_name")
        for profile_fn in (numeric_profile, equal_width_histograms, kernel_densities)
    )
    for name, scale in scales.items():
        profile = profiles.loc[name]
        bins = histograms.loc[name]
        curve = curves.loc[name]
        assert (profile.mean_value / scale, profile.std_dev / scale) == pytest.approx(
            (0.55, np.std(values, ddof=1))
        )
        assert np.repeat(bins.bin_number, bins.value_count).tolist() == [
            0,
            17,
            25,
            29,
            29,
        ]
        assert (bins.bin_high / scale).tolist() == pytest.approx(
            np.linspace(-1.4, 1.5, 30)
        )
        assert (curve.grid_value / scale).tolist() == pytest.approx(
            np.linspace(-1.5, 1.5, 200)
        )
        assert (curve.density * scale).tolist() == pytest.approx(
            curves.loc["plain"].density.tolist()
        )
