"""Tests that group statistics match pandas for both the WholeGroups and SplitGroups strategies."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formbook.operators.groups import (
    HOT_GROUP_SETTING,
    Grouping,
    SplitGroups,
    WholeGroups,
    apply_per_group,
)
from formbook.operators.ordering import ContextMeasure, number_rows, rank_rows
from formbook.sources.small import MAX_BROADCAST_ROWS, create_small_table
from tests.support import to_pandas, settings


@pytest.fixture(scope="module")
def source():
    rng = np.random.default_rng(3)
    num_rows = 400
    return pd.DataFrame(
        {
            "id": range(num_rows),
            "key": rng.choice(["big", "big", "big", "a", "b", None], num_rows),
            "context": rng.choice(["x", "y", None], num_rows),
            "time": rng.choice([1.0, 2.0, 2.0, 3.0, np.nan], num_rows),
            "value": np.where(
                rng.random(num_rows) < 0.2, np.nan, rng.integers(-5, 30, num_rows) / 4
            ),
        }
    )


@pytest.fixture
def rows(spark, source):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.createDataFrame(pa.Table.from_pandas(source)).repartition(5)


@pytest.fixture(params=[WholeGroups, SplitGroups])
def groups(request):
    return request.param(("key",))


def group_by(source, *keys):
    return source.groupby(list(keys), dropna=False)


def assert_columns_close(result_df, **expected):
    actual = to_pandas(result_df).sort_values("id")
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[name].astype(float), values, atol=1e-12, err_msg=name
        )


def test_totals(rows, groups, source):
    result_df = groups.totals(
        rows,
        {"mean": F.avg("value"), "most": ContextMeasure(F.max("value"), ("context",))},
    )
    assert_columns_close(
        result_df, mean=group_by(source, "key").value.transform("mean")
    )
    assert_columns_close(
        result_df, most=group_by(source, "key", "context").value.transform("max")
    )


def test_percentiles(rows, groups, source):
    result_df = groups.percentiles(rows, {"up": "value", "down": F.negative("time")})
    assert_columns_close(result_df, up=group_by(source, "key").value.rank(pct=True))
    assert_columns_close(
        result_df, down=group_by(source, "key").time.rank(pct=True, ascending=False)
    )


def test_median(rows, groups, source):
    assert_columns_close(
        groups.median(rows, "id", "middle"),
        middle=group_by(source, "key").id.transform("median"),
    )
    assert_columns_close(
        groups.median(rows, "value", "middle"),
        middle=group_by(source, "key").value.transform("median"),
    )


def test_row_numbers(rows, groups, source):
    assert_columns_close(
        groups.numbered(rows, [F.desc("id")], "place"),
        place=group_by(source, "key").cumcount(ascending=False) + 1,
    )


def test_lag_values(rows, groups, source):
    result_df = groups.previous(rows, ["id"], "value", ["one", "two"])
    assert_columns_close(
        result_df,
        one=group_by(source, "key").value.shift(1),
        two=group_by(source, "key").value.shift(2),
    )


def test_running_sums(rows, groups, source):
    result_df = groups.running_sums(
        rows,
        ["id"],
        {"total": F.col("value"), "seen": ContextMeasure(F.lit(1), ("context",))},
    )
    filled = source.fillna({"value": 0})
    assert_columns_close(
        result_df,
        total=group_by(filled, "key").value.cumsum(),
        seen=group_by(source, "key", "context").cumcount() + 1,
    )


def test_sums_to_date_include_ties(rows, groups, source):
    filled = source.fillna({"key": "none", "time": np.inf})
    expected = [
        filled.value[(filled.key == row.key) & (filled.time <= row.time)].sum()
        for row in filled.itertuples()
    ]
    assert_columns_close(
        groups.sums_to_date(rows, "time", {"total": F.col("value")}), total=expected
    )


def test_temporary_columns_are_dropped(rows, groups):
    assert groups.running_sums(rows, ["id"], {"total": F.col("value")}).columns == [
        *rows.columns,
        "total",
    ]
    assert groups.previous(rows, ["id"], "value", ["one"]).columns == [
        *rows.columns,
        "one",
    ]


def test_percentiles_use_average_rank_for_ties(spark, groups):
    values = [
        (1, 60.0),
        (1, 70.0),
        (1, 70.0),
        (1, 100.0),
        (1, None),
        (2, 50.0),
        (3, 80.0),
        (3, 80.0),
    ]
    df = create_small_table(
        spark,
        [(row_id, *row) for row_id, row in enumerate(values)],
        "id int, key int, value double",
    )
    assert_columns_close(
        groups.percentiles(df, {"rank": "value"}),
        rank=[0.25, 0.625, 0.625, 1, np.nan, 1, 0.75, 0.75],
    )


def test_only_groups_above_hot_threshold_are_split(spark):
    df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.floor(F.col("id") / 10))
    )
    assert Grouping.of(df, "key").hot == ()
    with settings(spark, {HOT_GROUP_SETTING: 5_000}):
        strategy_df = apply_per_group(
            df,
            ["key"],
            lambda subset_df, strategy: subset_df.withColumn(
                "way", F.lit(type(strategy).__name__)
            ),
        )
    assert dict(strategy_df.groupBy("way").count().collect()) == {
        "SplitGroups": 20_000,
        "WholeGroups": 40_000,
    }


def test_global_row_numbering_uses_multiple_partitions(rows, source):
    numbered_df = number_rows(rows, [], ["id"], "place", size="size")
    assert_columns_close(numbered_df, place=source.id + 1, size=len(source))
    assert (
        to_pandas(numbered_df.select(F.spark_partition_id().alias("task")))
        .task.value_counts()
        .max()
        < len(source) / 4
    )


def test_lag_values_cross_chunk_boundaries_in_large_group(spark):
    df = spark.range(3500).withColumn("key", F.lit(1))
    lagged_df = SplitGroups(("key",)).previous(df, ["id"], "id", ["one", "two"])
    assert lagged_df.count() == 3500
    assert lagged_df.where("one = id - 1 AND two = id - 2").count() == 3498


def test_statistics_above_broadcast_limit_are_joined(spark):
    df = spark.range(MAX_BROADCAST_ROWS + 10).withColumn("key", F.lit(1))
    ranked_df = SplitGroups(("key",)).percentiles(df, {"rank": "id"})
    assert_columns_close(
        ranked_df,
        rank=np.arange(1, MAX_BROADCAST_ROWS + 11) / (MAX_BROADCAST_ROWS + 10),
    )


def test_rank_rows_uses_min_rank_for_ties(rows, source):
    assert_columns_close(
        rank_rows(rows, "value", "rank"), rank=source.value.rank(method="min")
    )
