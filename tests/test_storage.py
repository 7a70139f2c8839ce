"""Tests for schema validation, versioned outputs, keyed tables and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from formbook.concurrency import run_concurrently
from formbook.operators.joins import salted_lookup
from formbook.plans import features, history, history_sql
from formbook.schema import OUTCOME_FIELDS, SchemaError, conform_to_schema
from formbook.sources.keyed_table import KeyedTable
from formbook.sources.small import (
    MAX_BROADCAST_ROWS,
    collect_at_most,
    sized,
    create_small_table,
)
from formbook.sources.versions import (
    FULL,
    list_complete_versions,
    latest_version_path,
    load_table,
    publish,
)
from formbook.sources.workspace import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    materialize,
    shared_folder,
    short_lived_tables,
)
from tests.support import assert_same_rows, run_sql, settings

FIELDS = {"key": "string", "value": "int"}


def make_key_value_df(spark, *rows):
    return create_small_table(spark, rows, "key string, value int")


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def test_conform_to_schema_validates_column_names_and_types(spark):
    with pytest.raises(SchemaError, match="lacks the column.* prize"):
        conform_to_schema(
            make_key_value_df(spark), {"key": "string", "prize": "double"}
        )
    with pytest.raises(SchemaError, match="key is string, not bigint"):
        conform_to_schema(make_key_value_df(spark), {"key": "bigint"})
    assert conform_to_schema(make_key_value_df(spark), {"value": "double"}).dtypes == [
        ("value", "double")
    ]


def test_unused_outcome_columns_are_optional(spark, small_data, tmp_path):
    results = pq.read_table(f"{small_data}/race_results.parquet")
    pq.write_table(
        results.drop_columns(list(OUTCOME_FIELDS)), tmp_path / "blind.parquet"
    )
    pq.write_table(
        results.drop_columns(list(OUTCOME_FIELDS)[1:]), tmp_path / "placed.parquet"
    )
    pq.write_table(results.drop_columns(["nmfplto"]), tmp_path / "formless.parquet")
    for job, name in (
        (features.features_full, "blind"),
        (history.clean_labelled_rows, "placed"),
    ):
        assert_same_rows(
            job(spark, {"race_results": tmp_path / f"{name}.parquet"}),
            job(spark, small_data),
        )
    with pytest.raises(SchemaError, match="race_results lacks the column.* nmfplto"):
        features.features_full(spark, {"race_results": tmp_path / "formless.parquet"})


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table_path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load_table(spark, table_path)
    publish(spark.range(1), table_path)
    publish(spark.range(2), table_path)
    with pytest.raises(Exception, match="stopped"):
        publish(
            spark.range(9).selectExpr("IF(id < 8, id, RAISE_ERROR('stopped')) AS id"),
            table_path,
        )
    assert load_table(spark, table_path).count() == 2


def test_keyed_table_upserts_deletes_and_ignores_replayed_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), FIELDS, ["key"])
    assert collect_sorted(table.read()) == []
    table.commit(0, make_key_value_df(spark, ("a", 1), ("b", 1), ("c", 1)))
    table.commit(
        1,
        make_key_value_df(spark, ("a", 2), ("b", None), ("d", 2)),
        delete_if=F.isnull("value"),
    )
    assert collect_sorted(table.commit(1, make_key_value_df(spark, ("z", 9)))) == [
        ("a", 2),
        ("d", 2),
    ]
    assert collect_sorted(table.read()) == [("a", 2), ("c", 1), ("d", 2)]
    assert collect_sorted(table.read(before=1)) == [("a", 1), ("b", 1), ("c", 1)]
    assert collect_sorted(
        table.read(
            only=make_key_value_df(spark, ("b", 0), ("c", 0), ("c", 0)).select("key")
        )
    ) == [("c", 1)]


@pytest.mark.parametrize("worth_skipping_bytes", [0, 2**30])
def test_keyed_table_compaction_preserves_rows(spark, tmp_path, worth_skipping_bytes):
    table = KeyedTable(
        spark, str(tmp_path), FIELDS, ["key"], 2, worth_skipping_bytes, rows_per_range=1
    )
    expected = {}
    for batch_id in range(7):
        changes = {
            f"k{batch_id}": batch_id,
            f"k{batch_id - 1}": None,
            f"k{batch_id - 3}": batch_id,
        }
        table.commit(
            batch_id,
            make_key_value_df(spark, *changes.items()),
            delete_if=F.isnull("value"),
        )
        expected |= changes
        assert dict(collect_sorted(table.read())) == {
            key: value for key, value in expected.items() if value is not None
        }
        assert dict(collect_sorted(table.rows_of(batch_id))) == {
            f"k{batch_id}": batch_id,
            f"k{batch_id - 3}": batch_id,
        }
    assert (
        sum(
            version.kind == FULL
            for version in list_complete_versions(spark, str(tmp_path))
        )
        > 1
    )


def test_large_keyed_table_pushes_down_key_filter(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), FIELDS, ["key"], worth_skipping_bytes=0)
    table.load(make_key_value_df(spark, ("c", 1), ("a", 1), ("b", 1)))
    table.commit(1, make_key_value_df(spark, ("b", 2)))
    filtered_df = table.read(
        only=make_key_value_df(spark, ("a", 0), ("b", 0)).select("key")
    )
    filtered_df.explain("formatted")
    assert "In(key, [a,b])" in capsys.readouterr().out
    assert collect_sorted(filtered_df) == [("a", 1), ("b", 2)]


@pytest.fixture
def ranged_table(spark, tmp_path):
    """Return a keyed table of 100,000 two-runner races, split into ten or slightly more key ranges."""
    fields = {"race_id": "bigint", "horse": "bigint", "value": "int"}
    table = KeyedTable(
        spark,
        str(tmp_path / "a table"),
        fields,
        ["race_id", "horse"],
        2,
        0,
        rows_per_range=20_001,
    )
    table.load(
        spark.range(200_000).selectExpr(
            "id DIV 2 AS race_id", "id % 2 AS horse", "0 AS value"
        )
    )
    return table


def test_large_key_lookup_reads_only_matching_ranges(spark, ranged_table):
    race_ids_df = spark.range(35_000, 35_001 + MAX_BROADCAST_ROWS).toDF("race_id")
    filtered_df = ranged_table.read(only=race_ids_df)
    assert filtered_df.count() == 2 * race_ids_df.count()
    assert (
        len(filtered_df.inputFiles()) <= 4 < 10 <= len(ranged_table.read().inputFiles())
    )


def test_compaction_rewrites_only_modified_ranges(spark, ranged_table):
    files_before = set(ranged_table.read().inputFiles())
    for batch_id, rows in enumerate(
        [[(5, 0, 1), (5, 1, None), (None, 0, 1)], [(99_999, 2, 1), (10**6, 0, 1)]], 1
    ):
        ranged_table.commit(
            batch_id,
            create_small_table(spark, rows, "race_id long, horse long, value int"),
            F.isnull("value"),
        )
    compacted_df = ranged_table.read()
    assert not any("changes" in path for path in compacted_df.inputFiles())
    assert len(files_before - set(compacted_df.inputFiles())) == 2
    assert tuple(compacted_df.agg(F.count("*"), F.sum("value")).first()) == (200_002, 4)
    race_ids_df = create_small_table(
        spark, [[5], [10_000], [50_000], [10**6], [None]], "race_id long"
    )
    assert ranged_table.read(only=race_ids_df).count() == 7


def test_salted_lookup_distributes_hot_keys_and_preserves_rows(spark):
    skewed_df = spark.range(60_000).withColumn(
        "key", F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    )
    lookup_df = spark.range(30_000).selectExpr("id AS key", "id + 1 AS value")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_lookup(skewed_df, lookup_df, ["key"], F.col("id"))
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 20_000
    assert joined_df.where("NOT value <=> IF(key < 30000, key + 1, NULL)").isEmpty()


def test_short_lived_tables_deletes_only_tables_created_in_scope(spark):
    persistent_df = materialize(spark.range(3))
    with short_lived_tables(spark):
        (temp_df,) = run_concurrently(spark, lambda: materialize(persistent_df))
        files = [Path(uri.removeprefix("file://")) for uri in temp_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and persistent_df.count() == 3


def test_profile_refresh_recovers_from_failure_between_writes(
    spark, awkward_data, tmp_path
):
    history.refresh_horse_profiles(spark, awkward_data, output=tmp_path)
    Path(latest_version_path(spark, f"{tmp_path}/profiles"), "_SUCCESS").unlink()
    refreshed_df = history.refresh_horse_profiles(spark, awkward_data, output=tmp_path)
    assert_same_rows(
        refreshed_df, run_sql(awkward_data, history_sql.REFRESH_HORSE_PROFILES)
    )


def test_sorted_history_is_globally_ordered_across_files(spark, small_data, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        count = history.sort_horse_histories(spark, small_data, output=tmp_path).count()
    files = sorted(
        Path(latest_version_path(spark, f"{tmp_path}/sorted_history")).glob("*.parquet")
    )
    assert len(files) > 1
    assert [
        n for file in files for n in pq.read_table(file)["sort_number"].to_pylist()
    ] == list(range(1, count + 1))


def test_intermediate_tables_are_written_to_configured_shared_folder(spark):
    shared_path = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    paths_before = set(shared_path.glob("*/*"))
    checkpointed_df = checkpoint(spark.range(5))
    assert materialize(checkpointed_df).count() == 5
    assert {
        path.name.partition("-")[0]
        for path in set(shared_path.glob("*/*")) - paths_before
    } == {"rdd", "table"}


def test_shared_folder_setting_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session)


def test_only_small_tables_are_collected(spark):
    long_df = spark.range(MAX_BROADCAST_ROWS + 1)
    wide_df = spark.range(3).selectExpr("ARRAY(REPEAT('x', 3000000)) AS cell")
    actual = [
        (df.count(), is_small)
        for df, is_small in map(sized, (long_df, wide_df, spark.range(3)))
    ]
    assert actual == [(MAX_BROADCAST_ROWS + 1, False), (3, False), (3, True)]
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")
