"""Readers that validate input tables against their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from formbook.schema import (
    OUTCOME_FIELDS,
    RUNNER_KEY,
    TABLE_FIELDS,
    Fields,
    conform_to_schema,
    to_ddl,
    require_columns,
)
from formbook.sources.deliveries import LOAD, IngestionStore
from formbook.sources.runner_csv import accepted_rows, read_runner_csv
from formbook.sources.text_files import file_stream
from formbook.sources.versions import list_complete_versions, load_table

DataSource = str | os.PathLike | Mapping[str, str | os.PathLike | DataFrame]
"""A job's inputs: a directory containing ``<table>.parquet``, or a mapping of table name to path or DataFrame."""


def resolve_table_source(data_source: DataSource, table_name: str) -> str | DataFrame:
    if not isinstance(data_source, Mapping):
        return f"{str(data_source).rstrip('/')}/{table_name}.parquet"
    if table_name not in data_source:
        raise ValueError(f"this job needs the location of {table_name}")
    return (
        data_source[table_name]
        if isinstance(data_source[table_name], DataFrame)
        else str(data_source[table_name]).rstrip("/")
    )


def read_fields(
    spark: SparkSession, data_source: DataSource, table_name: str, fields: Fields
) -> DataFrame:
    """Read the given fields of a table from Parquet, runner CSV or another job's output."""
    source = resolve_table_source(data_source, table_name)
    return conform_to_schema(
        source if isinstance(source, DataFrame) else _read_source(spark, source),
        fields,
        table_name,
    )


def read_table(
    spark: SparkSession,
    data_source: DataSource,
    table_name: str,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read a table with its declared schema. If ``columns`` is given, only those are required and returned."""
    return read_fields(
        spark, data_source, table_name, _get_declared_fields(table_name, columns)
    )


def read_results(
    spark: SparkSession, data_source: DataSource, *columns: str
) -> DataFrame:
    """Read historical race results with ``row_id`` and the given columns (all by default)."""
    return read_table(
        spark, data_source, "race_results", ("row_id", *columns) if columns else None
    )


def read_pre_race(
    spark: SparkSession, data_source: DataSource, *outcome_cols: str
) -> DataFrame:
    """Read the pre-race columns of the race results, plus only the given outcome columns."""
    pre_race_cols = [
        name for name in TABLE_FIELDS["race_results"] if name not in OUTCOME_FIELDS
    ]
    return read_table(
        spark, data_source, "race_results", [*pre_race_cols, *outcome_cols]
    )


def read_history(
    spark: SparkSession, data_source: DataSource, include_price: bool = False
) -> DataFrame:
    """Read training data: pre-race columns, finish position and, optionally, starting price as a market baseline."""
    return read_pre_race(
        spark,
        data_source,
        "finish_position",
        *(["starting_price"] if include_price else []),
    )


def read_cards(
    spark: SparkSession, data_source: DataSource, *columns: str
) -> DataFrame:
    """Read upcoming race cards with ``row_id`` and the given columns (all by default)."""
    return read_table(
        spark, data_source, "race_cards", ("row_id", *columns) if columns else None
    )


def read_runners(
    spark: SparkSession, data_source: DataSource, table_name: str, *required_cols: str
) -> DataFrame:
    """Read a runner table, including undeclared columns. Only its keys and ``required_cols`` must be present."""
    source = resolve_table_source(data_source, table_name)
    declared_types = TABLE_FIELDS[table_name]
    df = source if isinstance(source, DataFrame) else _read_source(spark, source)
    require_columns(
        df, [next(iter(declared_types)), *RUNNER_KEY, *required_cols], table_name
    )
    source_types = {
        name: "double" if dtype == "float" else dtype for name, dtype in df.dtypes
    }
    return conform_to_schema(
        df,
        {name: declared_types.get(name, dtype) for name, dtype in source_types.items()},
        table_name,
    )


def stream_table(
    spark: SparkSession,
    data_source: DataSource,
    table_name: str,
    files_per_batch: int,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Stream a table's existing and newly arriving Parquet files, or use the streaming DataFrame supplied for it."""
    fields = _get_declared_fields(table_name, columns)
    source = resolve_table_source(data_source, table_name)
    if isinstance(source, str):
        parent, separator, name = source.rpartition("/")
        # The file source requires a plain path to be a directory; a glob can also match a single file.
        source = (
            file_stream(spark, files_per_batch)
            .schema(to_ddl(fields))
            .parquet(f"{parent}{separator}{{{name}}}")
        )
    return conform_to_schema(source, fields, table_name)


def _read_source(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return read_runner_csv(spark, path)
    versions = [] if path.endswith(".parquet") else list_complete_versions(spark, path)
    if not versions:
        return spark.read.parquet(path)
    if versions[-1].kind == LOAD:
        return accepted_rows(IngestionStore(spark, path).lines())
    return load_table(spark, path)


def _get_declared_fields(table_name: str, columns: Iterable[str] | None) -> Fields:
    fields = TABLE_FIELDS[table_name]
    return fields if columns is None else {name: fields[name] for name in columns}
