"""Intermediate tables, written to shared cluster storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_folder_lock = threading.Lock()
_temp_table_paths: ContextVar[list[str]] = ContextVar("short_lived_tables")


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder that
    lasts until the process ends.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if not sc.getCheckpointDir():
            configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
            if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or _temporary_folder().name)
        return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, prefix: str = "table", partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, enabling column pruning and size statistics downstream."""
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    _temp_table_paths.get([]).append(path)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Track the tables that :func:`materialize` writes in this context and delete them on exit."""
    paths: list[str] = []
    token = _temp_table_paths.set(paths)
    try:
        yield
    finally:
        _temp_table_paths.reset(token)
        for file_system, path in (
            resolve_hadoop_path(spark, location) for location in paths
        ):
            file_system.delete(path, True)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="formbook-", ignore_cleanup_errors=True)
