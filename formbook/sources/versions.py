"""Versioned, append-only output directories.

Each write creates ``<folder>/v<number>-<kind>-<attempt>`` without modifying existing data. A version
is complete only once it contains Spark's ``_SUCCESS`` marker, and readers use the latest complete
version. A rerun therefore supersedes the previous output, a failed run leaves it readable, and nothing
is ever deleted from the caller's folder. Concurrent writers to the same folder are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from formbook.sources.small import create_small_table
from formbook.sources.workspace import resolve_hadoop_path, scratch_path

FULL = "full"

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_VERSION_PATTERN = re.compile(rf"(?<=/)v(\d+)-([a-z]+)-[0-9a-f]+(?=/{_SUCCESS_MARKER})")


class Version(NamedTuple):
    number: int
    kind: str
    path: str


def list_complete_versions(spark: SparkSession, folder: str) -> list[Version]:
    """Return the complete versions in ``folder``, oldest first."""
    file_system, marker_glob = resolve_hadoop_path(
        spark, f"{folder}/v*/{_SUCCESS_MARKER}"
    )
    # Fetch all paths as a single string to avoid a JVM round trip per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(marker_glob)
    )
    matches = _VERSION_PATTERN.finditer(
        spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    )
    return sorted(
        Version(int(match[1]), match[2], f"{folder}/{match[0]}") for match in matches
    )


def latest_version_path(spark: SparkSession, folder: str) -> str:
    versions = list_complete_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"{folder} holds no finished version")
    return versions[-1].path


def next_version_number(spark: SparkSession, folder: str) -> int:
    versions = list_complete_versions(spark, folder)
    return versions[-1].number + 1 if versions else 0


def new_version_path(
    spark: SparkSession, folder: str, number: int | None = None, kind: str = FULL
) -> str:
    number = next_version_number(spark, folder) if number is None else number
    return f"{folder}/v{number:08d}-{kind}-{uuid.uuid4().hex[:12]}"


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create the ``_SUCCESS`` marker for a version assembled from multiple writes."""
    file_system, marker_path = resolve_hadoop_path(spark, f"{path}/{_SUCCESS_MARKER}")
    file_system.createNewFile(marker_path)


def publish(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    *,
    number: int | None = None,
    kind: str = FULL,
    partition_by: Sequence[str] | None = None,
    **options: object,
) -> str:
    """Write ``df`` as a new version in ``folder`` and return that version's path."""
    path = new_version_path(df.sparkSession, folder, number, kind)
    df.write.save(
        path,
        file_format,
        partitionBy=partition_by,
        **_SUCCESS_MARKER_OPTIONS,
        **options,
    )
    return path


def save_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish ``df`` as Parquet and return a DataFrame backed by the written files."""
    return df.sparkSession.read.schema(df.schema).parquet(publish(df, folder))


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of a table that is always written as a full snapshot."""
    if any(version.kind != FULL for version in list_complete_versions(spark, folder)):
        raise ValueError(
            f"{folder} is written in parts, so its newest version is not the whole table"
        )
    return spark.read.parquet(latest_version_path(spark, folder))


def save_document(spark: SparkSession, content: Any, folder: str) -> str:
    """Publish a small JSON value, such as fitted statistics."""
    return publish(
        create_small_table(spark, [[json.dumps(content)]], "value string"),
        folder,
        "text",
    )


def load_document(spark: SparkSession, folder: str) -> Any:
    return json.loads(spark.read.text(latest_version_path(spark, folder)).first().value)


def load_or_compute_document(
    spark: SparkSession, folder: str, compute: Callable[[], Any]
) -> Any:
    """Load the document in ``folder``, or compute and save it if none exists."""
    if list_complete_versions(spark, folder):
        return load_document(spark, folder)
    content = compute()
    save_document(spark, content, folder)
    return content


def size_in_bytes(spark: SparkSession, location: str) -> int:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of ``location``, without the URI scheme or host."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().getPath()


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output directory, defaulting to a new scratch path in shared storage."""
    return str(output).rstrip("/") if output else scratch_path(spark, "output")
