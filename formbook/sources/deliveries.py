"""Append-only store for ingested runner files, holding accepted and quarantined rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.operators.joins import lookup
from formbook.operators.ordering import number_rows
from formbook.schema import RUNNER_FIELDS, Fields, to_ddl
from formbook.sources.runner_csv import REJECT_REASONS, parse_lines
from formbook.sources.small import broadcast_if_small, create_small_table
from formbook.sources.versions import (
    list_complete_versions,
    mark_complete,
    new_version_path,
)

LOAD = "load"

_FILE_FIELDS = {
    "file_name": "string",
    "last_line_id": "bigint",
    "file_size": "bigint",
    "added_lines": "bigint",
    "added_digest": "decimal(30,0)",
}
_LINE_FIELDS = {
    "line_id": "bigint",
    "file_name": "string",
    "reject_reason": "string",
    "rejected_text": "string",
    **RUNNER_FIELDS,
}


@dataclass(frozen=True)
class IngestionStore:
    """Store with one version per load, holding ``lines/status=accepted``, ``lines/status=rejected`` and ``files``.

    Loads are atomic and incremental: a version is visible only once fully written, and stored lines
    are skipped. Retrying a load is therefore idempotent, even after a partial failure, and source files
    may be appended to. Modifying lines that were already ingested raises an error.
    """

    spark: SparkSession
    folder: str

    def load(self, lines: DataFrame, aliases: Mapping[str, str] | None = None) -> None:
        """Parse and store complete files, given as ``(line_id, file_name, line_text)`` with optional ``file_size``."""
        lines = (
            lines
            if "file_size" in lines.columns
            else lines.withColumn("file_size", F.lit(None).cast("bigint"))
        )
        pending_df = self._unloaded(lines)
        path = new_version_path(self.spark, self.folder, kind=LOAD)
        status = F.when(F.isnull("reject_reason"), "accepted").otherwise("rejected")
        parsed_df = parse_lines(pending_df, aliases).withColumn("status", status)
        parsed_df.write.parquet(f"{path}/lines", partitionBy="status")
        new_line_aggs = _count_and_checksum(F.col("is_new"))
        file_stats_df = pending_df.groupBy("file_name").agg(
            F.max("line_id"), F.max("file_size"), *new_line_aggs
        )
        file_stats_df.toDF(*_FILE_FIELDS).write.parquet(f"{path}/files")
        mark_complete(self.spark, path)

    def load_after_the_rest(
        self, lines: DataFrame, aliases: Mapping[str, str] | None = None
    ) -> None:
        """Load lines numbered from 1, offsetting their IDs by the maximum stored ``line_id``."""
        (max_line_id,) = (
            self._read("files", _FILE_FIELDS).agg(F.max("last_line_id")).first()
        )
        self.load(
            lines.withColumn("line_id", F.col("line_id") + (max_line_id or 0)), aliases
        )

    def files(self) -> DataFrame:
        """Return each file's last recorded size and the count and checksum of its stored lines, including the header."""
        return (
            self._read("files", _FILE_FIELDS)
            .groupBy("file_name")
            .agg(
                F.max_by("file_size", "last_line_id").alias("stored_size"),
                F.sum("added_lines").alias("stored_lines"),
                F.sum("added_digest").alias("stored_digest"),
            )
        )

    def lines(self) -> DataFrame:
        """Return all lines after each file's header; split them with ``accepted_rows`` and ``rejected_lines``."""
        return self._read("lines", _LINE_FIELDS)

    def counts(self) -> DataFrame:
        """Count accepted lines, distinct races and rejects by reason per file, including header-only files."""
        reason = F.col("reject_reason")
        conditions = {
            "accepted_lines": reason.isNull(),
            **{f"{name}_rejects": reason == name for name in REJECT_REASONS},
        }
        race_counts_df = (
            self.lines()
            .groupBy("file_name", "race_id")
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in conditions.items()
                )
            )
        )
        accepted_sum, *reject_sums = (F.sum(name).alias(name) for name in conditions)
        file_counts_df = race_counts_df.groupBy("file_name").agg(
            accepted_sum, F.count("race_id").alias("races"), *reject_sums
        )
        return (
            self.files()
            .select("file_name")
            .join(file_counts_df, "file_name", "left")
            .fillna(0)
        )

    def _unloaded(self, lines: DataFrame) -> DataFrame:
        """Return the lines not yet stored, flagged ``is_new``, plus the headers of previously loaded files."""
        if not list_complete_versions(self.spark, self.folder):
            return lines.withColumn("is_new", F.lit(True))
        joined_df = lookup(lines, broadcast_if_small(self.files()), ["file_name"])
        matched_df = number_rows(
            joined_df.where(F.isnotnull("stored_lines")),
            ["file_name"],
            ["line_id"],
            "place",
        )
        matched_df = matched_df.withColumn(
            "is_new", F.col("place") > F.col("stored_lines")
        )
        line_count, checksum = _count_and_checksum(~F.col("is_new"))
        is_intact = (line_count == F.max("stored_lines")) & (
            checksum == F.max("stored_digest")
        )
        modified_file = (
            matched_df.groupBy("file_name")
            .agg(is_intact.alias("is_intact"))
            .where("NOT is_intact")
            .first()
        )
        if modified_file:
            raise ValueError(
                f"{modified_file.file_name} has changed since it was loaded; deliver it under a new name"
            )
        unmatched_df = joined_df.where(F.isnull("stored_lines")).withColumn(
            "is_new", F.lit(True)
        )
        return unmatched_df.unionByName(
            matched_df.where("is_new OR place = 1").drop("place")
        ).select(*lines.columns, "is_new")

    def _read(self, subdir: str, fields: Fields) -> DataFrame:
        paths = [
            f"{version.path}/{subdir}"
            for version in list_complete_versions(self.spark, self.folder)
        ]
        if not paths:
            return create_small_table(self.spark, [], to_ddl(fields))
        return self.spark.read.schema(to_ddl(fields)).parquet(
            *paths, recursiveFileLookup=True
        )


def _count_and_checksum(condition: Column) -> tuple[Column, Column]:
    """Return count and checksum aggregates for lines matching ``condition``. Both are additive across loads."""
    return F.count_if(condition), F.sum(
        F.when(condition, F.xxhash64("line_text")).otherwise(0).cast("decimal(20,0)")
    )
