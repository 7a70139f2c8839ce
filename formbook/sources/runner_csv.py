"""Parsing of runner CSV files, with columns resolved by header name.

Column sets and column order vary between files, so each line is parsed against its own file's
header. Invalid lines are retained with a reject reason.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.csv_text import null_if_missing, parse_number, split_fields
from formbook.operators.joins import lookup
from formbook.operators.reshape import exclude_from_codegen, repartition_across_cores
from formbook.schema import RUNNER_FIELDS
from formbook.sources.small import broadcast_if_small, collect_at_most
from formbook.sources.text_files import read_lines, strip_byte_order_marks
from formbook.sources.workspace import materialize

REJECT_REASONS = ("header", "field_count", "bad_number", "missing_key")

# Maps header names in older runner files to their canonical column names.
LEGACY_HEADERS = {
    "Race_ID": "race_id",
    "Race_Time": "race_time",
    "Course": "course",
    "Going": "going",
    "Distance": "distance_label",
    "distanceYards": "distance_yards",
    "Prize": "prize",
    "Runners": "runners",
    "Horse": "horse",
    "Jockey": "jockey",
    "Trainer": "trainer",
    "Age": "age",
    "Speed_PreviousRun": "speed_previous_run",
    "Speed_2ndPreviousRun": "speed_2nd_previous_run",
    "NMFPLTO": "nmfplto",
    "MarketOdds_PreviousRun": "market_odds_previous_run",
    "MarketOdds_2ndPreviousRun": "market_odds_2nd_previous_run",
    "TrainerRating": "trainer_rating",
    "JockeyRating": "jockey_rating",
    "daysSinceLastRun": "days_since_last_run",
    "SireRating": "sire_rating",
    "DamsireRating": "damsire_rating",
    "meanRunners": "mean_runners",
    "Position": "finish_position",
    "betfairSP": "starting_price",
    "timeSecs": "time_secs",
    "pdsBeaten": "pds_beaten",
    "NMFP": "nmfp",
}

_MAX_COLUMNS = 10_000
_NUMERIC_FIELDS = {
    name: dtype for name, dtype in RUNNER_FIELDS.items() if dtype != "string"
}


def parse_lines(
    lines: DataFrame,
    aliases: Mapping[str, str] | None = None,
    point_zero: bool = False,
    further: Sequence[str] = (),
) -> DataFrame:
    """Parse CSV lines into typed columns, using each file's first line as its header.

    The result has ``line_id``, ``file_name``, ``reject_reason``, ``rejected_text`` and the runner
    columns, which are all null for rejected lines. ``aliases`` maps alternative header names to
    column names. ``point_zero`` accepts ``7.0`` as an integer, which is how pandas writes integer columns
    with nulls. Extra columns listed in ``further`` are returned in a string array column of that name.
    """
    data_df = (
        lookup(
            repartition_across_cores(lines),
            broadcast_if_small(_parse_headers(lines, aliases or {}, further)),
            ["file_name"],
        )
        .where(~F.col("line_id").eqNullSafe(F.col("header_id")))
        .withColumn("fields", split_fields("line_text"))
        .withColumn(
            "cells",
            F.transform(
                "places", lambda index: null_if_missing(F.get("fields", index))
            ),
        )
    )
    raw_cols = {name: F.col("cells")[index] for index, name in enumerate(RUNNER_FIELDS)}
    numeric_cols = {
        name: parse_number(raw_cols[name], dtype, point_zero)
        for name, dtype in _NUMERIC_FIELDS.items()
    }
    typed_df = data_df.withColumns(
        {**raw_cols, **numeric_cols, "cells": exclude_from_codegen(F.col("cells"))}
    )
    parse_failures = F.array(
        *(raw_cols[name].isNotNull() & F.isnull(name) for name in _NUMERIC_FIELDS)
    )
    reason = (
        F.when(F.col("line_text") == F.col("header_text"), "header")
        .when(
            ~F.coalesce(F.array_size("fields") == F.array_size("names"), F.lit(False)),
            "field_count",
        )
        .when(F.exists(parse_failures, lambda failed: failed), "bad_number")
        .when(F.isnull("race_id") | F.isnull("horse"), "missing_key")
    )
    is_accepted = F.isnull("reject_reason")
    return typed_df.withColumn("reject_reason", reason).select(
        "line_id",
        "file_name",
        "reject_reason",
        F.when(~is_accepted, F.col("line_text")).alias("rejected_text"),
        *(F.when(is_accepted, F.col(name)).alias(name) for name in RUNNER_FIELDS),
        *(
            [F.slice("cells", len(RUNNER_FIELDS) + 1, len(further)).alias("further")]
            if further
            else []
        ),
    )


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as a runner table, with ``row_id`` in file order."""
    accepted_df = parsed_df.where(F.isnull("reject_reason"))
    return accepted_df.select(
        F.col("line_id").alias("row_id"), "file_name", *RUNNER_FIELDS
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    rejected_df = parsed_df.where(F.isnotnull("reject_reason"))
    return rejected_df.select(
        "line_id",
        "file_name",
        F.col("rejected_text").alias("line_text"),
        "reject_reason",
    )


def read_runner_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a runner table from well-formed CSV with canonical or legacy headers.

    Invalid lines raise an error so that rows are never silently dropped; load such files through
    the ingest job, which quarantines those lines. Columns absent from every file are omitted. Undeclared
    columns are inferred as double if all their values are numeric, and as string otherwise.
    """
    lines = strip_byte_order_marks(read_lines(spark, path)).where(
        F.col("line_text") != ""
    )
    header_names_df = (
        _parse_headers(lines, LEGACY_HEADERS).select(F.explode("names")).distinct()
    )
    header_names = {
        name for (name,) in collect_at_most(header_names_df, _MAX_COLUMNS, "columns")
    }
    # Deduplicate names that differ only in case, which Spark would treat as ambiguous.
    names_by_lowercase = {name.lower(): name for name in sorted(header_names)}
    extra_names = [
        name
        for lowercase, name in names_by_lowercase.items()
        if lowercase not in {*RUNNER_FIELDS, "row_id", ""}
    ]
    parsed_df = materialize(
        parse_lines(lines, LEGACY_HEADERS, point_zero=True, further=extra_names),
        "runner-csv",
    )
    rejected_row = rejected_lines(parsed_df).first()
    if rejected_row:
        raise ValueError(
            f"{rejected_row.file_name} has a faulty line ({rejected_row.reject_reason}): {rejected_row.line_text}"
        )

    raw_extra_cols = [F.col("further")[index] for index in range(len(extra_names))]
    numeric_checks = (
        F.count(col) == F.count(parse_number(col, "double")) for col in raw_extra_cols
    )
    numeric_flags = parsed_df.agg(*numeric_checks).first() if extra_names else []
    extra_cols = (
        parse_number(col, "double") if is_numeric else col
        for col, is_numeric in zip(raw_extra_cols, numeric_flags)
    )
    declared_names = [name for name in RUNNER_FIELDS if name in header_names]
    return parsed_df.select("line_id", *declared_names, *extra_cols).toDF(
        "row_id", *declared_names, *extra_names
    )


def _parse_headers(
    lines: DataFrame, aliases: Mapping[str, str], further: Sequence[str] = ()
) -> DataFrame:
    """Return each file's header, column names and the index of each runner or ``further`` column (-1 if absent)."""
    header_names = split_fields("header_text")
    if aliases:
        alias_map = F.map_from_arrays(
            F.lit(list(aliases)), F.lit(list(aliases.values()))
        )
        header_names = F.transform(
            header_names,
            lambda name: F.coalesce(F.try_element_at(alias_map, name), name),
        )
    target_names = F.lit([*RUNNER_FIELDS, *further])
    indices = F.transform(
        target_names, lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    return (
        lines.groupBy("file_name")
        .agg(
            F.min("line_id").alias("header_id"),
            F.min_by("line_text", "line_id").alias("header_text"),
        )
        .withColumn("names", header_names)
        .select(
            "file_name", "header_id", "header_text", "names", indices.alias("places")
        )
    )
