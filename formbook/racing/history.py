"""Labelling, cleaning and data quality checks for historical race results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.features.form import career_sort_keys
from formbook.features.runner import with_race_time
from formbook.functions.calendar import parse_race_time
from formbook.functions.probability import valid_odds, win_label
from formbook.operators.groups import Grouping, Groups
from formbook.operators.joins import latest_per_key
from formbook.operators.ordering import number_rows
from formbook.operators.reshape import drop_null_rows
from formbook.schema import OUTCOME_FIELDS, RUNNER_FIELDS, RUNNER_KEY

_RACE_DETAILS = ("race_time", "course", "going", "distance_yards")
_NMFP_TOLERANCE = 0.001
_LEAKAGE_TOLERANCE = 1e-6


def deduplicate_runners(df: DataFrame) -> DataFrame:
    """Keep the latest row for each race and horse, since later rows are corrections of earlier ones."""
    return latest_per_key(df, RUNNER_KEY, "row_id")


def add_label(results: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``target`` and drop any outcome columns not listed in ``keep``."""
    return results.withColumn("target", win_label()).drop(
        *(name for name in OUTCOME_FIELDS if name not in keep)
    )


def get_complete_labelled_rows(results: DataFrame) -> DataFrame:
    """Return labelled rows that have a finish position and no null pre-race values."""
    return drop_null_rows(add_label(results, keep=["finish_position"]))


def race_faults(results: DataFrame) -> DataFrame:
    """Count each race's data quality issues that affect features and metrics, and flag clean races."""
    expected_nmfp = 1 - F.try_divide("finish_position", "runners")
    row_checks = results.select(
        *RUNNER_KEY,
        "runners",
        win_label().alias("won"),
        _row_hash(RUNNER_FIELDS).alias("content"),
        _row_hash(_RACE_DETAILS).alias("details"),
        F.isnull(parse_race_time()).alias("bad_times"),
        F.isnull(valid_odds("starting_price")).alias("bad_prices"),
        (
            (F.col("runners") > 0)
            & (F.abs(F.col("nmfp") - expected_nmfp) > _NMFP_TOLERANCE)
        ).alias("bad_nmfp"),
    )
    row_issue_columns = ["bad_times", "bad_prices", "bad_nmfp"]
    runner_stats = row_checks.groupBy(*RUNNER_KEY).agg(
        F.count("*").alias("row_count"),
        (F.min("content") != F.max("content")).alias("conflicting"),
        F.max("won").alias("won"),
        F.min("details").alias("lowest_details"),
        F.max("details").alias("highest_details"),
        *(F.count_if(name).alias(name) for name in row_issue_columns),
    )
    race_stats = runner_stats.groupBy("race_id").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("horse_count"),
        F.count_if("conflicting").alias("conflicting_horses"),
        F.sum("won").alias("winners"),
        (F.min("lowest_details") != F.max("highest_details")).alias("mixed_details"),
        *(F.sum(name).alias(name) for name in row_issue_columns),
    )
    declared_sizes = results.groupBy(
        "race_id", F.col("runners").alias("horse_count")
    ).agg(F.count("*").alias("declaring"))
    race_checks = race_stats.join(
        declared_sizes, ["race_id", "horse_count"], "left"
    ).withColumn("bad_field_sizes", F.col("row_count") - F.zeroifnull("declaring"))
    issue_columns = ["bad_times", "bad_prices", "bad_field_sizes", "bad_nmfp"]
    is_clean = (
        (F.col("row_count") == F.col("horse_count"))
        & (F.col("winners") > 0)
        & (F.greatest(*issue_columns) == 0)
        & ~F.col("mixed_details")
    )
    count_columns = [
        "row_count",
        "horse_count",
        "conflicting_horses",
        "winners",
        *issue_columns,
    ]
    return race_checks.select(
        "race_id", *count_columns, "mixed_details", is_clean.alias("is_clean")
    )


def measure_result_leakage(results: DataFrame) -> DataFrame:
    """Measure target leakage by year: how often a result appears as last-run form in the horse's next row."""

    def add_next_run(df: DataFrame, by_horse: Groups) -> DataFrame:
        runs = deduplicate_runners(df).where(F.isnotnull("race_time_parsed"))
        return by_horse.previous(
            runs,
            [F.desc("race_time_parsed"), F.desc("race_id")],
            F.struct("nmfplto"),
            ["next"],
        )

    timestamped = with_race_time(results).drop("race_time")
    runs = Grouping.of(results, "horse").apply(timestamped, add_next_run)
    is_leaked = F.abs(F.col("nmfp") - F.col("next.nmfplto")) <= _LEAKAGE_TOLERANCE
    is_winner = win_label() == 1
    return runs.groupBy(F.year("race_time_parsed").alias("race_year")).agg(
        F.count("*").alias("runs"),
        F.count("next").alias("followed_runs"),
        F.count_if(is_leaked).alias("revealed_runs"),
        F.count_if(is_winner).alias("wins"),
        F.count_if(is_leaked & is_winner).alias("revealed_wins"),
        (F.count_if(is_leaked) / F.count("*")).alias("revealed_share"),
    )


def sort_by_horse_and_time(results: DataFrame) -> DataFrame:
    """Partition and sort rows by horse and race time, adding ``run_number`` and ``sort_number``."""
    timestamped = with_race_time(results)
    sort_keys = career_sort_keys(timestamped)
    runs = Grouping.of(results, "horse").apply(
        timestamped, lambda df, by_horse: by_horse.numbered(df, sort_keys, "run_number")
    )
    return number_rows(runs, [], ["horse", "run_number"], "sort_number")


def _row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash to compare rows without shuffling them in full. IS NULL flags encode null positions."""
    return F.expr(
        "xxhash64(" + ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns) + ")"
    )
