"""Jobs that split or sample the race history. Results are deterministic for a given seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.operators.joins import union_all
from formbook.operators.splits import (
    HOLDOUT_FRACTION,
    assign_fold,
    hold_out_within_groups,
    is_holdout,
    sample_rows,
    stratified_folds,
)
from formbook.racing.history import add_label
from formbook.schema import RUNNER_KEY
from formbook.sources.tables import DataSource, read_results
from formbook.sources.versions import output_folder, save_table


def split_by_race(
    spark: SparkSession,
    data: DataSource,
    *,
    share: float = HOLDOUT_FRACTION,
    seed: int = 19,
    output: str | None = None,
) -> DataFrame:
    """Hold out a random fraction of whole races, so that no race appears in both splits.

    Writes ``training`` and ``holdout``, whose union is the full history.
    """
    folder = output_folder(spark, output)
    history = read_results(spark, data)

    def write_split(name: str, held_out: bool) -> DataFrame:
        split_df = save_table(
            history.where(is_holdout("race_id", seed, share) == held_out),
            f"{folder}/{name}",
        )
        return split_df.select("row_id", "race_id", F.lit(held_out).alias("is_holdout"))

    return union_all([write_split("training", False), write_split("holdout", True)])


def split_by_row(
    spark: SparkSession,
    data: DataSource,
    *,
    share: float = HOLDOUT_FRACTION,
    seed: int = 42,
) -> DataFrame:
    """Hold out a random fraction of rows, without grouping by race."""
    return read_results(spark, data, "race_id").withColumn(
        "is_holdout", is_holdout("row_id", seed, share)
    )


def split_within_races(
    spark: SparkSession,
    data: DataSource,
    *,
    share: float = HOLDOUT_FRACTION,
    seed: int = 42,
) -> DataFrame:
    """Hold out a random fraction of the runners in each race."""
    return hold_out_within_groups(
        read_results(spark, data, "race_id"), "race_id", "row_id", seed, share
    )


def assign_race_folds(
    spark: SparkSession,
    data: DataSource,
    *,
    tuning_folds: int = 2,
    calibration_folds: int = 3,
    seed: int = 19,
) -> DataFrame:
    """Assign each race to the holdout set or to a tuning and a calibration fold, as training does."""
    held_out = is_holdout("race_id", seed)
    return (
        read_results(spark, data, "race_id")
        .select("race_id")
        .distinct()
        .select(
            "race_id",
            held_out.alias("is_holdout"),
            F.when(
                ~held_out, assign_fold("race_id", "tuning", tuning_folds, seed)
            ).alias("tuning_fold"),
            F.when(
                ~held_out,
                assign_fold("race_id", "calibration", calibration_folds, seed),
            ).alias("calibration_fold"),
        )
    )


def assign_stratified_folds(
    spark: SparkSession, data: DataSource, *, folds: int = 3
) -> DataFrame:
    """Assign rows, in file order, to folds stratified by the win label."""
    return stratified_folds(
        add_label(read_results(spark, data, "finish_position")),
        "target",
        "row_id",
        folds,
    )


def sample_runners(
    spark: SparkSession, data: DataSource, *, size: int = 300, seed: int = 42
) -> DataFrame:
    """Return a random sample of exactly ``size`` rows for quick inspection."""
    return sample_rows(
        read_results(spark, data, *RUNNER_KEY, "finish_position"), "row_id", size, seed
    )
