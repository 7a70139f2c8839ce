"""Jobs that analyse the saved run records of past experiments.

Each reads the JSON files under ``records_folder`` if given, otherwise the ``run_records`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.operators.ordering import rank_rows
from formbook.operators.reshape import repartition_across_cores
from formbook.sources.run_records import parse_records, read_record_files
from formbook.sources.tables import DataSource, read_table
from formbook.sources.workspace import checkpoint


def run_leaderboard(
    spark: SparkSession, data: DataSource, *, records_folder: str | None = None
) -> DataFrame:
    """Rank runs by log loss, flagging those that beat the market and those that cannot be parsed."""
    runs = _runs(spark, data, records_folder).select(
        "run_id",
        "is_readable",
        F.array_size("features_used").alias("feature_count"),
        "log_loss",
        "market_log_loss",
        "top_pick_share",
        "max_depth",
        (F.col("log_loss") < F.col("market_log_loss")).alias("beats_market"),
    )
    return rank_rows(checkpoint(runs), "log_loss", "loss_rank")


def top_features_per_run(
    spark: SparkSession,
    data: DataSource,
    *,
    top: int = 20,
    records_folder: str | None = None,
) -> DataFrame:
    """List each run's ``top`` features by absolute importance."""
    entries = _runs(spark, data, records_folder).select(
        "run_id", F.posexplode("importances").alias("place", "entry")
    )
    last_per_feature = (
        entries.repartition("run_id")
        .groupBy("run_id", F.col("entry.feature").alias("feature"))
        .agg(F.max_by("entry.importance", "place").alias("importance"))
    )
    # A run's entries are exploded from a single row, so each window partition fits in one task.
    importance_window = Window.partitionBy("run_id").orderBy(
        F.abs("importance").desc(), "feature"
    )
    return (
        last_per_feature.where(F.isnotnull("importance"))
        .select(
            "run_id",
            F.row_number().over(importance_window).alias("importance_rank"),
            "feature",
            "importance",
        )
        .where(F.col("importance_rank") <= top)
    )


def feature_worth_across_runs(
    spark: SparkSession, data: DataSource, *, records_folder: str | None = None
) -> DataFrame:
    """Compare the mean log loss of past runs with and without each feature, to guide feature selection."""
    is_valid = F.isnotnull("log_loss") & F.forall(
        "features_used", lambda name: name.isNotNull()
    )
    runs = checkpoint(
        _runs(spark, data, records_folder).select("run_id", "log_loss", "features_used")
    ).where(is_valid)
    # Derive the loss without a feature by subtracting from the totals, to avoid cross joining runs and features.
    run_count, total_loss = runs.agg(
        F.count("*"), F.zeroifnull(F.sum("log_loss"))
    ).first()
    return (
        runs.select(
            "run_id",
            "log_loss",
            F.explode(F.array_distinct("features_used")).alias("feature"),
        )
        .groupBy("feature")
        .agg(
            F.count("*").alias("runs_with"),
            F.avg("log_loss").alias("mean_loss_with"),
            F.try_divide(
                total_loss - F.sum("log_loss"), run_count - F.count("*")
            ).alias("mean_loss_without"),
            F.min(F.struct("log_loss", "run_id"))["run_id"].alias("best_run_id"),
        )
    )


def _runs(
    spark: SparkSession, data: DataSource, records_folder: str | None
) -> DataFrame:
    records = (
        read_record_files(spark, records_folder)
        if records_folder
        else read_table(spark, data, "run_records")
    )
    return parse_records(repartition_across_cores(records))
