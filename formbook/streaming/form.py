"""Incrementally aggregate each horse's form from race results that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.functions.calendar import parse_race_time
from formbook.functions.numeric import mean_ignore_nulls, safe_divide
from formbook.sources.keyed_table import KeyedTable
from formbook.sources.tables import DataSource, stream_table
from formbook.sources.versions import output_folder
from formbook.streaming.follow import FILES_PER_BATCH, run_foreach_batch

_RUN_ORDER = ("time", "race_id", "row_id")
_SUM_FIELDS = {"runs": "bigint", "rated_runs": "bigint", "form_sum": "double"}
_SUMMARY_FIELDS = {
    "horse": "string",
    **_SUM_FIELDS,
    "last_runs": "array<struct<time: timestamp_ntz, race_id: bigint, row_id: bigint, nmfplto: double>>",
}


def stream_horse_form(
    spark: SparkSession,
    data: DataSource,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each horse's run count, mean form and recent form in ``horse_form``.

    State per horse is bounded to three sums and its two latest runs, regardless of history length.
    """
    output_dir = output_folder(spark, output)
    form_table = KeyedTable(
        spark, f"{output_dir}/horse_form", _SUMMARY_FIELDS, ["horse"]
    )

    def process_batch(results_df: DataFrame, batch_id: int) -> None:
        form_table.commit(
            batch_id,
            _merge_summaries(
                form_table.read(only=results_df.select("horse"), before=batch_id),
                results_df,
            ),
        )

    columns = ("row_id", "race_id", "race_time", "horse", "nmfplto")
    run_foreach_batch(
        stream_table(spark, data, "race_results", files_per_batch, columns),
        process_batch,
        output_dir,
        every,
    )
    latest_run = F.get("last_runs", 0)
    previous_run = F.get("last_runs", 1)
    return form_table.read().select(
        "horse",
        "runs",
        safe_divide("form_sum", "rated_runs").alias("mean_form"),
        latest_run["time"].alias("last_race_time"),
        latest_run["race_id"].alias("last_race_id"),
        mean_ignore_nulls(latest_run["nmfplto"], previous_run["nmfplto"]).alias(
            "recent_form"
        ),
    )


def _merge_summaries(state_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Merge the new runs in ``results_df`` into the stored per-horse summaries in ``state_df``."""
    totals_df = (
        results_df.selectExpr(
            "horse",
            "1 AS runs",
            "INT(nmfplto IS NOT NULL) AS rated_runs",
            "nmfplto AS form_sum",
        )
        .unionByName(state_df.select("horse", *_SUM_FIELDS))
        .groupBy("horse")
        .agg(*(F.sum(name).alias(name) for name in _SUM_FIELDS))
    )
    new_runs_df = (
        results_df.withColumn("time", parse_race_time())
        .drop("race_time")
        .where(F.isnotnull("time"))
    )
    recency_rank = F.row_number().over(
        Window.partitionBy("horse").orderBy(*map(F.desc, _RUN_ORDER))
    )
    # Spark pushes the row_number limit below the shuffle, so each task shuffles at most two runs per horse.
    latest_runs_df = (
        new_runs_df.unionByName(state_df.select("horse", F.inline("last_runs")))
        .withColumn("recency", recency_rank)
        .where(F.col("recency") <= 2)
        .groupBy("horse")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*_RUN_ORDER, "nmfplto")), asc=False
            ).alias("last_runs")
        )
    )
    return totals_df.join(latest_runs_df, "horse", "left")
