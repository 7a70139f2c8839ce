"""Streaming jobs over the result feed: latest results and daily loss metrics per forecaster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.probability import log_loss, squared_error, win_label
from formbook.operators.joins import lookup
from formbook.racing.forecasts import Forecasts, scale_scores
from formbook.racing.result_store import MESSAGE_HEADER, ResultStore
from formbook.schema import RUNNER_KEY, RUNNER_KEY_FIELDS
from formbook.sources.keyed_table import KeyedTable
from formbook.sources.tables import DataSource, read_table, stream_table
from formbook.sources.versions import output_folder
from formbook.streaming.follow import FILES_PER_BATCH, run_foreach_batch

_MESSAGE_FIELDS = {**RUNNER_KEY_FIELDS, "message_id": "bigint"}
_LATEST_FIELDS = {
    **_MESSAGE_FIELDS,
    "sent_at": "timestamp_ntz",
    "finish_position": "int",
    "starting_price": "double",
    "versions": "bigint",
}
_FORECAST_FIELDS = {
    "forecaster": "string",
    **RUNNER_KEY_FIELDS,
    "predicted_probability": "double",
}

# Decimal sums are exact, so retracting a contribution leaves no rounding error.
_EXACT_LOSS = "decimal(20,17)"
_EXACT_SUM = "decimal(32,17)"
_DAY_KEY = {"forecaster": "string", "settled_on": "date"}
_DAY_SUM_FIELDS = {
    "runner_count": "bigint",
    "wins": "bigint",
    "log_loss_sum": _EXACT_SUM,
    "brier_sum": _EXACT_SUM,
}


def stream_latest_results(
    spark: SparkSession,
    data: DataSource,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``latest_results`` from a feed with duplicates, late corrections and withdrawals.

    ``versions`` is the number of distinct messages per runner.
    """
    output_dir = output_folder(spark, output)
    columns = (*RUNNER_KEY, "finish_position", "starting_price")
    result_store = ResultStore(spark, f"{output_dir}/deciding_messages", columns)
    seen_messages_table = KeyedTable(
        spark, f"{output_dir}/seen_messages", _MESSAGE_FIELDS, list(_MESSAGE_FIELDS)
    )
    latest_results_table = KeyedTable(
        spark, f"{output_dir}/latest_results", _LATEST_FIELDS, RUNNER_KEY
    )

    def process_batch(messages_df: DataFrame, batch_id: int) -> None:
        result_store.apply(messages_df, batch_id)
        affected_keys_df = seen_messages_table.commit(
            batch_id, messages_df.select(*_MESSAGE_FIELDS).distinct()
        ).select(*RUNNER_KEY)
        version_counts_df = (
            seen_messages_table.read(only=affected_keys_df)
            .groupBy(*RUNNER_KEY)
            .agg(F.count("*").alias("versions"))
        )
        runners_df = result_store.table.read(only=affected_keys_df).join(
            version_counts_df, list(RUNNER_KEY)
        )
        latest_results_table.commit(batch_id, runners_df, delete_if=F.col("withdrawn"))

    run_foreach_batch(
        stream_table(
            spark, data, "result_feed", files_per_batch, (*MESSAGE_HEADER, *columns)
        ),
        process_batch,
        output_dir,
        every,
    )
    return latest_results_table.read()


def stream_forecast_monitor(
    spark: SparkSession,
    data: DataSource,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each forecaster's daily losses in ``daily_losses`` as results and corrections arrive.

    When a message is superseded, its contribution is retracted from that day's totals. Forecasts are
    snapshotted on the first run so that retractions match the values originally added.
    """
    output_dir = output_folder(spark, output)
    columns = (*RUNNER_KEY, "finish_position")
    result_store = ResultStore(spark, f"{output_dir}/deciding_messages", columns)
    daily_losses_table = KeyedTable(
        spark,
        f"{output_dir}/daily_losses",
        {**_DAY_KEY, **_DAY_SUM_FIELDS},
        list(_DAY_KEY),
    )
    scaled_df = Forecasts.of(read_table(spark, data, "forecasts")).per_race(
        scale_scores
    )
    forecasts_table = KeyedTable(
        spark, f"{output_dir}/forecasts", _FORECAST_FIELDS, (*RUNNER_KEY, "forecaster")
    )
    forecasts_table.load(scaled_df.where(F.isnotnull("predicted_probability")))

    def process_batch(messages_df: DataFrame, batch_id: int) -> None:
        updated_results_df = result_store.apply(messages_df, batch_id)
        superseded_df = result_store.table.read(
            only=updated_results_df.select(*RUNNER_KEY), before=batch_id
        )
        changelog_df = updated_results_df.withColumn("sign", F.lit(1)).unionByName(
            superseded_df.withColumn("sign", F.lit(-1))
        )
        settled_df = changelog_df.where(~F.col("withdrawn")).join(
            forecasts_table.read(only=updated_results_df.select(*RUNNER_KEY)),
            list(RUNNER_KEY),
        )
        deltas_df = _compute_daily_deltas(settled_df)
        updated_totals_df = lookup(
            deltas_df, daily_losses_table.read(before=batch_id), list(_DAY_KEY)
        ).withColumns(
            {
                name: F.zeroifnull(name) + F.col(f"{name}_change")
                for name in _DAY_SUM_FIELDS
            }
        )
        daily_losses_table.commit(
            batch_id, updated_totals_df, delete_if=F.col("runner_count") == 0
        )

    run_foreach_batch(
        stream_table(
            spark, data, "result_feed", files_per_batch, (*MESSAGE_HEADER, *columns)
        ),
        process_batch,
        output_dir,
        every,
    )
    return daily_losses_table.read().select(
        *_DAY_KEY,
        "runner_count",
        "wins",
        (F.col("log_loss_sum").cast("double") / F.col("runner_count")).alias(
            "log_loss"
        ),
        (F.col("brier_sum").cast("double") / F.col("runner_count")).alias(
            "brier_score"
        ),
    )


def _compute_daily_deltas(settled_df: DataFrame) -> DataFrame:
    """Aggregate settled forecasts into daily deltas per forecaster; ``sign`` is 1 to add a row or -1 to retract it."""
    label = win_label()
    is_addition = F.col("sign") > 0
    metrics = {
        "runner_count": F.lit(1),
        "wins": label,
        "log_loss_sum": log_loss("predicted_probability", label).cast(_EXACT_LOSS),
        "brier_sum": squared_error("predicted_probability", label).cast(_EXACT_LOSS),
    }
    return settled_df.groupBy(
        "forecaster", F.col("sent_at").cast("date").alias("settled_on")
    ).agg(
        *(
            F.sum(F.when(is_addition, metric).otherwise(-metric)).alias(
                f"{name}_change"
            )
            for name, metric in metrics.items()
        )
    )
