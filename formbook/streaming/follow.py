"""Run a streaming query with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from formbook.sources.workspace import short_lived_tables

FILES_PER_BATCH = 10_000


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing under ``output_dir``."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch_with_cleanup).option(
        "checkpointLocation", f"{output_dir}/progress"
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
