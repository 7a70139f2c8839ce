"""Streaming ingestion of runner CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.sources.deliveries import IngestionStore
from formbook.sources.runner_csv import LEGACY_HEADERS
from formbook.sources.text_files import (
    file_sizes,
    number_lines,
    read_lines,
    stream_blocks,
    strip_byte_order_marks,
)
from formbook.sources.versions import list_complete_versions, output_folder
from formbook.streaming.follow import FILES_PER_BATCH, run_foreach_batch


def watch_csv_folder(
    spark: SparkSession,
    input_dir: str,
    *,
    legacy_headers: bool = False,
    strip_marks: bool = False,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest runner files as they arrive in ``input_dir`` and quarantine invalid lines.

    Lines are validated as in ``ingest_runner_csv``. A file stream reads each file only once, so the job
    checks for appended data at startup and before every batch. Writes to ``deliveries`` and returns
    per-file counts computed from the written data.
    """
    output_dir, input_dir = output_folder(spark, output), str(input_dir)
    ingestion_store = IngestionStore(spark, f"{output_dir}/deliveries")

    def ingest_lines(lines_df: DataFrame) -> None:
        cleaned_df = strip_byte_order_marks(lines_df) if strip_marks else lines_df
        ingestion_store.load_after_the_rest(
            cleaned_df, LEGACY_HEADERS if legacy_headers else None
        )

    def ingest_resized_files() -> None:
        while list_complete_versions(spark, ingestion_store.folder):
            resized_df = (
                file_sizes(spark, input_dir)
                .join(ingestion_store.files(), "file_name")
                .where("file_size != stored_size")
            )
            file_names = [row.file_name for row in resized_df.take(files_per_batch)]
            if not file_names:
                return
            ingest_lines(read_lines(spark, input_dir, only=file_names))

    def process_batch(blocks_df: DataFrame, batch_id: int) -> None:
        ingest_resized_files()
        ingest_lines(number_lines(blocks_df))

    ingest_resized_files()
    run_foreach_batch(
        stream_blocks(spark, input_dir, files_per_batch),
        process_batch,
        output_dir,
        every,
    )
    return ingestion_store.counts()
