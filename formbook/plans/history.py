"""Jobs that ingest, validate, clean and maintain historical race results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.racing import history
from formbook.racing.result_store import (
    MESSAGE_HEADER,
    PROFILE_INPUTS,
    ProfileStore,
    ResultStore,
    arrival_batches,
)
from formbook.schema import RUNNER_FIELDS, RUNNER_KEY
from formbook.sources.deliveries import IngestionStore
from formbook.sources.runner_csv import LEGACY_HEADERS
from formbook.sources.tables import DataSource, read_history, read_results, read_table
from formbook.sources.text_files import read_lines, strip_byte_order_marks
from formbook.sources.versions import output_folder, save_table

FEED_BATCHES = 3


def ingest_runner_csv(
    spark: SparkSession,
    data: DataSource,
    *,
    csv_folder: str | None = None,
    legacy_headers: bool = False,
    strip_marks: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Ingest CSV data into a typed runner table and quarantine invalid lines with a reject reason.

    Loads the ``csv_lines`` table, or the files in ``csv_folder``, into ``deliveries``, which other
    jobs accept as their history or cards. Ingestion is incremental: a rerun skips lines that are
    already loaded. Header names must match exactly; ``strip_marks`` removes a leading byte-order
    mark. Returns every line loaded so far.
    """
    store = IngestionStore(spark, f"{output_folder(spark, output)}/deliveries")
    header_aliases = LEGACY_HEADERS if legacy_headers else None
    lines = (
        read_lines(spark, csv_folder)
        if csv_folder
        else read_table(spark, data, "csv_lines")
    )
    load = store.load_after_the_rest if csv_folder else store.load
    load(strip_byte_order_marks(lines) if strip_marks else lines, header_aliases)
    return store.lines().select("line_id", "file_name", "reject_reason", *RUNNER_FIELDS)


def validate_races(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Check each race for duplicate runners, a missing winner, invalid prices or times, and field size mismatches.

    Writes ``race_faults``.
    """
    return save_table(
        history.race_faults(read_results(spark, data)),
        f"{output_folder(spark, output)}/race_faults",
    )


def clean_labelled_rows(spark: SparkSession, data: DataSource) -> DataFrame:
    """Add the win label, drop columns that leak the result, and keep only complete rows."""
    return history.get_complete_labelled_rows(read_history(spark, data))


def form_leakage_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count, per year, how often a race result leaks through the horse's next row."""
    results = read_results(
        spark, data, *RUNNER_KEY, "race_time", "nmfplto", "nmfp", "finish_position"
    )
    return history.measure_result_leakage(results)


def sort_horse_histories(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Save the history sorted by horse and race time, with global and per-horse row numbers.

    Writes ``sorted_history``. Reading its files in filename order preserves the sort order.
    """
    sorted_history = history.sort_by_horse_and_time(read_results(spark, data))
    saved_history = save_table(
        sorted_history, f"{output_folder(spark, output)}/sorted_history"
    )
    return saved_history.select(
        "row_id", "horse", "race_time_parsed", "sort_number", "run_number"
    )


def upsert_results(
    spark: SparkSession,
    data: DataSource,
    *,
    batches: int = FEED_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Merge the feed's results, corrections and withdrawals into the stored history.

    Maintains ``results``, with one current row per runner; the history is loaded only on the first run.
    To train on it, pass ``ResultStore.as_history()`` as a job's ``race_results``.
    """
    store = ResultStore(spark, f"{output_folder(spark, output)}/results")
    store.load_history(read_results(spark, data))
    for batch in arrival_batches(read_table(spark, data, "result_feed"), batches):
        store.apply(batch)
    return store.runners().select(*RUNNER_FIELDS, "message_id")


def refresh_horse_profiles(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored distance profiles for horses that appear in the feed."""
    store = ProfileStore(spark, output_folder(spark, output))
    store.load_history(read_results(spark, data, *PROFILE_INPUTS))
    store.apply(
        read_table(spark, data, "result_feed", (*MESSAGE_HEADER, *PROFILE_INPUTS))
    )
    return store.profiles()
