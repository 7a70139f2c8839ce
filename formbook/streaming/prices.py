"""Streaming jobs over price quotes: live fair odds and drift between quotes and the starting price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.calendar import parse_race_time
from formbook.functions.probability import valid_odds
from formbook.operators.groups import apply_per_group
from formbook.operators.joins import lookup
from formbook.racing.market import QUOTE_ORDER, remove_margin
from formbook.racing.result_store import MESSAGE_HEADER, ResultStore
from formbook.schema import RUNNER_KEY, RUNNER_KEY_FIELDS, TABLE_FIELDS
from formbook.sources.keyed_table import KeyedTable
from formbook.sources.tables import DataSource, stream_table
from formbook.sources.versions import output_folder
from formbook.streaming.follow import FILES_PER_BATCH, run_foreach_batch

_QUOTE_FIELDS = TABLE_FIELDS["price_quotes"]
_FAIR_FIELDS = {
    **RUNNER_KEY_FIELDS,
    "quote_id": "bigint",
    "overround": "double",
    "market_prob": "double",
    "fair_odds": "double",
}
_DRIFT_FIELDS = {
    **RUNNER_KEY_FIELDS,
    "starting_price": "double",
    "quote_count": "bigint",
    "first_odds": "double",
    "last_odds": "double",
    "price_ratio": "double",
}


def stream_fair_odds(
    spark: SparkSession,
    data: DataSource,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``live_fair_odds`` as quotes arrive, recomputing the whole race when any of its prices changes."""
    output_dir = output_folder(spark, output)
    latest_quotes_table = KeyedTable(
        spark, f"{output_dir}/current_quotes", _QUOTE_FIELDS, RUNNER_KEY
    )
    fair_odds_table = KeyedTable(
        spark, f"{output_dir}/live_fair_odds", _FAIR_FIELDS, RUNNER_KEY
    )

    def process_batch(quotes_df: DataFrame, batch_id: int) -> None:
        updated_quotes_df = latest_quotes_table.keep_latest(
            batch_id, quotes_df, QUOTE_ORDER
        )
        fair_odds_table.commit(
            batch_id,
            apply_per_group(
                latest_quotes_table.read(only=updated_quotes_df.select("race_id")),
                ["race_id"],
                remove_margin("odds"),
            ),
        )

    run_foreach_batch(
        stream_table(spark, data, "price_quotes", files_per_batch),
        process_batch,
        output_dir,
        every,
    )
    return fair_odds_table.read()


def stream_quote_vs_start(
    spark: SparkSession,
    data: DataSource,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join quotes with results to measure how well pre-race odds approximate the starting price.

    Maintains ``price_drift``. Both streams are unioned into one query, and a runner is recomputed
    whenever either stream updates it, so arrival order across the streams does not matter.
    """
    output_dir = output_folder(spark, output)
    columns = (*RUNNER_KEY, "race_time", "starting_price")
    result_store = ResultStore(spark, f"{output_dir}/deciding_messages", columns)
    quotes_table = KeyedTable(
        spark, f"{output_dir}/usable_quotes", _QUOTE_FIELDS, (*RUNNER_KEY, "quote_id")
    )
    drift_table = KeyedTable(
        spark, f"{output_dir}/price_drift", _DRIFT_FIELDS, RUNNER_KEY
    )

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        updated_results_df = result_store.apply(
            events_df.where(F.isnotnull("message_id")), batch_id
        )
        updated_quotes_df = quotes_table.commit(
            batch_id,
            events_df.where(F.col("odds") > 0).select(*_QUOTE_FIELDS).distinct(),
        )
        affected_keys_df = updated_results_df.select(*RUNNER_KEY).unionByName(
            updated_quotes_df.select(*RUNNER_KEY)
        )
        drift_df = _price_drift(
            result_store.table.read(only=affected_keys_df),
            quotes_table.read(only=affected_keys_df),
        )
        drift_table.commit(
            batch_id,
            drift_df,
            delete_if=F.col("withdrawn") | F.isnull(valid_odds("starting_price")),
        )

    messages_df = stream_table(
        spark, data, "result_feed", files_per_batch, (*MESSAGE_HEADER, *columns)
    )
    events_df = stream_table(spark, data, "price_quotes", files_per_batch).unionByName(
        messages_df, allowMissingColumns=True
    )
    run_foreach_batch(events_df, process_batch, output_dir, every)
    return drift_table.read()


def _price_drift(runners_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    start_times_df = runners_df.select(*RUNNER_KEY, parse_race_time().alias("start"))
    pre_race_quotes_df = lookup(quotes_df, start_times_df, RUNNER_KEY).where(
        F.col("quoted_at") <= F.col("start")
    )
    quote_summary_df = pre_race_quotes_df.groupBy(*RUNNER_KEY).agg(
        F.count("*").alias("quote_count"),
        F.min_by("odds", F.struct(*QUOTE_ORDER)).alias("first_odds"),
        F.max_by("odds", F.struct(*QUOTE_ORDER)).alias("last_odds"),
    )
    return runners_df.join(quote_summary_df, list(RUNNER_KEY), "left").withColumns(
        {
            "quote_count": F.zeroifnull("quote_count"),
            "price_ratio": F.col("starting_price") / F.col("last_odds"),
        }
    )
