"""Tests that streaming jobs produce the same final table regardless of arrival order, batching and restarts."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from formbook.catalog import jobs
from formbook.models.win_model import WinModel
from formbook.racing.history import deduplicate_runners
from formbook.sources.keyed_table import KeyedTable
from formbook.sources.tables import read_cards
from formbook.sources.versions import list_complete_versions
from formbook.streaming.scoring import LIVE_RECIPE, stream_score_cards
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    read_rows,
    run_sql,
    discover_sql_statements,
)

NUM_CHUNKS = 3

STREAMED_TABLES = {
    "stream_latest_results": ["result_feed"],
    "stream_forecast_monitor": ["result_feed"],
    "stream_fair_odds": ["price_quotes"],
    "stream_horse_form": ["race_results"],
    "stream_quote_vs_start": ["result_feed", "price_quotes"],
}


class ChunkedStreamSource:
    """Test source that writes the shuffled rows of ``source`` to input directories, one chunk at a time."""

    def __init__(self, input_dir: Path, source: str, streamed_tables: list[str]):
        self._source = source
        self.data = {
            table: f"{source}/{table}.parquet"
            for table in ("race_results", "forecasts")
        }
        for table in streamed_tables:
            (input_dir / table).mkdir(parents=True)
            self.data[table] = str(input_dir / table)

    def deliver(self, table: str, chunk_index: int) -> None:
        rows = read_rows(self._source, table)
        random.Random(5).shuffle(rows)
        pq.write_table(
            make_arrow_table(table, rows[chunk_index::NUM_CHUNKS]),
            f"{self.data[table]}/{chunk_index}.parquet",
        )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_reference_sql_after_out_of_order_batches_and_crash(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    first_table, *other_tables = STREAMED_TABLES[name]
    stream_source = ChunkedStreamSource(
        tmp_path / "in", awkward_data, STREAMED_TABLES[name]
    )

    def run_job():
        return jobs()[name](
            spark, stream_source.data, output=tmp_path / "out", files_per_batch=1
        )

    stream_source.deliver(first_table, 0)
    run_job()

    original_commit = KeyedTable.commit

    def commit_then_crash(table, batch_id, *args, **kwargs):
        committed_df = original_commit(table, batch_id, *args, **kwargs)
        if batch_id == 1:
            raise RuntimeError("stopped after the first write of the batch")
        return committed_df

    stream_source.deliver(first_table, 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "commit", commit_then_crash)
        run_job()

    stream_source.deliver(first_table, 2)
    for table in other_tables:
        for chunk_index in range(NUM_CHUNKS):
            stream_source.deliver(table, chunk_index)
    assert_same_rows(run_job(), run_sql(awkward_data, discover_sql_statements()[name]))


def test_streaming_scores_match_batch_scores(spark, awkward_data, tmp_path):
    stream_source = ChunkedStreamSource(tmp_path / "in", awkward_data, ["race_cards"])
    output = tmp_path / "out"
    for chunk_index in range(NUM_CHUNKS):
        stream_source.deliver("race_cards", chunk_index)
        streamed_df = stream_score_cards(
            spark,
            stream_source.data,
            recipe=replace(LIVE_RECIPE, params={"trees": 5}),
            output=output,
        )
    assert len(list_complete_versions(spark, f"{output}/model")) == 1
    batch_df = WinModel.load(spark, f"{output}/model").predict(
        deduplicate_runners(read_cards(spark, awkward_data))
    )
    assert_same_rows(streamed_df, batch_df.select(*streamed_df.columns))
