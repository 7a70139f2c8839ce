from __future__ import annotations

import runpy
import sys

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from formbook.llm import bpe, jobs, jobs_sql
from formbook.llm.frames import store
from formbook.llm.inputs import RANKS_FILE, TABLES, read_corpus_table, tokenizer_path
from formbook.sources.small import create_small_table
from formbook.sources.versions import load_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

QUOTE = generate_text(-1.5, 40)


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "documents": documents(spark, []),
        "labels": create_small_table(spark, [], "doc_id long, quality int"),
        "benchmark": create_small_table(
            spark, [(0, QUOTE)], "item_id long, text string"
        ),
    }


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.url_verdicts, jobs_sql.URL_VERDICTS_SQL),
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["urls", "passages"],
)
def test_jobs_match_reference_sql(spark, medium_data, job, sql):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{medium_data}/{table}.parquet").create_view(table)
        assert to_sorted_tuples(job(spark, medium_data).collect()) == to_sorted_tuples(
            conn.sql(sql).fetchall()
        )


def test_pipeline_applies_every_stage(spark, tables):
    first_text = generate_text(1, 900)
    second_text = generate_text(2, 300)
    passage = generate_text(3, 60)
    texts = {
        1: f"{first_text}\n{passage}",
        2: "too short",
        3: f"{first_text}  {passage}".replace("a", "A"),
        4: f"{passage} {second_text}\n",
        5: f"{generate_text(4, 200)} {QUOTE}",
        6: passage,
        7: None,
    }
    result_df = corpus_pipeline.run(
        spark, tables | {"documents": documents(spark, texts.items())}
    )
    decoded_df = bpe.decode(
        result_df, bpe.Vocabulary.from_file(tokenizer_path(RANKS_FILE))
    )
    assert collect_by_id(decoded_df, "decoded") == {
        1: texts[1].encode(),
        4: f"{second_text}\n".encode(),
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_preserves_columns(
    spark, tables, name, stage
):
    text = generate_text(5, 100)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (21, f"{text} {generate_text(6, 170_000)}"),
        (None, generate_text(7, 100)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    result_df = store(stage(spark, docs_df, tables), name)
    # The three texts without words are one SimHash group.
    expected_counts = {"quality_rules": 4, "simhash_near_dedup": len(rows) - 4}
    assert result_df.count() == expected_counts.get(name, len(rows))
    if name != "bpe_encoding":
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.where("NOT n_chars <=> LENGTH(text)").isEmpty()
        assert_conflicting_columns_preserved(result_df)


def test_pipeline_retains_most_high_quality_and_few_low_quality_documents(
    spark, medium_data
):
    retained_df = corpus_pipeline.run(spark, medium_data).select(
        "doc_id", F.lit(1).alias("kept")
    )
    labelled_df = read_corpus_table(spark, medium_data, "labels").join(
        retained_df, "doc_id", "left"
    )
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.zeroifnull("kept"))).collect()
    )
    assert retention_rates[1] > 0.8 and retention_rates[0] < 0.05


def test_pipeline_handles_empty_corpus(spark, tables):
    assert corpus_pipeline.run(spark, tables).isEmpty()


def test_cli_runs_job(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(
        sys,
        "argv",
        [
            "formbook.llm",
            "url_verdicts",
            "--data",
            small_data,
            "--output",
            str(tmp_path),
        ],
    )
    runpy.run_module("formbook.llm", run_name="__main__")
    assert (
        load_table(spark, f"{tmp_path}/result").count()
        == read_corpus_table(spark, small_data, "pages").count()
    )
