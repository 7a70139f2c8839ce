"""Table readers and tokenizer paths for the corpus jobs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from formbook.llm.frames import repartition_if_small
from formbook.sources.tables import DataSource, resolve_table_source

TABLES = ("documents", "labels", "benchmark", "pages")
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data: DataSource, table_name: str
) -> DataFrame:
    source = resolve_table_source(data, table_name)
    return source if isinstance(source, DataFrame) else spark.read.parquet(source)


def read_documents(spark: SparkSession, data: DataSource) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data, "documents").select("doc_id", "text")
    )


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
