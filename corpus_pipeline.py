"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its result is materialised before the next stage reads it. Run with ``python corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm import bpe
from formbook.llm.decontamination import drop_contaminated
from formbook.llm.frames import repartition_if_small, store
from formbook.llm.inputs import RANKS_FILE, read_corpus_table, tokenizer_path
from formbook.llm.quality import drop_low_quality, train_quality_model
from formbook.llm.simhash import drop_near_duplicates
from formbook.llm.substring_dedup import remove_repeated_passages
from formbook.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the heuristic rules or the quality classifier, including null and empty texts.

    The classifier is trained on the labelled rows of the input tables. Without labels, only the rules apply.
    """
    model = train_quality_model(
        *(read_corpus_table(spark, sf_dir, table) for table in ("documents", "labels"))
    )
    return drop_low_quality(repartition_if_small(docs), model)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per SimHash cluster. Null ids are dropped."""
    return drop_near_duplicates(
        repartition_if_small(docs), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document, and drop documents whose words are all removed.

    ``n_chars`` is recomputed for modified texts. Other rows are unchanged, including those with null text.
    """
    nested_df = repartition_if_small(docs).select(F.struct("*").alias("row"))
    deduped_df = remove_repeated_passages(
        nested_df, window_words=13, id_column="row.doc_id", text_column="row.text"
    )
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        deduped_df.where("n_removed = 0 OR n_removed < n_words")
        .select(
            F.when(F.col("n_removed") > 0, updated_row)
            .otherwise(F.col("row"))
            .alias("row")
        )
        .select("row.*")
    )


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text. Null and empty texts are kept."""
    return drop_contaminated(
        repartition_if_small(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and byte-level BPE ``token_ids`` per row. Null or empty text has no tokens."""
    encoded_df = bpe.encode(
        repartition_if_small(docs.select("doc_id", "text")),
        bpe.Vocabulary.from_file(tokenizer_path(RANKS_FILE)),
    )
    return encoded_df.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables",
        help="the folder holding documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
