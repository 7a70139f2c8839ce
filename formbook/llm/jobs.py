"""One job per corpus operator, with production settings.

``data`` is the source of the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables. The jobs return
digests instead of texts and token ids to keep their results small and easy to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm import bpe
from formbook.llm.decontamination import flag_contamination
from formbook.llm.inputs import (
    RANKS_FILE,
    TOKENIZER_FILE,
    read_corpus_table,
    read_documents,
    tokenizer_path,
)
from formbook.llm.lm_scoring import score_documents, train_language_model
from formbook.llm.quality import evaluate_quality, train_quality_model
from formbook.llm.simhash import find_near_duplicate_groups
from formbook.llm.substring_dedup import remove_repeated_passages
from formbook.llm.suffix_dedup import remove_repeated_bytes
from formbook.llm.token_store import index_token_store, write_token_store
from formbook.llm.toxicity import score_toxicity, train_toxicity_model
from formbook.llm.url_filter import ALLOW, BLOCK, filter_urls
from formbook.sources.small import create_small_table
from formbook.sources.tables import DataSource
from formbook.sources.versions import new_version_path, output_folder

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
EOS_TOKEN_ID = 2


def url_verdicts(
    spark: SparkSession, data: DataSource, rules: Sequence[Sequence[str]] = URL_RULES
) -> DataFrame:
    """Allow or block each page using the longest rule matching its URL. Unmatched pages are allowed."""
    rules_df = create_small_table(
        spark, rules, "host string, path string, verdict string"
    )
    verdicts_df = filter_urls(read_corpus_table(spark, data, "pages"), rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def simhash_groups(
    spark: SparkSession, data: DataSource, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_documents(spark, data), shingle_words, max_distance
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(
    spark: SparkSession, data: DataSource, window_words: int = 13
) -> DataFrame:
    """Remove word sequences that appear in an earlier document, and return per-document counts and digests."""
    deduped_df = remove_repeated_passages(read_documents(spark, data), window_words)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score every document with a context-mixing model trained on a 90% split of the corpus."""
    docs = read_documents(spark, data)
    held_out = _assign_fold(10) == 0
    scores_df = score_documents(docs, train_language_model(docs.where(~held_out)))
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.columns[1:]
    )


def token_files(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as ORC files of token ids, and return a document index read back from those files."""
    path = new_version_path(spark, f"{output_folder(spark, output)}/tokens")
    docs = read_corpus_table(spark, data, "documents")
    write_token_store(
        docs, path, tokenizer_path(TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID
    )
    return index_token_store(spark, path)


def bpe_round_trip(
    spark: SparkSession, data: DataSource, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as byte-level BPE ids and decode them again."""
    vocabulary = bpe.Vocabulary.from_file(tokenizer_path(RANKS_FILE, tokenizer_dir))
    return bpe.encode(
        read_documents(spark, data), vocabulary, packed=True, round_trip=True
    ).select(
        "doc_id",
        F.expr("LENGTH(token_ids) DIV 4 AS n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Keep or reject each document using count-based heuristics and a classifier trained on the quality labels."""
    model = train_quality_model(
        *(read_corpus_table(spark, data, table) for table in ("documents", "labels"))
    )
    return evaluate_quality(read_documents(spark, data), model).drop("text")


def repeated_bytes(
    spark: SparkSession, data: DataSource, min_bytes: int = 200
) -> DataFrame:
    """Remove long byte sequences that occur more than once, and return per-document counts and digests."""
    deduped_df = remove_repeated_bytes(read_documents(spark, data), min_bytes)
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and minimum edit distance."""
    flagged_df = flag_contamination(
        read_documents(spark, data), read_corpus_table(spark, data, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "n_items", "min_edits")


def toxicity_scores(
    spark: SparkSession, data: DataSource, threshold: float = 0.7
) -> DataFrame:
    """Score every document for toxicity with a model trained on a two-thirds split of the labels."""
    held_out = _assign_fold(3) == 1
    train_labels = read_corpus_table(spark, data, "labels").where(~held_out)
    model = train_toxicity_model(
        read_corpus_table(spark, data, "documents"), train_labels
    )
    scores_df = score_toxicity(read_documents(spark, data), model, threshold)
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
