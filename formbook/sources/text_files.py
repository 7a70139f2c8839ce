"""Batch and streaming readers that load directories of text files as DataFrames of numbered lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from formbook.operators.joins import lookup
from formbook.operators.ordering import number_rows
from formbook.sources.small import broadcast_if_small
from formbook.sources.versions import absolute_path
from formbook.sources.workspace import checkpoint

BYTE_ORDER_MARK = "\ufeff"

_COMPRESSED = r"\.(bz2|deflate|gz|lz4|snappy|zst)\z"
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def read_lines(
    spark: SparkSession, input_dir: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read all files under ``input_dir``, or those listed in ``only``, and apply :func:`number_lines`."""
    text_df = spark.read.text(input_dir, **_TEXT_OPTIONS)
    return number_lines(
        _with_block_metadata(
            (
                text_df
                if only is None
                else text_df.where(relative_file_path(spark, input_dir).isin(only))
            ),
            input_dir,
        )
    )


def file_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``file_name`` and ``file_size`` for each file under ``input_dir`` without reading its contents."""
    files_df = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        relative_file_path(spark, input_dir).alias("file_name"),
        F.col("length").alias("file_size"),
    )


def stream_blocks(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the lines of files arriving under ``input_dir``. Pass each micro-batch to :func:`number_lines`."""
    return _with_block_metadata(
        file_stream(spark, files_per_batch).text(input_dir, **_TEXT_OPTIONS), input_dir
    )


def number_lines(blocks_df: DataFrame) -> DataFrame:
    """Return ``line_id``, ``file_name``, ``line_text`` and ``file_size``, numbered in file order across input splits.

    The text reader strips a leading byte-order mark (BOM). It is restored when the line lengths fall short
    of the file size, so that the DataFrame holds the same text as the source file.
    """
    checkpointed_df = checkpoint(
        blocks_df.withColumn("place", F.monotonically_increasing_id())
    )
    numbered_df = number_rows(
        checkpointed_df, [], ["file_name", "block_start", "place"], "line_id"
    )
    bom_lines_df = (
        numbered_df.groupBy("file_name")
        .agg(
            F.min("line_id").alias("line_id"),
            (F.max("file_size") - F.sum("line_bytes")).alias("missing"),
        )
        # The BOM is three bytes, and the last line may have no trailing newline.
        .where(F.col("missing").isin(2, 3) & ~F.col("file_name").rlike(_COMPRESSED))
        .select("line_id", F.lit(BYTE_ORDER_MARK).alias("mark"))
    )
    joined_df = lookup(numbered_df, broadcast_if_small(bom_lines_df), ["line_id"])
    return joined_df.select(
        "line_id",
        "file_name",
        F.concat_ws("", "mark", "line_text").alias("line_text"),
        "file_size",
    )


def strip_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Strip the leading BOM added by spreadsheet exports, which would stop the first header name from matching."""
    return lines.withColumn(
        "line_text", F.regexp_replace("line_text", rf"\A{BYTE_ORDER_MARK}", "")
    )


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # The default maxFileAge skips files with a timestamp over a week older than the newest file's.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def relative_file_path(spark: SparkSession, input_dir: str) -> Column:
    """Return each row's source file path relative to ``input_dir``. Requires a DataFrame read directly from files."""
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return F.substring_index(
        path, f"{absolute_path(spark, input_dir).rstrip('/')}/", -1
    )


def _with_block_metadata(text_df: DataFrame, input_dir: str) -> DataFrame:
    return text_df.select(
        relative_file_path(text_df.sparkSession, input_dir).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_size").alias("file_size"),
        (F.octet_length("value") + 1).alias("line_bytes"),
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
    )
