"""Spark utilities shared by the text operators."""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formbook.llm.texts import BLOCK_BYTES, block_slices
from formbook.sources.small import sized
from formbook.sources.workspace import materialize

Columns = Mapping[str, np.ndarray | pa.Array]
PartitionFunc = Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]]
"""A function that consumes a partition's record batches and yields named output columns."""

DOCUMENT_KEY = ("doc", "tag")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPLIT_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 2**18


def with_computed_columns(
    df: DataFrame,
    func: PartitionFunc,
    output_schema: str,
    block_bytes: int = BLOCK_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add the columns in the DDL string ``output_schema``, computed by ``func`` from ``inputs``, one row per input row.

    Only ``inputs`` are sent to the Python workers. An input named ``text`` determines the block boundaries.
    """
    spark_schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(spark_schema)
    result_column = temp_column_name()
    _set_default_arrow_batch_size(df)

    def annotate_blocks(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in func(
            _iter_blocks(map(pa.RecordBatch.from_struct_array, structs), block_bytes)
        ):
            yield to_record_batch(columns, arrow_schema).to_struct_array()
        _release_unused_memory()

    # Marked non-deterministic only to stop a filter on the result from evaluating the UDF twice.
    annotate_udf = F.arrow_udf(annotate_blocks, spark_schema).asNondeterministic()
    result_df = df.withColumn(
        result_column,
        annotate_udf(F.struct(*(value.alias(name) for name, value in inputs.items()))),
    )
    return result_df.withColumns(
        {name: F.col(result_column)[name] for name in spark_schema.names}
    ).drop(result_column)


def map_blocks(
    df: DataFrame,
    func: PartitionFunc,
    output_schema: str | StructType,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition and return its output as a DataFrame with ``output_schema``."""
    spark_schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(spark_schema)
    _set_default_arrow_batch_size(df)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_blocks(batches, block_bytes)):
            yield to_record_batch(columns, arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(map_partition, spark_schema)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [columns[name] for name in schema.names], names=schema.names
    ).cast(schema)


def numbers(block: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [block[name].to_numpy(zero_copy_only=False) for name in names]


def utf8_bytes(text_column: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))


def sanitize_text(text_column: str) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD and nulls with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(text_column).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Repartition ``docs`` if it is too small to produce one file split per core; otherwise return it unchanged."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if estimated_bytes >= num_cores * _SPLIT_BYTES:
        return docs
    return docs.repartition(
        min(num_cores, 1 + estimated_bytes // _MIN_TASK_BYTES), id_column
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` to shared storage so it survives executor loss, and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc``, ``tag`` and ``text`` for non-null ids. ``tag`` is a hash that distinguishes texts sharing an id."""
    doc_id, text_hash = _document_key(id_column, text_column)
    return docs.where(doc_id.isNotNull()).select(
        doc_id.alias("doc"),
        text_hash.alias("tag"),
        utf8_bytes(text_column).alias("text"),
    )


def sort_by_document_key(texts: DataFrame) -> DataFrame:
    """Sort each partition by document key, for tasks whose output depends on which texts share a block.

    A task retried after executor loss must produce the same output, as some readers have consumed the first attempt.
    """
    return texts.sortWithinPartitions(*DOCUMENT_KEY)


def join_by_document(
    docs: DataFrame,
    items: DataFrame,
    output_column: str,
    id_column: str,
    text_column: str,
    may_be_few: bool = False,
) -> DataFrame:
    """Left join ``items``, keyed as in :func:`select_keyed_texts`, as an array of structs per document (null if none).

    If ``may_be_few`` is set, the items are sized first and broadcast if small enough, to avoid shuffling ``docs``.
    """
    join_keys = [temp_column_name() for _ in DOCUMENT_KEY]
    value_columns = [column for column in items.columns if column not in DOCUMENT_KEY]
    grouped_items = (
        items.groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct(*value_columns)))
        .toDF(*join_keys, output_column)
    )
    join_condition = [
        doc_key == F.col(key)
        for doc_key, key in zip(_document_key(id_column, text_column), join_keys)
    ]
    grouped_items, is_small = (
        sized(grouped_items) if may_be_few else (grouped_items, False)
    )
    # A shuffle hash join built on the narrow side avoids sorting the texts.
    return docs.join(
        grouped_items if is_small else grouped_items.hint("shuffle_hash"),
        join_condition,
        "left",
    ).drop(*join_keys)


def _document_key(id_column: str, text_column: str) -> tuple[Column, Column]:
    return F.col(id_column).cast("long"), F.hash(utf8_bytes(text_column))


def _set_default_arrow_batch_size(df: DataFrame) -> None:
    """Cap the Arrow batch size unless already configured, since each task holds several off-heap copies of a batch."""
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, "8000000")


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if "text" in batch.schema.names:
            yield from (
                batch[block_slice]
                for block_slice in block_slices(batch["text"], block_bytes)
            )
        elif len(batch):
            yield batch
