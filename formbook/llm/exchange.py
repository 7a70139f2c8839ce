"""Batched shuffle for large numbers of small records, such as one per word of a corpus.

As individual Spark rows, their header and serialisation overhead would be several times the corpus size.
Instead, each task packs its records for each destination into one compressed row, which Spark shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formbook.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    runs,
    to_binary_array,
)
from formbook.llm.frames import (
    Columns,
    PartitionFunc,
    map_blocks,
    get_shuffle_partitions,
    to_record_batch,
)

ROUTE_COLUMN = "route"
MOST_DESTINATIONS = 512
"""Maximum fan-out per task. With more partitions, the shuffle runs in multiple stages to keep packed batches large."""

_PACK_SCHEMA = "destination int, records int, pack binary"
_BUFFER_BYTES = 16 * 2**20


def partition_count(rows: DataFrame, total_size: int, size_per_partition: int) -> int:
    """Return the number of partitions needed for ``total_size``, and at least the session's shuffle partition count."""
    return max(get_shuffle_partitions(rows), math.ceil(total_size / size_per_partition))


def shuffle_records(
    rows: DataFrame,
    map_func: PartitionFunc,
    record_schema: str,
    num_partitions: int,
    sort_func: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> ShuffledRecords:
    """Shuffle the records that ``map_func`` produces from ``rows``.

    ``record_schema`` is their DDL schema, limited to non-null integer and binary columns. ``map_func`` must
    also yield ``route``, the destination partition id. ``sort_func`` optionally reorders a task's buffered
    records; that order is preserved within each packed batch.
    """
    schema = to_arrow_schema(
        StructType.fromDDL(f"{ROUTE_COLUMN} int, {record_schema}"),
        prefers_large_types=True,
    )
    strides = [1]
    while strides[0] * MOST_DESTINATIONS < num_partitions:
        strides.insert(0, strides[0] * MOST_DESTINATIONS)

    def build_stage(func: PartitionFunc, stride: int) -> PartitionFunc:
        def pack_by_destination(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for records in rebatch(
                to_record_batch(columns, schema) for columns in func(blocks)
            ):
                yield _pack_by_destination(
                    sort_func(records) if sort_func else records, stride
                )

        return pack_by_destination

    for stride in strides:
        packed_df = map_blocks(rows, build_stage(map_func, stride), _PACK_SCHEMA)
        rows = packed_df.repartitionById(
            math.ceil(num_partitions / stride), "destination"
        )
        map_func = _wrap_with_deserializer(iter, schema)
    return ShuffledRecords(rows, schema, num_partitions)


class ShuffledRecords(NamedTuple):
    """Packed shuffle output. Each ``func`` receives all records in a partition, one unpacked batch at a time."""

    packs: DataFrame
    schema: pa.Schema
    partitions: int

    def map(self, func: PartitionFunc, output_schema: str) -> DataFrame:
        return map_blocks(
            self.packs, _wrap_with_deserializer(func, self.schema), output_schema
        )

    def forward(self, func: PartitionFunc, record_schema: str) -> ShuffledRecords:
        """Apply ``func`` and shuffle its output, without passing the records through the JVM as individual rows."""
        return shuffle_records(
            self.packs,
            _wrap_with_deserializer(func, self.schema),
            record_schema,
            self.partitions,
        )


def rebatch(
    batches: Iterator[pa.RecordBatch], size: int = _BUFFER_BYTES
) -> Iterator[pa.RecordBatch]:
    """Coalesce the input into non-empty batches of about ``size`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def gather_columns(batches: Iterator[pa.RecordBatch], *names: str) -> list[np.ndarray]:
    """Collect the named integer columns of an entire partition into NumPy arrays."""
    column_chunks: list[list[np.ndarray]] = [[] for _ in names]
    for batch in batches:
        for chunks, name in zip(column_chunks, names):
            chunks.append(batch[name].to_numpy())
    return [
        np.concatenate(column_chunks.pop(0) or [np.zeros(0, np.int64)]) for _ in names
    ]


def _wrap_with_deserializer(func: PartitionFunc, schema: pa.Schema) -> PartitionFunc:
    def unpack(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            for count, pack in zip(block["records"].to_pylist(), block["pack"]):
                yield _deserialize_batch(pack.as_buffer(), count, schema)

    return lambda blocks: func(unpack(blocks))


def _pack_by_destination(records: pa.RecordBatch, stride: int) -> Columns:
    destinations = records[ROUTE_COLUMN].to_numpy() // stride
    # A task's destinations span a small contiguous range, so use 16-bit keys to get NumPy's radix sort.
    order = np.argsort(
        (destinations - destinations.min()).astype(np.uint16), kind="stable"
    )
    starts, counts = runs(destinations[order])
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        _serialize_batch(records.take(order[start : start + count]), compressor)
        for start, count in zip(starts, counts)
    ]
    return {
        "destination": destinations[order[starts]],
        "records": counts,
        "pack": pa.array(payloads, pa.binary()),
    }


def _serialize_batch(
    records: pa.RecordBatch, compressor: zstandard.ZstdCompressor
) -> bytes:
    buffers = []
    for column in records.columns:
        if pa.types.is_integer(column.type):
            values = column.to_numpy()
            buffers.append(
                _shuffle_bytes(np.diff(values, prepend=values.dtype.type(0)))
            )
        else:
            data, offsets = from_binary_array(column)
            buffers += [_shuffle_bytes(np.diff(offsets)), data]
    return compressor.compress(b"".join(buffers))


def _shuffle_bytes(values: np.ndarray) -> bytes:
    """Transpose values into byte planes, so small integers produce long, compressible runs of zeros."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _deserialize_batch(
    pack: pa.Buffer, count: int, schema: pa.Schema
) -> pa.RecordBatch:
    remaining = np.frombuffer(zstandard.decompress(pack), np.uint8)
    columns = []
    for field in schema:
        is_integer = pa.types.is_integer(field.type)
        dtype = np.dtype(field.type.to_pandas_dtype() if is_integer else np.int64)
        byte_planes = remaining[: count * dtype.itemsize]
        remaining = remaining[count * dtype.itemsize :]
        values = (
            np.ascontiguousarray(byte_planes.reshape(-1, count).T).view(dtype).ravel()
        )
        if is_integer:
            columns.append(pa.array(np.cumsum(values, dtype=dtype)))
        else:
            offsets = lengths_to_offsets(values)
            columns.append(to_binary_array(remaining[: offsets[-1]], offsets))
            remaining = remaining[offsets[-1] :]
    return pa.record_batch(columns, schema)
