"""Helpers for tables that fit in driver memory, such as fitted statistics, parameters and metrics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from formbook.sources.workspace import checkpoint

MAX_BROADCAST_ROWS = 20_000
MAX_BROADCAST_BYTES = 8 * 2**20


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows. Using Arrow gives Spark size statistics and avoids a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising an error instead of truncating if there are more than ``limit``."""
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return collected_rows


class SizedTable(NamedTuple):
    """A materialized DataFrame, with a broadcast hint if ``is_small`` is true."""

    rows: DataFrame
    is_small: bool


def broadcast_if_small(table: DataFrame) -> DataFrame:
    return sized(table).rows


def sized(table: DataFrame) -> SizedTable:
    """Materialize ``table`` once and estimate its size to decide whether to broadcast it.

    Otherwise, Spark only learns the size of an aggregate after it has started shuffling the large
    side of the join.
    """
    materialized_df = table if table.isLocal() else checkpoint(table)
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in materialized_df.schema),
        F.lit(0).cast("bigint"),
    )
    row_sizes = (
        materialized_df.select(row_bytes)
        .limit(MAX_BROADCAST_ROWS + 1)
        .toArrow()
        .column(0)
        .to_numpy()
    )
    is_small = bool(
        len(row_sizes) <= MAX_BROADCAST_ROWS and row_sizes.sum() <= MAX_BROADCAST_BYTES
    )
    return SizedTable(
        F.broadcast(materialized_df) if is_small else materialized_df, is_small
    )


def _estimate_field_bytes(field: StructField) -> Column:
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(col)) + 8
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return 4 * F.zeroifnull(F.octet_length(col.cast("string")))
    return F.lit(8)
