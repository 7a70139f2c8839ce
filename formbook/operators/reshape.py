"""Reshaping helpers, mainly for unpivoting to long format so that one aggregation covers many columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.numeric import ColumnOrName, column

_MAX_CODEGEN_ARRAY_SIZE = 24


def explode_with_position(
    df: DataFrame,
    array: ColumnOrName,
    *id_cols: str,
    place: str = "index",
    value: str = "value",
) -> DataFrame:
    """Explode a non-empty ``array`` into one row per element, with its position and ``id_cols``.

    The separate projection gives the loop its own generated method, small enough for the JVM to
    JIT-compile. ``posexplode_outer`` stops Spark from rebuilding the array to check whether it is empty.
    """
    arrays_df = df.select(*id_cols, column(array).alias("_array"))
    return arrays_df.select(*id_cols, F.posexplode_outer("_array").alias(place, value))


def unpivot_columns(
    df: DataFrame, columns: Iterable[ColumnOrName], data_type: str, *id_cols: str
) -> DataFrame:
    """Cast ``columns`` to ``data_type`` and unpivot to ``(index, value)`` rows, indexed by position in ``columns``."""
    return explode_with_position(df, typed_array(columns, data_type), *id_cols)


def unpivot_numeric(
    df: DataFrame, columns: Iterable[ColumnOrName], *id_cols: str
) -> DataFrame:
    return unpivot_columns(df, columns, "double", *id_cols).where(F.isnotnull("value"))


def unpivot_text(
    df: DataFrame, columns: Iterable[ColumnOrName], *id_cols: str
) -> DataFrame:
    return unpivot_columns(df, columns, "string", *id_cols).where(F.isnotnull("value"))


def typed_array(columns: Iterable[ColumnOrName], data_type: str) -> Column:
    elements = [column(col).cast(data_type) for col in columns]
    return (
        exclude_from_codegen(F.array(*elements))
        if len(elements) > _MAX_CODEGEN_ARRAY_SIZE
        else F.array(*elements)
    )


def exclude_from_codegen(array: Column) -> Column:
    """Wrap ``array`` in an identity transform to exclude its projection from whole-stage codegen.

    The JVM does not JIT-compile methods over 8,000 bytes, so one wide projection can slow a stage tenfold.
    """
    return F.transform(array, lambda value: value)


def name_at(names: Sequence[str], index: ColumnOrName = "index") -> Column:
    """Look up the name at ``index``. Apply after aggregating, since integers are cheaper to shuffle."""
    return F.get(F.lit(list(names)).cast("array<string>"), column(index).cast("int"))


def drop_null_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.where(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns or df.columns)
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition an input with few partitions across all cores, for work that costs far more than the scan."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
