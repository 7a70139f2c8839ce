"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs malformed quoting and accepts ``1d`` or ``Infinity`` as numbers. These
expressions reject such input so that loaders can detect and quarantine the affected lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.numeric import ColumnOrName, column, finite_or_null

MISSING_MARKERS = ("", "NA", "NaN", "null")

# Possessive quantifiers prevent recursion in the regex engine, regardless of field length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields, returning null if its quoting is malformed."""
    line = column(line)
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(quoted_fields, _unquote)
    )


def null_if_missing(field: Column) -> Column:
    return F.when(~field.isin(*MISSING_MARKERS), field)


def parse_number(
    field: ColumnOrName, data_type: str, allow_zero_fraction: bool = False
) -> Column:
    """Parse the field as a finite number of type ``data_type``, returning null if it is invalid."""
    field = column(field)
    if data_type == "double":
        return F.when(
            field.rlike(_DECIMAL_PATTERN), finite_or_null(field.try_cast(data_type))
        )
    if allow_zero_fraction:
        field = F.regexp_replace(field, r"\.0+\z", "")
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
