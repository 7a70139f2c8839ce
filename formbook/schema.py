"""Input table schemas and the validation applied when they are read."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Fields = Mapping[str, str]
"""Mapping of column name to Spark SQL type, in table order."""

PRE_RACE_FIELDS = {
    "race_id": "bigint",
    "race_time": "string",
    "course": "string",
    "going": "string",
    "distance_label": "string",
    "distance_yards": "bigint",
    "prize": "double",
    "runners": "bigint",
    "horse": "string",
    "jockey": "string",
    "trainer": "string",
    "age": "bigint",
    "speed_previous_run": "double",
    "speed_2nd_previous_run": "double",
    "nmfplto": "double",
    "market_odds_previous_run": "double",
    "market_odds_2nd_previous_run": "double",
    "trainer_rating": "double",
    "jockey_rating": "double",
    "days_since_last_run": "double",
    "sire_rating": "double",
    "damsire_rating": "double",
    "mean_runners": "double",
}

# Known only once the race has started, so never used as model features.
OUTCOME_FIELDS = {
    "finish_position": "int",
    "starting_price": "double",
    "time_secs": "double",
    "pds_beaten": "double",
    "nmfp": "double",
}

RUNNER_FIELDS = {**PRE_RACE_FIELDS, **OUTCOME_FIELDS}

TABLE_FIELDS: Mapping[str, Fields] = {
    "race_results": {"row_id": "bigint", **RUNNER_FIELDS},
    "race_cards": {"row_id": "bigint", **PRE_RACE_FIELDS},
    "result_feed": {
        "message_id": "bigint",
        "sent_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **RUNNER_FIELDS,
    },
    "forecasts": {
        "forecast_id": "bigint",
        "forecaster": "string",
        "race_id": "bigint",
        "horse": "string",
        "raw_prob": "double",
    },
    "price_quotes": {
        "quote_id": "bigint",
        "race_id": "bigint",
        "horse": "string",
        "odds": "double",
        "quoted_at": "timestamp_ntz",
    },
    "csv_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "run_records": {"run_id": "bigint", "file_name": "string", "body": "string"},
}

RUNNER_KEY = ("race_id", "horse")
RUNNER_KEY_FIELDS = {name: RUNNER_FIELDS[name] for name in RUNNER_KEY}
ROW_KEYS = ("row_id", *RUNNER_KEY)
ID_COLUMNS = ("row_id", "race_id")
NUMERIC_INPUTS = tuple(
    name
    for name, dtype in PRE_RACE_FIELDS.items()
    if dtype != "string" and name != "race_id"
)
TEXT_INPUTS = tuple(
    name for name, dtype in PRE_RACE_FIELDS.items() if dtype == "string"
)

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_NUMERIC_TYPES = _INTEGER_TYPES | {"float", "double", "decimal"}
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": _NUMERIC_TYPES,
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when an input column is missing or incompatible with its declared type."""


def to_ddl(fields: Fields) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str = "the input"
) -> None:
    actual_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise SchemaError(f"{table_name} lacks the column(s) {', '.join(missing_cols)}")


def conform_to_schema(
    df: DataFrame, fields: Fields, table_name: str = "the input"
) -> DataFrame:
    """Validate column names and types without scanning ``df``, then select and cast ``fields``.

    NaN and infinities are converted to null here so that downstream code has a single
    representation of missing numeric values.
    """
    require_columns(df, fields, table_name)
    actual_types = _base_types(df)
    mismatches = [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in fields.items()
        if actual_types[name]
        not in {dtype.partition("(")[0], "void", *_COMPATIBLE_TYPES.get(dtype, ())}
    ]
    if mismatches:
        raise SchemaError(f"in {table_name}, {'; '.join(mismatches)}")
    return df.selectExpr(
        *(f"{_cast_expr(name, dtype)} AS `{name}`" for name, dtype in fields.items())
    )


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    return _columns_of_type(df, _NUMERIC_TYPES, set(exclude))


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    return _columns_of_type(df, {"string"}, set(exclude))


def _columns_of_type(df: DataFrame, dtypes: set[str], exclude: set[str]) -> list[str]:
    return [
        name
        for name, dtype in _base_types(df).items()
        if dtype in dtypes and name not in exclude
    ]


def _base_types(df: DataFrame) -> dict[str, str]:
    return {name: dtype.partition("(")[0] for name, dtype in df.dtypes}


def _cast_expr(name: str, dtype: str) -> str:
    expr = f"CAST(`{name}` AS {dtype})"
    return (
        f"IF(ABS({expr}) < DOUBLE('inf'), {expr}, NULL)" if dtype == "double" else expr
    )
