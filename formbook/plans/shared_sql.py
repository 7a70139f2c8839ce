"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

The ``*_sql`` modules are written for clarity, not for scale, and no job runs them. The tests
compare every job's output with its reference query.
"""

from __future__ import annotations

from collections.abc import Iterable

from formbook.schema import TABLE_FIELDS


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def over(numerator: str, denominator: str) -> str:
    return f"({numerator}) / nullif({denominator}, 0)"


def mean_of_two(first: str, second: str) -> str:
    return f"coalesce(({first} + {second}) / 2, {first}, {second})"


def percentile(value: str, partition_by: str = "race_id") -> str:
    return f"""CASE WHEN {value} IS NOT NULL THEN
        (rank() OVER (PARTITION BY {partition_by} ORDER BY {value} NULLS LAST)
         + (count(*) OVER (PARTITION BY {partition_by}, {value}) - 1) / 2) / count({value}) OVER (PARTITION BY {partition_by}) END"""


def log_loss(probability: str) -> str:
    return f"-ln(greatest(pow(2, -52), CASE WHEN target = 1 THEN {probability} ELSE 1 - {probability} END))"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def stacked(template: str, names: Iterable[str]) -> str:
    return format_each(template, names, " UNION ALL ")


def _nullify_non_finite(table: str) -> str:
    double_columns = (
        name for name, dtype in TABLE_FIELDS[table].items() if dtype == "double"
    )
    return (
        f"* REPLACE ({format_each(finite_or_null('{0}') + ' AS {0}', double_columns)})"
    )


_DERIVED_COLUMNS = """
    CASE WHEN regexp_full_match(race_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
          AND race_time NOT LIKE '%/0000 %'
         THEN try_strptime(race_time, ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) END AS race_time_parsed,
    CASE WHEN distance_yards <= 0 THEN NULL WHEN distance_yards / 220 <= 6 THEN 'Sprint'
         WHEN distance_yards / 220 <= 10 THEN 'Mid' WHEN distance_yards / 220 <= 20 THEN 'Stayer' END AS band"""
_TARGET = "CASE WHEN finish_position = 1 THEN 1 ELSE 0 END AS target"

RESULTS = f"(SELECT {_nullify_non_finite('race_results')}, {_DERIVED_COLUMNS}, {_TARGET} FROM race_results)"
CARDS = (
    f"(SELECT {_nullify_non_finite('race_cards')}, {_DERIVED_COLUMNS} FROM race_cards)"
)
MESSAGES = f"(SELECT {_nullify_non_finite('result_feed')}, {_DERIVED_COLUMNS}, {_TARGET} FROM result_feed)"
QUOTES = "(SELECT DISTINCT * REPLACE (CASE WHEN isfinite(odds) AND odds > 0 THEN odds END AS odds) FROM price_quotes)"


def latest_per_runner(
    relation: str, order_by: str, keys: str = "race_id, horse"
) -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


RUNNERS = latest_per_runner(RESULTS, "row_id DESC")
LATEST_MESSAGES = latest_per_runner(MESSAGES, "sent_at DESC, message_id DESC")
FORECASTS = latest_per_runner(
    f"(SELECT {_nullify_non_finite('forecasts')} FROM forecasts)",
    "forecast_id DESC",
    "forecaster, race_id, horse",
)

SCALED_FORECASTS = f"""(
    SELECT *, {over("raw_prob", "sum(raw_prob) OVER (PARTITION BY forecaster, race_id)")} AS predicted_probability
    FROM (SELECT * REPLACE (CASE WHEN raw_prob BETWEEN 0 AND 1 THEN raw_prob END AS raw_prob) FROM {FORECASTS}))"""

MATCHED_FORECASTS = f"""(
    SELECT *, (1 / starting_price) / sum(1 / starting_price) OVER race AS market_prob,
           bool_and(predicted_probability IS NOT NULL AND target IS NOT NULL) OVER race AS is_settled,
           bool_and(starting_price IS NOT NULL) OVER race AS is_priced,
           raw_prob = max(raw_prob) OVER race AS is_top,
           row_number() OVER (race ORDER BY raw_prob DESC NULLS LAST, forecast_id) AS list_place,
           row_number() OVER (race ORDER BY starting_price, forecast_id) AS market_place
    FROM (SELECT f.*, target, going, course, jockey, trainer,
                 CASE WHEN starting_price > 0 THEN starting_price END AS starting_price
          FROM {SCALED_FORECASTS} f LEFT JOIN {RUNNERS} r USING (race_id, horse))
    WINDOW race AS (PARTITION BY forecaster, race_id))"""

COMPARABLE_FORECASTS = (
    f"(SELECT * FROM {MATCHED_FORECASTS} WHERE is_settled AND is_priced)"
)
