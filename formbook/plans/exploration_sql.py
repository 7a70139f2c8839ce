"""DuckDB reference queries for the exploration jobs that return exact results."""

from itertools import combinations_with_replacement

from formbook.features.sets import NUMERIC_EXPLORATORY_FEATURES
from formbook.plans.features_sql import exploratory_features
from formbook.plans.history_sql import COMPLETE_ROWS
from formbook.plans.shared_sql import CARDS, RESULTS, stacked
from formbook.schema import NUMERIC_INPUTS, OUTCOME_FIELDS, RUNNER_FIELDS, TEXT_INPUTS


def _deciles(values_sql: str) -> str:
    """Build SQL to bin each feature into deciles. ``values_sql`` must return ``feature``, ``value`` and ``target``."""
    return f"""
    SELECT feature, (10 * (rank() OVER (own ORDER BY value) - 1) // count(*) OVER own)::VARCHAR AS bin, target
    FROM ({values_sql}) WINDOW own AS (PARTITION BY feature)"""


def _mutual_information(binned_sql: str) -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY round(information, 9) DESC, feature)::INT AS information_rank FROM (
        SELECT feature, count(DISTINCT bin) AS bins, sum(n / total * ln(n * total / (in_bin * in_label))) AS information
        FROM (SELECT *, sum(n) OVER (PARTITION BY feature) AS total, sum(n) OVER (PARTITION BY feature, bin) AS in_bin,
                     sum(n) OVER (PARTITION BY feature, target) AS in_label
              FROM (SELECT feature, bin, target, count(*) AS n FROM ({binned_sql}) GROUP BY ALL))
        GROUP BY feature)"""


PROFILE_NUMERIC_COLUMNS = f"WITH history AS {RESULTS} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{RUNNER_FIELDS[name]}' AS data_type, count(x) AS value_count,
               count(*) - count(x) AS null_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
               quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
               max(x) AS max_value
        FROM (SELECT {name}::DOUBLE AS x FROM history)"""
    for name in (*NUMERIC_INPUTS, *OUTCOME_FIELDS)
)

PROFILE_TEXT_COLUMNS = stacked(
    """SELECT '{0}' AS column_name, count({0}) AS value_count, count(*) - count({0}) AS null_count,
              count(DISTINCT {0}) AS distinct_count, first({0} ORDER BY n DESC, {0}) AS top_value,
              nullif(max(n), 0) AS top_count
       FROM (SELECT {0}, count({0}) OVER (PARTITION BY {0}) AS n FROM race_results)""",
    TEXT_INPUTS,
)

INPUT_DRIFT = f"""
WITH runners AS (SELECT *, false AS is_new FROM {RESULTS} UNION ALL BY NAME SELECT *, true AS is_new FROM {CARDS}),
cells AS ({stacked("SELECT '{0}' AS column_name, {0}::DOUBLE AS x, is_new FROM runners", NUMERIC_INPUTS)}),
deciles AS (
    SELECT column_name, [xs[1 + (len(xs) - 1) * step // 10] FOR step IN range(1, 10)] AS ends
    FROM (SELECT column_name, list(x ORDER BY x) AS xs FROM cells WHERE NOT is_new AND x IS NOT NULL GROUP BY 1)),
counts AS (
    SELECT column_name, CASE WHEN x IS NOT NULL THEN coalesce(len([e FOR e IN ends IF x > e]), 0) END AS bin,
           count(*) FILTER (NOT is_new) AS in_past, count(*) FILTER (is_new) AS in_new
    FROM cells LEFT JOIN deciles USING (column_name) GROUP BY 1, 2),
shares AS (
    SELECT *, (2 * in_past + 1) / sum(2 * in_past + 1) OVER own AS p,
           (2 * in_new + 1) / sum(2 * in_new + 1) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY column_name))
SELECT column_name, sum(in_past * (bin IS NULL)::INT) / nullif(sum(in_past), 0) AS past_missing,
       sum(in_new * (bin IS NULL)::INT) / nullif(sum(in_new), 0) AS new_missing,
       CASE WHEN sum(in_past) > 0 AND sum(in_new) > 0 THEN sum((q - p) * ln(q / p)) END AS stability_index
FROM ({stacked("SELECT '{0}' AS column_name", NUMERIC_INPUTS)}) LEFT JOIN shares USING (column_name) GROUP BY 1"""

HISTOGRAMS = f"""
WITH history AS {RESULTS},
numbers AS (
    {stacked("SELECT '{0}' AS column_name, {0}::DOUBLE AS x FROM history WHERE {0} IS NOT NULL", NUMERIC_INPUTS)}),
ranges AS (
    SELECT column_name, min(x) - (min(x) = max(x))::INT / 2 AS lo, max(x) + (min(x) = max(x))::INT / 2 AS hi
    FROM numbers GROUP BY 1),
counts AS (
    SELECT column_name, least(29, floor(30 * (x - lo) / (hi - lo) + 1e-9)) AS bin_number, count(*) AS n
    FROM numbers JOIN ranges USING (column_name) GROUP BY 1, 2)
SELECT column_name, bin_number::INT AS bin_number, lo + bin_number * (hi - lo) / 30 AS bin_low,
       lo + (bin_number + 1) * (hi - lo) / 30 AS bin_high, coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(30)) AS bin_number FROM ranges) LEFT JOIN counts USING (column_name, bin_number)"""

MUTUAL_INFORMATION = f"WITH complete AS {COMPLETE_ROWS} " + _mutual_information(
    _deciles(
        stacked(
            "SELECT '{0}' AS feature, {0}::DOUBLE AS value, target FROM complete",
            NUMERIC_INPUTS,
        )
    )
    + " UNION ALL "
    + stacked("SELECT '{0}', {0}, target FROM complete", TEXT_INPUTS)
)

_ENGINEERED = stacked(
    "SELECT '{0}' AS feature, round(coalesce({0}, 0)::DOUBLE, 9) AS value, target FROM derived",
    NUMERIC_EXPLORATORY_FEATURES,
)

ENGINEERED_MUTUAL_INFORMATION = f"""
WITH complete AS {COMPLETE_ROWS},
derived AS (SELECT f.*, target FROM ({exploratory_features("complete")}) f JOIN complete USING (row_id))
SELECT feature, information, information_rank FROM ({_mutual_information(_deciles(_ENGINEERED))})"""

_PRODUCTS = " UNION ALL ".join(
    f"SELECT ['{left}', '{right}'] AS feature, {left}::DOUBLE * {right}::DOUBLE AS value, target FROM complete"
    for left, right in combinations_with_replacement(NUMERIC_INPUTS, 2)
)

PRODUCT_FEATURE_SEARCH = f"""
WITH complete AS {COMPLETE_ROWS}
SELECT feature[1] AS left_feature, feature[2] AS right_feature, information, information_rank
FROM ({_mutual_information(_deciles(_PRODUCTS))}) WHERE information_rank <= 20"""

HISTORY_PREVIEW = (
    f"SELECT row_id, {', '.join(RUNNER_FIELDS)} FROM {RESULTS} ORDER BY row_id LIMIT 10"
)

CLEANING_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS row_count, count(DISTINCT race_id) AS races,
               count(*) FILTER (target = 1) AS winners FROM {source}"""
    for stage, source in (("all_rows", RESULTS), ("complete_rows", COMPLETE_ROWS))
)
