"""DuckDB reference SQL for the encoding jobs."""

from formbook.plans.encoding import IMPUTED_TEXT_COLUMNS, NAME_COLUMNS
from formbook.plans.shared_sql import CARDS, RESULTS, format_each, stacked
from formbook.schema import NUMERIC_INPUTS, TEXT_INPUTS

_MEDIANS = f"(SELECT {format_each('median({0}::DOUBLE) AS {0}_median', NUMERIC_INPUTS)} FROM {RESULTS})"
_IMPUTED = "coalesce({0}, {0}_median)"
_SCALE = f"CASE WHEN min({_IMPUTED}) = max({_IMPUTED}) THEN 1 ELSE stddev_pop({_IMPUTED}) END"
_MOMENTS = f"""(
    SELECT {format_each(f"avg({_IMPUTED}) AS {{0}}_mean, {_SCALE} AS {{0}}_scale", NUMERIC_INPUTS)}
    FROM {RESULTS}, {_MEDIANS})"""
_STANDARDIZED = f"coalesce(({_IMPUTED} - {{0}}_mean) / {{0}}_scale, 0)"
_MODE = "(SELECT {0} FROM race_results WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
_SORTED_CODES = """(
    SELECT {0}, row_number() OVER (ORDER BY {0}) - 1 AS {0}_code FROM race_results WHERE {0} IS NOT NULL GROUP BY 1)"""
_FIRST_SEEN_CODES = """(
    SELECT {0}, {0} AS decoded_{0}, row_number() OVER (ORDER BY min(row_id)) - 1 AS {0}_code
    FROM race_results WHERE {0} IS NOT NULL GROUP BY 1)"""

DICTIONARY_ENCODE = f"""
SELECT row_id, {format_each("coalesce({0}_code, -1) AS {0}_code", NAME_COLUMNS)}, decoded_horse
FROM race_cards {format_each(f"LEFT JOIN {_FIRST_SEEN_CODES} USING ({{0}})", NAME_COLUMNS, " ")}"""

LABEL_ENCODE = f"""
SELECT row_id, {format_each("dense_rank() OVER (ORDER BY coalesce({0}, 'nan')) - 1 AS {0}_encoded", TEXT_INPUTS)}
FROM race_results"""

ONE_HOT_ENCODE = f"""
SELECT row_id, (goings + courses)::INT AS width, going_code::INT AS going_slot,
       (goings + course_code)::INT AS course_slot,
       (going_code IS NOT NULL)::INT + (course_code IS NOT NULL)::INT AS ones
FROM race_cards {format_each(f"LEFT JOIN {_SORTED_CODES} USING ({{0}})", ["going", "course"], " ")},
     (SELECT count(DISTINCT going) AS goings, count(DISTINCT course) AS courses FROM race_results)"""

IMPUTE_MISSING = f"""
SELECT row_id, {format_each(f"coalesce({{0}}, {_MODE}) AS {{0}}", IMPUTED_TEXT_COLUMNS)},
       {format_each(_IMPUTED + " AS {0}", NUMERIC_INPUTS)}
FROM {CARDS}, {_MEDIANS}"""

STANDARDIZE_FEATURES = f"""
SELECT row_id, {format_each(_STANDARDIZED + " AS {0}", NUMERIC_INPUTS)} FROM {RESULTS}, {_MEDIANS}, {_MOMENTS}"""

ASSEMBLE_MODEL_MATRIX = f"""
WITH cards AS (SELECT * FROM {CARDS}, {_MEDIANS}, {_MOMENTS})
SELECT row_id, list_position({list(NUMERIC_INPUTS)}, feature) - 1 AS slot, feature, feature_value
FROM ({stacked(f"SELECT row_id, '{{0}}' AS feature, {_STANDARDIZED} AS feature_value FROM cards", NUMERIC_INPUTS)})
UNION ALL
SELECT row_id, ({len(NUMERIC_INPUTS)} + going_code)::INT, 'going=' || known.going,
       (cards.going IS NOT DISTINCT FROM known.going)::DOUBLE
FROM cards, {_SORTED_CODES.format("going")} known"""
