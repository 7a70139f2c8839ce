"""DuckDB reference queries for the history jobs."""

from formbook.plans.shared_sql import LATEST_MESSAGES, RESULTS, RUNNERS, format_each
from formbook.schema import PRE_RACE_FIELDS, RUNNER_FIELDS

_RUNNER_COLUMNS = ", ".join(RUNNER_FIELDS)
_REQUIRED_COLUMNS = (*PRE_RACE_FIELDS, "finish_position")

COMPLETE_ROWS = f"(SELECT * FROM {RESULTS} WHERE {format_each('{0} IS NOT NULL', _REQUIRED_COLUMNS, ' AND ')})"

CLEAN_LABELLED_ROWS = (
    f"SELECT row_id, {', '.join(_REQUIRED_COLUMNS)}, target FROM {COMPLETE_ROWS}"
)

VALIDATE_RACES = f"""
SELECT *, row_count = horse_count AND winners >= 1 AND NOT mixed_details
          AND bad_times + bad_prices + bad_field_sizes + bad_nmfp = 0 AS is_clean
FROM (
    SELECT race_id, count(*) AS row_count, count(DISTINCT horse) AS horse_count,
           count(DISTINCT horse) FILTER (variants > 1) AS conflicting_horses,
           count(DISTINCT horse) FILTER (target = 1) AS winners,
           count(*) FILTER (race_time_parsed IS NULL) AS bad_times,
           count(*) FILTER (starting_price IS NULL OR starting_price <= 0) AS bad_prices,
           count(*) FILTER (runners IS DISTINCT FROM horses) AS bad_field_sizes,
           count(*) FILTER (runners > 0 AND abs(nmfp - (1 - finish_position / runners)) > 0.001) AS bad_nmfp,
           count(DISTINCT row(race_time, course, going, distance_yards)) > 1 AS mixed_details
    FROM {RESULTS}
    JOIN (SELECT race_id, count(DISTINCT horse) AS horses FROM race_results GROUP BY 1) USING (race_id)
    JOIN (SELECT race_id, horse, count(*) AS variants FROM (SELECT DISTINCT {_RUNNER_COLUMNS} FROM {RESULTS})
          GROUP BY 1, 2) USING (race_id, horse)
    GROUP BY race_id)"""

FORM_LEAKAGE_AUDIT = f"""
SELECT year(race_time_parsed)::INT AS race_year, count(*) AS runs, count(next_race) AS followed_runs,
       count(*) FILTER (revealed) AS revealed_runs, count(*) FILTER (target = 1) AS wins,
       count(*) FILTER (revealed AND target = 1) AS revealed_wins, revealed_runs / runs AS revealed_share
FROM (SELECT *, lead(race_id) OVER career AS next_race, abs(nmfp - lead(nmfplto) OVER career) <= 1e-6 AS revealed
      FROM {RUNNERS} WHERE race_time_parsed IS NOT NULL
      WINDOW career AS (PARTITION BY horse ORDER BY race_time_parsed, race_id))
GROUP BY 1"""

SORT_HORSE_HISTORIES = f"""
SELECT row_id, horse, race_time_parsed,
       row_number() OVER (ORDER BY horse, race_time_parsed NULLS LAST, race_id, row_id) AS sort_number,
       row_number() OVER (PARTITION BY horse ORDER BY race_time_parsed NULLS LAST, race_id, row_id) AS run_number
FROM {RESULTS}"""

_CURRENT_RESULTS = f"""(
    SELECT * FROM {LATEST_MESSAGES} WHERE NOT withdrawn
    UNION ALL BY NAME SELECT * FROM {RUNNERS} ANTI JOIN result_feed USING (race_id, horse))"""

UPSERT_RESULTS = f"SELECT {_RUNNER_COLUMNS}, message_id FROM {_CURRENT_RESULTS}"

REFRESH_HORSE_PROFILES = f"""
SELECT horse, band AS distance_category, count(*) AS runs, avg(nmfplto) AS mean_form,
       horse IN (SELECT horse FROM result_feed) AS is_touched
FROM {_CURRENT_RESULTS} WHERE band IS NOT NULL GROUP BY horse, band"""
