"""DuckDB reference queries for the feature jobs."""

from formbook.features.sets import EXPLORATORY_FEATURES, PRODUCTION_FEATURES
from formbook.plans.shared_sql import (
    CARDS,
    RESULTS,
    RUNNERS,
    latest_per_runner,
    mean_of_two,
    over,
    percentile,
)

_SPEED = mean_of_two("speed_previous_run", "speed_2nd_previous_run")
_MOMENTUM = "(speed_previous_run - speed_2nd_previous_run)"
_DRIFT = "(market_odds_previous_run - market_odds_2nd_previous_run)"
_RACE_WINDOW = "WINDOW race AS (PARTITION BY race_id)"


def _z_score(column: str) -> str:
    stddev = f"stddev_samp({column}) OVER race"
    return f"CASE WHEN {stddev} >= 1e-9 THEN ({column} - avg({column}) OVER race) / {stddev} END"


def _calendar_features(source: str) -> str:
    return f"""
    SELECT row_id, race_time_parsed,
           hour(race_time_parsed)::INT AS race_hour, month(race_time_parsed)::INT AS race_month,
           CASE WHEN race_hour IS NULL THEN 'Unknown' WHEN race_hour < 12 THEN 'Morning'
                WHEN race_hour < 17 THEN 'Afternoon' WHEN race_hour < 21 THEN 'Evening' ELSE 'Night' END AS time_of_day,
           CASE WHEN race_month IS NULL THEN 'Unknown' WHEN race_month IN (12, 1, 2) THEN 'Winter'
                WHEN race_month <= 5 THEN 'Spring' WHEN race_month <= 8 THEN 'Summer' ELSE 'Autumn' END AS season
    FROM {source}"""


def _runner_features(source: str) -> str:
    return f"""
    SELECT row_id, distance_yards / 220 AS distance_f, band AS distance_category, {_SPEED} AS avg_speed,
           {over("distance_f", "avg_speed")} AS estimated_time, {_MOMENTUM} AS speed_momentum,
           trainer_rating * jockey_rating AS trainer_jockey_strength, {_DRIFT} AS delta_market_odds,
           {over(_DRIFT, "market_odds_2nd_previous_run")} AS pct_change_market_odds, -{_DRIFT} AS odds_momentum,
           {over("prize", "runners")} AS prize_per_runner,
           CASE WHEN days_since_last_run <= 0 THEN NULL WHEN days_since_last_run <= 14 THEN 0
                WHEN days_since_last_run <= 30 THEN 1 WHEN days_since_last_run <= 90 THEN 2
                WHEN days_since_last_run <= 365 THEN 3 END AS days_since_race_bin
    FROM {source}"""


def _race_percentiles(source: str) -> str:
    return f"""
    SELECT row_id, {percentile("jockey_rating")} AS jockey_percentile,
           {percentile("jockey_rating")} AS jockey_rating_rank, {percentile("trainer_rating")} AS trainer_percentile,
           {percentile("nmfplto")} AS nmfp_rank, {percentile(_MOMENTUM)} AS speed_momentum_percentile,
           CASE WHEN jockey_rating = max(jockey_rating) OVER race THEN 1 ELSE 0 END AS is_top_jockey
    FROM {source} {_RACE_WINDOW}"""


def _race_relative_features(source: str) -> str:
    return f"""
    SELECT row_id, speed_previous_run - avg(speed_previous_run) OVER race AS relative_speed_lto,
           {_z_score("speed_previous_run")} AS speed_zscore,
           speed_previous_run - max(speed_previous_run) OVER race AS speed_vs_top,
           speed_previous_run - median(speed_previous_run) OVER race AS speed_vs_median,
           {over("trainer_rating", "avg(trainer_rating) OVER race")} AS trainer_rating_relative,
           age - avg(age) OVER race AS relative_age
    FROM {source} {_RACE_WINDOW}"""


def _form(source: str, partition_key: str, order_by: str) -> str:
    def window_agg(aggregate: str, *group_columns: str) -> str:
        keys_not_null = " AND ".join(
            f"{name} IS NOT NULL" for name in ("horse", *group_columns)
        )
        return f"CASE WHEN {keys_not_null} THEN {aggregate} OVER (PARTITION BY {', '.join([partition_key, *group_columns])} {order_by}) END"

    return f"""
    SELECT row_id, is_card, {window_agg("avg(nmfplto)", "band")} AS avg_nmfplto_in_type,
           {window_agg("avg(nmfplto)", "course")} AS avg_nmfplto_course,
           {window_agg("avg(nmfplto)", "band", "going")} AS avg_nmfplto_cond,
           {window_agg("avg(nmfplto)", "band")} - {window_agg("avg(nmfplto)")} AS distance_specialization,
           {window_agg("count(*)", "jockey")} AS hj_pair_count
    FROM {source}"""


def _form_as_of(source: str) -> str:
    # Each row with a null race time gets its own window partition.
    partition_key = (
        "horse, CASE WHEN race_time_parsed IS NULL THEN (is_card, row_id) END"
    )
    return _form(
        source, partition_key, "ORDER BY race_time_parsed, race_id, is_card, row_id"
    )


def _distance_form(source: str, form_sql: str) -> str:
    return f"""
    SELECT row_id, distance_form_rank, {_z_score("distance_form_rank")} AS distance_form_zscore,
           {_z_score("liking")} AS distance_specialization_z, form - max(form) OVER race AS distance_form_vs_top
    FROM (SELECT *, {percentile("form")} AS distance_form_rank
          FROM (SELECT row_id, race_id, round(avg_nmfplto_in_type, 12) AS form,
                       form - round(avg_nmfplto_in_type - distance_specialization, 12) AS liking
                FROM {source} JOIN ({form_sql}) USING (row_id))) {_RACE_WINDOW}"""


def _going_adjusted_speed(source: str) -> str:
    return f"""
    SELECT row_id, going_factor, {over(_SPEED, "going_factor")} AS adjusted_speed_going
    FROM {source} LEFT JOIN (SELECT going, avg({_SPEED}) AS going_factor FROM {RESULTS} GROUP BY going) USING (going)"""


def _join_on_row_id(source: str, *subqueries: str) -> str:
    return source + "".join(
        f" JOIN ({subquery}) USING (row_id)" for subquery in subqueries
    )


def _production_features(source: str, form_sql: str, key_columns: str) -> str:
    subqueries = (
        _runner_features(source),
        _race_percentiles(source),
        _race_relative_features(source),
        _going_adjusted_speed(source),
        form_sql,
        _distance_form(source, form_sql),
    )
    return f"SELECT {key_columns}, {', '.join(PRODUCTION_FEATURES)} FROM {_join_on_row_id(source, *subqueries)}"


def exploratory_features(source: str) -> str:
    return f"""
    SELECT row_id, {", ".join(EXPLORATORY_FEATURES)} FROM (
        SELECT *, avg_speed AS avg_speed_last2, speed_momentum AS delta_speed,
               {over("speed_momentum", "days_since_last_run + 1")} AS adjusted_speed_trend
        FROM {_join_on_row_id(source, _calendar_features(source), _runner_features(source), _race_percentiles(source), _race_relative_features(source))})"""


_HISTORY = f"(SELECT *, false AS is_card FROM {RESULTS})"
_CAREERS = f"(SELECT * FROM {_HISTORY} UNION ALL BY NAME SELECT *, true AS is_card FROM {CARDS})"

CALENDAR_FEATURES = _calendar_features(RESULTS)
RUNNER_FEATURES = _runner_features(RESULTS)
RACE_PERCENTILES = _race_percentiles(RESULTS)
RACE_RELATIVE_FEATURES = _race_relative_features(RESULTS)
GOING_ADJUSTED_SPEED = _going_adjusted_speed(RESULTS)
FEATURES_EXPLORATORY = exploratory_features(RESULTS)
HORSE_FORM_FEATURES = (
    f"SELECT * EXCLUDE (is_card) FROM ({_form(_HISTORY, 'horse', '')})"
)
HORSE_FORM_AS_OF = f"SELECT * EXCLUDE (is_card) FROM ({_form_as_of(_HISTORY)})"
DISTANCE_FORM_IN_RACE = _distance_form(RESULTS, HORSE_FORM_FEATURES)
TRAINING_TABLE = _production_features(
    RESULTS, HORSE_FORM_AS_OF, "row_id, race_id, horse, target"
)
CARD_FEATURES_WITH_HISTORY = _production_features(
    CARDS,
    f"SELECT * EXCLUDE (is_card) FROM ({_form_as_of(_CAREERS)}) WHERE is_card",
    "row_id, race_id, horse",
)

FORM_TREND = f"""
SELECT row_id, coalesce(avg(nmfplto) OVER (PARTITION BY horse ORDER BY race_time_parsed NULLS LAST, race_id, row_id
                                           ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING), nmfplto) AS nmfplto_trend
FROM {RESULTS}"""

FEATURES_FULL = "SELECT * FROM " + _join_on_row_id(
    "(SELECT row_id, race_id, horse FROM race_results)",
    CALENDAR_FEATURES,
    RUNNER_FEATURES,
    RACE_PERCENTILES,
    RACE_RELATIVE_FEATURES,
    HORSE_FORM_FEATURES,
    DISTANCE_FORM_IN_RACE,
    GOING_ADJUSTED_SPEED,
    FORM_TREND,
)

FEATURES_BASIC = f"""
SELECT row_id, race_id, horse, {percentile("speed_previous_run")} AS speed_rank,
       {over("market_odds_previous_run", "avg(market_odds_previous_run) OVER race")} AS odds_ratio_lto,
       {over("trainer_rating", "avg(trainer_rating) OVER race")} AS trainer_rel,
       {over("jockey_rating", "avg(jockey_rating) OVER race")} AS jockey_rel,
       {over("prize", "runners")} AS prize_per_runner, {_DRIFT} AS odds_trend, {_MOMENTUM} AS speed_delta
FROM {RESULTS} {_RACE_WINDOW}"""

TRAINER_JOCKEY_FORM_AS_OF = f"""
SELECT row_id,
       CASE WHEN trainer IS NOT NULL THEN count(*) OVER yard END AS trainer_runs,
       CASE WHEN trainer IS NOT NULL THEN avg(nmfplto) OVER yard END AS trainer_form,
       CASE WHEN jockey IS NOT NULL THEN count(*) OVER rides END AS jockey_runs,
       CASE WHEN jockey IS NOT NULL THEN avg(nmfplto) OVER rides END AS jockey_form,
       CASE WHEN trainer IS NOT NULL AND jockey IS NOT NULL THEN count(*) OVER together END AS pair_runs
FROM (SELECT *, CASE WHEN race_time_parsed IS NULL THEN row_id END AS alone FROM {RESULTS})
WINDOW yard AS (PARTITION BY alone, trainer ORDER BY race_time_parsed),
       rides AS (PARTITION BY alone, jockey ORDER BY race_time_parsed),
       together AS (PARTITION BY alone, trainer, jockey ORDER BY race_time_parsed)"""

HORSE_PROFILES = f"""
SELECT horse, profile_kind, context, count(*) AS runs, count(nmfplto) AS rated_runs, avg(nmfplto) AS mean_form
FROM (SELECT horse, nmfplto, unnest(['overall', 'band', 'course', 'jockey', 'condition']) AS profile_kind,
             unnest(['all', band, course, jockey, band || '|' || going]) AS context FROM {RESULTS})
WHERE context IS NOT NULL GROUP BY ALL"""

ATTACH_PROFILES_TO_CARDS = f"""
SELECT c.row_id, count(r.row_id) AS past_runs,
       CASE WHEN c.jockey IS NOT NULL THEN count(*) FILTER (r.jockey = c.jockey) END AS past_pair_runs,
       avg(r.nmfplto) AS past_form, avg(r.nmfplto) FILTER (r.band = c.band) AS past_form_band,
       avg(r.nmfplto) FILTER (r.course = c.course) AS past_form_course,
       avg(r.nmfplto) FILTER (r.band = c.band AND r.going = c.going) AS past_form_condition
FROM {CARDS} c LEFT JOIN {RESULTS} r USING (horse) GROUP BY c.row_id, c.jockey"""

RECENT_FORM_AND_STREAKS = f"""
WITH runners AS (
    SELECT *, min(race_time_parsed) OVER (PARTITION BY source_table, race_id) AS start
    FROM (SELECT 'race_results' AS source_table, * FROM {RUNNERS}
          UNION ALL BY NAME SELECT 'race_cards' AS source_table, * FROM {latest_per_runner(CARDS, "row_id DESC")})
), past AS (
    SELECT * FROM runners WHERE source_table = 'race_results'
), forms AS (
    SELECT r.source_table, r.race_id, r.horse,
           list(p.target ORDER BY p.start DESC, p.race_id DESC, p.row_id DESC)[:3] AS wins,
           list_filter(list(p.nmfp ORDER BY p.start DESC, p.race_id DESC, p.row_id DESC)[:3],
                       lambda figure: figure IS NOT NULL) AS figures
    FROM runners r LEFT JOIN past p ON p.horse = r.horse AND p.start < r.start GROUP BY ALL
), rides AS (
    SELECT r.source_table, r.race_id, r.horse, CASE WHEN r.jockey IS NOT NULL THEN
           coalesce(string_agg(p.target, '' ORDER BY p.start, p.race_id, p.row_id), '') END AS record
    FROM runners r LEFT JOIN past p ON p.jockey = r.jockey AND p.start < r.start GROUP BY 1, 2, 3, r.jockey
)
SELECT source_table, race_id, horse, list_count(wins)::INT AS recent_runs,
       coalesce(list_sum(wins), 0)::INT AS recent_wins, list_avg(figures) AS recent_form,
       CASE WHEN len(figures) > 1 THEN figures[1] - figures[-1] END AS form_change,
       length(record) - length(rtrim(record, '1')) AS jockey_win_streak,
       length(record) - length(rtrim(record, '0')) AS jockey_losing_streak
FROM forms JOIN rides USING (source_table, race_id, horse)"""
