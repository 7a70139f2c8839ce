"""DuckDB SQL for the expected final state of each streaming table after all input is processed."""

from formbook.plans.shared_sql import (
    LATEST_MESSAGES,
    QUOTES,
    RESULTS,
    SCALED_FORECASTS,
    latest_per_runner,
    log_loss,
)

STREAM_LATEST_RESULTS = f"""
SELECT race_id, horse, message_id, sent_at, finish_position, starting_price, versions
FROM {LATEST_MESSAGES}
JOIN (SELECT race_id, horse, count(DISTINCT message_id) AS versions
      FROM result_feed GROUP BY ALL) USING (race_id, horse)
WHERE NOT withdrawn"""

STREAM_FORECAST_MONITOR = f"""
SELECT forecaster, sent_at::DATE AS settled_on, count(*) AS runner_count, sum(target)::BIGINT AS wins,
       avg({log_loss("predicted_probability")}) AS log_loss, avg(pow(predicted_probability - target, 2)) AS brier_score
FROM {SCALED_FORECASTS} JOIN {LATEST_MESSAGES} USING (race_id, horse)
WHERE predicted_probability IS NOT NULL AND NOT withdrawn GROUP BY 1, 2"""

STREAM_FAIR_ODDS = f"""
SELECT race_id, horse, quote_id, book - 1 AS overround, (1 / odds) / book AS market_prob, 1 / market_prob AS fair_odds
FROM (SELECT *, sum(1 / odds) OVER (PARTITION BY race_id) AS book
      FROM {latest_per_runner(QUOTES, "quoted_at DESC, quote_id DESC")})"""

STREAM_QUOTE_VS_START = f"""
SELECT m.race_id, m.horse, starting_price, count(quote_id) AS quote_count,
       first(odds ORDER BY quoted_at, quote_id) AS first_odds, last(odds ORDER BY quoted_at, quote_id) AS last_odds,
       starting_price / last_odds AS price_ratio
FROM {LATEST_MESSAGES} m LEFT JOIN {QUOTES} q
  ON q.race_id = m.race_id AND q.horse = m.horse AND odds IS NOT NULL AND quoted_at <= race_time_parsed
WHERE NOT withdrawn AND starting_price > 0 GROUP BY 1, 2, 3"""

STREAM_HORSE_FORM = f"""
SELECT horse, count(*) AS runs, avg(nmfplto) AS mean_form, max(race_time_parsed) AS last_race_time,
       max(race_id) FILTER (recency = 1) AS last_race_id, avg(nmfplto) FILTER (recency <= 2) AS recent_form
FROM (SELECT *, CASE WHEN race_time_parsed IS NOT NULL THEN row_number() OVER newest_first END AS recency
      FROM {RESULTS}
      WINDOW newest_first AS (PARTITION BY horse ORDER BY race_time_parsed DESC NULLS LAST, race_id DESC, row_id DESC))
GROUP BY horse"""
