"""DuckDB reference queries for the market jobs."""

from formbook.plans.shared_sql import (
    CARDS,
    QUOTES,
    RUNNERS,
    latest_per_runner,
    log_loss,
)

_PRICED_RUNNERS = f"""(
    SELECT *, sum(1 / price) OVER race - 1 AS overround, (1 / price) / sum(1 / price) OVER race AS market_prob,
           price IS NOT NULL AND row_number() OVER (race ORDER BY price NULLS LAST, row_id) = 1 AS is_favourite,
           row_id = min(row_id) OVER race AS is_first, bool_and(price IS NOT NULL) OVER race AS is_priced,
           min(race_time_parsed) OVER race AS earliest, 1 / count(*) OVER race AS even_chance
    FROM (SELECT *, CASE WHEN starting_price > 0 THEN starting_price END AS price FROM {RUNNERS})
    WINDOW race AS (PARTITION BY race_id))"""

FAIR_ODDS = f"SELECT race_id, horse, overround, market_prob, 1 / market_prob AS fair_odds, is_favourite FROM {_PRICED_RUNNERS}"

OVERROUND_BY_COURSE_MONTH = f"""
SELECT coalesce(course, 'Unknown') AS course, coalesce(strftime(race_time_parsed, '%Y-%m'), 'Unknown') AS year_month,
       count(*) AS races, count(*) FILTER (is_priced) AS priced_races,
       avg(overround) FILTER (is_priced) AS mean_overround, min(overround) FILTER (is_priced) AS min_overround,
       max(overround) FILTER (is_priced) AS max_overround
FROM {_PRICED_RUNNERS} WHERE is_first GROUP BY 1, 2"""

MARKET_BASELINE = f"""
SELECT coalesce(strftime(earliest, '%Y'), 'Unknown') AS year_label, count(DISTINCT race_id) AS races,
       count(*) AS runner_count, avg({log_loss("market_prob")}) AS market_log_loss,
       avg(pow(market_prob - target, 2)) AS market_brier_score, avg({log_loss("even_chance")}) AS uniform_log_loss,
       avg(target) FILTER (is_favourite) AS favourite_win_share
FROM {_PRICED_RUNNERS} WHERE is_priced GROUP BY 1"""

_PRE_RACE_QUOTES = f"""(
    SELECT c.race_id, c.horse, quote_id, quoted_at, odds FROM {latest_per_runner(CARDS, "row_id DESC")} c
    LEFT JOIN {QUOTES} q ON q.race_id = c.race_id AND q.horse = c.horse AND quoted_at <= race_time_parsed)"""

PRE_RACE_MARKET = f"""
SELECT *, (1 / odds) / sum(1 / odds) OVER (PARTITION BY race_id) AS market_prob
FROM {latest_per_runner(_PRE_RACE_QUOTES, "quoted_at DESC, quote_id DESC")}"""
