"""DuckDB reference SQL for the forecast evaluation jobs."""

from formbook.plans.shared_sql import COMPARABLE_FORECASTS, MATCHED_FORECASTS, log_loss


def _percent(wins: str, races: str) -> str:
    """Build SQL that formats a percentage to two decimals, rounding half to even with integer arithmetic."""
    quotient = f"(10000 * {wins} // {races})"
    twice_remainder = f"2 * (10000 * {wins} % {races})"
    return f"printf('%.2f%%', ({quotient} + ({twice_remainder} + {quotient} % 2 > {races})::INT) / 100)"


_MARKET_COMPARISON = f"""(
    SELECT forecaster, count(DISTINCT race_id) AS races,
           avg({log_loss("predicted_probability")}) AS log_loss, avg({log_loss("market_prob")}) AS market_log_loss,
           avg(pow(predicted_probability - target, 2)) AS brier_score,
           avg(pow(market_prob - target, 2)) AS market_brier_score,
           sum(target) FILTER (list_place = 1) AS picks_won, sum(target) FILTER (market_place = 1) AS favourites_won,
           avg(abs(predicted_probability - market_prob)) AS mean_gap
    FROM {COMPARABLE_FORECASTS} GROUP BY 1)"""

FORECAST_ACCURACY = f"""
SELECT forecaster, count(DISTINCT race_id) AS races, count(*) AS runner_count,
       avg({log_loss("predicted_probability")}) AS log_loss, avg(pow(predicted_probability - target, 2)) AS brier_score,
       avg(target) FILTER (list_place = 1) AS top_pick_accuracy, avg((is_top::INT = target)::INT) AS row_accuracy
FROM {MATCHED_FORECASTS} WHERE is_settled GROUP BY 1"""

MODEL_VS_MARKET = f"""
SELECT forecaster, coalesce(m.races, 0) AS races, all_races - coalesce(m.races, 0) AS skipped_races,
       log_loss, market_log_loss, brier_score, market_brier_score, picks_won / m.races AS top_pick_accuracy,
       favourites_won / m.races AS market_top_pick_accuracy, mean_gap
FROM (SELECT forecaster, count(DISTINCT race_id) AS all_races FROM forecasts GROUP BY 1)
LEFT JOIN {_MARKET_COMPARISON} m USING (forecaster)"""

MARKET_GAP_INTERVALS = f"""
WITH per_race AS (
    SELECT forecaster, count(*) AS n, sum({log_loss("predicted_probability")}) - sum({log_loss("market_prob")}) AS gap
    FROM {COMPARABLE_FORECASTS} GROUP BY forecaster, race_id),
means AS (SELECT forecaster, sum(gap) / sum(n) AS loss_gap FROM per_race GROUP BY 1)
SELECT forecaster, count(*) AS races, loss_gap,
       sqrt(races / nullif(races - 1, 0) * sum(pow(gap - loss_gap * n, 2))) / sum(n) AS standard_error,
       loss_gap - 1.959963984540054 * standard_error AS gap_low,
       loss_gap + 1.959963984540054 * standard_error AS gap_high
FROM per_race JOIN means USING (forecaster) GROUP BY forecaster, loss_gap"""

WRITE_RUN_RECORDS = f"""
SELECT forecaster, log_loss, brier_score, market_log_loss, market_brier_score,
       {_percent("picks_won", "races")} AS model_top_pick_accuracy, {_percent("favourites_won", "races")} AS market_top
FROM {_MARKET_COMPARISON}"""

MODEL_VS_MARKET_BY_SEGMENT = f"""
SELECT forecaster, segment_kind, coalesce(segment, 'Unknown') AS segment_value, count(*) AS runner_count,
       sum(target)::BIGINT AS wins, sum(predicted_probability) AS model_wins, sum(market_prob) AS market_wins,
       avg({log_loss("predicted_probability")}) AS log_loss, avg({log_loss("market_prob")}) AS market_log_loss
FROM (SELECT *, unnest(['going', 'course', 'jockey', 'trainer']) AS segment_kind,
             unnest([going, course, jockey, trainer]) AS segment FROM {COMPARABLE_FORECASTS})
GROUP BY 1, 2, 3"""

RELIABILITY_TABLE = f"""
SELECT forecaster, prob_source, least(9, floor(10 * probability + 1e-9))::INT AS bin_number, count(*) AS runner_count,
       sum(target)::BIGINT AS wins, avg(probability) AS mean_probability, avg(target) AS win_rate
FROM (SELECT *, unnest(['model', 'market']) AS prob_source, unnest([predicted_probability, market_prob]) AS probability
      FROM {COMPARABLE_FORECASTS})
GROUP BY 1, 2, 3"""

COMPARE_NORMALIZERS = f"""
WITH scaled AS (
    SELECT *, clipped / sum(clipped) OVER race AS by_clipping,
           exp(raw_prob) / sum(exp(raw_prob)) OVER race AS by_softmax
    FROM (SELECT *, least(greatest(raw_prob, 1e-6), 1 - 1e-6) AS clipped FROM {MATCHED_FORECASTS} WHERE is_settled)
    WINDOW race AS (PARTITION BY forecaster, race_id))
SELECT forecaster, normalizer, count(*) AS runner_count, avg({log_loss("probability")}) AS log_loss,
       avg(pow(probability - target, 2)) AS brier_score
FROM (SELECT *, unnest(['raw', 'proportional', 'clipped', 'softmax']) AS normalizer,
             unnest([raw_prob, predicted_probability, by_clipping, by_softmax]) AS probability FROM scaled)
GROUP BY 1, 2"""
