"""DuckDB reference queries for the forecast normalization jobs."""

from formbook.plans.shared_sql import FORECASTS, MATCHED_FORECASTS, SCALED_FORECASTS

_RACE_WINDOW = "WINDOW race AS (PARTITION BY forecaster, race_id)"

EXPORT_PREDICTIONS_CSV = f"""
SELECT forecast_id, forecaster, race_id, horse, predicted_probability FROM {SCALED_FORECASTS}"""

CLIP_AND_NORMALIZE = f"""
SELECT forecaster, race_id, horse, clipped_prob, clipped_prob / sum(clipped_prob) OVER race AS predicted_probability
FROM (SELECT *, CASE WHEN raw_prob IS NOT NULL THEN least(greatest(raw_prob, 1e-6), 1 - 1e-6) END AS clipped_prob
      FROM {FORECASTS}) {_RACE_WINDOW}"""

RACE_SOFTMAX = f"""
SELECT forecaster, race_id, horse, weight / sum(weight) OVER (PARTITION BY forecaster, race_id) AS softmax_probability
FROM (SELECT *, exp(raw_prob - max(raw_prob) OVER race) AS weight FROM {FORECASTS} {_RACE_WINDOW})"""

TOP_PICKS = f"""
SELECT forecaster, race_id, horse, raw_prob,
       count(*) OVER (PARTITION BY forecaster, race_id, raw_prob) AS tied_runners, predicted_probability
FROM {SCALED_FORECASTS} WHERE raw_prob IS NOT NULL {_RACE_WINDOW}
QUALIFY row_number() OVER (race ORDER BY raw_prob DESC, forecast_id) = 1"""

COMPARE_RACE_PROBABILITIES = f"""
SELECT forecaster, race_id, horse, list_place::INT AS list_place, raw_prob, predicted_probability, starting_price,
       market_prob, target
FROM {MATCHED_FORECASTS}"""
