"""DuckDB reference SQL for the market stacker's training data."""

from formbook.plans.shared_sql import COMPARABLE_FORECASTS, percentile

STACKER_FEATURES = f"""
SELECT forecaster, race_id, horse, raw_prob, {percentile("-raw_prob", "forecaster, race_id")} AS model_rank,
       ln(raw_prob + 1e-8) AS log_raw_prob, market_prob,
       {percentile("starting_price", "forecaster, race_id")} AS market_rank, target
FROM {COMPARABLE_FORECASTS}"""
