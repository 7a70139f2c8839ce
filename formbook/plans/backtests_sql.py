"""DuckDB reference SQL for the betting backtest."""

from formbook.plans.shared_sql import COMPARABLE_FORECASTS, RUNNERS

BACKTEST_VALUE_BETS = f"""
WITH races AS (
    SELECT race_id, sum(target) AS winners, coalesce(strftime(min(race_time_parsed), '%Y-%m-%d'), 'Unknown') AS race_day
    FROM {RUNNERS} GROUP BY 1
), edges AS (
    SELECT *, predicted_probability * starting_price - 1 AS edge, edge > 1e-9 AS is_bet
    FROM {COMPARABLE_FORECASTS} JOIN races USING (race_id)
), days AS (
    SELECT forecaster, race_day, count(DISTINCT race_id) AS races, count(*) FILTER (is_bet) AS bets,
           count(*) FILTER (is_bet AND target = 1) AS winning_bets,
           coalesce(sum(target * starting_price / greatest(winners, 1) - 1) FILTER (is_bet), 0) AS profit,
           coalesce(sum(edge) FILTER (is_bet), 0) AS expected_profit
    FROM edges GROUP BY 1, 2
)
SELECT *, greatest(0, max(running_profit) OVER (PARTITION BY forecaster ORDER BY race_day)) - running_profit AS drawdown
FROM (SELECT *, sum(profit) OVER (PARTITION BY forecaster ORDER BY race_day) AS running_profit FROM days)"""
