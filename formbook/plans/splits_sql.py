"""DuckDB reference query for stratified fold assignment, the only non-random split."""

from formbook.plans.shared_sql import RESULTS

ASSIGN_STRATIFIED_FOLDS = f"""
SELECT row_id, target, (3 * (row_number() OVER (alike ORDER BY row_id) - 1) // count(*) OVER alike)::INT AS fold
FROM {RESULTS} WINDOW alike AS (PARTITION BY target)"""
