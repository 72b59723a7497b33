"""DuckDB reference queries for the output tables of :mod:`tallyfold.plans.streams` after all input is processed."""

from tallyfold.plans.inputs_sql import (
    ACCEPTED_LINES,
    CONTINUOUS,
    cadence_sql,
    history_stats_sql,
    missing_cells_sql,
    prepared_rows_sql,
    raw_cells_sql,
)
from tallyfold.plans.scoring_sql import FOLD_AVERAGE_PREDICT

PREPARED_FEED = prepared_rows_sql(ACCEPTED_LINES, "line_id, customer_id, s_2")

CURRENT_ENTITY_STATS = f"""
SELECT customer_id, measure, n_values, min_value, max_value, mean_value, std_value, latest
FROM {history_stats_sql(raw_cells_sql("test_statements", CONTINUOUS))}
"""

CURRENT_GAPS = f"""
SELECT customer_id, n_dates, gap_max, gap_min, gap_mean, gap_std, gap_1 AS latest_gap
FROM ({cadence_sql("test_statements")})
"""

MONTHLY_NULL_ALERTS = f"""
SELECT strftime(s_2, '%Y%m') AS year_month, measure, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
       n_missing > 0 AND measure NOT IN (SELECT measure FROM {missing_cells_sql("train_statements")} WHERE missing) AS alert
FROM {missing_cells_sql("test_statements")} GROUP BY year_month, measure
"""

CURRENT_SCORES = f"""
SELECT customer_id, n_statements, latest_date, prediction
FROM (SELECT customer_id, count(*) AS n_statements, max(s_2) AS latest_date FROM test_statements GROUP BY ALL)
JOIN ({FOLD_AVERAGE_PREDICT}) USING (customer_id)
"""
