"""DuckDB reference queries for :mod:`tallyfold.plans.maintenance`, written as full rebuilds."""

from tallyfold.plans.inputs_sql import (
    ACCEPTED_LINES,
    CONTINUOUS,
    NUMERIC,
    render_per_measure,
    history_stats_sql,
    raw_cells_sql,
)
from tallyfold.statements import FEED_MEASURES

_LATEST_FEED_LINES = f"""(
    SELECT * FROM {ACCEPTED_LINES} QUALIFY row_number() OVER (PARTITION BY customer_id, s_2 ORDER BY line_id DESC) = 1
)"""

UPSERT_STATEMENTS = f"""
WITH lines AS {_LATEST_FEED_LINES},
stored AS (
    SELECT * REPLACE ({render_per_measure("CASE WHEN isfinite({m}) THEN {m} END AS {m}", NUMERIC)}) FROM test_statements
    QUALIFY row_number() OVER (PARTITION BY customer_id, s_2 ORDER BY row_id DESC) = 1
)
SELECT customer_id, s_2, 'kept' AS origin, {render_per_measure("{m}", FEED_MEASURES)}
FROM stored ANTI JOIN lines USING (customer_id, s_2)
UNION ALL
SELECT customer_id, s_2, if(row_id IS NULL, 'inserted', 'updated'), {render_per_measure("lines.{m}", FEED_MEASURES)}
FROM lines LEFT JOIN stored USING (customer_id, s_2)
"""

REFRESH_FEATURES = f"""
WITH lines AS {_LATEST_FEED_LINES},
merged AS (SELECT * FROM test_statements ANTI JOIN lines USING (customer_id, s_2) UNION ALL SELECT * FROM lines)
SELECT customer_id, measure, n_values, min_value, max_value, mean_value, std_value, latest,
       customer_id IN (SELECT customer_id FROM lines) AS refreshed
FROM {history_stats_sql(raw_cells_sql("merged", CONTINUOUS))}
"""
