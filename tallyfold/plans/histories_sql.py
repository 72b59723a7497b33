"""DuckDB SQL reference queries for :mod:`tallyfold.plans.histories`."""

from tallyfold.plans.inputs_sql import (
    BOTH_SPLITS,
    CONTINUOUS,
    NUMERIC,
    cadence_sql,
    render_per_measure,
    history_stats_sql,
    missing_cells_sql,
    raw_cells_sql,
    rolling_gaps_sql,
)
from tallyfold.statements import CATEGORICAL

_CLEANED_STATEMENTS = f"(SELECT * REPLACE ({render_per_measure('CASE WHEN isfinite({m}) THEN {m} END AS {m}', NUMERIC)}) FROM train_statements)"
_HISTORY_WINDOW = "history AS (PARTITION BY customer_id ORDER BY s_2, row_id)"
_STATS = history_stats_sql(raw_cells_sql("train_statements", CONTINUOUS))
_DELINQUENCY_CELLS = raw_cells_sql("train_statements", ["d_39", "d_41", "d_42"])
_COMPARISON_STATS = ("first", "mean", "std", "max", "min")

ENTITY_STATS = f"SELECT * EXCLUDE (n_missing, recent) FROM {_STATS}"

ENTITY_QUANTILES = f"""
SELECT customer_id, measure, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       count(DISTINCT x) AS n_distinct
FROM {raw_cells_sql("train_statements", CONTINUOUS)} GROUP BY ALL
"""

ENTITY_LAST_CATEGORY = f"""
SELECT customer_id, {render_per_measure("last({m} ORDER BY s_2, row_id) FILTER ({m} IS NOT NULL) AS {m}", CATEGORICAL)}
FROM {_CLEANED_STATEMENTS} GROUP BY customer_id
"""

LAST_VERSUS_HISTORY = f"""
SELECT customer_id, measure, {render_per_measure("latest - {m}_value AS sub_{m}", _COMPARISON_STATS)},
       {render_per_measure("CASE WHEN abs({m}_value) > 1e-12 THEN latest / {m}_value END AS div_{m}", _COMPARISON_STATS)}
FROM (SELECT *, earliest AS first_value FROM {_STATS})
"""

LAST_OVER_FIRST_FILLED = f"""
SELECT customer_id, measure, coalesce(latest, 1) / nullif(coalesce(earliest, 0), 0) AS ratio_zero_fill,
       coalesce(latest, 1) / nullif(coalesce(earliest, 0.001), 0) AS ratio_small_fill
FROM {history_stats_sql(_DELINQUENCY_CELLS)}
"""

RECENT_CHANGES = f"""
SELECT customer_id, measure, recent[1] - recent[2] AS diff_1, (recent[1] + recent[2]) / 2 AS mean_2,
       (recent[1] + recent[2] + recent[3] + recent[4] + recent[5]) / 5 AS mean_5
FROM {_STATS}
"""

ENTITY_NULL_COUNTS = f"""
WITH counts AS (
    SELECT split, customer_id, measure, count(*) FILTER (missing) AS n_missing
    FROM {missing_cells_sql(BOTH_SPLITS)} GROUP BY ALL
)
SELECT * FROM counts WHERE measure IN (
    SELECT measure FROM counts WHERE split = 'train' GROUP BY measure HAVING count(DISTINCT n_missing) > 1
)
"""

ENTITY_CUSTOM_AGG = f"""
SELECT customer_id, 'fe_group_span_key_ID_' || measure AS feature,
       last(x ORDER BY s_2, row_id) - first(x ORDER BY s_2, row_id) AS feature_value
FROM {_DELINQUENCY_CELLS} GROUP BY ALL
UNION ALL
SELECT customer_id, 'fe_group_spread_key_ID_' || measure, quantile_cont(x, 0.75) - min(x)
FROM {_DELINQUENCY_CELLS} GROUP BY ALL
"""

_CELLS_WITH_PEAK_AND_PAYMENT = raw_cells_sql(
    "(SELECT *, if(isfinite(d_39), d_39, NULL) AS peak, if(isfinite(p_1), p_1, NULL) AS payment FROM train_statements)",
    CONTINUOUS,
)

ENTITY_CROSS_MEASURE_AGG = f"""
SELECT customer_id, 'fe_group_atpeak_key_ID_' || measure AS feature,
       last(x ORDER BY peak, s_2, row_id) FILTER (peak IS NOT NULL) AS feature_value
FROM {_CELLS_WITH_PEAK_AND_PAYMENT} GROUP BY ALL
UNION ALL
SELECT customer_id, 'fe_group_cov_key_ID_' || measure, covar_samp(x, payment)
FROM {_CELLS_WITH_PEAK_AND_PAYMENT} GROUP BY ALL
"""

CUSTOM_TRANSFORMER = f"""
SELECT customer_id, count(*) AS n_statements, nullif(count(*) FILTER (d_39 >= 0.5), 0) AS n_high,
       max(s_2) FILTER (d_39 >= 0.5) AS last_high, max(d_42) - min(d_42) AS d_42_range
FROM {_CLEANED_STATEMENTS} GROUP BY customer_id
"""

STATEMENT_CADENCE = cadence_sql("train_statements")

ROLLING_GAP_STATS = rolling_gaps_sql("train_statements")

NTH_LATEST_ROW = """
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY s_2 DESC, row_id DESC))::INTEGER AS recency,
       * EXCLUDE (customer_id)
FROM train_statements QUALIFY recency <= 3
"""

ROLLING_MEAN_SERIES = f"""
SELECT row_id, customer_id, s_2,
       (d_39 + lag(d_39) OVER history) / 2 AS d_39_mean_2, (d_41 + lag(d_41) OVER history) / 2 AS d_41_mean_2,
       (d_39 + {render_per_measure("lag(d_39, {m}) OVER history", "1234", " + ")}) / 5 AS d_39_mean_5
FROM {_CLEANED_STATEMENTS} WINDOW {_HISTORY_WINDOW}
"""

DIFF_SERIES = f"""
SELECT row_id, customer_id, s_2, (s_2 - lag(s_2) OVER history)::INTEGER AS gap_days,
       {render_per_measure("{m} - lag({m}) OVER history AS {m}_diff", CONTINUOUS)}
FROM {_CLEANED_STATEMENTS} WINDOW {_HISTORY_WINDOW}
"""
