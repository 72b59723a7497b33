"""DuckDB SQL reference queries for the encoding and scaling jobs in :mod:`tallyfold.plans.fitted`."""

from tallyfold.plans.inputs_sql import (
    BASELINE_FOLDS,
    BOTH_SPLITS,
    CONTINUOUS,
    IS_CATEGORICAL,
    LABELS,
    PREPARED_STATS,
    SUMMARY_CELLS,
    history_stats_sql,
    raw_cells_sql,
)

_CATEGORIES = f"""(
    SELECT split, customer_id, measure, latest::INTEGER AS code FROM {PREPARED_STATS} WHERE {IS_CATEGORICAL}
)"""
_SMOOTHED = "overall + (rate - overall) / (1 + exp(-(n - 3) / 0.25))"

FREQUENCY_ENCODE = f"""
WITH codes AS {_CATEGORIES},
levels AS (
    SELECT measure, code, count(*) / (SELECT count(DISTINCT customer_id) FROM train_statements) AS frequency
    FROM codes WHERE split = 'train' GROUP BY measure, code
)
SELECT split, customer_id, measure, code, frequency FROM codes LEFT JOIN levels USING (measure, code)
"""

TARGET_ENCODE = f"""
WITH codes AS {_CATEGORIES},
fitted AS (SELECT *, avg(target) OVER () AS overall FROM codes JOIN {LABELS} USING (customer_id) WHERE split = 'train'),
levels AS (SELECT measure, code, overall, count(*) AS n, avg(target) AS rate FROM fitted GROUP BY ALL)
SELECT split, customer_id, measure, code, {_SMOOTHED} AS encoding FROM codes LEFT JOIN levels USING (measure, code)
"""

TARGET_ENCODE_ORDINALS = f"""
WITH codes AS (
    SELECT split, customer_id, measure, stat, x::INTEGER AS code FROM {SUMMARY_CELLS}
    WHERE stat IN ('max', 'min', 'last') AND NOT {IS_CATEGORICAL} AND measure IN (SELECT measure FROM denoise_rules)
),
fitted AS (SELECT *, avg(target) OVER () AS overall FROM codes JOIN {LABELS} USING (customer_id) WHERE split = 'train'),
levels AS (SELECT measure, stat, code, overall, count(*) AS n, avg(target) AS rate FROM fitted GROUP BY ALL)
SELECT customer_id, measure, stat, code, {_SMOOTHED} AS encoding
FROM codes LEFT JOIN levels USING (measure, stat, code) WHERE split = 'test'
"""

TARGET_ENCODE_OUT_OF_FOLD = f"""
WITH codes AS (SELECT * FROM {_CATEGORIES} JOIN {BASELINE_FOLDS} USING (customer_id) WHERE split = 'train'),
fitted AS (
    SELECT held.fold, measure, code, target, avg(target) OVER (PARTITION BY held.fold) AS overall
    FROM codes JOIN (SELECT DISTINCT fold FROM codes) held ON codes.fold <> held.fold
),
levels AS (SELECT fold, measure, code, overall, count(*) AS n, avg(target) AS rate FROM fitted GROUP BY ALL)
SELECT customer_id, measure, fold, code, {_SMOOTHED} AS encoding FROM codes LEFT JOIN levels USING (fold, measure, code)
"""

STANDARDIZE_IMPUTE = f"""
WITH customers AS {history_stats_sql(raw_cells_sql(BOTH_SPLITS, CONTINUOUS), "split, customer_id")},
trained AS (
    SELECT measure, avg(latest) AS mean, if(min(latest) = max(latest), 1, stddev_pop(latest)) AS scale
    FROM customers WHERE split = 'train' GROUP BY measure
)
SELECT split, customer_id, measure,
       coalesce((latest - mean) / scale, 0) AS z, coalesce((latest - mean) / scale, mean, 0) AS z_raw_fill
FROM customers LEFT JOIN trained USING (measure)
"""
