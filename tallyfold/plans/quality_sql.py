"""DuckDB reference queries for :mod:`tallyfold.plans.quality`."""

from tallyfold.plans.inputs_sql import (
    BOTH_SPLITS,
    CONTINUOUS,
    NUMERIC,
    render_per_measure,
    missing_cells_sql,
    prepared_cells_sql,
    raw_cells_sql,
)
from tallyfold.statements import FEED_MEASURES

STATEMENT_KEY_AUDIT = f"""
SELECT split, customer_id, s_2, count(*) AS n_rows, count(DISTINCT ({render_per_measure("{m}", FEED_MEASURES)})) AS n_versions,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM {BOTH_SPLITS} GROUP BY ALL HAVING count(*) > 1
"""

LABEL_COVERAGE_AUDIT = """
SELECT customer_id, coalesce(statements, 0) AS n_statements, coalesce(label_rows, 0) AS n_label_rows,
       CASE WHEN statements IS NULL THEN 'no_statements' WHEN label_rows IS NULL THEN 'no_label'
            WHEN target IN (0, 1) THEN 'ok' ELSE 'bad_target' END AS status
FROM (SELECT customer_id, count(*) AS statements FROM train_statements GROUP BY ALL)
FULL JOIN (SELECT customer_id, target, count(*) AS label_rows FROM train_labels GROUP BY ALL) USING (customer_id)
"""

VALIDATE_PREDICTION_FILES = """
WITH customers AS (
    SELECT file_path, customer_id, count(*) AS n,
           count(*) FILTER (NOT coalesce(isfinite(prediction), false)) AS missing,
           count(*) FILTER (isfinite(prediction) AND prediction NOT BETWEEN 0 AND 1) AS outside,
           count(DISTINCT prediction) FILTER (isfinite(prediction)) AS scores,
           customer_id IN (SELECT customer_id FROM submission_template) AS listed
    FROM prediction_files GROUP BY file_path, customer_id
),
files AS (
    SELECT file_path, sum(n)::BIGINT AS n_rows, sum(missing)::BIGINT AS n_missing,
           sum(outside)::BIGINT AS n_out_of_range,
           (SELECT count(*) FROM submission_template) - count(*) FILTER (listed) AS n_absent,
           count(*) FILTER (NOT listed) AS n_foreign, count(*) FILTER (n > 1) AS n_repeated,
           count(*) FILTER (scores > 1) AS n_conflicting
    FROM customers GROUP BY file_path
)
SELECT *, n_missing + n_out_of_range + n_absent + n_foreign + n_repeated + n_conflicting = 0 AS is_valid FROM files
"""

FIND_BAD_CELLS = f"""
SELECT split, row_id, measure,
       CASE WHEN isnan(x) THEN 'nan' WHEN isinf(x) THEN 'infinite'
            WHEN (x + shift / divisor) / (1 / divisor) + 1e-6 < 0 THEN 'negative_code' END AS problem
FROM (SELECT * FROM {BOTH_SPLITS} UNPIVOT (x FOR measure IN ({render_per_measure("{m}", NUMERIC)})))
LEFT JOIN denoise_rules USING (measure)
WHERE problem IS NOT NULL
UNION ALL
SELECT split, row_id, 'd_63', 'unknown_text' FROM {BOTH_SPLITS} WHERE d_63 NOT IN ('CR', 'XZ', 'XM', 'CO', 'CL', 'XL')
UNION ALL
SELECT split, row_id, 'd_64', 'unknown_text' FROM {BOTH_SPLITS} WHERE d_64 NOT IN ('O', '-1', 'R', 'U')
"""

NULL_DRIFT = f"""
SELECT measure, count(*) FILTER (missing AND split = 'train') AS train_missing,
       count(*) FILTER (missing AND split = 'test') AS test_missing,
       avg(missing::INTEGER) FILTER (split = 'train') AS train_rate,
       avg(missing::INTEGER) FILTER (split = 'test') AS test_rate,
       train_missing = 0 AND test_missing > 0 AS newly_missing
FROM {missing_cells_sql(BOTH_SPLITS)} GROUP BY measure
"""

NULLS_AFTER_DENOISING = f"""
SELECT split, measure, count(*) AS n_rows, count(*) - count(x) AS n_missing
FROM {prepared_cells_sql(BOTH_SPLITS)} GROUP BY ALL
"""

NULLS_BY_MONTH = f"""
SELECT split, strftime(s_2, '%Y%m') AS year_month, measure, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing
FROM {missing_cells_sql(BOTH_SPLITS)} GROUP BY ALL
"""

MONTHLY_VALUE_DRIFT = f"""
WITH trained AS (
    SELECT measure, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_pop(x) END AS deviation
    FROM {raw_cells_sql("train_statements", CONTINUOUS)} GROUP BY measure
),
months AS (
    SELECT measure, strftime(s_2, '%Y%m') AS year_month, count(x) AS n_values, avg(x) AS mean_value
    FROM {raw_cells_sql("test_statements", CONTINUOUS)} GROUP BY ALL
)
SELECT months.*, (mean_value - mean) / deviation AS drift FROM months LEFT JOIN trained USING (measure)
"""

CONSTANT_COLUMNS = f"""
WITH distinct_values AS (
    SELECT split, measure, count(DISTINCT x) AS n FROM {raw_cells_sql(BOTH_SPLITS, NUMERIC)} GROUP BY ALL
    UNION ALL SELECT split, 'd_63', count(DISTINCT d_63) FROM {BOTH_SPLITS} GROUP BY split
    UNION ALL SELECT split, 'd_64', count(DISTINCT d_64) FROM {BOTH_SPLITS} GROUP BY split
)
SELECT measure, NOT bool_or(n > 1 AND split = 'train') AS constant_in_train,
       NOT bool_or(n > 1 AND split = 'test') AS constant_in_test, constant_in_train OR constant_in_test AS droppable
FROM distinct_values GROUP BY measure
"""
