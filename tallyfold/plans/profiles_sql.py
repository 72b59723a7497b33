"""DuckDB reference queries for the exact (non-approximate) reports in :mod:`tallyfold.plans.profiles`."""

from tallyfold.plans.inputs_sql import (
    QUANTIZE_EXPR,
    CONTINUOUS,
    LABELS,
    NUMERIC,
    raw_cells_sql,
)


def _histograms_sql(filtered_cells: str, group_columns: str) -> str:
    return f"""
    SELECT {group_columns}, bin, lo + (bin - 1) * (hi - lo) / 250 AS bin_start, count(*) AS n_values
    FROM (
        SELECT *, if(lo = hi, 1, least(250, floor(250 * (x - lo) / (hi - lo)) + 1))::INTEGER AS bin
        FROM (
            SELECT {group_columns}, x, min(x) OVER (PARTITION BY measure) AS lo, max(x) OVER (PARTITION BY measure) AS hi
            FROM {filtered_cells}
        )
    ) GROUP BY {group_columns}, bin, lo, hi
    """


MEASURE_HISTOGRAMS = _histograms_sql(
    f"{raw_cells_sql('train_statements', CONTINUOUS)} WHERE x BETWEEN 0 AND 1.1",
    "measure",
)

HISTOGRAM_BY_LABEL = _histograms_sql(
    f"{raw_cells_sql('train_statements', ['d_61', 'd_62'])} JOIN {LABELS} USING (customer_id) WHERE x >= 0 AND x < 0.2",
    "measure, target",
)

QUANTIZATION_AUDIT = f"""
WITH rules AS (SELECT measure, divisor, shift FROM denoise_rules UNION ALL VALUES ('s_8', 18, 0), ('s_13', 10, 0))
SELECT measure, {QUANTIZE_EXPR} AS code, count(*) AS n_rows, count(x) AS n_values, min(x) AS min_value, max(x) AS max_value
FROM {raw_cells_sql("train_statements", NUMERIC)} JOIN rules USING (measure) GROUP BY ALL
"""

COLUMN_SUMMARY = f"""
SELECT measure, count(*) AS n_rows, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM {raw_cells_sql("train_statements", NUMERIC)} GROUP BY measure
"""

DEFAULT_RATE_BY_HISTORY_LENGTH = f"""
SELECT n_dates, count(*) AS n_customers, sum(target)::BIGINT AS n_defaults, avg(target) AS default_rate
FROM (SELECT customer_id, count(DISTINCT s_2) AS n_dates FROM train_statements GROUP BY customer_id)
JOIN {LABELS} USING (customer_id) GROUP BY n_dates
"""

PURE_DEFAULT_TAILS = f"""
WITH train AS (
    SELECT customer_id, target, measure, x
    FROM {raw_cells_sql("train_statements", CONTINUOUS)} LEFT JOIN {LABELS} USING (customer_id)
),
test AS (SELECT customer_id, measure, x FROM {raw_cells_sql("test_statements", CONTINUOUS)}),
tails AS (SELECT measure, max(x) FILTER (target = 0) AS threshold FROM train GROUP BY measure)
SELECT measure, threshold,
       (SELECT count(DISTINCT customer_id) FROM train
        WHERE train.measure = tails.measure AND target = 1 AND x > threshold) AS n_defaulters,
       (SELECT count(DISTINCT customer_id) FROM test
        WHERE test.measure = tails.measure AND x > threshold) AS n_test_customers
FROM tails
"""

DISCOVERED_RULES = f"""
WITH cells AS (SELECT measure, x FROM {raw_cells_sql("train_statements", NUMERIC)}),
totals AS (SELECT measure, count(x) AS n_values FROM cells GROUP BY measure),
fits AS (
    SELECT measure, divisor, greatest(-min(k), 0)::BIGINT AS shift, count(*) AS n_fitting, count(DISTINCT k) AS n_codes
    FROM (SELECT *, floor(x * divisor + 1e-6) AS k FROM cells, range(1, 79) tried(divisor))
    WHERE k BETWEEN -2147483648 AND 2147483647 AND x - k / divisor <= 1e-2 + 1e-9
    GROUP BY measure, divisor
)
SELECT totals.*, divisor, shift, n_fitting, n_codes
FROM totals LEFT JOIN fits ON fits.measure = totals.measure AND 100 * n_fitting >= 99 * n_values
QUALIFY row_number() OVER (PARTITION BY totals.measure ORDER BY divisor) = 1
"""
