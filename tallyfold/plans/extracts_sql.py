"""DuckDB SQL reference queries for :mod:`tallyfold.plans.extracts`."""

from tallyfold.plans.inputs_sql import (
    ACCEPTED_LINES,
    BOTH_SPLITS,
    CONTINUOUS,
    LABELS,
    render_per_measure,
    prepared_rows_sql,
)

DENOISED_STATEMENTS = prepared_rows_sql("train_statements", "row_id, customer_id, s_2")

_TRAINING_MEAN = (
    "(SELECT coalesce(avg({m}), 0) FROM train_statements WHERE isfinite({m}))"
)

MEAN_FILLED_STATEMENTS = f"""
SELECT row_id, customer_id, s_2, {render_per_measure("if(isfinite({m}), {m}, " + _TRAINING_MEAN + ") AS {m}", CONTINUOUS)}
FROM test_statements
"""

LABELLED_FAMILY = f"""
SELECT row_id, customer_id, s_2, COLUMNS('^d_'), target FROM train_statements LEFT JOIN {LABELS} USING (customer_id)
"""

STATEMENTS_OUT_OF_RANGE = f"""
SELECT split, row_id, customer_id, s_2, strftime(s_2, '%Y%m') AS year_month, d_62
FROM {BOTH_SPLITS} WHERE NOT coalesce(isfinite(d_62) AND d_62 BETWEEN 0 AND 1.1, false)
"""

ALL_STATEMENTS = f"""
SELECT split AS source, * EXCLUDE (split) FROM {BOTH_SPLITS}
UNION ALL BY NAME
SELECT 'feed' AS source, * FROM {ACCEPTED_LINES}
"""
