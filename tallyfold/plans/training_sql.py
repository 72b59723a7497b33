"""DuckDB reference query for the category-mean baseline in :mod:`tallyfold.plans.training`."""

from tallyfold.plans.inputs_sql import BASELINE_FOLDS, history_stats_sql, raw_cells_sql

CATEGORY_MEAN_ERRORS = f"""
WITH customers AS (
    SELECT fold, target, latest AS category
    FROM {history_stats_sql(raw_cells_sql("train_statements", ["b_38"]))} JOIN {BASELINE_FOLDS} USING (customer_id)
),
scored AS (
    SELECT fold, target, coalesce(
        (SELECT avg(target) FROM customers other WHERE other.fold <> own.fold AND other.category = own.category),
        (SELECT avg(target) FROM customers other WHERE other.fold <> own.fold),
        0.5
    ) AS prediction
    FROM customers own
)
SELECT coalesce(fold::VARCHAR, 'pooled') AS scope, count(*) AS n_customers, avg((prediction - target) ** 2) AS score
FROM scored GROUP BY ROLLUP (fold)
"""
