"""DuckDB reference queries for the exact results of :mod:`tallyfold.plans.evaluation`."""

from tallyfold.plans.inputs_sql import (
    BASELINE_FOLDS,
    LABELS,
    SUMMARY_CELLS,
    ranking_curve_sql,
    ranking_scores_sql,
    tree_predictions_sql,
)

_SCORES_SUBQUERY = f"(SELECT DISTINCT * FROM validation_scores JOIN {LABELS} USING (customer_id) WHERE isfinite(prediction))"

RANK_SCORE = f"SELECT * FROM {ranking_scores_sql(_SCORES_SUBQUERY, 'run_name')}"

FOLD_SCORES = f"""
WITH scoped AS (SELECT *, fold::VARCHAR AS scope FROM {_SCORES_SUBQUERY} UNION ALL SELECT *, 'pooled' FROM {_SCORES_SUBQUERY})
SELECT run_name, scope, n_customers, score FROM {ranking_scores_sql("scoped", "run_name, scope")}
"""

ROC_AUC = f"""
WITH ranked AS (
    SELECT run_name, target, rank() OVER (PARTITION BY run_name ORDER BY prediction)
                             + (count(*) OVER (PARTITION BY run_name, prediction) - 1) / 2 AS mid_rank
    FROM {_SCORES_SUBQUERY}
)
SELECT run_name, count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
       (sum(mid_rank * target) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY run_name
"""

LORENZ_CURVE = f"""
SELECT run_name, customer_id, place, cum_weight, cum_positives, cum_weight / w AS weight_share,
       cum_positives / nullif(p, 0) AS positive_share, cum_weight <= w // 25 AS in_top
FROM {ranking_curve_sql(_SCORES_SUBQUERY, "run_name")}
"""

BLEND_VALIDATION_SCORE = f"""
WITH runs AS (
    SELECT customer_id, target, max(prediction) FILTER (run_name = 'run_a') AS run_a,
           max(prediction) FILTER (run_name = 'run_b') AS run_b, max(prediction) FILTER (run_name = 'run_c') AS run_c
    FROM {_SCORES_SUBQUERY} GROUP BY ALL
),
blended AS (SELECT *, 0.3 * run_a + 0.3 * run_b + 0.4 * run_c AS blend FROM runs WHERE blend IS NOT NULL),
candidates AS (SELECT * FROM blended UNPIVOT (prediction FOR candidate IN (run_a, run_b, run_c, blend)))
SELECT candidate, n_customers, score FROM {ranking_scores_sql("candidates", "candidate")}
"""

BEST_ITERATION = f"""
WITH cells AS (SELECT * FROM {SUMMARY_CELLS} WHERE split = 'train'),
margins AS (
    SELECT customer_id, target, fold, tree_no, sum(vote) OVER (PARTITION BY customer_id ORDER BY tree_no) AS prediction
    FROM {tree_predictions_sql("cells")} JOIN {BASELINE_FOLDS} USING (customer_id, fold)
),
trace AS (
    SELECT fold, tree_no, score, score >= max(score) OVER (PARTITION BY fold) - 1e-9 AS near_best
    FROM saved_trees LEFT JOIN {ranking_scores_sql("margins", "fold, tree_no")} USING (fold, tree_no)
)
SELECT fold, tree_no, score,
       coalesce(near_best AND row_number() OVER (PARTITION BY fold, near_best ORDER BY tree_no) = 1, false) AS is_best
FROM trace
"""
