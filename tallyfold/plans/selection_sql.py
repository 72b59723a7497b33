"""DuckDB reference queries for the jobs in :mod:`tallyfold.plans.selection` that involve no training."""

from tallyfold.plans.inputs_sql import (
    IS_CATEGORICAL,
    LABELS,
    SUMMARY_CELLS,
    TREE_SPLITS,
    tree_predictions_sql,
)

_MEAN_IMPORTANCES = """(
    SELECT run_id, feature, avg(importance) AS importance
    FROM (SELECT DISTINCT * FROM feature_importances WHERE isfinite(importance)) GROUP BY ALL
)"""

SELECT_BY_NULL_RATE = f"""
SELECT 'fe_group_' || stat || '_key_ID_' || measure AS feature, count(*) - count(x) AS n_missing,
       n_missing / count(*) AS null_rate, null_rate < 0.5 AS selected
FROM {SUMMARY_CELLS} WHERE split = 'train' AND (stat = 'last' OR NOT {IS_CATEGORICAL}) GROUP BY feature
"""

LOSS_CHANGE_IMPORTANCE = f"""
WITH inputs AS (SELECT DISTINCT measure, stat FROM {TREE_SPLITS}),
cells AS (
    SELECT customer_id, target, measure, stat, x, avg(x) OVER (PARTITION BY measure, stat) AS mean
    FROM {SUMMARY_CELLS} JOIN {LABELS} USING (customer_id) JOIN inputs USING (measure, stat) WHERE split = 'train'
),
trials AS (
    SELECT trial, customer_id, target, measure, stat, if(trial = [measure, stat], mean, x) AS x
    FROM (SELECT *, unnest((SELECT list([measure, stat]) FROM inputs) || [[]]) AS trial FROM cells)
),
margins AS (
    SELECT trial, customer_id, target, fold, sum(vote) AS margin
    FROM {tree_predictions_sql("trials", "trial, customer_id, target")} GROUP BY ALL
),
losses AS (SELECT trial, avg(ln(1 + exp(if(target = 1, -margin, margin)))) AS loss FROM margins GROUP BY trial)
SELECT trial[1] AS measure, trial[2] AS stat, loss - (SELECT loss FROM losses WHERE trial = []) AS importance
FROM losses WHERE trial <> []
"""

TOP_K_FEATURES = f"""
SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature))::INTEGER AS place
FROM {_MEAN_IMPORTANCES} QUALIFY place <= 30
"""

UNION_FEATURE_SETS = f"""
SELECT feature, count(*) AS n_runs, min(place) AS best_place FROM ({TOP_K_FEATURES}) GROUP BY feature
"""

IMPORTANCE_ROLLUPS = f"""
WITH labelled AS (
    SELECT run_id, importance, tokens[2] AS kind, tokens[-2] || '_' || tokens[-1] AS source,
           CASE WHEN contains(feature, 'group') THEN tokens[2] || tokens[3] END AS "aggregate",
           CASE WHEN contains(feature, 'group') THEN tokens[5] || '_' || tokens[6] END AS comparison,
           CASE WHEN contains(feature, 'rollingMean') THEN tokens[4] END AS "window",
           CASE WHEN contains(feature, 'recentDiff') THEN tokens[4] END AS "interval"
    FROM (SELECT *, string_split(feature, '_') AS tokens FROM {_MEAN_IMPORTANCES})
)
SELECT run_id, report, label, count(*) AS n_features, if(report = 'source', max(importance), avg(importance)) importance
FROM labelled UNPIVOT (label FOR report IN (COLUMNS(* EXCLUDE (run_id, importance)))) GROUP BY run_id, report, label
"""
