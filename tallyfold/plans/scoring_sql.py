"""DuckDB reference query for the saved-model predictions in :mod:`tallyfold.plans.scoring`."""

from tallyfold.plans.inputs_sql import SUMMARY_CELLS, tree_predictions_sql

FOLD_AVERAGE_PREDICT = f"""
WITH cells AS (SELECT * FROM {SUMMARY_CELLS} WHERE split = 'test'),
folds AS (SELECT customer_id, fold, 1 / (1 + exp(-sum(vote))) AS probability FROM {tree_predictions_sql("cells")} GROUP BY ALL)
SELECT customer_id, list(probability ORDER BY fold) AS fold_predictions, avg(probability) AS prediction
FROM folds GROUP BY customer_id
"""
