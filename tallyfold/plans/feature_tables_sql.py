"""DuckDB SQL reference queries for :mod:`tallyfold.plans.feature_tables`."""

from tallyfold.plans.inputs_sql import (
    CONTINUOUS,
    IS_CATEGORICAL,
    LABELS,
    PREPARED_STATS,
    cadence_sql,
    render_per_measure,
    rolling_gaps_sql,
)

_COMPARISON_STATS = ("first", "mean", "std", "max", "min")
_SUMMARY_STATS = ("max", "min", "mean", "std")
_RATIO = "CASE WHEN abs({m}_value) > 1e-12 THEN latest / {m}_value END"


def _history_features_sql(split: str) -> str:
    return f"""
    WITH stats AS (SELECT *, earliest AS first_value FROM {PREPARED_STATS}),
    continuous AS (
        SELECT customer_id, measure, {render_per_measure("{m}_value AS fe_group_{m}_key_ID_", _SUMMARY_STATS)},
               {render_per_measure("latest - {m}_value AS fe_group_key_ID_last{m}_sub_", _COMPARISON_STATS)},
               {render_per_measure(_RATIO + " AS fe_group_key_ID_last{m}_div_", _COMPARISON_STATS)},
               recent[1] - recent[2] AS fe_recentDiff_interval_1_,
               (recent[1] + recent[2]) / 2 AS fe_rollingMean_window_2_
        FROM stats WHERE split = '{split}' AND NOT {IS_CATEGORICAL}
    ),
    rhythm AS (
        SELECT customer_id, n_dates::DOUBLE AS fe_transaction_num, full_history AS fe_is_transaction_num_over_13,
               {render_per_measure("gap_{m} AS fe_transaction_days_{m}", _SUMMARY_STATS)},
               {render_per_measure("gap_{m} AS fe_recentPayDiffBeforePay_recent_{m}", "123")}
        FROM ({cadence_sql(f"{split}_statements")})
    ),
    counted AS (
        SELECT measure FROM stats JOIN {LABELS} USING (customer_id)
        WHERE split = 'train' GROUP BY measure HAVING count(DISTINCT n_missing) > 1
    )
    SELECT customer_id, prefix || measure AS feature, feature_value
    FROM continuous UNPIVOT INCLUDE NULLS (feature_value FOR prefix IN (COLUMNS('^fe_')))
    UNION ALL
    SELECT customer_id, 'fe_group_last_key_ID_' || measure, latest FROM stats WHERE split = '{split}'
    UNION ALL
    SELECT customer_id, 'fe_nullCount_' || measure, n_missing
    FROM stats JOIN counted USING (measure) WHERE split = '{split}'
    UNION ALL
    SELECT * FROM rhythm UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS('^fe_')))
    UNION ALL
    SELECT customer_id, 'fe_transaction_days_rolling_' || window_size || '_' || stat, days
    FROM ({rolling_gaps_sql(f"{split}_statements")})
    UNPIVOT INCLUDE NULLS (days FOR stat IN ({render_per_measure("{m}_days AS {m}", _SUMMARY_STATS)}))
    """


_COMPACT_COLUMNS = """
    {m}.max_value AS fe_group_max_key_ID_{m}, {m}.min_value AS fe_group_min_key_ID_{m},
    {m}.std_value AS fe_group_std_key_ID_{m}, {m}.mean_value AS fe_group_mean_key_ID_{m},
    {m}.latest AS fe_group_last_key_ID_{m}, {m}.latest - {m}.mean_value AS fe_group_key_ID_lastmean_sub_{m},
    CASE WHEN abs({m}.mean_value) > 1e-12 THEN {m}.latest / {m}.mean_value END AS fe_group_key_ID_lastmean_div_{m}"""
_ORDER_STAT_COLUMNS = """
    list_median({m}.recent) AS fe_group_median_key_ID_{m}, list_unique({m}.recent) AS fe_group_nunique_key_ID_{m}"""

COMPACT_FEATURES = f"""
WITH stats AS (SELECT * FROM {PREPARED_STATS} WHERE split = 'train')
SELECT customer_id, {render_per_measure(_COMPACT_COLUMNS, CONTINUOUS)}, {render_per_measure(_ORDER_STAT_COLUMNS, CONTINUOUS)},
       n_dates AS fe_transaction_num, full_history AS fe_is_transaction_num_over_13,
       {render_per_measure("gap_{m} AS fe_transaction_days_{m}", _SUMMARY_STATS)}
FROM ({cadence_sql("train_statements")})
JOIN (
    SELECT customer_id, {render_per_measure("any_value(stats) FILTER (measure = '{m}') AS {m}", CONTINUOUS)} FROM stats GROUP BY 1
) USING (customer_id)
"""

TRAINING_FEATURES = f"SELECT * FROM ({_history_features_sql('train')}) SEMI JOIN {LABELS} USING (customer_id)"

SCORING_FEATURES = _history_features_sql("test")
