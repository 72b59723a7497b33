"""Shared DuckDB subqueries for the plans' reference SQL.

They use plain windows and joins and no Spark code, so they validate the distributed operators independently.
"""

from __future__ import annotations

from collections.abc import Iterable

from tallyfold.statements import CATEGORICAL, FEED_MEASURES, TEXT_CODES

NUMERIC = [name for name in FEED_MEASURES if name not in TEXT_CODES]
CONTINUOUS = [name for name in FEED_MEASURES if name not in CATEGORICAL]


def render_per_measure(
    template: str, measures: Iterable[str], separator: str = ", "
) -> str:
    """Render a SQL template once per measure, substituting its name for ``{m}``, and join the results."""
    return separator.join(template.replace("{m}", name) for name in measures)


def raw_cells_sql(source: str, measures: Iterable[str]) -> str:
    """Unpivot to one row per statement and numeric ``measure``. The value ``x`` is null if missing or non-finite."""
    return f"""(
        SELECT * REPLACE (CASE WHEN isfinite(x) THEN x END AS x)
        FROM {source} UNPIVOT INCLUDE NULLS (x FOR measure IN ({render_per_measure("{m}", measures)}))
    )"""


def missing_cells_sql(source: str) -> str:
    """Unpivot to one row per statement and ``measure``, including text measures, with a ``missing`` flag."""
    flags = (
        render_per_measure("NOT coalesce(isfinite({m}), false) AS {m}", NUMERIC)
        + ", "
        + render_per_measure("{m} IS NULL AS {m}", TEXT_CODES)
    )
    return f"""(
        SELECT * FROM (SELECT * REPLACE ({flags}) FROM {source})
        UNPIVOT (missing FOR measure IN ({render_per_measure("{m}", FEED_MEASURES)}))
    )"""


QUANTIZE_EXPR = "coalesce(TRY_CAST(floor((x + shift / divisor) / (1 / divisor) + 1e-6) AS INTEGER), -1)"


def prepared_cells_sql(
    source: str, id_columns: str = "split, row_id, customer_id, s_2"
) -> str:
    """Unpivot to one row per statement and ``measure``, with its denoised value ``x``."""
    return f"""(
        SELECT {id_columns}, measure, CASE WHEN divisor IS NULL THEN x ELSE {QUANTIZE_EXPR} END AS x
        FROM {raw_cells_sql(source, NUMERIC)} LEFT JOIN denoise_rules USING (measure)
        UNION ALL
        SELECT {id_columns}, 'd_63', list_position(['CR', 'XZ', 'XM', 'CO', 'CL', 'XL'], d_63) FROM {source}
        UNION ALL
        SELECT {id_columns}, 'd_64', if(d_64 IS NULL, 1, list_position(['O', '-1', 'R', 'U'], d_64) + 1) FROM {source}
    )"""


def prepared_rows_sql(source: str, id_columns: str) -> str:
    """Select denoised statements in wide format, with one column per measure."""
    columns = render_per_measure(
        "max(x) FILTER (measure = '{m}') AS {m}", FEED_MEASURES
    )
    return f"SELECT {id_columns}, {columns} FROM {prepared_cells_sql(source, id_columns)} GROUP BY ALL"


def history_stats_sql(cells: str, keys: str = "customer_id") -> str:
    """Aggregate ``cells`` by ``keys`` and measure; ``recent`` lists the values in reverse chronological order."""
    return f"""(
        SELECT {keys}, measure, count(x) AS n_values, count(*) - count(x) AS n_missing, coalesce(sum(x), 0) AS total,
               min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
               stddev_samp(x) * (min(x) < max(x))::INTEGER AS std_value, var_samp(x) AS var_value,
               first(x ORDER BY s_2, row_id) FILTER (x IS NOT NULL) AS earliest,
               last(x ORDER BY s_2, row_id) FILTER (x IS NOT NULL) AS latest,
               list(x ORDER BY s_2 DESC, row_id DESC) AS recent
        FROM {cells} GROUP BY {keys}, measure
    )"""


def gaps_sql(source: str) -> str:
    """Compute each statement's ``gap`` in days since the previous statement, and its ``recency`` rank."""
    return f"""(
        SELECT customer_id, s_2, row_id,
               (s_2 - lag(s_2) OVER (PARTITION BY customer_id ORDER BY s_2, row_id))::INTEGER AS gap,
               row_number() OVER (PARTITION BY customer_id ORDER BY s_2 DESC, row_id DESC) AS recency
        FROM {source}
    )"""


def cadence_sql(source: str) -> str:
    """Compute each customer's distinct date count, gap statistics and three latest gaps."""
    return f"""
        SELECT customer_id, count(DISTINCT s_2) AS n_dates, (count(DISTINCT s_2) = 13)::INTEGER AS full_history,
               max(gap) AS gap_max, min(gap) AS gap_min, avg(gap) AS gap_mean, stddev_samp(gap) AS gap_std,
               {render_per_measure("max(gap) FILTER (recency = {m}) AS gap_{m}", "123")}
        FROM {gaps_sql(source)} GROUP BY customer_id"""


def rolling_gaps_sql(source: str) -> str:
    """Aggregate the rolling means of each customer's statement gaps, for window sizes 2, 3 and 4."""
    window_template = f"""
        SELECT customer_id, {{m}} AS window_size,
               max(days) AS max_days, min(days) AS min_days, avg(days) AS mean_days, stddev_samp(days) AS std_days
        FROM (
            SELECT customer_id, CASE WHEN count(gap) OVER run = {{m}} THEN avg(gap) OVER run END AS days
            FROM {gaps_sql(source)}
            WINDOW run AS (PARTITION BY customer_id ORDER BY s_2, row_id ROWS {{m}} - 1 PRECEDING)
        ) GROUP BY customer_id"""
    return render_per_measure(window_template, "234", " UNION ALL ")


def ranking_curve_sql(scores: str, group_columns: str) -> str:
    """Compute each row's rank, weight and cumulative sums within its group, along with the group totals."""
    return f"""(
        SELECT *, row_number() OVER ranked AS place,
               (sum(weight) OVER ranked)::BIGINT AS cum_weight, (sum(target) OVER ranked)::BIGINT AS cum_positives,
               sum(weight) OVER whole AS w, sum(target) OVER whole AS p, sum(1 - target) OVER whole AS n
        FROM (SELECT *, if(target = 0, 20, 1) AS weight FROM {scores})
        WINDOW whole AS (PARTITION BY {group_columns}), ranked AS (PARTITION BY {group_columns} ORDER BY prediction DESC, customer_id)
    )"""


def ranking_scores_sql(scores: str, group_columns: str) -> str:
    """Compute the capture rate, weighted Gini and rank score of each group."""
    return f"""(
        SELECT {group_columns}, n_customers, capture, raw_gini, raw_gini / perfect AS gini, (capture + gini) / 2 AS score
        FROM (
            SELECT {group_columns}, count(*) AS n_customers, 10 * n * (w - 19) / w AS perfect,
                   if(p * n = 0, NULL, count(*) FILTER (target = 1 AND cum_weight <= w // 25) / p) AS capture,
                   if(p * n = 0, NULL, sum((cum_positives / p - cum_weight / w) * weight)) AS raw_gini
            FROM {ranking_curve_sql(scores, group_columns)} GROUP BY {group_columns}, w, p, n
        )
    )"""


BOTH_SPLITS = "(SELECT 'train' AS split, * FROM train_statements UNION ALL SELECT 'test', * FROM test_statements)"

LABELS = (
    "(SELECT DISTINCT customer_id, target FROM train_labels WHERE target IN (0, 1))"
)

BASELINE_FOLDS = f"""(
    SELECT DISTINCT customer_id, target, fold
    FROM validation_scores JOIN {LABELS} USING (customer_id) WHERE run_name = 'run_a'
)"""

PREPARED_STATS = history_stats_sql(
    prepared_cells_sql(BOTH_SPLITS), "split, customer_id"
)

SUMMARY_CELLS = f"""(
    SELECT split, customer_id, measure, stat, x FROM {PREPARED_STATS} UNPIVOT INCLUDE NULLS (
        x FOR stat IN ({render_per_measure("{m}_value AS '{m}'", ["max", "min", "std", "mean"])}, latest AS 'last')
    )
)"""

IS_CATEGORICAL = f"measure IN {CATEGORICAL}"

NUMBER_PATTERN = "NaN|inf|-inf|[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"


def is_date_sql(expr: str) -> str:
    """Build a predicate that checks whether a string expression is a valid yyyy-MM-dd date."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"({format_check} AND {expr} >= '0001' AND TRY_CAST({expr} AS DATE) IS NOT NULL)"


_FIELDS = {
    name: f"fields[{position}]" for position, name in enumerate(FEED_MEASURES, start=3)
}

_TYPED_FIELDS = ", ".join(
    (
        f"nullif({field}, '') AS {name}"
        if name in TEXT_CODES
        else f"CASE WHEN isfinite(TRY_CAST({field} AS DOUBLE)) THEN TRY_CAST({field} AS DOUBLE) END AS {name}"
    )
    for name, field in _FIELDS.items()
)

PARSED_FEED = f"""(
    SELECT line_id, status, fields[1] AS customer_id, fields[2]::DATE AS s_2, {_TYPED_FIELDS}
    FROM (
        SELECT line_id,
               CASE WHEN coalesce(csv_line, '') = '' THEN 'blank'
                    WHEN parts[1] = 'customer_id' THEN 'header'
                    WHEN len(parts) <> 58 THEN 'field_count'
                    WHEN NOT regexp_full_match(parts[1], '[0-9a-f]{{64}}') THEN 'bad_id'
                    WHEN NOT {is_date_sql("parts[2]")} THEN 'bad_date'
                    WHEN NOT list_bool_and([
                        part = '' OR regexp_full_match(part, '{NUMBER_PATTERN}') FOR part IN parts[3:28] || parts[31:58]
                    ]) THEN 'bad_number'
                    ELSE 'ok' END AS status,
               CASE WHEN status = 'ok' THEN parts END AS fields
        FROM (SELECT DISTINCT line_id, csv_line, string_split(csv_line, ',') AS parts FROM statement_feed)
    )
)"""

ACCEPTED_LINES = f"(SELECT * EXCLUDE (status) FROM {PARSED_FEED} WHERE status = 'ok')"

TREE_SPLITS = """(
    SELECT tree_id, unnest(splits, recursive := true), generate_subscripts(splits, 1) - 1 AS bit FROM saved_trees
)"""


def tree_predictions_sql(cells: str, keys: str = "customer_id") -> str:
    """Compute each saved tree's leaf value (``vote``) from long-format rows of (keys, measure, stat, x)."""
    return f"""(
        SELECT {keys}, fold, tree_no, leaves[leaf + 1] AS vote
        FROM (
            SELECT {keys}, tree_id, sum(if(x > threshold, 1 << bit, 0))::INTEGER AS leaf
            FROM {cells} JOIN {TREE_SPLITS} USING (measure, stat) GROUP BY ALL
        ) JOIN saved_trees USING (tree_id)
    )"""
