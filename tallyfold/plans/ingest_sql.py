"""DuckDB SQL reference queries for :mod:`tallyfold.plans.ingest`."""

from tallyfold.plans.inputs_sql import (
    BOTH_SPLITS,
    IS_CATEGORICAL,
    NUMBER_PATTERN,
    PARSED_FEED,
    is_date_sql,
    prepared_cells_sql,
)

PARSE_STATEMENT_FEED = f"SELECT * FROM {PARSED_FEED}"

INFER_FEED_SCHEMA = f"""
WITH lines AS (SELECT DISTINCT line_id, string_split(csv_line, ',') AS parts FROM statement_feed),
fields AS (
    SELECT unnest(parts) AS text, generate_subscripts(parts, 1)::INTEGER AS field_no
    FROM lines WHERE len(parts) = 58 AND parts[1] <> 'customer_id'
),
kinds AS (
    SELECT field_no, CASE WHEN text = '' THEN 'empty'
                          WHEN regexp_full_match(text, '[+-]?[0-9]{{1,18}}') THEN 'integer'
                          WHEN regexp_full_match(text, '{NUMBER_PATTERN}') THEN 'decimal'
                          WHEN {is_date_sql("text")} THEN 'date'
                          ELSE 'other' END AS kind
    FROM fields
)
SELECT field_no, count(*) FILTER (kind = 'empty') AS n_empty, count(*) FILTER (kind = 'integer') AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'date') AS n_date,
       count(*) FILTER (kind = 'other') AS n_other,
       CASE WHEN bool_and(kind = 'integer') FILTER (kind <> 'empty') THEN 'bigint'
            WHEN bool_and(kind IN ('integer', 'decimal')) FILTER (kind <> 'empty') THEN 'double'
            WHEN bool_and(kind = 'date') FILTER (kind <> 'empty') THEN 'date'
            ELSE 'string' END AS inferred_type
FROM kinds GROUP BY field_no
"""

NARROW_TYPES = f"""
SELECT split, measure, min(x) AS min_value, max(x) AS max_value,
       CASE WHEN measure NOT IN (SELECT measure FROM denoise_rules) AND measure NOT IN ('d_63', 'd_64')
                 THEN if(max(abs(x)) >= 3.4028234663852886e38, 'double', 'float')
            WHEN min(x) IS NULL OR min(x) > -128 AND max(x) < 127 THEN 'tinyint'
            WHEN min(x) > -32768 AND max(x) < 32767 THEN 'smallint'
            WHEN min(x) > -2147483648 AND max(x) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS storage_type
FROM {prepared_cells_sql(BOTH_SPLITS)} GROUP BY split, measure
"""

JOIN_FAMILY_SLICES = "SELECT * FROM train_statements WHERE customer_id IN (SELECT customer_id FROM train_labels)"

LIST_TEST_CUSTOMERS = "SELECT customer_id, min(row_id) AS first_row_id FROM test_statements GROUP BY customer_id"

SPLIT_CUSTOMERS = """
WITH held_out AS (SELECT customer_id FROM train_statements GROUP BY customer_id ORDER BY min(row_id) LIMIT 10)
SELECT row_id, customer_id, if(customer_id IN (SELECT customer_id FROM held_out), 'holdout', 'train') AS side
FROM train_statements
"""

SORTED_PANEL_EXPORT = """
SELECT row_id, customer_id, s_2, row_number() OVER (ORDER BY customer_id, s_2, row_id) AS place FROM train_statements
"""

CATEGORY_LEVELS = f"""
WITH levels AS (
    SELECT measure, x::INTEGER AS code,
           count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows
    FROM {prepared_cells_sql(BOTH_SPLITS)} WHERE {IS_CATEGORICAL} AND x IS NOT NULL GROUP BY ALL
)
SELECT measure, code,
       CASE WHEN train_rows > 0
            THEN row_number() OVER (PARTITION BY measure, train_rows > 0 ORDER BY code) - 1 END::INTEGER AS level_index,
       train_rows, test_rows
FROM levels
"""
