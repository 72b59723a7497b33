"""Parse the statement feed: raw CSV lines that are split at every comma, with no quoting or trimming."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions import sql
from tallyfold.operators.columns import nullify_non_finite
from tallyfold.panel import STATEMENTS
from tallyfold.statements import FEED_MEASURES, TEXT_CODES, build_statement_schema

FEED_SCHEMA = "line_id bigint, file_name string, received_at timestamp, csv_line string"
QUARANTINE_COLUMNS = ("line_id", "file_name", "csv_line", "status")

_CUSTOMER_ID = "[0-9a-f]{64}"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER = "[+-]?[0-9]{1,18}"
_NUMBER = "[+-]?[0-9]++(?:[.][0-9]++)?(?:[eE][+-]?[0-9]++)?|NaN|inf|-inf"


def _matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids ``$``, which would also accept a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _is_date(text: Column) -> Column:
    return _matches(text, _DATE) & text.try_cast("date").isNotNull()


def _deduplicate_and_split(feed_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered lines by ``line_id`` and split each line into ``_fields``."""
    lines_df = feed_df.select("line_id", "file_name", "csv_line").dropDuplicates(
        ["line_id"]
    )
    return lines_df.withColumn("_fields", F.split("csv_line", ","))


def _build_numeric_fields_pattern(measures: Sequence[str]) -> str:
    """Build a regex that validates all numeric fields of a line in a single pass."""
    groups = groupby(
        measures, lambda name: "[^,]*+" if name in TEXT_CODES else f"(?:{_NUMBER})?+"
    )
    return "[^,]*+,[^,]*+" + "".join(
        f"(?:,{pattern}){{{len(list(group))}}}" for pattern, group in groups
    )


def parse_feed(
    feed_df: DataFrame, measures: Sequence[str] = FEED_MEASURES
) -> DataFrame:
    """Deduplicate and validate a batch or streaming feed, and parse the valid lines into typed columns.

    ``status`` is 'ok' for valid lines and the rejection reason otherwise. Only rejected lines retain ``csv_line``.
    Empty fields, NaN and infinite values become null.
    """
    line, fields = F.col("csv_line"), F.col("_fields")
    status = (
        F.when(line.isNull() | (line == ""), "blank")
        .when(fields[0] == STATEMENTS.key, "header")
        .when(F.size(fields) != len(measures) + 2, "field_count")
        .when(~_matches(fields[0], _CUSTOMER_ID), "bad_id")
        .when(~_is_date(F.get(fields, 1)), "bad_date")
        .when(~_matches(line, _build_numeric_fields_pattern(measures)), "bad_number")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    validated_df = _deduplicate_and_split(feed_df).withColumn("status", status)
    validated_df = validated_df.withColumns(
        {"_fields": F.when(is_valid, fields), "csv_line": F.when(~is_valid, line)}
    )

    cast_exprs = [
        f"cast(nullif(_fields[{index}], '') as {field.dataType.simpleString()}) as {sql.quote_identifier(field.name)}"
        for index, field in enumerate(
            build_statement_schema([STATEMENTS.key, STATEMENTS.time, *measures])
        )
    ]
    return nullify_non_finite(validated_df.selectExpr(*QUARANTINE_COLUMNS, *cast_exprs))


def with_outcome(parsed_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column. Partitioning by it writes accepted and quarantined rows in a single pass."""
    return parsed_df.withColumn(
        "outcome", F.when(F.col("status") == "ok", "accepted").otherwise("quarantined")
    )


def accepted(lines_df: DataFrame) -> DataFrame:
    """Return the valid statements with their ``line_id``. Requires an ``outcome`` column."""
    return lines_df.filter(F.col("outcome") == "accepted").drop(
        "file_name", "csv_line", "status", "outcome"
    )


def quarantined(lines_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their source, raw text and rejection reason. Requires an ``outcome`` column."""
    return lines_df.filter(F.col("outcome") == "quarantined").select(
        *QUARANTINE_COLUMNS
    )


def infer_field_types(
    feed_df: DataFrame, n_fields: int = len(FEED_MEASURES) + 2
) -> DataFrame:
    """Count each field's values by type and infer a common type, using only lines with ``n_fields`` fields."""
    fields, text = F.col("_fields"), F.col("text")
    lines_df = _deduplicate_and_split(feed_df).filter(
        (F.size(fields) == n_fields) & (fields[0] != STATEMENTS.key)
    )
    value_types = ("empty", "integer", "decimal", "date", "other")
    value_type = (
        F.when(text == "", "empty")
        .when(_matches(text, _INTEGER), "integer")
        .when(_matches(text, _NUMBER), "decimal")
        .when(_is_date(text), "date")
        .otherwise("other")
    )
    values_df = lines_df.select(
        F.posexplode_outer(fields).alias("index", "text")
    ).withColumn("kind", value_type)
    counts_df = values_df.groupBy((F.col("index") + 1).alias("field_no")).agg(
        *(F.count_if(F.col("kind") == name).alias(f"n_{name}") for name in value_types)
    )
    n_numeric = F.col("n_integer") + F.col("n_decimal")
    n_non_empty = n_numeric + F.col("n_date") + F.col("n_other")
    inferred_type = (
        F.when(n_non_empty == 0, "string")
        .when(n_non_empty == F.col("n_integer"), "bigint")
        .when(n_non_empty == n_numeric, "double")
        .when(n_non_empty == F.col("n_date"), "date")
        .otherwise("string")
    )
    return counts_df.withColumn("inferred_type", inferred_type)
