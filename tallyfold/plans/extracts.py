"""Statement-level extracts for downstream analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.scalars import year_month
from tallyfold.operators.columns import fill_missing, find_columns
from tallyfold.operators.joins import union_with_source
from tallyfold.operators.labels import attach_labels
from tallyfold.operators.moments import column_moments
from tallyfold.panel import STATEMENTS
from tallyfold.plans.inputs import LABEL
from tallyfold.session import materialize
from tallyfold.sources.feed import accepted, parse_feed, with_outcome
from tallyfold.sources.tables import Tables
from tallyfold.statements import SPLITS


def denoised_statements(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Return a split's prepared statements at full precision, computed on the fly without a shuffle."""
    return Tables(spark, data_dir).prepared(split)


def mean_filled_statements(
    spark: SparkSession, data_dir: str, split: str = "test"
) -> DataFrame:
    """Return the continuous measures imputed with their training means, for tools that reject missing values."""
    tables = Tables(spark, data_dir)
    train_moments = column_moments(tables.raw(), tables.roles.continuous)
    means = {measure: moments.mean or 0.0 for measure, moments in train_moments.items()}
    return fill_missing(tables.raw(split).select(*STATEMENTS.identity, *means), means)


def labelled_family(spark: SparkSession, data_dir: str, family: str = "d") -> DataFrame:
    """Return one family's raw measures for every training statement, with the customer's target if available."""
    tables = Tables(spark, data_dir)
    columns = [
        *STATEMENTS.identity,
        *find_columns(tables.raw(), f"{family}_", without=STATEMENTS.identity),
    ]
    return attach_labels(tables.raw(), tables["train_labels"]).select(*columns, LABEL)


def statements_out_of_range(
    spark: SparkSession,
    data_dir: str,
    measure: str = "d_62",
    low: float = 0.0,
    high: float = 1.1,
) -> DataFrame:
    """Return the statements excluded from a measure's histogram because the value is missing or out of range."""
    tables = Tables(spark, data_dir)
    value = F.col(measure)
    # Check for NaN explicitly: Parquet statistics ignore it, so a pushed-down range filter could skip its row group.
    excluded_df = tables.per_split(tables.raw).filter(
        value.isNull() | F.isnan(value) | ~value.between(low, high)
    )
    return excluded_df.select(
        "split",
        *STATEMENTS.identity,
        year_month(STATEMENTS.time).alias("year_month"),
        measure,
    )


def all_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all statements, tagged with their ``source``. Stored rows have a ``row_id``; feed rows a ``line_id``."""
    tables = Tables(spark, data_dir)
    feed_df = accepted(materialize(with_outcome(parse_feed(tables["statement_feed"]))))
    return union_with_source(
        {**{split: tables.raw(split) for split in SPLITS}, "feed": feed_df}, "source"
    )
