"""Incrementally update stored statements and features from a feed batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.aggregates import statistic
from tallyfold.functions.scalars import year_month
from tallyfold.operators.history import aggregate_measures
from tallyfold.operators.merging import (
    get_updated_histories,
    get_latest_lines,
    build_initial_store,
    compute_upserts,
    merge_latest_lines,
)
from tallyfold.operators.sampling import rows_of_entities
from tallyfold.panel import STATEMENTS
from tallyfold.plans.ingest import write_parsed_feed
from tallyfold.plans.inputs import KEY
from tallyfold.session import materialize, resolve_output_dir
from tallyfold.sources.feed import accepted
from tallyfold.sources.keyed_table import KeyedTable
from tallyfold.sources.tables import Tables

# Maps each column of the feature table to the statistic that computes it.
CURRENT_FEATURES = {
    "n_values": "count",
    "min_value": "min",
    "max_value": "max",
    "mean_value": "mean",
    "std_value": "std",
    "latest": "last",
}


def _open_monthly_partitioned_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a table keyed by customer and date, partitioned by month because batches mostly affect recent months."""
    return KeyedTable(
        spark, path, [KEY, STATEMENTS.time], period=year_month(STATEMENTS.time)
    )


def upsert_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a store with one row per customer and date, and return the store.

    The first run initializes the store from the test statements. An upsert writes only the rows it changes, and
    malformed lines are quarantined under ``feed``.
    """
    tables = Tables(spark, data_dir)
    path = resolve_output_dir(spark, output_dir, "statement_store")
    store = _open_monthly_partitioned_table(spark, f"{path}/statements")
    if not store.exists():
        store.replace(build_initial_store(tables.raw("test")))
    valid_lines = accepted(write_parsed_feed(tables, f"{path}/feed"))
    store.upsert(compute_upserts(store.read(near=valid_lines), valid_lines))
    return store.read().select(
        KEY, STATEMENTS.time, "origin", *tables.roles_of("test").measures
    )


def refresh_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the stored features of only the customers in the feed, and return the table.

    The first run builds the table from the test statements. The latest line for each customer and date is stored
    under ``lines``, so the result matches a full rebuild regardless of the order in which batches arrive.
    """
    tables = Tables(spark, data_dir)
    path = resolve_output_dir(spark, output_dir, "feature_store")

    def compute_features(statements: DataFrame, refreshed: bool) -> DataFrame:
        aggregates = {
            column: statistic(name) for column, name in CURRENT_FEATURES.items()
        }
        stats = aggregate_measures(
            statements, tables.roles_of("test").continuous, aggregates
        )
        return stats.withColumn("refreshed", F.lit(refreshed))

    feature_table = KeyedTable(spark, f"{path}/features", [KEY])
    if not feature_table.exists():
        feature_table.replace(compute_features(tables.raw("test"), refreshed=False))
    valid_lines = accepted(write_parsed_feed(tables, f"{path}/feed"))
    lines_table = _open_monthly_partitioned_table(spark, f"{path}/lines")
    lines_table.upsert(
        merge_latest_lines(lines_table.read(near=valid_lines), valid_lines)
        if lines_table.exists()
        else get_latest_lines(valid_lines)
    )
    affected_customer_lines = materialize(
        rows_of_entities(lines_table.read(), valid_lines)
    )
    feature_table.upsert(
        compute_features(
            get_updated_histories(tables.raw("test"), affected_customer_lines),
            refreshed=True,
        )
    )
    return feature_table.read()
