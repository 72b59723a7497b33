"""Compute upserts from a batch of new and corrected statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.columns import nullify_non_finite
from tallyfold.operators.joins import shuffle_join, split_by_keys
from tallyfold.operators.ordering import keep_latest_by_key
from tallyfold.operators.sampling import rows_of_entities
from tallyfold.panel import STATEMENTS, Panel


def build_initial_store(statements: DataFrame, panel: Panel = STATEMENTS) -> DataFrame:
    """Deduplicate to the latest statement per entity and date, with ``origin`` 'kept' and a null ``line_id``.

    Only statements with a duplicate entity and date are shuffled.
    """
    keys = [panel.key, panel.time]
    # Wrap the join key in a struct for null-safe equality.
    struct_key = F.struct(*keys).alias("_dated")
    duplicate_keys = (
        statements.groupBy(*keys).count().filter("count > 1").select(struct_key)
    )
    unique_df, duplicates_df = split_by_keys(
        statements.select("*", struct_key), duplicate_keys, ["_dated"]
    )
    latest_df = unique_df.drop("_dated").unionByName(
        keep_latest_by_key(duplicates_df.drop("_dated"), keys, panel.sequence)
    )
    latest_df = latest_df.drop(panel.sequence)
    return nullify_non_finite(latest_df).withColumns(
        {"origin": F.lit("kept"), "line_id": F.lit(None).cast("bigint")}
    )


def get_latest_lines(lines: DataFrame, panel: Panel = STATEMENTS) -> DataFrame:
    """Return the line with the highest ``line_id`` for each entity and date."""
    return keep_latest_by_key(lines, [panel.key, panel.time], "line_id")


def merge_latest_lines(
    existing_lines: DataFrame, lines: DataFrame, panel: Panel = STATEMENTS
) -> DataFrame:
    """For each entity and date in ``lines``, return the latest line across ``lines`` and ``existing_lines``."""
    keys = [panel.key, panel.time]
    _, matched_df = split_by_keys(existing_lines, lines, keys)
    return get_latest_lines(lines.unionByName(matched_df), panel)


def compute_upserts(
    store: DataFrame, lines: DataFrame, panel: Panel = STATEMENTS
) -> DataFrame:
    """Return the lines to upsert into the store, with ``origin`` set to 'inserted' or 'updated'.

    The store tracks each row's ``line_id``, so late-arriving older lines and duplicate deliveries are ignored.
    """
    keys = [panel.key, panel.time]
    existing_df = store.select(
        *keys, F.col("origin").alias("_origin"), F.col("line_id").alias("_line_id")
    )
    _, matched_df = split_by_keys(existing_df, lines, keys)
    joined_df = shuffle_join(get_latest_lines(lines, panel), matched_df, keys, "left")
    upserts_df = joined_df.filter(
        F.col("_line_id").isNull() | (F.col("line_id") > F.col("_line_id"))
    )
    origin = F.when(F.col("_origin").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    return upserts_df.withColumn("origin", origin).select(*store.columns)


def get_updated_histories(
    statements: DataFrame, lines: DataFrame, panel: Panel = STATEMENTS
) -> DataFrame:
    """Return full histories for the entities in ``lines``, with the latest line replacing all statements for its date."""
    keys = [panel.key, panel.time]
    histories_df = rows_of_entities(statements, lines, panel)
    unchanged_df, _ = split_by_keys(histories_df, lines, keys)
    return unchanged_df.unionByName(
        get_latest_lines(lines, panel).withColumnRenamed("line_id", panel.sequence)
    )
