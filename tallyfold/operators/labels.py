"""Validate labels, join them to statements and report label coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import shuffle_join, join_lookup
from tallyfold.panel import STATEMENTS, Panel


def get_valid_labels(labels: DataFrame, panel: Panel = STATEMENTS) -> DataFrame:
    """Return one row per entity with a label of 0 or 1, taking the maximum if labels conflict."""
    valid_df = labels.filter(F.col(panel.label).isin(0, 1))
    return valid_df.groupBy(panel.key).agg(F.max(panel.label).alias(panel.label))


def attach_labels(
    df: DataFrame, labels: DataFrame, how: str = "left", panel: Panel = STATEMENTS
) -> DataFrame:
    """Join each entity's valid label to its rows. Labels are deduplicated to avoid join fan-out."""
    return join_lookup(df, get_valid_labels(labels, panel), [panel.key], how)


def label_coverage(
    df: DataFrame, labels: DataFrame, panel: Panel = STATEMENTS
) -> DataFrame:
    """For each entity in either input, return its row counts in both and any reason for exclusion from training."""
    statement_counts = df.groupBy(panel.key).agg(F.count("*").alias("n_statements"))
    label_counts = labels.groupBy(panel.key).agg(
        F.count("*").alias("n_label_rows"),
        F.count_if(F.col(panel.label).isin(0, 1)).alias("n_usable"),
    )
    status = (
        F.when(F.col("n_statements") == 0, "no_statements")
        .when(F.col("n_label_rows") == 0, "no_label")
        .when(F.col("n_usable") == 0, "bad_target")
        .otherwise("ok")
    )
    joined_df = shuffle_join(statement_counts, label_counts, panel.key, "full").fillna(
        0, ["n_statements", "n_label_rows"]
    )
    return joined_df.select(
        panel.key, "n_statements", "n_label_rows", status.alias("status")
    )


def rate_by_history_length(
    df: DataFrame, labels: DataFrame, panel: Panel = STATEMENTS
) -> DataFrame:
    """Compute the default rate of labelled entities, grouped by their number of distinct dates."""
    history_lengths = df.groupBy(panel.key).agg(
        F.countDistinct(panel.time).alias("n_dates")
    )
    labelled_df = shuffle_join(
        history_lengths, get_valid_labels(labels, panel), panel.key
    )
    return labelled_df.groupBy("n_dates").agg(
        F.count("*").alias("n_customers"),
        F.sum(panel.label).alias("n_defaults"),
        F.avg(panel.label).alias("default_rate"),
    )
