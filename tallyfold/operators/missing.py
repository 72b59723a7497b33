"""Count missing values (null, NaN and infinity). Empty strings do not count as missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.blocks import SLOT, map_slots_to_names
from tallyfold.functions.scalars import year_month
from tallyfold.operators.columns import null_if_missing_sql
from tallyfold.panel import STATEMENTS, Panel


def missing_counts(
    df: DataFrame, measures: Sequence[str], group_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Return ``n_rows`` and an ``n_missing`` array of per-measure counts for each group. Supports streaming DataFrames."""
    counts_sql = ", ".join(
        f"count(1) - count({null_if_missing_sql(df.schema[name])})" for name in measures
    )
    n_missing = F.expr(f"cast(array({counts_sql}) as array<bigint>)")
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"), n_missing.alias("n_missing")
    )


def unpivot_missing_counts(counts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot :func:`missing_counts` to the grouping columns, ``measure``, ``n_rows`` and ``n_missing``."""
    group_cols = counts.drop("n_rows", "n_missing").columns
    cells = counts.select(
        *group_cols, "n_rows", F.posexplode("n_missing").alias(SLOT, "n_missing")
    )
    return map_slots_to_names(cells, measures).select(
        *group_cols, "measure", "n_rows", "n_missing"
    )


def measures_with_varying_null_counts(
    counts: DataFrame, measures: Sequence[str]
) -> list[str]:
    """Return the measures whose missing count varies across the groups of :func:`missing_counts`."""
    cells = counts.select(F.posexplode("n_missing").alias(SLOT, "n_missing"))
    variation_df = cells.groupBy(SLOT).agg(
        (F.min("n_missing") < F.max("n_missing")).alias("varies")
    )
    return [
        measures[row[SLOT]] for row in sorted(variation_df.filter("varies").collect())
    ]


def null_profile(
    df: DataFrame, measures: Sequence[str], group_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Return one row per group and ``measure`` with ``n_rows`` and ``n_missing``."""
    return unpivot_missing_counts(missing_counts(df, measures, group_cols), measures)


def monthly_null_profile(
    df: DataFrame, measures: Sequence[str], panel: Panel = STATEMENTS
) -> DataFrame:
    """Return the null profile grouped by ``year_month``."""
    return null_profile(df, measures, [year_month(panel.time).alias("year_month")])


def null_drift(
    train_df: DataFrame, test_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compare missing counts and rates between train and test, flagging measures with missing values only in test."""

    def profile_split(df: DataFrame, split: str) -> DataFrame:
        return null_profile(df, measures).select(
            "measure",
            F.col("n_missing").alias(f"{split}_missing"),
            F.try_divide("n_missing", "n_rows").alias(f"{split}_rate"),
        )

    newly_missing = (F.col("train_missing") == 0) & (F.col("test_missing") > 0)
    joined_df = profile_split(train_df, "train").join(
        profile_split(test_df, "test"), "measure"
    )
    return joined_df.select(
        "measure",
        "train_missing",
        "test_missing",
        "train_rate",
        "test_rate",
        newly_missing.alias("newly_missing"),
    )
