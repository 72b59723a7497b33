"""Tests that approximate quantiles and distinct counts stay within their error bounds."""

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from tallyfold.operators import profiling
from tallyfold.operators.profiling import sketch_distinct_counts, sketch_quantiles
from tallyfold.plans import profiles
from tallyfold.plans.inputs_sql import BOTH_SPLITS
from tests.compare import get_executed_plan, run_duckdb_query


def load_statements_by_split(data_dir):
    return (
        run_duckdb_query(data_dir, f"FROM {BOTH_SPLITS}")
        .replace([np.inf, -np.inf], np.nan)
        .groupby("split")
    )


def test_approx_quantiles_are_within_rank_error(spark, awkward_dir):
    splits = load_statements_by_split(awkward_dir)
    estimates = profiles.approx_column_quantiles(spark, awkward_dir).collect()
    assert len(estimates) == 2 * 54 * 5
    for row in estimates:
        values = np.sort(splits.get_group(row.split)[row.measure].dropna())
        assert row.n_values == len(values)
        if len(values) == 0:
            assert row.estimate is None
        else:
            lower_rank = np.floor((row.pct / 100 - 0.001) * len(values))
            upper_rank = np.ceil((row.pct / 100 + 0.001) * len(values))
            assert (
                values.take(int(lower_rank) - 1, mode="clip")
                <= row.estimate
                <= values.take(int(upper_rank), mode="clip")
            )


def test_approx_distinct_counts_are_within_relative_error(spark, awkward_dir):
    splits = load_statements_by_split(awkward_dir)
    estimates = profiles.approx_distinct_counts(spark, awkward_dir).collect()
    assert len(estimates) == 2 * 58
    for row in estimates:
        values = splits.get_group(row.split)[row.column_name]
        assert row.n_values == values.count()
        assert row.estimate == approx(values.nunique(), rel=0.05)


def test_large_input_sketches_are_merged_in_stages(spark, monkeypatch):
    monkeypatch.setattr(profiling, "_SKETCHES_PER_MERGE", 3)
    row_count = 1_000_003
    df = spark.range(row_count, numPartitions=40).select(
        (F.col("id") * 7919 % row_count).cast("double").alias("x")
    )
    quantiles_df = sketch_quantiles(df, ["x"], [1, 25, 50, 75, 99])
    distinct_counts_df = sketch_distinct_counts(df, ["x"])
    for row in quantiles_df.collect():
        assert (
            row.estimate / row_count == approx(row.pct / 100, abs=0.001)
            and row.n_values == row_count
        )
    assert distinct_counts_df.first().estimate == approx(row_count, rel=0.05)
    assert "SinglePartition" not in get_executed_plan(quantiles_df) + get_executed_plan(
        distinct_counts_df
    )


def test_sketches_handle_empty_input(spark):
    empty_df = spark.range(0).selectExpr("double(id) as x")
    assert sketch_quantiles(empty_df, ["x"], [50]).collect() == [("x", 50, 0, None)]
    assert sketch_distinct_counts(empty_df, ["x"]).collect() == [("x", 0, 0)]
