"""Profile a table's measures with summary statistics, sketches, histograms and drift metrics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions import sql
from tallyfold.functions.aggregates import VALUE
from tallyfold.functions.blocks import (
    SLOT,
    lookup_by_slot,
    map_all_slots_to_names,
    map_slots_to_names,
    to_cells,
)
from tallyfold.functions.scalars import year_month
from tallyfold.operators.columns import nullify_non_finite, null_if_missing_sql
from tallyfold.operators.joins import shuffle_join, union_by_name
from tallyfold.operators.moments import column_moments
from tallyfold.operators.quantiles import exact_summary
from tallyfold.panel import STATEMENTS, Panel
from tallyfold.session import materialize, create_small_dataframe

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence. At half the size, the chance that one
# of several hundred estimates exceeds 0.1% error would be too high.
_QUANTILE_SKETCH_SIZE = 8192
# A HyperLogLog sketch with 2^14 registers has a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Number of sketches merged per task. Three merge stages cover two million partitions.
_SKETCHES_PER_MERGE = 128


def _aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_agg_sql: Callable[[str], str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Apply the same SQL aggregates to each column's non-missing values. Return one row per group and ``measure``."""
    structs = ", ".join(
        f"struct({sql.literal(name)} as measure, {build_agg_sql(sql.quote_identifier(name))})"
        for name in columns
    )
    grouped = nullify_non_finite(df.select(*groups, *columns)).groupBy(*groups)
    return grouped.agg(F.expr(f"array({structs})").alias("_columns")).select(
        *groups, F.inline_outer("_columns")
    )


def _sketch_columns(
    df: DataFrame, columns: Sequence[str], sketch: Callable[[str], str], merge: str
) -> DataFrame:
    """Compute each column's ``n_values`` and ``sketch`` by tree aggregation, merging adjacent partitions first."""
    bucketed_df = df.withColumn(
        "_circle", F.expr(f"spark_partition_id() div {_SKETCHES_PER_MERGE}")
    )
    sketches_df = _aggregate_columns(
        bucketed_df,
        columns,
        lambda x: f"count({x}) n_values, {sketch(x)} sketch",
        ["_circle"],
    )
    merge_exprs = F.sum("n_values").alias("n_values"), F.expr(merge).alias("sketch")
    partial_df = sketches_df.groupBy(
        "measure", F.expr(f"_circle div {_SKETCHES_PER_MERGE}")
    ).agg(*merge_exprs)
    zero_counts_df = create_small_dataframe(
        df.sparkSession,
        [(name, 0) for name in columns],
        "measure string, n_values bigint",
    )
    return (
        union_by_name([partial_df, zero_counts_df]).groupBy("measure").agg(*merge_exprs)
    )


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the counts, mean, sample standard deviation, min, max and exact quartiles of each numeric measure."""
    summary_df = map_all_slots_to_names(
        exact_summary(to_cells(df, measures), [SLOT], QUARTILES), measures
    )
    columns = [
        "measure",
        "n_rows",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    ]
    return summary_df.fillna(0, ["n_rows", "n_values"]).select(*columns)


def sketch_quantiles(
    df: DataFrame, measures: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each numeric measure in one pass that shuffles only fixed-size sketches."""
    sketches_df = _sketch_columns(
        df,
        measures,
        sketch=lambda x: f"kll_sketch_agg_double(double({x}), {_QUANTILE_SKETCH_SIZE})",
        merge=f"kll_merge_agg_double(sketch, {_QUANTILE_SKETCH_SIZE})",
    )
    probabilities = sql.array_literal(
        [percentile / 100 for percentile in percentiles], "double"
    )
    estimates = F.expr(
        f"if(n_values > 0, kll_sketch_get_quantile_double(sketch, {probabilities}), null)"
    )
    percentiles_df = sketches_df.select(
        "measure", "n_values", estimates.alias("estimates")
    ).select(
        "*",
        F.posexplode(F.expr(sql.array_literal(percentiles, "int"))).alias(
            "index", "pct"
        ),
    )
    return percentiles_df.select(
        "measure", "pct", "n_values", F.get("estimates", "index").alias("estimate")
    )


def sketch_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the number of distinct values of each column in one pass that shuffles only fixed-size sketches."""
    sketches_df = _sketch_columns(
        df,
        columns,
        sketch=lambda x: f"hll_sketch_agg(if({x} is null, null, xxhash64({x})), {_DISTINCT_SKETCH_BITS})",
        merge="hll_union_agg(sketch)",
    )
    return sketches_df.selectExpr(
        "measure as column_name", "n_values", "hll_sketch_estimate(sketch) as estimate"
    )


def constant_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Flag each measure as ``is_constant`` if it has at most one distinct value."""
    return _aggregate_columns(
        df, measures, lambda x: f"min({x}) <=> max({x}) as is_constant"
    )


def histograms(
    df: DataFrame,
    measures: Sequence[str],
    predicate: Callable[[Column], Column],
    num_bins: int = 250,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count values matching ``predicate`` in equal-width bins over each measure's filtered range. Groups share bins."""
    cells_df = to_cells(df, measures, by).filter(predicate(F.col(VALUE)))
    low, high = F.col("_low"), F.col("_high")
    bounds_df = cells_df.groupBy(SLOT).agg(
        F.min(VALUE).alias("_low"), F.max(VALUE).alias("_high")
    )
    position = F.floor(num_bins * (F.col(VALUE) - low) / (high - low)) + 1
    bin_number = (
        F.when(low == high, 1).otherwise(F.least(F.lit(num_bins), position)).cast("int")
    )
    binned_df = cells_df.join(F.broadcast(bounds_df), SLOT).withColumn(
        "bin", bin_number
    )
    counts_df = binned_df.groupBy(SLOT, *by, "bin", "_low", "_high").agg(
        F.count("*").alias("n_values")
    )
    bin_start = low + (F.col("bin") - 1) * (high - low) / num_bins
    return map_slots_to_names(
        counts_df.select(SLOT, *by, "bin", bin_start.alias("bin_start"), "n_values"),
        measures,
    )


def monthly_drift(
    train: DataFrame,
    test: DataFrame,
    measures: Sequence[str],
    panel: Panel = STATEMENTS,
) -> DataFrame:
    """Compute each measure's monthly mean in ``test`` and its z-score relative to the training distribution."""
    train_moments = column_moments(train, measures).values()
    train_mean = lookup_by_slot([moments.mean for moments in train_moments], "double")
    train_stddev = lookup_by_slot(
        [moments.deviation for moments in train_moments], "double"
    )
    cells_df = to_cells(
        test.withColumn("_month", F.trunc(panel.time, "month")), measures, ["_month"]
    )
    monthly_df = cells_df.groupBy(SLOT, "_month").agg(
        F.count(VALUE).alias("n_values"), F.avg(VALUE).alias("mean_value")
    )
    return monthly_df.select(
        lookup_by_slot(measures).alias("measure"),
        year_month("_month").alias("year_month"),
        "n_values",
        "mean_value",
        F.try_divide(F.col("mean_value") - train_mean, train_stddev).alias("drift"),
    )


def single_class_tails(
    train: DataFrame,
    labels: DataFrame,
    test: DataFrame,
    measures: Sequence[str],
    panel: Panel = STATEMENTS,
) -> DataFrame:
    """Find each measure's maximum among entities labelled 0, and count the positive and test entities above it.

    ``labels`` must have one row per entity. Histories are first reduced to their maximums to avoid double counting.
    """

    def get_max_per_entity(df: DataFrame) -> DataFrame:
        max_exprs = [
            F.expr(
                f"max({null_if_missing_sql(df.schema[name])}) as {sql.quote_identifier(name)}"
            )
            for name in measures
        ]
        return df.groupBy(panel.key).agg(*max_exprs)

    label = F.col(panel.label)
    labelled_df = materialize(
        shuffle_join(get_max_per_entity(train), labels, panel.key).select(
            panel.label, *measures
        )
    )
    thresholds = [
        moments.high
        for moments in column_moments(labelled_df.filter(label == 0), measures).values()
    ]

    candidates_df = labelled_df.filter(label == 1).unionByName(
        get_max_per_entity(test).drop(panel.key), allowMissingColumns=True
    )
    tail_df = to_cells(candidates_df, measures, [panel.label]).filter(
        F.col(VALUE) > lookup_by_slot(thresholds, "double")
    )
    counts_df = (
        map_slots_to_names(tail_df, measures)
        .groupBy("measure")
        .agg(
            F.count(label).alias("n_defaulters"),
            F.count_if(label.isNull()).alias("n_test_customers"),
        )
    )
    thresholds_df = create_small_dataframe(
        train.sparkSession,
        zip(measures, thresholds),
        "measure string, threshold double",
    )
    return thresholds_df.join(counts_df, "measure", "left").fillna(
        0, ["n_defaulters", "n_test_customers"]
    )


def find_duplicate_keys(
    df: DataFrame, measures: Sequence[str], panel: Panel = STATEMENTS
) -> DataFrame:
    """Find duplicate (entity, date) keys and count the distinct versions of their measures.

    Versions are compared using 96 bits of hash to avoid shuffling the measure columns.
    """
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(
        f"{name}, {name} is null" for name in map(sql.quote_identifier, measures)
    )
    first_col = f"first_{panel.sequence}"
    last_col = f"last_{panel.sequence}"
    versions_df = df.groupBy(
        panel.key,
        panel.time,
        F.expr(f"xxhash64({hash_args})"),
        F.expr(f"hash({hash_args})"),
    ).agg(
        F.count("*").alias("n_rows"),
        F.min(panel.sequence).alias(first_col),
        F.max(panel.sequence).alias(last_col),
    )
    key_counts_df = versions_df.groupBy(panel.key, panel.time).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min(first_col).alias(first_col),
        F.max(last_col).alias(last_col),
    )
    return key_counts_df.filter(F.col("n_rows") > 1)
