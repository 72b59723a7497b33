"""Exact, linearly interpolated quantiles of groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task. These operators compute value counts
first, then use a distributed running total to find the two values that bracket each quantile.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions import sql
from tallyfold.functions.aggregates import VALUE, statistic
from tallyfold.functions.blocks import SLOT, explode_cells, assemble_features
from tallyfold.operators.history import HistoryBounds, apply_by_history_length
from tallyfold.operators.joins import shuffle_join, join_lookup
from tallyfold.operators.ordering import with_running_totals
from tallyfold.panel import STATEMENTS, Panel
from tallyfold.session import materialize

# Each bin spans about 1% of its values' magnitude, so all doubles fit in fewer than 300,000 bins.
_BINS_PER_DOUBLING = 64
_LOWEST_EXPONENT = -1075


def interpolate_quantile(
    probability: float, count: Column, get_value_at: Callable[[Column], Column]
) -> Column:
    """Interpolate a quantile of ``count`` values. ``get_value_at`` looks up a value by zero-based sorted position."""
    position = probability * (count - 1)
    lower = get_value_at(F.floor(position))
    upper = get_value_at(F.ceil(position))
    fraction = position - F.floor(position)
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def _value_counts(cells_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each value per group. Nulls get a count of zero, so all-null groups remain in the result."""
    return cells_df.groupBy(*group_cols, VALUE).agg(F.count(VALUE).alias("_copies"))


def _quantiles_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    cumulative_df = with_running_totals(
        counts_df, group_cols, [VALUE], {"values": F.col("_copies")}
    )

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("values") > position, F.col(VALUE)))

    quantiles = [
        interpolate_quantile(p, F.col("total_values"), get_value_at).alias(name)
        for name, p in probabilities.items()
    ]
    summary_df = cumulative_df.groupBy(*group_cols, "total_values").agg(
        *quantiles, F.count(VALUE).alias("n_distinct")
    )
    return summary_df.drop("total_values")


def _band() -> Column:
    """Return a log-scale bin index that is non-decreasing in ``value``, or null if the value is missing."""
    magnitude = F.floor((F.log2(F.abs(VALUE)) - _LOWEST_EXPONENT) * _BINS_PER_DOUBLING)
    return F.signum(VALUE).cast("bigint") * F.coalesce(magnitude, F.lit(0))


def _summarize_bins(
    cells_df: DataFrame, group_cols: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Compute each bin's count, min, max and moments, and flag the bins needed for a quantile as ``_wanted``."""
    bins_df = cells_df.groupBy(*group_cols, _band().alias("_band")).agg(
        F.count("*").alias("_rows"),
        F.count(VALUE).alias("_copies"),
        *(statistic(name).alias(f"_{name}") for name in ("min", "max", "sum", "var")),
    )
    window = Window.partitionBy(*group_cols)
    count = F.sum("_copies").over(window)
    cum_count = F.sum("_copies").over(window.orderBy("_band"))
    overlaps_quantile = [
        (cum_count > F.floor(p * (count - 1)))
        & (cum_count - F.col("_copies") <= F.ceil(p * (count - 1)))
        for p in probabilities
    ]
    is_quantile_bin = F.col("_band").isNotNull() & reduce(
        operator.or_, overlaps_quantile
    )
    return bins_df.withColumns(
        {
            "_wanted": is_quantile_bin,
            "_group_mean": F.try_divide(F.sum("_sum").over(window), count),
        }
    )


def _merge_bin_moments(bins_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge bin statistics per group, deriving the variance from the within-bin and between-bin sums of squares."""
    bin_count = F.col("_copies")
    total_count = F.sum("_copies")
    ss_within = F.coalesce(F.col("_var") * (bin_count - 1), F.lit(0.0))
    ss_between = (
        bin_count * (F.try_divide("_sum", bin_count) - F.col("_group_mean")) ** 2
    )
    ss_total = F.when(
        F.min("_min") < F.max("_max"), F.sum(ss_within + ss_between)
    ).otherwise(0.0)
    return bins_df.groupBy(*group_cols).agg(
        F.sum("_rows").alias("n_rows"),
        total_count.alias("n_values"),
        F.max("_group_mean").alias("mean_value"),
        F.when(total_count > 1, F.sqrt(ss_total / (total_count - 1))).alias(
            "std_value"
        ),
        F.min("_min").alias("min_value"),
        F.max("_max").alias("max_value"),
    )


def exact_summary(
    cells_df: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute the counts, mean, sample standard deviation, min, max and named quantiles of ``value`` per group.

    The first pass aggregates values into narrow bins. The second shuffles and sorts only the values in the few bins
    that contain a quantile; every other bin is represented by a single value and its count.
    """
    bins_df = materialize(_summarize_bins(cells_df, group_cols, probabilities.values()))
    quantile_bins_df = bins_df.filter("_wanted").select(*group_cols, "_band")
    value_counts_df = _value_counts(
        join_lookup(
            cells_df.withColumn("_band", _band()),
            quantile_bins_df,
            quantile_bins_df.columns,
            "left_semi",
        ),
        group_cols,
    )
    bin_counts_df = bins_df.filter("not _wanted").select(
        *group_cols, F.col("_min").alias(VALUE), "_copies"
    )
    quantiles_df = _quantiles_from_counts(
        value_counts_df.unionByName(bin_counts_df), group_cols, probabilities
    ).drop("n_distinct")
    return shuffle_join(
        _merge_bin_moments(bins_df, group_cols), quantiles_df, list(group_cols)
    )


def history_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    probabilities: Mapping[str, float],
    panel: Panel = STATEMENTS,
) -> DataFrame:
    """Compute the named quantiles and ``n_distinct`` per entity and measure ``slot``, ignoring missing values."""

    def compute_with_array_sort(subset_df: DataFrame) -> DataFrame:
        histories_df = subset_df.groupBy(panel.key).agg(
            F.collect_list("_values").alias("_rows")
        )
        per_measure_df = histories_df.withColumn(
            SLOT, F.explode(F.sequence(F.lit(0), F.lit(len(measures) - 1)))
        )
        # Adding zero normalizes -0 to 0, so they count as one distinct value.
        values_sql = f"transform(_rows, statement -> {sql.finite_or_null(f'statement[{SLOT}]')} + 0D)"
        sorted_df = per_measure_df.select(
            panel.key,
            SLOT,
            F.expr(f"sort_array(array_compact({values_sql}))").alias("_sorted"),
        )

        def get_value_at(position: Column) -> Column:
            return F.get("_sorted", position.cast("int"))

        return sorted_df.select(
            panel.key,
            SLOT,
            *(
                interpolate_quantile(p, F.size("_sorted"), get_value_at).alias(name)
                for name, p in probabilities.items()
            ),
            F.size(F.array_distinct("_sorted")).cast("bigint").alias("n_distinct"),
        )

    def compute_with_distributed_sort(
        subset_df: DataFrame, _: HistoryBounds
    ) -> DataFrame:
        group_cols = [panel.key, SLOT]
        cells_df = explode_cells(subset_df, F.col("_values"), [panel.key])
        return _quantiles_from_counts(
            _value_counts(cells_df, group_cols), group_cols, probabilities
        )

    assembled_df = df.select(
        *panel.identity, assemble_features(df, measures).alias("_values")
    )
    return apply_by_history_length(
        assembled_df, compute_with_array_sort, compute_with_distributed_sort, panel
    )
