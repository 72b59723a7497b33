"""Jobs that each compute one type of feature from customers' raw statement histories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions import aggregates
from tallyfold.functions.blocks import map_slots_to_names
from tallyfold.functions.scalars import finite_or_null
from tallyfold.operators.cadence import GAP_STATISTICS, cadence
from tallyfold.operators.columns import nullify_non_finite
from tallyfold.operators.custom import (
    FeatureTransformer,
    History,
    HistoryFunction,
    Phase,
    apply_history_functions,
    assemble,
)
from tallyfold.operators.features import COMPARED_STATISTICS
from tallyfold.operators.history import last_values, latest_rows, aggregate_measures
from tallyfold.operators.joins import union_with_source
from tallyfold.operators.missing import (
    missing_counts,
    null_profile,
    unpivot_missing_counts,
    measures_with_varying_null_counts,
)
from tallyfold.operators.quantiles import history_quantiles
from tallyfold.operators.series import with_lag_differences, with_moving_averages
from tallyfold.panel import STATEMENTS
from tallyfold.plans.inputs import KEY
from tallyfold.session import materialize
from tallyfold.sources.tables import Tables

DELINQUENCY_MEASURES = ("d_39", "d_41", "d_42")


def entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-customer summary statistics for every continuous measure."""
    tables = Tables(spark, data_dir)
    statistics = {
        "n_values": "count",
        "total": "sum",
        **{f"{name}_value": name for name in ("min", "max", "mean", "std", "var")},
        "earliest": "first",
        "latest": "last",
    }
    aggregations = {
        column: aggregates.statistic(name) for column, name in statistics.items()
    }
    return aggregate_measures(tables.raw(), tables.roles.continuous, aggregations)


def entity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exact median, upper quartile and distinct count for every continuous measure."""
    tables = Tables(spark, data_dir)
    measures = tables.roles.continuous
    return map_slots_to_names(
        history_quantiles(tables.raw(), measures, {"p50": 0.5, "p75": 0.75}), measures
    )


def entity_last_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest non-missing value of every categorical measure."""
    tables = Tables(spark, data_dir)
    return last_values(nullify_non_finite(tables.raw()), tables.roles.categorical)


def last_versus_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute differences and ratios between each customer's latest value and their historical statistics."""
    tables = Tables(spark, data_dir)
    aggregations = {
        f"sub_{name}": aggregates.last_minus(name) for name in COMPARED_STATISTICS
    }
    aggregations |= {
        f"div_{name}": aggregates.last_over(name) for name in COMPARED_STATISTICS
    }
    return aggregate_measures(tables.raw(), tables.roles.continuous, aggregations)


def last_over_first_filled(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = DELINQUENCY_MEASURES
) -> DataFrame:
    """Compute each customer's last-to-first value ratio, with two fill strategies for entirely missing measures."""
    ratios = {
        "ratio_zero_fill": aggregates.last_over_first(last_fill=1.0, first_fill=0.0),
        "ratio_small_fill": aggregates.last_over_first(last_fill=1.0, first_fill=0.001),
    }
    return aggregate_measures(Tables(spark, data_dir).raw(), measures, ratios)


def recent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest difference and moving averages of each continuous measure, without skipping missing values."""
    tables = Tables(spark, data_dir)
    aggregations = {
        "diff_1": aggregates.recent_diff(1),
        **{f"mean_{n}": aggregates.recent_mean(n) for n in (2, 5)},
    }
    return aggregate_measures(tables.raw(), tables.roles.continuous, aggregations)


def entity_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's missing values, for the measures whose count varies among training customers."""
    tables = Tables(spark, data_dir)
    measures = tables.roles.measures
    null_counts = materialize(missing_counts(tables.raw(), measures, [KEY]))
    varying_measures = measures_with_varying_null_counts(null_counts, measures)
    train_df = unpivot_missing_counts(null_counts, measures).filter(
        F.col("measure").isin(varying_measures)
    )
    return union_with_source(
        {
            "train": train_df,
            "test": null_profile(tables.raw("test"), varying_measures, [KEY]),
        },
        "split",
    ).drop("n_rows")


def span(history: History) -> Column:
    """Return the measure's value on the last statement minus its value on the first."""
    return history[-1] - history[0]


def spread(history: History) -> Column:
    """Return the upper quartile minus the minimum, a dispersion measure that is robust to a single spike."""
    return history.quantile(0.75) - history.statistic("min")


def entity_custom_agg(
    spark: SparkSession,
    data_dir: str,
    functions: Mapping[str, HistoryFunction] | None = None,
    measures: Sequence[str] = DELINQUENCY_MEASURES,
) -> DataFrame:
    """Apply named custom aggregations to each customer's ordered history; defaults to ``span`` and ``spread``."""
    functions = functions or {"span": span, "spread": spread}
    return apply_history_functions(Tables(spark, data_dir).raw(), measures, functions)


def value_at_peak_delinquency(history: History) -> Column:
    """Return the measure's value on the statement with the highest d_39, breaking ties by the latest statement."""
    return history.at_peak("d_39")


def covariance_with_payment(history: History) -> Column:
    """Return the sample covariance of the measure with p_1, over statements where both are present."""
    return F.covar_samp(history.value, history.measure("p_1"))


def entity_cross_measure_agg(
    spark: SparkSession,
    data_dir: str,
    functions: Mapping[str, HistoryFunction] | None = None,
) -> DataFrame:
    """Apply named custom aggregations that combine each continuous measure with others from the same statements."""
    tables = Tables(spark, data_dir)
    functions = functions or {
        "atpeak": value_at_peak_delinquency,
        "cov": covariance_with_payment,
    }
    return apply_history_functions(tables.raw(), tables.roles.continuous, functions)


def count_statements(statements: DataFrame, phase: Phase) -> DataFrame:
    """Count statements per customer."""
    return statements.groupBy(KEY).agg(F.count("*").alias("n_statements"))


def summarize_high_delinquency(statements: DataFrame, phase: Phase) -> DataFrame:
    """Return the count and latest date of statements with d_39 >= 0.5, for customers that have any."""
    high_delinquency_df = statements.filter(finite_or_null(F.col("d_39")) >= 0.5)
    return high_delinquency_df.groupBy(KEY).agg(
        F.count("*").alias("n_high"), F.max(STATEMENTS.time).alias("last_high")
    )


def compute_reported_range(statements: DataFrame, phase: Phase) -> DataFrame:
    """Compute the range of the sparsely populated d_42, for customers with at least one finite value."""
    non_missing_df = statements.filter(finite_or_null(F.col("d_42")).isNotNull())
    return non_missing_df.groupBy(KEY).agg(
        (F.max("d_42") - F.min("d_42")).alias("d_42_range")
    )


def custom_transformer(
    spark: SparkSession,
    data_dir: str,
    transformers: Sequence[FeatureTransformer] = (
        count_statements,
        summarize_high_delinquency,
        compute_reported_range,
    ),
) -> DataFrame:
    """Assemble a feature table from custom transformers, keeping every customer returned by the first one."""
    return assemble(Tables(spark, data_dir).raw(), transformers, "fit")


def statement_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's number of statement dates, statistics of the gaps between them and three latest gaps."""
    return cadence(Tables(spark, data_dir).raw(), recent=(1, 2, 3))


def rolling_gap_stats(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (2, 3, 4)
) -> DataFrame:
    """Summarize the moving average of the days between each customer's statements, for several window sizes."""
    window_structs = [
        F.struct(
            F.lit(size).alias("window_size"),
            *(
                F.col(f"rolling_{size}_{name}").alias(f"{name}_days")
                for name in GAP_STATISTICS
            ),
        )
        for size in windows
    ]
    return cadence(Tables(spark, data_dir).raw(), windows).select(
        KEY, F.inline(F.array(*window_structs))
    )


def nth_latest_row(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return each customer's latest ``count`` statements, with all raw columns unchanged."""
    statements = Tables(spark, data_dir).raw()
    return latest_rows(statements, count).select(
        KEY, aggregates.RECENCY, *statements.drop(KEY).columns
    )


def rolling_mean_series(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[tuple[str, int]] = (("d_39", 2), ("d_41", 2), ("d_39", 5)),
) -> DataFrame:
    """Compute a per-statement moving average for each (measure, window size in rows) pair."""
    return with_moving_averages(Tables(spark, data_dir).raw(), windows)


def diff_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each statement, compute days elapsed and continuous measure changes since the customer's previous one."""
    tables = Tables(spark, data_dir)
    return with_lag_differences(tables.raw(), tables.roles.continuous)
