"""Data profiling reports on the measures and their relationship to the default label."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.denoise import QuantizationRule, audit_rules, infer_rules
from tallyfold.operators.labels import attach_labels, rate_by_history_length
from tallyfold.operators.profiling import (
    describe,
    histograms,
    single_class_tails,
    sketch_distinct_counts,
    sketch_quantiles,
)
from tallyfold.panel import STATEMENTS
from tallyfold.plans.inputs import KEY, LABEL
from tallyfold.session import materialize, resolve_output_dir
from tallyfold.sources.folders import publish_table
from tallyfold.sources.tables import Tables

# Quantization rules suggested by the histograms of two measures that have no rule yet.
CANDIDATE_RULES = {"s_8": QuantizationRule(18), "s_13": QuantizationRule(10)}


def measure_histograms(
    spark: SparkSession, data_dir: str, lower: float = 0.0, upper: float = 1.1
) -> DataFrame:
    """Compute a fine-grained histogram per continuous measure. Noisy discrete measures show evenly spaced peaks."""
    tables = Tables(spark, data_dir)
    return histograms(
        tables.raw(), tables.roles.continuous, lambda value: value.between(lower, upper)
    )


def histogram_by_label(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = ("d_61", "d_62"),
    lower: float = 0.0,
    upper_exclusive: float = 0.2,
) -> DataFrame:
    """Compare the distributions of defaulting and non-defaulting customers on shared bins."""
    tables = Tables(spark, data_dir)
    labelled = attach_labels(tables.raw(), tables["train_labels"], "inner")
    return histograms(
        labelled,
        measures,
        lambda value: (value >= lower) & (value < upper_exclusive),
        by=[LABEL],
    )


def quantization_audit(
    spark: SparkSession,
    data_dir: str,
    candidates: Mapping[str, QuantizationRule] = CANDIDATE_RULES,
) -> DataFrame:
    """Audit existing and candidate denoising rules by reporting the range of raw values mapped to each code."""
    tables = Tables(spark, data_dir)
    return audit_rules(tables.raw(), {**tables.rules, **candidates})


def discover_denoise_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer quantization rules for noisy discrete measures, and publish them as a table for the ingest job."""
    tables = Tables(spark, data_dir)
    inferred_rules = materialize(infer_rules(tables.raw(), tables.roles.numeric))
    rules = inferred_rules.selectExpr(
        "measure", "divisor", "try_cast(shift as int) as shift"
    ).dropna()
    publish_table(rules, resolve_output_dir(spark, output_dir, "denoise_rules"))
    return inferred_rules


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for every numeric measure in the training split."""
    tables = Tables(spark, data_dir)
    return describe(tables.raw(), tables.roles.numeric)


def approx_column_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate percentiles of every numeric measure in both splits, in a single pass."""
    tables = Tables(spark, data_dir)
    return tables.per_split(
        lambda split: sketch_quantiles(
            tables.raw(split), tables.roles.numeric, percentiles
        )
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of customers, dates and measures, to size jobs and identify discrete measures."""
    tables = Tables(spark, data_dir)
    columns = [KEY, STATEMENTS.time, *tables.roles.measures]
    return tables.per_split(
        lambda split: sketch_distinct_counts(tables.raw(split), columns)
    )


def default_rate_by_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by history length, to check if customers billed every month default less often."""
    tables = Tables(spark, data_dir)
    return rate_by_history_length(tables.raw(), tables["train_labels"])


def pure_default_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each measure's threshold that only defaulters exceed, and count the test customers above it."""
    tables = Tables(spark, data_dir)
    return single_class_tails(
        tables.raw("train"), tables.labels, tables.raw("test"), tables.roles.continuous
    )
