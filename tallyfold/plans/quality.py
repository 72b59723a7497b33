"""Data quality checks to run before training or delivering predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators import missing
from tallyfold.operators.blending import check_score_files
from tallyfold.operators.denoise import find_invalid_cells
from tallyfold.operators.labels import label_coverage
from tallyfold.operators.profiling import (
    constant_measures,
    monthly_drift,
    find_duplicate_keys,
)
from tallyfold.sources.tables import Tables
from tallyfold.statements import SPLITS


def statement_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (customer, date) keys, distinguishing exact duplicates from revised statements."""
    tables = Tables(spark, data_dir)
    return tables.per_split(
        lambda split: find_duplicate_keys(tables.raw(split), tables.roles.measures)
    )


def label_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers that training would silently drop because they have no statements or no valid label."""
    tables = Tables(spark, data_dir)
    return label_coverage(tables.raw(), tables["train_labels"])


def validate_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each prediction file against the submission template before it is blended or delivered."""
    tables = Tables(spark, data_dir)
    return check_score_files(tables["prediction_files"], tables["submission_template"])


def find_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-finite numbers, unknown categories and values that quantize to a negative code."""
    tables = Tables(spark, data_dir)
    return tables.per_split(
        lambda split: find_invalid_cells(tables.raw(split), tables.rules)
    )


def null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null rates between splits, flagging measures that have missing values only in the test split."""
    tables = Tables(spark, data_dir)
    return missing.null_drift(
        tables.raw("train"), tables.raw("test"), tables.roles.measures
    )


def nulls_after_denoising(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the denoised feature inputs. Quantized measures have none, as missing values become code -1."""
    tables = Tables(spark, data_dir)
    return tables.per_split(
        lambda split: missing.null_profile(
            tables.prepared(split), tables.roles.measures
        )
    )


def nulls_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per month, to detect when a source started or stopped populating a measure."""
    tables = Tables(spark, data_dir)
    return tables.per_split(
        lambda split: missing.monthly_null_profile(
            tables.raw(split), tables.roles.measures
        )
    )


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift of each continuous measure's monthly test mean from its training mean."""
    tables = Tables(spark, data_dir)
    return monthly_drift(
        tables.raw("train"), tables.raw("test"), tables.roles.continuous
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag measures that are constant in either split and can therefore be dropped."""
    tables = Tables(spark, data_dir)
    flags = tables.per_split(
        lambda split: constant_measures(tables.raw(split), tables.roles.measures)
    )
    is_constant = F.col("is_constant")
    return flags.groupBy("measure").agg(
        *(
            F.bool_or(is_constant & (F.col("split") == split)).alias(
                f"constant_in_{split}"
            )
            for split in SPLITS
        ),
        F.bool_or(is_constant).alias("droppable"),
    )
