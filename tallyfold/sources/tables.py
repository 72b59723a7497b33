"""Parquet input tables for the built-in jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.denoise import QuantizationRule, denoise, rules_from_table
from tallyfold.operators.joins import union_with_source
from tallyfold.operators.labels import get_valid_labels
from tallyfold.panel import Roles
from tallyfold.session import run_concurrently, tune_for_wide_rows
from tallyfold.sources.feed import FEED_SCHEMA
from tallyfold.statements import CATEGORICAL, SPLITS

# Statement tables are omitted because their measure columns are inferred from the files.
SCHEMAS = {
    "denoise_rules": "measure string, divisor int, shift int",
    "train_labels": "customer_id string, target int",
    "statement_feed": FEED_SCHEMA,
    "submission_template": "customer_id string, prediction double",
    "prediction_files": "customer_id string, file_path string, prediction double",
    "validation_scores": "customer_id string, run_name string, fold int, prediction double",
    "feature_importances": "run_id bigint, fold int, feature string, importance double",
    "saved_trees": "tree_id bigint, fold int, tree_no int, "
    "splits array<struct<measure: string, stat: string, threshold: double>>, leaves array<double>",
}


class Tables:
    """Reads tables from ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, dropped: Collection[str] = ()
    ):
        self.spark = tune_for_wide_rows(spark)
        self._folder = str(data_dir).rstrip("/")
        self._dropped = dropped
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = (
                self.spark.read.schema(SCHEMAS[name])
                if name in SCHEMAS
                else self.spark.read
            )
            self._opened[name] = reader.parquet(self.path(name))
        return self._opened[name]

    def raw(self, split: str = "train") -> DataFrame:
        """Return the raw statements for a split."""
        return self[f"{split}_statements"]

    def prepared(self, split: str = "train") -> DataFrame:
        """Return the denoised statements for a split."""
        return denoise(self.raw(split), self.rules)

    def per_split(self, build_fn: Callable[[str], DataFrame]) -> DataFrame:
        """Build a DataFrame for each split concurrently and union the results with a ``split`` column."""
        return union_with_source(
            dict(zip(SPLITS, run_concurrently(self.spark, build_fn, SPLITS))), "split"
        )

    @cached_property
    def roles(self) -> Roles:
        """Column roles for the training statements, excluding dropped measures."""
        return self.roles_of("train")

    def roles_of(self, split: str) -> Roles:
        return Roles.of(self.raw(split).schema, CATEGORICAL, self._dropped)

    @cached_property
    def rules(self) -> dict[str, QuantizationRule]:
        return rules_from_table(self["denoise_rules"])

    @cached_property
    def labels(self) -> DataFrame:
        """Valid training labels, with one row per customer whose target is 0 or 1."""
        return get_valid_labels(self["train_labels"])
