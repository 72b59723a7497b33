"""Per-customer input tables shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.blocks import feature_names
from tallyfold.operators.boosting import VECTOR, Vectorizer
from tallyfold.operators.features import (
    HistoryFeatures,
    HistoryFeaturesModel,
    SummaryFeatures,
    group_statistics,
    measure_features,
)
from tallyfold.operators.joins import shuffle_join
from tallyfold.panel import FOLD, STATEMENTS
from tallyfold.session import materialize
from tallyfold.sources.tables import Tables

KEY = STATEMENTS.key
LABEL = STATEMENTS.label

# Earlier run whose fold assignments are reused when results must be comparable with it.
BASELINE_RUN = "run_a"


def get_latest_values(statements: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each customer's latest non-missing value of each measure."""
    return measure_features(statements, group_statistics(measures, ["last"]))


def build_summary_features(tables: Tables, split: str = "train") -> DataFrame:
    """Compute summary statistics over each customer's prepared history."""
    return SummaryFeatures(tables.roles).transform(tables.prepared(split))


def fit_history_features(tables: Tables) -> HistoryFeaturesModel:
    """Fit the model that defines the full feature list on the labelled training customers."""
    return HistoryFeatures(tables.roles, tables.labels).fit(tables.prepared())


def get_trainable_customers(statements: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled customers that have statements, with their labels."""
    return shuffle_join(labels, statements.select(KEY).distinct(), KEY)


def get_baseline_folds(tables: Tables) -> DataFrame:
    """Return the label and validation fold of each labelled customer in the baseline run."""
    baseline_scores = tables["validation_scores"].filter(
        F.col("run_name") == BASELINE_RUN
    )
    return shuffle_join(
        tables.labels, baseline_scores.groupBy(KEY).agg(F.max(FOLD).alias(FOLD)), KEY
    )


def join_customer_features(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Join ``features`` to ``customers`` on the customer key, keeping the columns of both."""
    return shuffle_join(features, customers, KEY)


def assemble_feature_vectors(
    features: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Assemble all features into vectors, join to ``customers`` if given, and materialize for iterative training."""
    vectors = (
        Vectorizer(feature_names(features)).transform(features).select(KEY, VECTOR)
    )
    return materialize(
        vectors if customers is None else join_customer_features(vectors, customers)
    )
