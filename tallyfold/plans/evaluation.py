"""Evaluate validation predictions from previous runs and the saved fold models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.functions.blocks import SLOT, map_all_slots_to_names
from tallyfold.functions.scalars import finite_or_null
from tallyfold.operators import metrics
from tallyfold.operators.blending import blend
from tallyfold.operators.symmetric_trees import SymmetricEnsemble
from tallyfold.panel import FOLD, PREDICTION
from tallyfold.plans.inputs import (
    KEY,
    LABEL,
    get_baseline_folds,
    join_customer_features,
)
from tallyfold.session import materialize
from tallyfold.sources.tables import Tables

RUN_KEYS = ["run_name"]
RUN_WEIGHTS = {"run_a": 0.3, "run_b": 0.3, "run_c": 0.4}


def held_out_scores(tables: Tables) -> DataFrame:
    """Return one row per run and labelled customer with a finite prediction."""
    scores_df = tables["validation_scores"].filter(
        finite_or_null(F.col(PREDICTION)).isNotNull()
    )
    return join_customer_features(scores_df.distinct(), tables.labels)


def rank_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's default capture rate in the top 4% by weight, its weighted Gini, and their mean."""
    return metrics.rank_scores(held_out_scores(Tables(spark, data_dir)), RUN_KEYS)


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's rank score per fold and pooled across all folds."""
    scores_df = metrics.score_folds(
        held_out_scores(Tables(spark, data_dir)), groups=RUN_KEYS
    )
    return scores_df.select(*RUN_KEYS, "scope", "n_customers", "score")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC."""
    return metrics.roc_auc(held_out_scores(Tables(spark, data_dir)), RUN_KEYS)


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's customers by risk and compute the cumulative shares of weight and defaults."""
    scores_df = held_out_scores(Tables(spark, data_dir)).select(
        *RUN_KEYS, KEY, LABEL, PREDICTION
    )
    return metrics.lorenz_curve(scores_df, RUN_KEYS).drop(LABEL, PREDICTION)


def approx_rank_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's rank score and ROC AUC without a global sort, for frequent checks."""
    return metrics.estimate_scores(held_out_scores(Tables(spark, data_dir)), RUN_KEYS)


def blend_validation_score(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = RUN_WEIGHTS
) -> DataFrame:
    """Compare the weighted blend with each individual run, on the customers scored by all runs."""
    tables = Tables(spark, data_dir)
    blended_df = blend(tables["validation_scores"], weights, source="run_name").filter(
        F.col(PREDICTION).isNotNull()
    )
    candidates = [*weights, "blend"]
    predictions = F.array_append("sources.score", F.col(PREDICTION))
    scores_df = join_customer_features(blended_df, tables.labels).select(
        KEY, LABEL, F.posexplode(predictions).alias(SLOT, PREDICTION)
    )
    results_df = map_all_slots_to_names(
        metrics.rank_scores(scores_df, [SLOT]), candidates, "candidate"
    )
    return results_df.fillna({"n_customers": 0}).select(
        "candidate", "n_customers", "score"
    )


def best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved fold model's validation score per boosting iteration, and flag the earliest best one."""
    tables = Tables(spark, data_dir)
    ensemble = SymmetricEnsemble.load(tables["saved_trees"])
    customers_df = materialize(
        join_customer_features(
            ensemble.features(tables.prepared()), get_baseline_folds(tables)
        )
    )
    iteration_keys = [FOLD, "tree_no"]
    scores_df = metrics.rank_scores(
        ensemble.staged_margins(customers_df, [KEY, LABEL]), iteration_keys
    )
    iterations_df = (
        tables["saved_trees"]
        .select(*iteration_keys)
        .distinct()
        .join(scores_df.select(*iteration_keys, "score"), iteration_keys, "left")
    )

    fold_window = Window.partitionBy(FOLD)
    is_near_best = (
        F.col("score") >= F.max("score").over(fold_window) - metrics.SCORE_TOLERANCE
    )
    best_tree_no = F.min(F.when(F.col("near_best"), F.col("tree_no"))).over(fold_window)
    flagged_df = iterations_df.withColumn("near_best", is_near_best).withColumn(
        "is_best", F.col("tree_no").eqNullSafe(best_tree_no)
    )
    return flagged_df.drop("near_best")
