"""Feature importance and feature selection jobs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyfold.functions.blocks import FEATURE_PREFIX, feature_names, to_columns
from tallyfold.operators.boosting import VECTOR, BoostedTrees, TreeSettings, Vectorizer
from tallyfold.operators.columns import find_columns
from tallyfold.operators.features import (
    SUMMARY_STATISTICS,
    group_feature_name,
    measure_features,
    summary_features,
)
from tallyfold.operators.importance import (
    mean_importances,
    merge_selections,
    roll_up_importances,
    top_features,
)
from tallyfold.operators.joins import union_with_source
from tallyfold.operators.loss_change import loss_changes
from tallyfold.operators.metrics import rank_scores
from tallyfold.operators.sampling import (
    rows_of_entities,
    sample_entities,
    stratified_folds,
)
from tallyfold.operators.selection import GainSelector, lasso_coefficients, null_rates
from tallyfold.operators.symmetric_trees import SymmetricEnsemble
from tallyfold.operators.validation import FoldModels, cross_validate
from tallyfold.panel import FOLD
from tallyfold.plans.inputs import (
    KEY,
    LABEL,
    assemble_feature_vectors,
    fit_history_features,
    join_customer_features,
    build_summary_features,
    get_trainable_customers,
)
from tallyfold.session import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    create_small_dataframe,
)
from tallyfold.sources.csv import publish_csv, write_csv
from tallyfold.sources.folders import Folder, publish_table
from tallyfold.sources.models import save_model
from tallyfold.sources.tables import Tables

# Measures with negligible predictive value in earlier experiments.
TRIAL_DROP_LIST = ("b_30", "b_31", "b_42", "d_63", "d_68", "d_116", "d_126")


def select_by_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the summary features that are non-null for more than half of the training customers."""
    features = build_summary_features(Tables(spark, data_dir))
    return null_rates(features, feature_names(features))


def select_by_lasso(
    spark: SparkSession, data_dir: str, penalty: float = 1.0
) -> DataFrame:
    """Select summary features by lasso (L1) regression on the label, considering only those with no missing values."""
    tables = Tables(spark, data_dir)
    train_df = materialize(
        join_customer_features(build_summary_features(tables), tables.labels)
    )
    return lasso_coefficients(train_df, feature_names(train_df), penalty)


def select_by_gain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_features: int = 2000,
) -> DataFrame:
    """Rank the history features by boosted-tree gain on a customer sample, and publish a table of the top features."""
    tables = Tables(spark, data_dir)
    features = fit_history_features(tables).transform(tables.prepared())
    train_df = materialize(join_customer_features(features, tables.labels))
    selected_features = GainSelector(max_features).rank(train_df)
    publish_table(
        to_columns(train_df, [KEY, LABEL, *selected_features]),
        resolve_output_dir(spark, output_dir, "selected_features"),
    )
    rows = [
        (feature, gain, rank)
        for rank, (feature, gain) in enumerate(selected_features.items(), start=1)
    ]
    return create_small_dataframe(spark, rows, "feature string, gain double, place int")


def mean_gain_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
    folds: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Compute each summary feature's share of the split gain in every fold model, and publish the means as CSV."""
    tables = Tables(spark, data_dir)
    customers = stratified_folds(
        get_trainable_customers(tables.raw(), tables.labels), folds, seed
    )
    models = cross_validate(
        assemble_feature_vectors(build_summary_features(tables), customers),
        BoostedTrees(settings, seed),
        range(folds),
    )
    importances = models.importances(spark)
    publish_csv(
        importances.select("feature", "importance"),
        resolve_output_dir(spark, output_dir, "importances"),
    )
    return importances


def loss_change_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase in the saved models' training loss when each feature is replaced by its mean."""
    tables = Tables(spark, data_dir)
    ensemble = SymmetricEnsemble.load(tables["saved_trees"])
    return ensemble.loss_changes(
        materialize(
            join_customer_features(ensemble.features(tables.prepared()), tables.labels)
        )
    )


def trained_loss_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = TreeSettings(balanced=False),
    folds: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Train the fold models, and compute the increase in their loss when each history feature is ablated.

    Publishes the ``model`` and ``importances.csv``, sorted by descending importance.
    """
    tables = Tables(spark, data_dir)
    history_model = fit_history_features(tables)
    customers = stratified_folds(
        get_trainable_customers(tables.raw(), tables.labels), folds, seed
    )
    train_df = materialize(
        join_customer_features(history_model.transform(tables.prepared()), customers)
    )
    vectorizer = Vectorizer(feature_names(train_df))
    vectors = materialize(vectorizer.transform(train_df).select(VECTOR, LABEL, FOLD))
    cv_result = cross_validate(vectors, BoostedTrees(settings, seed), range(folds))
    models = FoldModels(
        cv_result.folds,
        [PipelineModel([vectorizer, tree_model]) for tree_model in cv_result.models],
    )
    importances = loss_changes(models, train_df)
    with Folder(
        spark, resolve_output_dir(spark, output_dir, "loss_importances")
    ).publishing() as staging:
        save_model(
            spark, PipelineModel([history_model, models]), f"{staging.path}/model"
        )
        write_csv(
            importances.select("feature", "importance"),
            f"{staging.path}/importances.csv",
        )
    return importances


def drop_list_ablation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dropped_measures: Collection[str] = TRIAL_DROP_LIST,
    settings: TreeSettings = TreeSettings(),
    fraction: float = 0.3,
    folds: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cross-validate with and without ``dropped_measures``, on the same sample and folds.

    Returns the out-of-fold predictions of the variants 'all' and 'dropped', and publishes their pooled rank scores.
    """
    tables = Tables(spark, data_dir)
    sampled_customers = sample_entities(
        get_trainable_customers(tables.raw(), tables.labels), fraction, seed
    )
    customers = materialize(
        stratified_folds(materialize(sampled_customers), folds, seed)
    )
    features = measure_features(
        rows_of_entities(tables.prepared(), customers), summary_features(tables.roles)
    )
    train_df = materialize(join_customer_features(features, customers))
    dropped_features = {
        group_feature_name(statistic, measure)
        for statistic in SUMMARY_STATISTICS
        for measure in dropped_measures
    }
    variants = {
        "all": feature_names(train_df),
        "dropped": find_columns(train_df, FEATURE_PREFIX, without=dropped_features),
    }

    def predict_out_of_fold(feature_columns: list[str]) -> DataFrame:
        pipeline = Pipeline(
            stages=[
                Vectorizer(feature_columns),
                BoostedTrees(settings, seed, cache_input=True),
            ]
        )
        return cross_validate(train_df, pipeline, range(folds)).out_of_fold(train_df)

    oof_predictions = run_concurrently(spark, predict_out_of_fold, variants.values())
    scores = materialize(
        union_with_source(dict(zip(variants, oof_predictions)), "variant")
    )
    publish_csv(
        rank_scores(scores, ["variant"]),
        resolve_output_dir(spark, output_dir, "ablation"),
    )
    return scores


def top_k_features(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Return each experiment's top ``k`` features by mean importance across folds."""
    return top_features(
        mean_importances(Tables(spark, data_dir)["feature_importances"]), k
    )


def union_feature_sets(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Merge the top ``k`` features of every experiment into one deduplicated list."""
    return merge_selections(top_k_features(spark, data_dir, k))


def importance_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each experiment's feature importances by feature type, source measure, aggregate and window."""
    return roll_up_importances(
        mean_importances(Tables(spark, data_dir)["feature_importances"])
    )
