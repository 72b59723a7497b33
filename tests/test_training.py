"""Tests that models learn the signal, avoid label leakage, and score identically after reloading."""

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tallyfold.functions.blocks import as_block
from tallyfold.operators.loss_change import loss_changes
from tallyfold.plans import custom_training, feature_tables_sql, selection
from tallyfold.plans.inputs_sql import BOTH_SPLITS, CONTINUOUS, LABELS
from tests import brute_force
from tests.compare import create_dataframe, run_duckdb_query, read_csv_parts

TRAINABLE_CUSTOMERS_SQL = (
    f"FROM {LABELS} SEMI JOIN train_statements USING (customer_id) ORDER BY customer_id"
)


@pytest.fixture
def planted(spark):
    """Return synthetic data where only the missingness of ``fe_signal`` predicts the label."""
    noise = np.random.default_rng(2).random((300, 2)).tolist()
    rows = [
        (str(n), int(n % 4 == 0), a, None if n % 4 == 0 else a - b, b)
        for n, (a, b) in enumerate(noise)
    ]
    return create_dataframe(
        spark,
        "customer_id string, target int, fe_a double, fe_signal double, fe_b double",
        rows,
    )


def assert_all_customers_scored(scores: pd.DataFrame, data_dir: str):
    train = scores[scores.split == "train"].merge(
        run_duckdb_query(data_dir, TRAINABLE_CUSTOMERS_SQL), how="outer", validate="1:1"
    )
    test = run_duckdb_query(
        data_dir, "SELECT DISTINCT customer_id FROM test_statements"
    )
    assert train.notna().all(axis=None)
    assert sorted(scores.customer_id[scores.split == "test"]) == sorted(
        test.customer_id
    )
    assert scores.prediction.between(0, 1).all()


def assert_score_file(path: Path, scores: pd.DataFrame):
    expected = scores[["customer_id", "prediction"]].sort_values(
        "customer_id", ignore_index=True
    )
    pd.testing.assert_frame_equal(
        read_csv_parts(path)[["customer_id", "prediction"]], expected, check_exact=True
    )


TARGET_ENCODED_FEATURES = (
    "fe_kmeans_cluster_id_d",
    "fe_group_last_key_ID_d_63",
    "fe_group_max_key_ID_d_39",
)


def assert_target_encoded_from(train: pd.DataFrame, encoded: pd.DataFrame):
    for feature in TARGET_ENCODED_FEATURES:
        grouped_targets = train.groupby(feature).target
        smoothed_means = train.target.mean() + (
            grouped_targets.mean() - train.target.mean()
        ) / (1 + np.exp(12 - 4 * grouped_targets.size()))
        np.testing.assert_allclose(
            encoded[f"fe_tar_enc_smoothing_{feature}"],
            encoded[feature].map(smoothed_means),
            atol=1e-7,
        )


def test_custom_training_job_matches_reference_logistic_regression(
    spark, data_dir, tmp_path
):
    scores = custom_training.custom_training_job(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert_all_customers_scored(scores, data_dir)
    train = scores[scores.split == "train"].merge(
        run_duckdb_query(data_dir, TRAINABLE_CUSTOMERS_SQL)
    )
    test = scores[scores.split == "test"]

    statements = run_duckdb_query(data_dir, f"FROM {BOTH_SPLITS}").set_index(
        "customer_id"
    )
    values = statements[CONTINUOUS].replace([np.inf, -np.inf], np.nan)
    above_mean = (
        (values - values.loc[train.customer_id].mean() > 1e-9)
        .astype(float)
        .where(values.notna())
    )
    design_matrix = above_mean.groupby(level=0).mean().fillna(0)
    design_matrix = design_matrix.assign(
        full=statements.groupby(level=0).s_2.nunique().eq(13).astype(float),
        intercept=1.0,
    )
    l2_penalty = np.diag([0.01] * 46 + [0])
    fold_predictions = []
    for fold, holdout in train.groupby("fold"):
        fold_train = train[train.fold != fold]
        weights = np.zeros(47)
        x = design_matrix.loc[fold_train.customer_id].to_numpy()
        y = fold_train.target.to_numpy()
        for _ in range(20):
            p = 1 / (1 + np.exp(-x @ weights))
            gradient = x.T @ (p - y) / len(y) + l2_penalty @ weights
            weights -= np.linalg.solve(
                x.T * p * (1 - p) @ x / len(y) + l2_penalty, gradient
            )
        fold_predictions.append(1 / (1 + np.exp(-design_matrix @ weights)))
        np.testing.assert_allclose(
            holdout.prediction, fold_predictions[-1][holdout.customer_id], atol=2e-5
        )
        np.testing.assert_allclose(
            holdout.fold_score, ((holdout.prediction - holdout.target) ** 2).mean()
        )
    np.testing.assert_allclose(
        test.prediction, (sum(fold_predictions) / 5)[test.customer_id], atol=2e-5
    )

    reported_metrics = read_csv_parts(tmp_path / "run/v000001/metric.csv").score
    assert list(reported_metrics) == approx(
        [*train.groupby("fold").fold_score.max(), train.fold_score.mean()]
    )
    assert_score_file(tmp_path / "run/v000001/out_of_fold.csv", train)
    assert_score_file(tmp_path / "scores/v000001", test)


def best_single_feature_auc(features: list[str], data_dir: str) -> float:
    feature_values = run_duckdb_query(
        data_dir,
        f"FROM ({feature_tables_sql.TRAINING_FEATURES}) JOIN {LABELS} USING (customer_id)",
    )
    aucs = [
        brute_force.auc(
            feature_values[feature_values.feature == feature], "feature_value"
        )
        for feature in features
    ]
    return max(max(auc, 1 - auc) for auc in aucs)


def test_select_by_gain_keeps_top_ranked_features(spark, data_dir, tmp_path):
    selected = (
        selection.select_by_gain(spark, data_dir, str(tmp_path), max_features=100)
        .toPandas()
        .sort_values("place")
    )
    assert list(selected.place) == list(range(1, 101))
    assert list(zip(-selected.gain, selected.feature)) == sorted(
        zip(-selected.gain, selected.feature)
    )
    assert best_single_feature_auc(list(selected.feature[:10]), data_dir) > 0.75
    assert list(pd.read_parquet(tmp_path / "v000001")) == [
        "customer_id",
        "target",
        *selected.feature,
    ]


def test_loss_importance_ranks_predictive_features(spark, data_dir, tmp_path):
    importances = selection.trained_loss_importance(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    split_counts = np.vstack(importances.fold_splits)
    loss_deltas = np.vstack(importances.fold_changes)
    assert set(importances.feature) == set(
        run_duckdb_query(data_dir, feature_tables_sql.TRAINING_FEATURES).feature
    )
    assert (
        loss_deltas.shape[1] == 5
        and not loss_deltas[split_counts == 0].any()
        and importances.importance[0] > 0
    )
    np.testing.assert_allclose(
        loss_deltas.mean(axis=1), importances.importance, atol=1e-12
    )
    assert list(read_csv_parts(tmp_path / "v000001/importances.csv").feature) == list(
        importances.feature
    )
    assert best_single_feature_auc(list(importances.feature[:10]), data_dir) > 0.75


def test_gain_importance_is_averaged_across_folds(spark, data_dir, tmp_path):
    gains = selection.mean_gain_importance(spark, data_dir, str(tmp_path)).toPandas()
    assert (
        np.vstack(gains.fold_gains).shape == (236, 5)
        and np.vstack(gains.fold_gains).min() >= 0
    )
    np.testing.assert_allclose(
        np.vstack(gains.fold_gains).mean(axis=1), gains.importance
    )
    saved_importances = read_csv_parts(tmp_path / "v000001")
    assert saved_importances.importance.is_monotonic_decreasing
    assert (
        best_single_feature_auc(list(saved_importances.feature[:10]), data_dir) > 0.75
    )


@pytest.mark.parametrize("penalty", [1.0, 0.05])
def test_lasso_converges_to_reference_minimum(spark, data_dir, penalty):
    labels = (
        run_duckdb_query(data_dir, TRAINABLE_CUSTOMERS_SQL)
        .set_index("customer_id")
        .target
    )
    non_null_features = (
        brute_force.summary_matrix(data_dir)
        .loc["train"]
        .loc[labels.index]
        .dropna(axis=1)
    )
    result = (
        selection.select_by_lasso(spark, data_dir, penalty)
        .toPandas()
        .set_index("feature")
        .sort_index()
    )
    assert list(result.index) == list(non_null_features.columns)
    assert (
        list(result.selected) == list(result.coefficient.abs() >= 1e-5)
        and result.selected.any()
    )

    train_data = non_null_features.to_numpy(), labels.to_numpy()
    min_objective = brute_force.lasso_objective(
        *train_data, brute_force.lasso(*train_data, penalty), penalty
    )
    assert (
        brute_force.lasso_objective(*train_data, result.coefficient.to_numpy(), penalty)
        <= 1.001 * min_objective
    )
