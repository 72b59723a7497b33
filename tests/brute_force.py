"""Brute-force reference implementations of the metrics and fitted transforms, for small inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tallyfold.plans.inputs_sql import (
    BOTH_SPLITS,
    CONTINUOUS,
    IS_CATEGORICAL,
    SUMMARY_CELLS,
    history_stats_sql,
    raw_cells_sql,
)
from tests.compare import run_duckdb_query


def auc(scores: pd.DataFrame, column: str = "prediction") -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    non_null = scores.dropna(subset=column)
    margins = np.subtract.outer(
        *(non_null.loc[non_null.target == label, column].to_numpy() for label in (1, 0))
    )
    return float(np.mean((np.sign(margins) + 1) / 2))


def _raw_gini(targets: list[int], negative_weight: int) -> float:
    weights = np.where(targets, 1, negative_weight)
    return float(
        np.dot(
            np.cumsum(targets) / sum(targets) - weights.cumsum() / weights.sum(),
            weights,
        )
    )


def rank_score(
    scores: pd.DataFrame, negative_weight: int = 20, top_percent: int = 4
) -> float:
    """Return the mean of the capture rate and the normalized Gini coefficient."""
    ranked = sorted(
        zip(-scores.prediction, scores.customer_id.map(str.encode), scores.target)
    )
    targets = [target for _, _, target in ranked]
    remaining_weight = (
        sum(1 if target else negative_weight for target in targets) * top_percent // 100
    )
    captured = 0
    for target in targets:
        remaining_weight -= 1 if target else negative_weight
        captured += target if remaining_weight >= 0 else 0
    gini = _raw_gini(targets, negative_weight) / _raw_gini(
        sorted(targets, reverse=True), negative_weight
    )
    return (captured / sum(targets) + gini) / 2


def summary_matrix(data_dir: str) -> pd.DataFrame:
    """Return the summary features of both splits, indexed by split and customer."""
    long_df = run_duckdb_query(
        data_dir,
        f"""SELECT split, customer_id, 'fe_group_' || stat || '_key_ID_' || measure AS feature, x
            FROM {SUMMARY_CELLS} WHERE stat = 'last' OR NOT {IS_CATEGORICAL}""",
    )
    return long_df.pivot(index=["split", "customer_id"], columns="feature", values="x")


def last_value_matrix(data_dir: str) -> pd.DataFrame:
    """Return the last raw value of each continuous measure, indexed by split and customer."""
    stats_sql = history_stats_sql(
        raw_cells_sql(BOTH_SPLITS, CONTINUOUS), "split, customer_id"
    )
    long_df = run_duckdb_query(
        data_dir, f"SELECT split, customer_id, measure, latest FROM {stats_sql}"
    )
    return long_df.pivot(
        index=["split", "customer_id"], columns="measure", values="latest"
    )


def standardize_matrix(
    matrix: pd.DataFrame, fill_with_mean: bool = False
) -> pd.DataFrame:
    train = matrix.loc["train"]
    is_constant = train.nunique() <= 1
    mean = train.mean().mask(is_constant, train.min())
    scaled = (matrix - mean) / train.std(ddof=0).mask(is_constant, 1.0)
    return (scaled.fillna(mean) if fill_with_mean else scaled).fillna(0.0)


def lasso_objective(
    features: np.ndarray, target: np.ndarray, coefficients: np.ndarray, penalty: float
) -> float:
    return float(
        np.var(target - features @ coefficients) / 2
        + penalty * np.abs(coefficients).sum()
    )


def lasso(features: np.ndarray, target: np.ndarray, penalty: float) -> np.ndarray:
    """Fit lasso coefficients by coordinate descent, with an unpenalized intercept."""
    centered = features - features.mean(axis=0)
    gram = centered.T @ centered / len(target)
    target_cov = centered.T @ (target - target.mean()) / len(target)
    coefficients = np.zeros(len(target_cov))
    for _ in range(500):
        for j in np.flatnonzero(np.diag(gram) > 1e-12):
            residual_cov = (
                target_cov[j] - gram[j] @ coefficients + gram[j, j] * coefficients[j]
            )
            coefficients[j] = (
                np.sign(residual_cov) * max(abs(residual_cov) - penalty, 0) / gram[j, j]
            )
    return coefficients
