"""Test encoders against hand-computed values, and clustering and decompositions against NumPy."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tallyfold.functions.blocks import to_columns
from tallyfold.plans import fitted
from tests import brute_force
from tests.compare import run_duckdb_query

CUSTOMER_KEYS = ["split", "customer_id"]


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def project_onto_components(matrix: pd.DataFrame, n_components: int) -> pd.DataFrame:
    components = np.linalg.svd(matrix.loc["train"], full_matrices=False).Vh[
        :n_components
    ]
    return (
        matrix
        @ np.array(
            [component * np.sign(max(component, key=abs)) for component in components]
        ).T
    )


def assert_converged_clusters(
    points: np.ndarray, result: pd.DataFrame, n_clusters: int
):
    distances = np.vstack(result.distances)
    assert distances.shape == (len(points), n_clusters)
    assert list(result.cluster_id) == list(distances.argmin(axis=1))
    cluster_means = (
        pd.DataFrame(points)
        .groupby(result.cluster_id.to_numpy())
        .transform("mean")
        .to_numpy()
    )
    assert (
        0.98
        <= np.sum((points - cluster_means) ** 2) / np.sum(distances.min(axis=1) ** 2)
        <= 1 + 1e-9
    )


def test_pca_scores_match_numpy(spark, tables_dir):
    expected = project_onto_components(
        brute_force.standardize_matrix(brute_force.last_value_matrix(tables_dir)), 15
    )
    actual = (
        fitted.pca_features(spark, tables_dir)
        .toPandas()
        .pivot(index=CUSTOMER_KEYS, columns="component", values="score")
    )
    np.testing.assert_allclose(actual, expected, atol=1e-7)


def test_svd_scores_match_numpy_per_family(spark, data_dir):
    matrix = brute_force.standardize_matrix(
        brute_force.summary_matrix(data_dir), fill_with_mean=True
    )
    families = fitted.svd_family_features(spark, data_dir).toPandas().groupby("family")
    assert list(families.groups) == ["b", "d", "r", "s"]
    for family, scores in families:
        actual = scores.pivot(index=CUSTOMER_KEYS, columns="component", values="score")
        np.testing.assert_allclose(
            actual,
            project_onto_components(matrix.filter(like=f"ID_{family}_"), 15),
            atol=1e-6,
        )


def test_customer_clusters_per_family(spark, tables_dir):
    matrix = brute_force.standardize_matrix(brute_force.summary_matrix(tables_dir))
    families = (
        fitted.kmeans_family_features(spark, tables_dir).toPandas().groupby("family")
    )
    assert list(families.groups) == ["b", "d", "p", "r", "s"]
    for family, result in families:
        result = result.set_index(CUSTOMER_KEYS).sort_index()
        assert result.index.equals(matrix.index)
        assert_converged_clusters(
            matrix.filter(like=f"ID_{family}_").loc["train"].to_numpy(),
            result.loc["train"],
            10,
        )


def test_statement_clusters(spark, tables_dir):
    points = run_duckdb_query(
        tables_dir,
        "SELECT r_3, r_1 FROM train_statements WHERE isfinite(r_3 + r_1) ORDER BY row_id",
    )
    result = (
        fitted.kmeans_statement_clusters(spark, tables_dir)
        .toPandas()
        .sort_values("row_id")
    )
    assert_converged_clusters(points.to_numpy(), result, 8)
    centroid_distances = np.linalg.norm(
        points.to_numpy() - np.vstack(result.centre), axis=1
    )
    np.testing.assert_allclose(
        centroid_distances, np.vstack(result.distances).min(axis=1), atol=1e-12
    )
