"""Test ranking metrics against hand-computed and brute-force results, and approximations against exact values."""

import numpy as np
import pandas as pd
from pytest import approx
from tallyfold.plans import evaluation, evaluation_sql
from tests.compare import run_duckdb_query

SCHEMA = "name string, customer_id string, target int, prediction double"


def generate_random_scores(n_customers: int) -> pd.DataFrame:
    """Generate three rankings of the same customers. In 'tied by id', only the ID order separates the classes."""
    rng = np.random.default_rng(5)
    risk = np.sort(rng.normal(size=n_customers))[::-1]
    customers = pd.DataFrame(
        {"customer_id": [f"account-{n:06d}" for n in range(n_customers)]}
    )
    customers["target"] = (risk + rng.normal(size=n_customers) > 1).astype("int32")
    predictions = {
        "smooth": risk,
        "coarse": np.maximum(risk + rng.normal(size=n_customers), 0).round(),
        "tied by id": 0.5,
    }
    return pd.concat(
        customers.assign(name=name, prediction=values)
        for name, values in predictions.items()
    )


def test_approx_metrics_are_exact_when_every_customer_is_sampled(
    spark, awkward_dir, any_size
):
    exact = run_duckdb_query(
        awkward_dir,
        f"FROM ({evaluation_sql.RANK_SCORE}) JOIN ({evaluation_sql.ROC_AUC}) USING (run_name)",
    )
    merged = (
        evaluation.approx_rank_score(spark, awkward_dir)
        .toPandas()
        .merge(exact, on=["run_name", "n_customers"])
    )
    assert len(merged) == len(exact)
    np.testing.assert_allclose(
        merged[["score_estimate", "auc_estimate"]], merged[["score", "auc"]], atol=1e-9
    )
