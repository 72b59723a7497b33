"""Test that samples and folds have exact sizes, are randomized, and are independent of the physical data layout."""

import pytest
from tallyfold.plans import ingest
from tests.compare import create_dataframe, run_duckdb_query

CUSTOMERS = [(f"{number:04d}", int(number % 4 == 0)) for number in range(1003)]


@pytest.fixture
def labels(spark):
    return create_dataframe(spark, "customer_id string, target int", CUSTOMERS)


def test_sampling_preserves_full_customer_histories(
    spark, awkward_dir, tmp_path, as_if_huge
):
    statement_counts = run_duckdb_query(
        awkward_dir,
        """SELECT customer_id, count(row_id) AS n FROM (SELECT DISTINCT customer_id FROM train_labels)
           LEFT JOIN train_statements USING (customer_id) GROUP BY ALL""",
    )
    sampled_counts = dict(
        ingest.sample_customers(spark, awkward_dir, str(tmp_path)).collect()
    )
    assert len(sampled_counts) == round(0.3 * len(statement_counts))
    assert sampled_counts.items() <= set(statement_counts.itertuples(index=False))
    assert spark.read.parquet(str(tmp_path / "v000001")).count() == sum(
        sampled_counts.values()
    )
