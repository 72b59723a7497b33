"""Tests for job outputs, idempotency, and the end-to-end CLI workflow from raw files to blended predictions."""

import shutil

import pandas as pd
import pytest

from tallyfold.cli import main
from tallyfold.panel import Roles
from tallyfold.plans import feature_tables, ingest, maintenance, maintenance_sql
from tallyfold.sources.feed import quarantined
from tallyfold.sources.tables import Tables
from tallyfold.statements import CATEGORICAL, SPLITS
from tests.compare import (
    assert_matches_sql,
    connect_duckdb,
    run_duckdb_query,
    read_csv_parts,
)

FLOAT32_TOLERANCE = 1e-7


def test_quarantine_preserves_raw_text_of_rejected_lines(spark, awkward_dir, tmp_path):
    rejected = (
        ingest.parse_statement_feed(spark, awkward_dir, str(tmp_path))
        .where("status <> 'ok'")
        .collect()
    )
    lines = (
        run_duckdb_query(
            awkward_dir, "SELECT DISTINCT line_id, csv_line FROM statement_feed"
        )
        .set_index("line_id")
        .csv_line
    )
    expected = [
        (row.line_id, "feed.csv", lines[row.line_id], row.status) for row in rejected
    ]
    assert sorted(
        map(tuple, quarantined(spark.read.parquet(f"{tmp_path}/v000001")).collect())
    ) == sorted(expected)


def test_export_is_sorted_across_part_files_in_filename_order(
    spark, data_dir, tmp_path, as_if_huge
):
    ordered_rows = (
        ingest.sorted_panel_export(spark, data_dir, str(tmp_path))
        .orderBy("place")
        .collect()
    )
    exported = read_csv_parts(tmp_path / "v000001")
    assert len(list(tmp_path.glob("v000001/*.csv"))) > 1 and exported.shape[1] == 59
    assert list(exported.row_id) == [row.row_id for row in ordered_rows]


def test_feature_table_excludes_dropped_measures(spark, awkward_dir, tmp_path):
    dropped = [
        name
        for name in Tables(spark, awkward_dir).roles.measures
        if name not in ("b_4", "d_63", "p_2")
    ]
    feature_tables.build_feature_table(spark, awkward_dir, str(tmp_path), dropped)
    names = (tmp_path / "v000001/feature_names.txt").read_text().split()
    assert spark.read.parquet(f"{tmp_path}/v000001/table").columns == [
        "customer_id",
        *names,
    ]
    assert len(names) == 2 * 17 + 1 + 21 + 2


def write_feed_batches(tables_dir, output_dir, *predicates):
    """Write one input directory per SQL predicate, filtering the feed to matching lines, and yield its path."""
    for i, predicate in enumerate(predicates):
        batch_dir = output_dir / f"delivery-{i}"
        batch_dir.mkdir()
        shutil.copy(f"{tables_dir}/test_statements.parquet", batch_dir)
        connect_duckdb(tables_dir).sql(
            f"COPY (FROM statement_feed WHERE {predicate}) TO '{batch_dir}/statement_feed.parquet'"
        )
        yield str(batch_dir)


def test_upserts_are_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    for i, batch_dir in enumerate(
        write_feed_batches(
            awkward_dir, tmp_path, "line_id >= 21", "line_id < 21", "true"
        )
    ):
        statements_df = maintenance.upsert_statements(
            spark, batch_dir, str(tmp_path / "store")
        )
        if i > 0:
            assert_matches_sql(
                statements_df, maintenance_sql.UPSERT_STATEMENTS, awkward_dir
            )
    assert (
        spark.read.parquet(f"{tmp_path}/store/statements/v000004/changes").count() == 0
    )


@pytest.mark.parametrize("order", [1, -1])
def test_incremental_refreshes_match_full_rebuild(spark, awkward_dir, tmp_path, order):
    for batch_dir in write_feed_batches(
        awkward_dir, tmp_path, *["line_id % 2 = 0", "line_id % 2 = 1"][::order]
    ):
        features_df = maintenance.refresh_features(
            spark, batch_dir, str(tmp_path / "store")
        )
    assert_matches_sql(features_df, maintenance_sql.REFRESH_FEATURES, awkward_dir)


def test_categorical_metadata_is_persisted_for_downstream_jobs(
    spark, awkward_dir, tmp_path
):
    ingest.category_levels(spark, awkward_dir, str(tmp_path))
    assert set(
        Roles.of(ingest.read_store(spark, str(tmp_path), "test").schema).categorical
    ) == set(CATEGORICAL)


def test_refresh_is_idempotent_and_writes_only_changed_customers(
    spark, awkward_dir, tmp_path
):
    maintenance.refresh_features(spark, awkward_dir, str(tmp_path))
    features_df = maintenance.refresh_features(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(features_df, maintenance_sql.REFRESH_FEATURES, awkward_dir)
    n_written = spark.read.parquet(f"{tmp_path}/features/v000003/changes").count()
    assert n_written == features_df.where("refreshed").count() < features_df.count()


def test_cli_end_to_end(spark, data_dir, tmp_path, capsys):
    def run_cli(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out.strip()

    selected_columns = "customer_id, s_2, b_1, b_4, d_44, d_63, p_2"
    selects_by_file = {
        f"{split}_data": f"{selected_columns} FROM {split}_statements"
        for split in SPLITS
    }
    for name, select_body in (
        selects_by_file
        | {"labels": "* FROM train_labels", "template": "* FROM submission_template"}
    ).items():
        run_duckdb_query(data_dir, f"SELECT {select_body}").rename(
            columns=str.upper
        ).to_csv(tmp_path / f"{name}.csv", index=False)

    run_cli(f"ingest {tmp_path} {tmp_path}/store")
    train_args = "--folds 2 --trees 4 --clusters 6 --components 6 --max-features 40 --sample-fraction 0.9 --drop p_2"
    run_dir = run_cli(
        f"train {tmp_path}/store {tmp_path}/labels.csv {tmp_path}/run {train_args}"
    )
    assert read_csv_parts(f"{run_dir}/roc_auc.csv").auc[0] > 0.7
    assert 40 <= len(read_csv_parts(f"{run_dir}/importances.csv")) <= 80

    scores = read_csv_parts(f"{run_dir}/test_scores.csv")
    rescored_dir = run_cli(f"score {tmp_path}/store {tmp_path}/run {tmp_path}/rescored")
    pd.testing.assert_frame_equal(
        read_csv_parts(rescored_dir), scores, check_exact=True
    )

    weight_args = (
        "--weight run/v000001/test_scores.csv=0.25 --weight rescored/v000001=0.75"
    )
    blend_dir = run_cli(
        f"blend {tmp_path} {tmp_path}/template.csv {tmp_path}/blend {weight_args}"
    )
    merged = read_csv_parts(f"{blend_dir}/blend.csv").merge(scores, on="customer_id")
    assert len(merged) > 300 and list(merged.prediction_x) == pytest.approx(
        list(merged.prediction_y)
    )

    (tmp_path / "outbox").mkdir()
    shutil.copy(tmp_path / "template.csv", tmp_path / "outbox")
    validation_report = read_csv_parts(
        run_cli(f"check {tmp_path}/outbox {tmp_path}/template.csv {tmp_path}/checked")
    )
    assert list(zip(validation_report.file_path, validation_report.is_valid)) == [
        ("template.csv", True)
    ]

    assert (
        len(
            pd.read_parquet(
                run_cli(f"run quality.null_drift {data_dir} {tmp_path}/report")
            )
        )
        == 56
    )
    with pytest.raises(SystemExit):
        run_cli(f"run quality.Tables {data_dir} {tmp_path}/report")
