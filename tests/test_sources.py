"""Tests that files round-trip exactly and that writes are atomic and idempotent."""

from math import inf, isnan, nan
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyfold.session import resolve_output_dir, get_shared_dir
from tallyfold.sources.folders import Folder, publish_table
from tallyfold.sources.keyed_table import KeyedTable
from tests.compare import get_executed_plan, create_dataframe, collect_by_key


def test_failed_write_preserves_previous_version(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    publish_table(spark.range(3), str(tmp_path))
    failing_df = spark.range(100).withColumn(
        "id", F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        publish_table(failing_df, str(tmp_path))
    assert Folder(spark, str(tmp_path)).latest().path.endswith("v000001")
    assert publish_table(spark.range(5), str(tmp_path)).count() == 5
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == [
        "notes.txt",
        "v000001",
        "v000002",
    ]


def test_keyed_table_keeps_latest_row_across_compaction(spark, tmp_path, any_size):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_change_sets=3)
    expected = {}
    assert not table.exists()
    for changes in (
        {1: "a", 2: "a"},
        {2: "b", 3: "b", 4: "b"},
        {2: None},
        {2: None},
        {5: "c"},
        {},
    ):
        table.upsert(create_dataframe(spark, "key int, value string", changes.items()))
        expected |= changes
        assert {
            key: row.value for key, row in collect_by_key(table.read(), "key").items()
        } == expected
    assert [path.parent.name for path in tmp_path.glob("*/snapshot")] == [
        "v000001"
    ] and any(tmp_path.glob("*/merged"))


def test_large_keyed_table_rewrites_only_affected_partitions(
    spark, tmp_path, as_if_huge
):
    schema = "key int, month int, value string"
    expected = {(key, month): "old" for key in range(30) for month in (1, 2)}
    table = KeyedTable(
        spark, str(tmp_path), ["key", "month"], period=F.col("month"), partition_rows=20
    )
    for changes in (
        expected,
        {(0, 2): "new", (1, 2): "new", (0, 3): "new"},
        {(5, 1): "pending"},
    ):
        table.upsert(
            create_dataframe(
                spark, schema, [(*key, value) for key, value in changes.items()]
            )
        )
        expected = expected | changes
    assert {
        key: row.value
        for key, row in collect_by_key(table.read(), "key", "month").items()
    } == expected
    assert len(list(tmp_path.glob("v000001/split/*=*"))) == 6
    assert {
        path.name.partition("=")[2][0] for path in tmp_path.glob("*/merged/*=*")
    } == {"2", "3"}
    assert (
        "Exchange"
        not in get_executed_plan(table.read()).partition("BroadcastExchange")[0]
    )
    assert (
        0
        < table.read(near=create_dataframe(spark, schema, [(7, 1, None)])).count()
        < 20
    )


def test_uncommitted_version_is_ignored(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path))
    spark.range(1).write.parquet(str(tmp_path / "v000002"))
    assert Folder(spark, str(tmp_path)).latest().path.endswith("v000001")
    assert publish_table(spark.range(5), str(tmp_path)).count() == 5


def test_output_dir_defaults_to_checkpoint_dir(spark):
    assert resolve_output_dir(spark, None, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
