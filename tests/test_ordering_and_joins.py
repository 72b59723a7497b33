"""Tests for the skew-aware ordering and join operators that distribute hot keys across tasks."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyfold.operators import joins
from tallyfold.operators.ordering import (
    with_row_numbers,
    with_running_totals,
    top_n_per_group,
)
from tests.compare import get_executed_plan, create_dataframe, collect_by_key


@pytest.fixture
def skewed(spark):
    """Return 300 rows: a third with the key 'hot', a third with a null key, and the rest spread over 20 other keys."""
    return create_dataframe(
        spark,
        "n int, key string",
        [(n, ["hot", None, f"k{n % 20}"][n % 3]) for n in range(300)],
    )


def test_running_totals(skewed, any_size):
    actual = collect_by_key(
        with_running_totals(
            skewed.dropna(), ["key"], [F.desc("n")], {"sum": F.col("n")}
        ),
        "n",
    )
    hot_values = list(range(297, -1, -3))
    assert [actual[n]["sum"] for n in hot_values] == list(accumulate(hot_values))
    assert {actual[n].total_sum for n in hot_values} == {sum(hot_values)}
    assert (actual[242]["sum"], actual[2]["sum"], actual[2].total_sum) == (
        242,
        610,
        610,
    )


def test_row_numbering_distributes_hot_key_across_partitions(skewed, as_if_huge):
    numbered_df = with_row_numbers(
        skewed.filter("key = 'hot'"), ["key"], ["n"], "place"
    )
    rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.n, row.place) for row in rows) == [
        (3 * n, n + 1) for n in range(100)
    ]
    assert len({row.task for row in rows}) == 3


@pytest.mark.parametrize("count", [2, 5000])
def test_top_n_with_and_without_window_group_limit(skewed, count):
    top_df = top_n_per_group(skewed.dropna(), ["key"], ["n"], count)
    assert ("WindowGroupLimit" in get_executed_plan(top_df)) == (count == 2)
    actual = sorted((row.place, row.n) for row in top_df.collect() if row.key == "hot")
    assert actual == [(n + 1, 3 * n) for n in range(100)][:count]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, any_size, how):
    lookup_df = create_dataframe(
        spark, "key string, size int", [("hot", 1), ("k2", 2), ("unused", 3), (None, 4)]
    )
    expected = collect_by_key(skewed.join(lookup_df, "key", how), "n")
    assert (
        collect_by_key(joins.join_lookup(skewed, lookup_df, ["key"], how), "n")
        == expected
    )


def test_large_lookup_is_not_broadcast(spark, as_if_huge):
    assert "Broadcast" not in get_executed_plan(
        joins.join_lookup(spark.range(50), spark.range(10), ["id"])
    )


def test_hot_key_detection_includes_null_keys(skewed, as_if_huge):
    non_hot_df, hot_df = joins.find_hot_keys(skewed, ["key"]).split(skewed)
    assert (non_hot_df.count(), hot_df.count()) == (100, 200)


def test_all_hot_keys_are_split_across_partitions_above_broadcast_limit(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(joins, "_KEYS_IN_BROADCAST", 2)
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    df = spark.range(500, numPartitions=20).selectExpr(
        "id", "struct(id % 10 as digit) as key"
    )
    lookup_df = spark.range(10).selectExpr("struct(id as digit) as key", "id as digit")
    joined_df = joins.join_lookup(df, lookup_df, ["key"])
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert sorted((row.id, row.digit) for row in rows) == [
        (n, n % 10) for n in range(500)
    ]
    assert all(
        len({row.task for row in rows if row.digit == digit}) > 1 for digit in range(10)
    )


def test_union_fills_missing_columns_with_null(spark):
    tables = {
        "one": create_dataframe(spark, "a int, b int", [(1, 2)]),
        "two": create_dataframe(spark, "c int, a int", [(3, 4)]),
    }
    rows = joins.union_with_source(tables, "source").collect()
    assert sorted(map(tuple, rows)) == [("one", 1, 2, None), ("two", 4, None, 3)]
