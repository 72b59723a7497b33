"""Test history features against hand-computed values on a small panel with custom column names."""

from datetime import date, timedelta
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tallyfold.functions.aggregates import (
    RECENCY,
    nth_latest_value,
    recent_mean,
    statistic,
)
from tallyfold.functions.blocks import feature_names, to_columns
from tallyfold.operators import features
from tallyfold.operators.chunked import ChunkedFunction
from tallyfold.operators.history import aggregate_measures
from tallyfold.operators.quantiles import exact_summary
from tallyfold.operators.series import with_lag_differences, with_moving_averages
from tallyfold.panel import Panel, Roles
from tallyfold.session import BROADCAST_ROWS
from tallyfold.sources.tables import Tables
from tests.compare import get_executed_plan, create_dataframe, collect_by_key

PANEL = Panel(key="entity", time="day", sequence="seq")
SCHEMA = "seq bigint, entity string, day date, x double, code int"


@pytest.fixture
def panel_rows(spark):
    histories = {
        "ends on null": [
            ("2020-01-31", 2.0),
            ("2020-02-29", 4.0),
            ("2020-03-31", 9.0),
            ("2020-05-10", None),
        ],
        "starts at zero": [("2020-01-15", 0.0), ("2020-02-15", 6.0)],
        "single": [("2020-03-01", 7.0)],
        "never known": [("2020-01-01", nan), ("2020-01-11", inf)],
    }
    rows = [
        (name, date.fromisoformat(day), x, 3)
        for name, history in histories.items()
        for day, x in history
    ]
    return create_dataframe(spark, SCHEMA, [(-i, *row) for i, row in enumerate(rows)])


@pytest.fixture
def long_history(spark):
    """Return 100 rows for one entity across 4 dates, where x is the square of the row index."""
    return create_dataframe(
        spark,
        SCHEMA,
        [
            (n, "pooled", date(2020, 1, 1) + timedelta(n // 25), n * n, 0)
            for n in range(100)
        ],
    )


def test_computes_mixed_feature_types_in_one_table(panel_rows):
    feature_specs = [
        *features.group_statistics(["x"], ["min", "mean", "std", "first", "count"]),
        *features.group_statistics(["x", "code"], ["last"]),
        *features.last_comparisons(["x"], ["first"]),
        features.recent_diff(["x"]),
        features.recent_mean(["x"]),
        features.null_count(["x"]),
    ]
    features_df = to_columns(
        features.measure_features(panel_rows, feature_specs, PANEL)
    )
    actual = {
        entity: list(row[1:])
        for entity, row in collect_by_key(features_df, "entity").items()
    }
    assert actual["ends on null"] == approx(
        [2, 5, 13**0.5, 2, 3, 9, 7, 4.5, None, None, 1, 3]
    )
    assert actual["starts at zero"] == approx(
        [0, 3, 18**0.5, 0, 2, 6, 6, None, 6, 3, 0, 3]
    )
    assert actual["single"] == approx([7, 7, None, 7, 1, 7, 0, 1, None, None, 0, 3])
    assert actual["never known"] == [
        None,
        None,
        None,
        None,
        0,
        None,
        None,
        None,
        None,
        None,
        2,
        3,
    ]
    assert features_df.dtypes[-2:] == [
        ("fe_nullCount_x", "bigint"),
        ("fe_group_last_key_ID_code", "int"),
    ]


def test_features_use_one_shuffle_and_no_python_udfs(panel_rows):
    feature_specs = [
        *features.summary_features(Roles(["x", "code"], ["code"])),
        *features.last_comparisons(["x"]),
    ]
    plan = get_executed_plan(
        features.measure_features(panel_rows.checkpoint(), feature_specs, PANEL)
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_long_history_is_partially_aggregated_before_shuffle(
    spark, long_history, as_if_huge
):
    spark.conf.unset(BROADCAST_ROWS)
    aggregations = {
        "first": statistic("first"),
        "last": statistic("last"),
        "far_back": nth_latest_value(32),
    }
    stats = aggregate_measures(long_history.checkpoint(), ["x"], aggregations, PANEL)
    assert tuple(stats.first()) == ("pooled", "x", 0, 99**2, (100 - 32) ** 2)
    assert (
        "Exchange hashpartitioning"
        not in get_executed_plan(stats).rpartition("partial_")[2]
    )


def test_recent_features_cover_requested_lookback(long_history, any_size):
    aggregations = {
        "mean": recent_mean(40),
        "far_back": nth_latest_value(77),
        "numbered": F.count(RECENCY),
    }
    stats = aggregate_measures(long_history, ["x"], aggregations, PANEL)
    assert stats.first()[2:] == (np.mean(np.arange(60, 100) ** 2), 23**2, 77)


def test_sequence_numbers_may_repeat_across_dates(long_history, as_if_huge):
    df = long_history.withColumn("seq", F.col("seq") % 25)
    stats = aggregate_measures(
        df, ["x"], {"count": statistic("count"), "last": statistic("last")}, PANEL
    )
    assert tuple(stats.first()) == ("pooled", "x", 100, 99**2)
    diffs = with_lag_differences(df, ["x"], panel=PANEL).orderBy("day", "seq").collect()
    assert [row.x_diff for row in diffs] == [None, *range(1, 198, 2)]


def test_unused_measure_columns_are_pruned(spark, data_dir):
    features_df = features.measure_features(
        Tables(spark, data_dir).prepared(),
        features.group_statistics(["d_39"], ["last"]),
    )
    assert (
        "ReadSchema: struct<row_id:bigint,customer_id:string,s_2:date,d_39:double>"
        in get_executed_plan(features_df)
    )


def test_unknown_statistics_and_measures_are_rejected(panel_rows):
    with pytest.raises(ValueError, match="unknown statistic"):
        statistic("typical")
    with pytest.raises(ValueError, match="no such measures"):
        features.measure_features(
            panel_rows, features.group_statistics(["y"], ["max"]), PANEL
        )


def test_feature_list_depends_only_on_training_data(panel_rows, spark):
    model = features.HistoryFeatures(Roles(["x", "code"], ["code"]), panel=PANEL).fit(
        panel_rows
    )
    unseen_df = create_dataframe(
        spark,
        SCHEMA,
        [
            (1, "new", date(2021, 1, 1), 1.0, None),
            (2, "other", date(2021, 1, 1), 1.0, 4),
        ],
    )
    names = feature_names(model.transform(unseen_df))
    assert "fe_nullCount_x" in names and "fe_nullCount_code" not in names
    assert len(names) == 17 + 1 + 21 + 1


def test_lags_and_moving_averages_span_chunk_boundaries(long_history, as_if_huge):
    diffs = collect_by_key(
        with_lag_differences(long_history, ["x"], interval=30, panel=PANEL), "seq"
    )
    assert [diffs[n].x_diff for n in range(100)] == [None] * 30 + [
        n * n - (n - 30) ** 2 for n in range(30, 100)
    ]
    means = collect_by_key(with_moving_averages(long_history, [("x", 3)], PANEL), "seq")
    assert [means[n].x_mean_3 for n in range(100)] == approx(
        [None] * 2 + [(n - 1) ** 2 + 2 / 3 for n in range(2, 100)]
    )


def position_weighted_sum():
    """Build a chunked sum of values weighted by 1-based position. The state is (row count, sum, weighted sum)."""
    return ChunkedFunction(
        step=lambda rows: (
            len(rows),
            np.nansum(rows, axis=0),
            np.arange(1, len(rows) + 1) @ np.nan_to_num(rows),
        ),
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1], a[2] + b[2] + a[0] * b[1]),
        finish=lambda state: state[2],
    )


def test_exact_summary_handles_edge_case_distributions(spark, any_size):
    rng = np.random.default_rng(3)
    groups = {
        "spread over all magnitudes": rng.normal(size=200)
        * 10.0 ** rng.integers(-300, 300, 200),
        "crowded": 1 + rng.random(201) * 1e-9,
        "tied": np.repeat([-5e-324, -0.0, 0.0, 5e-324, 7.0], [10, 30, 30, 10, 20]),
        "single": np.array([4.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    quantiles = {"lowest": 0.0, "p33": 0.33, "p80": 0.8, "highest": 1.0}
    actual = collect_by_key(
        exact_summary(
            create_dataframe(spark, "name string, value double", rows),
            ["name"],
            quantiles,
        ),
        "name",
    )
    for name, values in groups.items():
        row = actual[name]
        assert [row[column] for column in quantiles] == approx(
            np.quantile(values, list(quantiles.values())), rel=1e-13, abs=0
        )
        assert (row.n_rows, row.n_values, row.mean_value) == approx(
            (len(values) + 1, len(values), values.mean())
        )
    assert actual["crowded"].std_value == approx(
        groups["crowded"].std(ddof=1), rel=1e-5, abs=0
    )
    assert (actual["tied"].std_value, actual["single"].std_value) == approx(
        (groups["tied"].std(ddof=1), None)
    )
