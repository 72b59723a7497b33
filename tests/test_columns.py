"""Tests for scalar functions, column helpers, feature blocks, denoising and downcasting."""

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tallyfold.functions import blocks, scalars, sql
from tallyfold.operators import columns
from tallyfold.operators.denoise import QuantizationRule, denoise, standard_rules
from tallyfold.panel import Roles, group_by_family
from tallyfold.sources.tables import Tables
from tests.compare import create_dataframe, collect_by_key


def test_denoise_quantizes_values_to_expected_codes(spark):
    cases = [
        (0.004, QuantizationRule(8), 0),
        (0.131, QuantizationRule(8), 1),
        (0.3, QuantizationRule(10), 3),
        (-0.1, QuantizationRule(48, 5), 0),
        (2.005, QuantizationRule(78), 156),
        (-2.5, QuantizationRule(1), -3),
        *(
            (missing, QuantizationRule(3), -1)
            for missing in (None, nan, inf, -inf, 1e12, 1e308)
        ),
    ]
    names = [f"x{i}" for i in range(len(cases))]
    values, rules, codes = zip(*cases)
    df = create_dataframe(
        spark, ", ".join(f"{name} double" for name in names), [values]
    )
    assert tuple(denoise(df, dict(zip(names, rules))).first()) == codes
    assert tuple(denoise(df, dict(zip(names, rules)), missing=None).first()) == (
        *codes[:6],
        *[None] * 6,
    )


def test_unknown_category_becomes_null_or_raises_in_strict_mode(spark):
    df = create_dataframe(
        spark, "n int, d_63 string, d_64 string", [(1, "XL", None), (2, "xl", "")]
    )
    assert sorted(map(tuple, denoise(df, {}).collect())) == [(1, 6, 1), (2, None, None)]
    with pytest.raises(Exception, match="unknown category: xl"):
        denoise(df, {}, strict=True).collect()


def test_standard_rules_match_rule_table(spark, data_dir):
    rules = standard_rules()
    assert {family: len(names) for family, names in group_by_family(rules).items()} == {
        "b": 10,
        "d": 53,
        "r": 22,
        "s": 5,
    }
    assert Tables(spark, data_dir).rules.items() <= rules.items()


def test_scalar_functions(spark):
    name = F.lit("fe_group__max")
    cases = [
        (scalars.days_between(F.lit(date(2024, 2, 28)), F.lit(date(2024, 3, 1))), 2),
        (
            scalars.days_between(
                F.lit(datetime(2024, 3, 1, 23)), F.lit(datetime(2024, 3, 3, 1))
            ),
            1,
        ),
        (scalars.year_month(F.lit(date(2024, 3, 9))), "202403"),
        (scalars.safe_divide(F.lit(1.0), F.lit(1e-13)), None),
        (scalars.safe_divide(F.lit(1e308), F.lit(1e-3)), None),
        (scalars.logistic(F.lit(-1e6)), 0.0),
        (scalars.name_token(name, 2), ""),
        (scalars.name_token(name, -1), "max"),
        (scalars.name_token(name, 4), None),
        *(
            (F.expr(sql.literal(value)), value)
            for value in ("it's \\n", 0.1, -1e-300, -inf, 7, None)
        ),
    ]
    assert list(spark.range(1).select(*(column for column, _ in cases)).first()) == [
        value for _, value in cases
    ]


def test_fill_missing_replaces_null_nan_and_infinity(spark):
    df = create_dataframe(
        spark, "n int, a double, b double", [(1, nan, None), (2, -inf, 5.0)]
    )
    assert sorted(map(tuple, columns.fill_missing(df, 0.0).collect())) == [
        (1, 0, 0),
        (2, 0, 5),
    ]
    assert sorted(map(tuple, columns.fill_missing(df, {"a": 9.0}).collect())) == [
        (1, 9, None),
        (2, 9, 5),
    ]


def test_roles_are_inferred_from_arguments_types_and_column_metadata(spark, tmp_path):
    df = create_dataframe(
        spark,
        "customer_id string, b_1 double, b_2 int, d_1 int, d_2 string, d_3 double",
        [],
    )
    columns.mark_categorical(df, ["d_1"]).write.parquet(str(tmp_path / "marked"))
    roles = Roles.of(
        spark.read.parquet(str(tmp_path / "marked")).schema,
        categorical=["b_2"],
        dropped=["d_3"],
    )
    assert (roles.continuous, roles.categorical, roles.text) == (
        ["b_1"],
        ["b_2", "d_1", "d_2"],
        ["d_2"],
    )


def test_features_resolve_by_name_in_columns_and_blocks(spark):
    df = create_dataframe(
        spark,
        "id int, `fe_odd.name` int, packed array<double>",
        [(1, 5, [1.5, None, 3.0])],
    )
    block = blocks.as_block(
        F.col("packed"), "packed", ["fe_a", "fe_b", "fe_c"], ["double", "double", "int"]
    )
    df = df.select("id", "`fe_odd.name`", block)

    assert df.select(
        blocks.assemble_features(df, ["fe_c", "fe_odd.name", "fe_a", "fe_b"])
    ).first()[0] == [3, 5, 1.5, None]
    assert tuple(blocks.to_columns(df).first()) == (1, 5, 1.5, None, 3)
    assert columns.find_columns(df, "fe_", types=["int"]) == ["fe_odd.name", "fe_c"]
    assert columns.find_columns(df, containing="d", without=["id"]) == ["fe_odd.name"]
    unpivoted_df = blocks.map_slots_to_names(
        blocks.to_cells(df, ["fe_b", "fe_c"]), ["b", "c"]
    )
    assert {
        name: row.value for name, row in collect_by_key(unpivoted_df, "measure").items()
    } == {"b": None, "c": 3}
    assert blocks.to_cells(df, []).count() == 0
    assert df.select(
        blocks.map_matrix(lambda batch: batch * 2, F.col("packed"))
    ).first()[0] == [3, None, 6]
