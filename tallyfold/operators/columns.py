"""Helpers for selecting, cleaning and tagging DataFrame columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from tallyfold.functions import sql
from tallyfold.functions.blocks import members

INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")


def find_columns(
    df: DataFrame,
    prefix: str = "",
    containing: str = "",
    types: Collection[str] | None = None,
    without: Collection[str] = (),
) -> list[str]:
    """Return the names of the columns and block members that match all the given filters, in schema order."""
    return [
        name
        for name, member in members(df).items()
        if name.startswith(prefix)
        and containing in name
        and (types is None or member.type in types)
        and name not in without
    ]


def null_if_missing_sql(field: StructField) -> str:
    """Return a SQL expression for the column with NaN and infinite values replaced by null."""
    name = sql.quote_identifier(field.name)
    return (
        sql.finite_or_null(name)
        if isinstance(field.dataType, (DoubleType, FloatType))
        else name
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, the only missing value that Spark's aggregates skip."""
    return df.selectExpr(
        *(
            f"{null_if_missing_sql(field)} as {sql.quote_identifier(field.name)}"
            for field in df.schema
        )
    )


def fill_missing(df: DataFrame, value: float | Mapping[str, float | str]) -> DataFrame:
    """Replace null, NaN and infinite values with a single number or a per-column value."""
    return nullify_non_finite(df).fillna(
        dict(value) if isinstance(value, Mapping) else value
    )


def mark_categorical(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Mark columns as categorical in the schema metadata, which Parquet preserves and ``Roles`` reads."""
    return df.select(
        *(
            (
                F.col(name).alias(name, metadata={"role": "categorical"})
                if name in columns
                else name
            )
            for name in df.columns
        )
    )
