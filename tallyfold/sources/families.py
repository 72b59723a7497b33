"""Read and write statements as vertical slices, with one table per measure family.

Column pruning already makes it cheap to read one family from a single Parquet table. Slices are intended for families
that are delivered or stored separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.joins import shuffle_join
from tallyfold.operators.sampling import rows_of_entities
from tallyfold.panel import STATEMENTS, Panel, Roles, group_by_family
from tallyfold.session import run_concurrently
from tallyfold.sources.folders import Folder


def split_by_family(df: DataFrame, panel: Panel = STATEMENTS) -> dict[str, DataFrame]:
    """Return one DataFrame per family, containing the identity columns and that family's measures."""
    families = group_by_family(Roles.of(df.schema, panel=panel).measures)
    return {
        family: df.select(*panel.identity, *measures)
        for family, measures in families.items()
    }


def write_slices(df: DataFrame, path: str, panel: Panel = STATEMENTS) -> list[str]:
    """Publish one table per family and return the family names."""
    spark = df.sparkSession
    slices = split_by_family(df, panel)
    with Folder(spark, path).publishing() as staging:
        run_concurrently(
            spark,
            lambda family: slices[family].write.parquet(f"{staging.path}/{family}"),
            slices,
        )
    return list(slices)


def read_slices(
    spark: SparkSession,
    path: str,
    families: Sequence[str],
    entities: DataFrame | None = None,
    panel: Panel = STATEMENTS,
) -> DataFrame:
    """Read and join the given families, optionally filtered to ``entities``.

    The join key includes the sequence number as well as the entity key and date, which prevents fan-out and skew.
    """
    version = Folder(spark, path).latest()
    df, *other_dfs = run_concurrently(
        spark, lambda family: spark.read.parquet(f"{version.path}/{family}"), families
    )
    if entities is not None:
        df = rows_of_entities(df, entities, panel)
    for other_df in other_dfs:
        df = shuffle_join(df, other_df, panel.identity)
    return df
