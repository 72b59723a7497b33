"""Key salting for joining group aggregates back to their rows when keys are skewed.

Every row gets a ``salt``. Aggregation collects each group's distinct salts, and the aggregate is replicated once per
salt. This spreads a hot key over about a thousand tasks without replicating single-row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import shuffle_join

NUM_SALTS = 1024


def with_salt(df: DataFrame, *hash_cols: str | Column) -> DataFrame:
    return df.withColumn("salt", F.hash(*hash_cols).bitwiseAND(NUM_SALTS - 1))


def aggregate_salted(salted_df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate salted rows by ``key``, collecting each group's distinct ``salts``."""
    return salted_df.groupBy(key).agg(*aggregates, F.collect_set("salt").alias("salts"))


def join_salted_groups(
    salted_df: DataFrame, groups_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join salted rows to the output of :func:`aggregate_salted`. Null join keys never match."""
    replicated_df = groups_df.withColumn("salt", F.explode("salts")).drop("salts")
    return shuffle_join(salted_df, replicated_df, [key, "salt"], how).drop("salt")


def with_group_min(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum of ``value_col`` per ``key`` as ``output_col``."""
    salted_df = with_salt(df, value_col)
    return join_salted_groups(
        salted_df,
        aggregate_salted(salted_df, key, F.min(value_col).alias(output_col)),
        key,
    )
