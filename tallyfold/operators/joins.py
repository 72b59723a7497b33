"""Skew-aware joins for data in which hot keys account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.session import BROADCAST_ROWS, HOT_KEY_ROWS, materialize, get_setting

# Maximum number of hot keys to inline in a filter and to broadcast, respectively.
_MAX_FILTER_KEYS = 1000
_KEYS_IN_BROADCAST = 50_000
# Number of salt buckets per hot key when there are too many keys to broadcast.
_NUM_SALTS = 1024
# Number of bits each key sets within one 64-bit word of the Bloom filter.
_BITS_PER_KEY = 3


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task: a materialized ``table`` of ``count`` keys, with row counts in ``_rows``."""

    table: DataFrame
    on: list[str]
    count: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into (rows with regular keys, rows with hot keys).

        A small set of string or integer keys uses a filter, so predicate pushdown can skip row groups without a hot key.
        """
        keys_df = self.table.select(self.on)
        if len(self.on) == 1 and self.count <= _MAX_FILTER_KEYS:
            values = [key for (key,) in keys_df.collect()]
            if all(isinstance(key, (str, int)) for key in values):
                is_hot = F.col(self.on[0]).isin(values)
                return df.filter(~is_hot | F.isnull(self.on[0])), df.filter(is_hot)
        # Wrap the join key in a struct for null-safe equality.
        struct_key = F.struct(*self.on).alias("_key")
        keyed_df, keys_df = df.select("*", struct_key), keys_df.select(struct_key)
        regular_df, hot_df = (
            self.join(keyed_df, keys_df, ["_key"], how)
            for how in ("left_anti", "left_semi")
        )
        return regular_df.drop("_key"), hot_df.drop("_key")

    def join(
        self, df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        """Join to a lookup with at most one row per hot key, using a broadcast or salted join to avoid skew."""
        if self.count <= _KEYS_IN_BROADCAST:
            return df.join(F.broadcast(lookup_df), on, how)
        salted_df = df.withColumn("_salt", F.spark_partition_id() % _NUM_SALTS)
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        return shuffle_join(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, on: Sequence[str], *aggregates: Column) -> HotKeys:
    """Find the hot keys and compute any additional per-key ``aggregates`` in the same pass."""
    key_counts = df.groupBy(*on).agg(F.count("*").alias("_rows"), *aggregates)
    hot_keys_df = materialize(
        key_counts.filter(F.col("_rows") > get_setting(df.sparkSession, HOT_KEY_ROWS))
    )
    return HotKeys(hot_keys_df, list(on), hot_keys_df.count())


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    entries_per_row: int = 1,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup with one row per key (inner, left, semi or anti).

    The lookup is counted and broadcast if it is small; a row that holds an array counts as ``entries_per_row``.
    Otherwise hot keys use a broadcast or salted join, and the remaining, evenly distributed rows use a shuffle
    join.
    """
    on = list(on)
    lookup_df = materialize(lookup_df)
    if lookup_df.count() * entries_per_row <= get_setting(
        df.sparkSession, BROADCAST_ROWS
    ):
        return df.join(F.broadcast(lookup_df), on, how)
    hot_keys = find_hot_keys(df, on)
    if not hot_keys.count:
        return shuffle_join(df, lookup_df, on, how)
    regular_df, hot_df = hot_keys.split(df)
    _, hot_lookup_df = hot_keys.split(lookup_df)
    return shuffle_join(regular_df, lookup_df, on, how).unionByName(
        hot_keys.join(hot_df, hot_lookup_df, on, how)
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (unmatched, matched) rows, equivalent to an anti join and a semi join with ``keys_df``.

    If there are too many keys to broadcast, a Bloom filter is broadcast instead and a key-only join finds its false
    positives. Full rows are shuffled only if those are also too many to broadcast, and then only rows that passed the filter.
    """
    on, broadcast_limit = list(on), get_setting(df.sparkSession, BROADCAST_ROWS)
    keys_df = materialize(keys_df.select(on).distinct())
    if keys_df.count() <= broadcast_limit:
        unmatched_df, matched_df = (
            df.join(F.broadcast(keys_df), on, how) for how in ("left_anti", "left_semi")
        )
    elif keys_df.dtypes != df.select(on).dtypes:
        # Skip the Bloom filter because equal values of different types have different hashes.
        unmatched_df, matched_df = (
            join_lookup(df, keys_df, on, how) for how in ("left_anti", "left_semi")
        )
    else:
        rejected_df, candidates_df = _bloom_split(
            df, keys_df, on, max(1, broadcast_limit)
        )
        # The optimizer would push an anti join below the aggregate, where hot keys still cause skew.
        checked_df = shuffle_join(
            candidates_df.select(on).distinct(),
            keys_df.withColumn("_listed", F.lit(True)),
            on,
            "left",
        )
        false_positives = materialize(checked_df.filter(F.isnull("_listed")).select(on))
        unmatched_df = rejected_df.unionByName(
            join_lookup(candidates_df, false_positives, on, "left_semi")
        )
        matched_df = join_lookup(candidates_df, false_positives, on, "left_anti")
    return unmatched_df.select(*df.columns), matched_df.select(*df.columns)


def _bloom_split(
    df: DataFrame, keys_df: DataFrame, on: list[str], max_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return (definite non-matches, possible matches) using a broadcast Bloom filter of at most ``max_words`` words."""
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(max_words))
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions),
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined_df = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    for name in on:
        might_match &= F.isnotnull(name)
    return joined_df.filter(~might_match).select(*df.columns), joined_df.filter(
        might_match
    ).select(*df.columns)


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two potentially large DataFrames without hot keys, such as two with one row per customer.

    Spark estimates an array at only a few bytes and would otherwise broadcast entire feature tables. The merge hint
    prevents that, and the join reuses the partitioning from an earlier aggregation on the same key.
    """
    return left.join(right.hint("merge"), on, how)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )
