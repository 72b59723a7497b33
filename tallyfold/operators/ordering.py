"""Row numbers and running totals over groups of any size.

A window function processes an entire group in one task. To handle skew, these operators split the sorted rows into
slices, aggregate each slice, and add the total of the preceding slices as an offset to each slice's local result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.joins import join_lookup
from tallyfold.session import materialize

_ORDINAL = "_ordinal"
_SLICE = "_slice"
# An ordinal stores the partition ID in its upper bits and the position within the partition in its lower 33 bits.
# Shifting right by 17 gives slices of at most 131,072 consecutive rows; shifting by 33 gives one slice per partition.
_SHORT_SLICE_BITS = 17
_WHOLE_PARTITION_BITS = 33


def _sort_into_slices(
    df: DataFrame, order_by: Sequence[str | Column], shift_bits: int
) -> DataFrame:
    """Sort, materialize and assign slice IDs. Range boundaries are sampled, so recomputing could change them."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(_ORDINAL, F.monotonically_increasing_id())
    )
    return sorted_df.withColumn(_SLICE, F.shiftright(_ORDINAL, shift_bits))


def _slice_offsets(
    sums_df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Replace each slice's sums with the totals of the preceding slices in its group and of the entire group."""
    running_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {
        f"_before_{name}": F.sum(name).over(running_window) - F.col(name)
        for name in sum_cols
    }
    return sums_df.withColumns(
        offsets | {f"total_{name}": F.sum(name).over(group_window) for name in sum_cols}
    ).drop(*sum_cols)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    amounts: Mapping[str, Column],
    slice_id: Column | None = None,
) -> DataFrame:
    """Add each amount's inclusive running total as ``<name>`` and its group total as ``total_<name>``.

    Group keys and amounts must not be null. To skip the global sort, pass a ``slice_id`` expression that is
    deterministic, evenly distributed and non-decreasing along ``order_by``.
    """
    if slice_id is None:
        df = _sort_into_slices(df, [*group_cols, *order_by], _SHORT_SLICE_BITS)
        order_by = [_ORDINAL]
    else:
        df = df.withColumn(_SLICE, slice_id)
    sums_df = df.groupBy(*group_cols, _SLICE).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets_df = _slice_offsets(sums_df, group_cols, list(amounts))
    window = (
        Window.partitionBy(*group_cols, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(offsets_df.hint("shuffle_hash"), [*group_cols, _SLICE])
        .withColumns(
            {
                name: F.col(f"_before_{name}") + F.sum(amount).over(window)
                for name, amount in amounts.items()
            }
        )
        .drop(_ORDINAL, _SLICE, *(f"_before_{name}" for name in amounts))
    )


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers within each group. The input is shuffled only once, for the sort."""
    df = _sort_into_slices(df, [*group_cols, *order_by], _WHOLE_PARTITION_BITS)
    sizes_df = df.groupBy(*group_cols, _SLICE).agg(
        F.count("*").alias("rows"), F.min(_ORDINAL).alias("_first")
    )
    offsets_df = _slice_offsets(sizes_df, group_cols, ["rows"]).select(
        *group_cols,
        _SLICE,
        (F.col("_before_rows") - F.col("_first") + 1).alias("_shift"),
    )
    numbered_df = join_lookup(df, offsets_df, [*group_cols, _SLICE]).withColumn(
        output_col, F.col(_ORDINAL) + F.col("_shift")
    )
    return numbered_df.drop(_ORDINAL, _SLICE, "_shift")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col``.

    Up to the window group limit threshold, Spark drops the other rows before the shuffle, so hot keys cause no skew.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked_df = with_row_numbers(df, group_cols, order_by, rank_col)
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def keep_latest_by_key(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_col``."""
    return top_n_per_group(df, key_cols, [F.desc(version_col)], 1, "_newest").drop(
        "_newest"
    )
