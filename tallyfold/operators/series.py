"""Row-level lags, differences and moving averages over each entity's history."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyfold.functions import sql
from tallyfold.functions.scalars import days_between
from tallyfold.operators.columns import nullify_non_finite
from tallyfold.operators.history import HistoryBounds, apply_by_history_length
from tallyfold.operators.joins import shuffle_join
from tallyfold.operators.ordering import with_row_numbers
from tallyfold.panel import STATEMENTS, Panel
from tallyfold.session import HOT_KEY_ROWS, get_setting


def with_history_windows(
    df: DataFrame,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    panel: Panel = STATEMENTS,
) -> DataFrame:
    """Add window columns that look at most ``lookback`` rows back in the history.

    Long histories are split into chunks that run in separate tasks. Each chunk also includes the preceding
    ``lookback`` rows, so the results match those of a single window over the full history.
    """
    chunk_size = max(get_setting(df.sparkSession, HOT_KEY_ROWS), lookback, 1)

    def apply_single_window(subset_df: DataFrame) -> DataFrame:
        return subset_df.withColumns(
            dict(
                build_columns(
                    Window.partitionBy(panel.key).orderBy(*panel.oldest_first)
                )
            )
        )

    def apply_chunked_windows(subset_df: DataFrame, _: HistoryBounds) -> DataFrame:
        primary_chunk = F.expr(f"_place div {chunk_size}")
        last_overlapping_chunk = F.expr(f"(_place + {lookback}) div {chunk_size}")
        row_numbers_df = with_row_numbers(
            subset_df.select(*panel.identity), [panel.key], panel.oldest_first, "_place"
        )
        return (
            shuffle_join(subset_df, row_numbers_df, panel.identity)
            .withColumn(
                "_chunk", F.explode(F.sequence(primary_chunk, last_overlapping_chunk))
            )
            .withColumns(
                dict(
                    build_columns(
                        Window.partitionBy(panel.key, "_chunk").orderBy("_place")
                    )
                )
            )
            .filter(F.col("_chunk") == primary_chunk)
            .drop("_place", "_chunk")
        )

    return apply_by_history_length(
        df, apply_single_window, apply_chunked_windows, panel
    )


def with_lag_differences(
    df: DataFrame, measures: Sequence[str], interval: int = 1, panel: Panel = STATEMENTS
) -> DataFrame:
    """Compute ``gap_days`` and ``<measure>_diff`` for each row at a lag of ``interval`` rows.

    A difference is null if either value is missing; the lag does not skip missing values.
    """
    values_df = nullify_non_finite(df.select(*panel.identity, *measures))
    lag_expr = F.lag(F.struct(panel.time, *measures), interval)
    lagged_df = with_history_windows(
        values_df, interval, lambda window: {"_earlier": lag_expr.over(window)}, panel
    )
    return lagged_df.select(
        *panel.identity,
        days_between(F.col("_earlier")[panel.time], F.col(panel.time)).alias(
            "gap_days"
        ),
        *(
            F.expr(
                f"{sql.quote_identifier(m)} - _earlier.{sql.quote_identifier(m)} as {sql.quote_identifier(m + '_diff')}"
            )
            for m in measures
        ),
    )


def with_moving_averages(
    df: DataFrame, windows: Sequence[tuple[str, int]], panel: Panel = STATEMENTS
) -> DataFrame:
    """Compute ``<measure>_mean_<n>`` for each (measure, n) over the current row and the n - 1 preceding rows.

    The average is null unless the window contains n non-missing values.
    """
    measures = list(dict.fromkeys(measure for measure, _ in windows))

    def build_moving_averages(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for measure, size in windows:
            frame = window.rowsBetween(1 - size, 0)
            columns[f"{measure}_mean_{size}"] = F.when(
                F.count(measure).over(frame) == size, F.avg(measure).over(frame)
            )
        return columns

    values_df = nullify_non_finite(df.select(*panel.identity, *measures))
    return with_history_windows(
        values_df, max(size for _, size in windows) - 1, build_moving_averages, panel
    ).drop(*measures)
