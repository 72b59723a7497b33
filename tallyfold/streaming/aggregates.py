"""Streaming statement aggregations that are independent of batch boundaries and arrival order.

No watermarks are used because statements that arrive months late must still be included. State is limited to a few
small rows per customer or month, and batches are pre-aggregated, so a hot key such as a pooled account needs no extra
state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.aggregates import history_statistic
from tallyfold.functions.blocks import SLOT, assemble_features, map_slots_to_names
from tallyfold.functions.scalars import finite_or_null
from tallyfold.operators.cadence import deviation_from_sums
from tallyfold.operators.features import group_feature_name
from tallyfold.panel import STATEMENTS, Panel

# Each state row costs a state store lookup per batch, so pack in as many measures as still compile to a single loop.
_MEASURES_PER_STATE_ROW = 9


def history_sort_key(panel: Panel = STATEMENTS) -> Column:
    """Build a numeric sort key that orders rows by date, then by any 64-bit sequence number.

    Unlike a struct, the key is fixed-width, so Spark can use hash aggregation instead of sort aggregation.
    """
    return F.unix_date(panel.time) * F.expr("100000000000000000000BD") + F.col(
        panel.sequence
    )


def running_measure_stats(
    statements: DataFrame,
    measures: Sequence[str],
    statistics: Mapping[str, str],
    panel: Panel = STATEMENTS,
) -> DataFrame:
    """Compute running statistics per entity and ``measure``, with one column per entry in ``statistics``."""
    offsets = range(min(len(measures), _MEASURES_PER_STATE_ROW))
    start_slots = F.sequence(F.lit(0), F.lit(len(measures) - 1), F.lit(len(offsets)))
    packed_df = (
        statements.withColumns(
            {
                "_position": history_sort_key(panel),
                "_all": assemble_features(statements, measures),
            }
        )
        .withColumn(SLOT, F.explode(start_slots))
        .withColumns(
            {
                f"_lane_{offset}": finite_or_null(F.get("_all", F.col(SLOT) + offset))
                for offset in offsets
            }
        )
    )

    def build_stats_struct(offset: int) -> Column:
        value = F.col(f"_lane_{offset}")
        sort_key = F.col("_position")
        agg_exprs = [
            history_statistic(stat, value, sort_key).alias(column)
            for column, stat in statistics.items()
        ]
        return F.struct((F.col(SLOT) + offset).alias(SLOT), *agg_exprs)

    state_df = packed_df.groupBy(panel.key, SLOT).agg(
        F.array(*map(build_stats_struct, offsets)).alias("_stats")
    )
    return map_slots_to_names(
        state_df.select(panel.key, F.inline_outer("_stats")).filter(
            F.col(SLOT) < len(measures)
        ),
        measures,
    )


def running_features(
    statements: DataFrame,
    statistics: Sequence[tuple[str, str]],
    panel: Panel = STATEMENTS,
) -> DataFrame:
    """Compute ``n_statements``, ``latest_date`` and one feature per (measure, statistic) pair for each entity."""
    df = statements.withColumn("_position", history_sort_key(panel))
    return df.groupBy(panel.key).agg(
        F.count("*").alias("n_statements"),
        F.max(panel.time).alias("latest_date"),
        *(
            history_statistic(stat, F.col(measure), F.col("_position")).alias(
                group_feature_name(stat, measure)
            )
            for measure, stat in statistics
        ),
    )


def running_gaps(statements: DataFrame, panel: Panel = STATEMENTS) -> DataFrame:
    """Compute running statistics of the gaps between each entity's statements, in days.

    A late statement splits the gap it falls into. State consists of the distinct dates, bounded by the date range, and
    a few counters. Each additional row on the same date counts as a zero-day gap. The latest date has duplicates if its
    maximum and minimum sequence numbers differ.
    """
    max_sequence = F.max(F.struct(panel.time, F.col(panel.sequence).alias("number")))[
        "number"
    ]
    min_sequence = F.bitwise_not(
        F.max(F.struct(panel.time, F.bitwise_not(panel.sequence).alias("number")))[
            "number"
        ]
    )
    state_df = statements.groupBy(panel.key).agg(
        F.count("*").alias("n_rows"),
        F.sort_array(F.collect_set(F.unix_date(panel.time))).alias("days"),
        (max_sequence != min_sequence).alias("ends_on_repeat"),
    )
    gaps = F.expr(
        "transform(slice(days, 2, size(days)), (day, index) -> day - days[index])"
    )
    n_gaps = F.col("n_rows") - 1
    n_dates = F.size("days").cast("bigint")
    gap_sum = (F.array_max("days") - F.array_min("days")).cast("bigint")
    sum_of_squares = F.expr(
        "aggregate(steps, 0L, (total, step) -> total + bigint(step) * step)"
    )
    same_day_gap = F.when(F.col("n_rows") > n_dates, 0)
    return state_df.withColumn("steps", gaps).select(
        panel.key,
        n_dates.alias("n_dates"),
        F.greatest(F.array_max("steps"), same_day_gap).alias("gap_max"),
        F.least(F.array_min("steps"), same_day_gap).alias("gap_min"),
        F.try_divide(gap_sum, n_gaps).alias("gap_mean"),
        deviation_from_sums(n_gaps, gap_sum, sum_of_squares).alias("gap_std"),
        F.when(F.col("ends_on_repeat"), 0)
        .otherwise(F.try_element_at("steps", F.lit(-1)))
        .alias("latest_gap"),
    )
