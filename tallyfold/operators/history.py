"""Aggregate each entity's history into per-measure statistics.

Regular histories are shuffled once, as whole rows. Row numbering, unpivoting and aggregation all run in that stage,
so the cost does not depend on how the input is clustered. Rows of hot keys that are too large for one task, such as
pooled accounts, are not shuffled: they are aggregated map-side, and only the partial aggregates are shuffled.

Measures are unpivoted to cells rather than aggregated as separate columns. The plan then contains only a few
aggregates that compile to one small loop, regardless of the number of measures.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.aggregates import (
    POSITION,
    RECENCY,
    Aggregate,
    history_statistic,
    resolve_aggregates,
)
from tallyfold.functions.blocks import (
    SLOT,
    explode_cells,
    assemble_features,
    map_slots_to_names,
)
from tallyfold.operators.joins import find_hot_keys, join_lookup
from tallyfold.operators.ordering import top_n_per_group
from tallyfold.panel import STATEMENTS, Panel

Transform = Callable[[DataFrame], DataFrame]


class HistoryBounds(NamedTuple):
    """Bounds across hot-key histories: the maximum ``rows`` per key and the day and sequence number ranges."""

    rows: int
    first_day: int
    lowest: int
    last_day: int
    highest: int

    def position(self, panel: Panel) -> Column:
        """Pack the date and sequence number into one sort key, using a decimal only if a bigint could overflow."""
        sequence_span = self.highest - self.lowest + 1
        dtype = (
            "bigint"
            if (self.last_day - self.first_day + 1) * sequence_span < 2**62
            else "decimal(20, 0)"
        )
        day_offset = F.unix_date(panel.time) - self.first_day
        sequence_offset = F.col(panel.sequence).cast(dtype) - self.lowest
        return day_offset * F.lit(str(sequence_span)).cast(dtype) + sequence_offset


def apply_by_history_length(
    df: DataFrame,
    regular_fn: Transform,
    hot_fn: Callable[[DataFrame, HistoryBounds], DataFrame],
    panel: Panel = STATEMENTS,
) -> DataFrame:
    """Apply ``regular_fn`` to histories that fit in one task, partitioned by key, and ``hot_fn`` to hot-key histories."""
    bound_specs = [
        (agg_fn, x)
        for agg_fn in (F.min, F.max)
        for x in (F.unix_date(panel.time), panel.sequence)
    ]
    hot_keys = find_hot_keys(
        df,
        [panel.key],
        *(agg_fn(x).alias(f"_{n}") for n, (agg_fn, x) in enumerate(bound_specs)),
    )
    if not hot_keys.count:
        return regular_fn(df.repartition(panel.key))
    bounds = hot_keys.table.agg(
        F.max("_rows"), *(agg_fn(f"_{n}") for n, (agg_fn, _) in enumerate(bound_specs))
    ).first()
    regular_df, hot_df = hot_keys.split(df)
    return regular_fn(regular_df.repartition(panel.key)).unionByName(
        hot_fn(hot_df, HistoryBounds(*bounds))
    )


def reduce_cells(
    df: DataFrame,
    measures: Sequence[str],
    reduce_fn: Transform,
    lookback: int = 0,
    panel: Panel = STATEMENTS,
) -> DataFrame:
    """Unpivot full histories and apply ``reduce_fn``, which must group by key. The latest ``lookback`` rows are ranked."""

    def unpivot_and_reduce(
        subset_df: DataFrame, position: Column, recency: Column
    ) -> DataFrame:
        ranked_df = subset_df.withColumns(
            {POSITION: position, RECENCY: F.when(recency <= lookback, recency)}
        )
        return reduce_fn(
            explode_cells(ranked_df, F.col("_values"), [panel.key, POSITION, RECENCY])
        )

    def reduce_regular_keys(subset_df: DataFrame) -> DataFrame:
        recency = F.row_number().over(
            Window.partitionBy(panel.key).orderBy(*panel.latest_first)
        )
        return unpivot_and_reduce(
            subset_df.withColumn(RECENCY, recency), -F.col(RECENCY), F.col(RECENCY)
        )

    def reduce_hot_keys(subset_df: DataFrame, bounds: HistoryBounds) -> DataFrame:
        if not lookback:
            return unpivot_and_reduce(
                subset_df, bounds.position(panel), F.lit(None).cast("int")
            )
        latest_df = latest_rows(subset_df.select(*panel.identity), lookback, panel)
        return unpivot_and_reduce(
            join_lookup(subset_df, latest_df, panel.identity, "left"),
            bounds.position(panel),
            F.col(RECENCY),
        )

    packed_df = df.select(
        *panel.identity, assemble_features(df, measures).alias("_values")
    )
    return apply_by_history_length(
        packed_df, reduce_regular_keys, reduce_hot_keys, panel
    )


def aggregate_measures(
    df: DataFrame,
    measures: Sequence[str],
    aggregates: Mapping[str, Aggregate],
    panel: Panel = STATEMENTS,
) -> DataFrame:
    """Return one row per entity and numeric ``measure``, with a column for each named history aggregate."""
    columns, lookback = resolve_aggregates(aggregates.values())
    agg_exprs = [column.alias(name) for name, column in zip(aggregates, columns)]
    stats_df = reduce_cells(
        df,
        measures,
        lambda cells: cells.groupBy(panel.key, SLOT).agg(*agg_exprs),
        lookback,
        panel,
    )
    return map_slots_to_names(stats_df, measures)


def last_values(
    df: DataFrame, columns: Sequence[str], panel: Panel = STATEMENTS
) -> DataFrame:
    """Return each entity's last non-null value for a small number of columns of any type, including strings."""
    position = F.struct(panel.time, panel.sequence)
    return df.groupBy(panel.key).agg(
        *(
            history_statistic("last", F.col(name), position).alias(name)
            for name in columns
        )
    )


def latest_rows(df: DataFrame, n: int = 1, panel: Panel = STATEMENTS) -> DataFrame:
    """Return each entity's latest ``n`` rows, including null values, ranked by ``recency``."""
    return top_n_per_group(df, [panel.key], panel.latest_first, n, RECENCY)


def list_entities(df: DataFrame, panel: Panel = STATEMENTS) -> DataFrame:
    """Return the distinct entities, each with its first sequence number."""
    return df.groupBy(panel.key).agg(
        F.min(panel.sequence).alias(f"first_{panel.sequence}")
    )
