"""Compute counts, min/max and moments for many numeric columns in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.aggregates import VALUE
from tallyfold.functions.blocks import SLOT, to_cells


class Moments(NamedTuple):
    """Statistics of a column's finite values. ``deviation`` is the population standard deviation (0 if constant)."""

    n_rows: int = 0
    n_values: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    deviation: float | None = None


def column_moments(df: DataFrame, names: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of the named columns or block members. Collects one row per name to the driver."""
    is_constant = F.min(VALUE) == F.max(VALUE)
    by_slot = to_cells(df, names).groupBy(SLOT)
    summary_df = by_slot.agg(
        F.count("*"),
        F.count(VALUE),
        F.min(VALUE),
        F.max(VALUE),
        F.when(is_constant, F.min(VALUE)).otherwise(F.avg(VALUE)),
        F.when(is_constant, 0.0).otherwise(F.stddev_pop(VALUE)),
    )
    moments_by_slot = {slot: Moments(*values) for slot, *values in summary_df.collect()}
    return {
        name: moments_by_slot.get(slot, Moments()) for slot, name in enumerate(names)
    }
