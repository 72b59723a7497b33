"""Aggregate expressions for a single measure over an entity's history.

The input is the long-format table built by :mod:`tallyfold.operators.history`, with columns ``value`` (null if
missing), ``position`` (an increasing sort key with arbitrary gaps) and ``recency`` (the row number starting at 1 for
the latest row, null beyond the lookback of a :class:`RecentAggregate`). Each aggregate has fixed-size state, so
histories of any length are partially aggregated before the shuffle. Spark computes shared statistics only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.scalars import finite_or_null, safe_divide

VALUE = "value"
RECENCY = "recency"
POSITION = "position"


class RecentAggregate(NamedTuple):
    """An aggregate that requires ``recency`` to be populated for the latest ``reach`` rows."""

    aggregate: Column
    reach: int


Aggregate = Column | RecentAggregate


def resolve_aggregates(aggregates: Iterable[Aggregate]) -> tuple[list[Column], int]:
    """Return the aggregate columns and the maximum lookback, in rows, that they require."""
    recent_aggs = [
        agg if isinstance(agg, RecentAggregate) else RecentAggregate(agg, 0)
        for agg in aggregates
    ]
    return [agg.aggregate for agg in recent_aggs], max(
        (agg.reach for agg in recent_aggs), default=0
    )


def _zero_if_constant(variance: Column, value: Column) -> Column:
    """Force the variance of constant values to zero, since merging partial moments introduces rounding error."""
    return F.when(variance.isNotNull() & (F.min(value) == F.max(value)), 0.0).otherwise(
        variance
    )


_STATISTICS: dict[str, Callable[[Column, Column], Column]] = {
    "count": lambda value, _: F.count(value),
    "missing": lambda value, _: F.count("*") - F.count(value),
    "sum": lambda value, _: F.coalesce(F.sum(value), F.lit(0.0)),
    "min": lambda value, _: F.min(value),
    "max": lambda value, _: F.max(value),
    "mean": lambda value, _: F.try_divide(F.sum(value), F.count(value)),
    "var": lambda value, _: _zero_if_constant(F.var_samp(value), value),
    "std": lambda value, _: F.sqrt(_zero_if_constant(F.var_samp(value), value)),
    "first": lambda value, position: F.min_by(
        value, F.when(value.isNotNull(), position)
    ),
    "last": lambda value, position: F.max_by(
        value, F.when(value.isNotNull(), position)
    ),
}


def history_statistic(name: str, value: Column, position: Column) -> Column:
    """Return the named statistic over the non-null values, ordered by ``position``.

    ``std`` and ``var`` are sample statistics. ``first`` and ``last`` skip nulls, so ``last`` does not always come from
    the latest row.
    """
    if name not in _STATISTICS:
        raise ValueError(
            f"unknown statistic {name!r}; choose from {sorted(_STATISTICS)}"
        )
    return _STATISTICS[name](value, position)


def statistic(name: str) -> Column:
    """Return the named statistic using the standard ``value`` and ``position`` columns."""
    return history_statistic(name, F.col(VALUE), F.col(POSITION))


def last_minus(name: str) -> Column:
    """Return the last non-null value minus the named statistic."""
    return finite_or_null(statistic("last") - statistic(name))


def last_over(name: str) -> Column:
    """Return the last non-null value divided by the named statistic."""
    return safe_divide(statistic("last"), statistic(name))


def last_over_first(last_fill: float, first_fill: float) -> Column:
    """Return the ratio of the last to the first non-null value, using the fill values if all values are null."""
    last = F.coalesce(statistic("last"), F.lit(last_fill))
    return safe_divide(
        last, F.coalesce(statistic("first"), F.lit(first_fill)), near_zero=0.0
    )


def nth_latest_value(recency: int = 1) -> RecentAggregate:
    """Return the value of the n-th latest row, without skipping nulls."""
    if recency < 1:
        raise ValueError(f"rows are counted back from 1, not {recency}")
    return RecentAggregate(
        F.max(F.when(F.col(RECENCY) == recency, F.col(VALUE))), recency
    )


def recent_diff(lag: int = 1) -> RecentAggregate:
    """Return the latest row's value minus the value ``lag`` rows earlier, or null if either is missing."""
    lagged_value, lookback = nth_latest_value(lag + 1)
    return RecentAggregate(nth_latest_value().aggregate - lagged_value, lookback)


def recent_mean(window_size: int) -> RecentAggregate:
    """Return the mean of the latest ``window_size`` rows, or null unless all of them exist and are non-null."""
    if window_size < 1:
        raise ValueError(f"a mean needs at least one row, not {window_size}")
    recent_value = F.when(F.col(RECENCY) <= window_size, F.col(VALUE))
    return RecentAggregate(
        F.when(F.count(recent_value) == window_size, F.sum(recent_value) / window_size),
        window_size,
    )
