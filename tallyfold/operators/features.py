"""Build the feature table by aggregating each entity's history into one row.

Feature names encode their lineage, which the importance reports parse.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions import aggregates
from tallyfold.functions.blocks import (
    SLOT,
    as_block,
    assemble_features,
    collect_in_slot_order,
    members,
)
from tallyfold.operators.cadence import GAP_STATISTICS, cadence
from tallyfold.operators.history import reduce_cells
from tallyfold.operators.joins import shuffle_join
from tallyfold.operators.missing import (
    missing_counts,
    measures_with_varying_null_counts,
)
from tallyfold.operators.quantiles import history_quantiles
from tallyfold.operators.stages import FittedStage, Stage
from tallyfold.panel import STATEMENTS, Panel, Roles

FEATURES = "features"
SUMMARY_STATISTICS = ("max", "min", "std", "mean", "last")
COMPARED_STATISTICS = ("first", "mean", "std", "max", "min")

# None marks statistics that select an existing value and keep the measure's type. Unlisted statistics are doubles.
_STATISTIC_TYPES = {
    "min": None,
    "max": None,
    "first": None,
    "last": None,
    "count": "bigint",
    "missing": "bigint",
}


@dataclass(frozen=True, eq=False)
class MeasureFeature:
    """A history aggregate applied to each of ``measures``, producing features named ``<prefix><measure>``."""

    prefix: str
    aggregate: aggregates.Aggregate
    measures: Sequence[str]
    type: str | None = "double"


def group_feature_name(statistic: str, measure: str = "") -> str:
    """Return the feature name for a statistic of a measure."""
    return f"fe_group_{statistic}_key_ID_{measure}"


def group_statistics(
    measures: Sequence[str], statistics: Sequence[str]
) -> list[MeasureFeature]:
    """Define features for the given statistics of each measure."""
    return [
        MeasureFeature(
            group_feature_name(name),
            aggregates.statistic(name),
            measures,
            _STATISTIC_TYPES.get(name, "double"),
        )
        for name in statistics
    ]


def last_comparisons(
    measures: Sequence[str], statistics: Sequence[str] = COMPARED_STATISTICS
) -> list[MeasureFeature]:
    """Define difference and ratio features between the last value and statistics of the same history."""
    return [
        MeasureFeature(
            f"fe_group_key_ID_last{name}_{operation}_", compare(name), measures
        )
        for operation, compare in (
            ("sub", aggregates.last_minus),
            ("div", aggregates.last_over),
        )
        for name in statistics
    ]


def recent_diff(measures: Sequence[str], interval: int = 1) -> MeasureFeature:
    """Define a feature for the change over the latest ``interval`` rows."""
    return MeasureFeature(
        f"fe_recentDiff_interval_{interval}_",
        aggregates.recent_diff(interval),
        measures,
    )


def recent_mean(measures: Sequence[str], window: int = 2) -> MeasureFeature:
    """Define a feature for the mean of the latest ``window`` rows."""
    return MeasureFeature(
        f"fe_rollingMean_window_{window}_", aggregates.recent_mean(window), measures
    )


def null_count(measures: Sequence[str]) -> MeasureFeature:
    """Define a feature that counts the missing values of each measure."""
    return MeasureFeature(
        "fe_nullCount_", aggregates.statistic("missing"), measures, "bigint"
    )


def summary_features(roles: Roles) -> list[MeasureFeature]:
    """Define five summary statistics per continuous measure and the last value per categorical measure."""
    continuous_stats = [name for name in SUMMARY_STATISTICS if name != "last"]
    return group_statistics(roles.continuous, continuous_stats) + group_statistics(
        roles.measures, ["last"]
    )


def measure_features(
    df: DataFrame, features: Sequence[MeasureFeature], panel: Panel = STATEMENTS
) -> DataFrame:
    """Return one row per entity with a ``features`` block. All features share one shuffle and common statistics."""
    columns = members(df)
    requested = {measure for feature in features for measure in feature.measures}
    if unknown := requested - set(columns):
        raise ValueError(f"no such measures: {sorted(unknown)}")
    measures = [name for name in columns if name in requested]
    agg_exprs, lookback = aggregates.resolve_aggregates(
        feature.aggregate for feature in features
    )
    values = F.array(*(aggregate.cast("double") for aggregate in agg_exprs))

    def aggregate_by_entity(cells: DataFrame) -> DataFrame:
        stats_df = cells.groupBy(panel.key, SLOT).agg(values.alias("_values"))
        return stats_df.groupBy(panel.key).agg(
            F.flatten(collect_in_slot_order("_values")).alias(FEATURES)
        )

    pairs = [(measure, feature) for measure in measures for feature in features]
    features_df = reduce_cells(
        df, measures, aggregate_by_entity, lookback, panel
    ).select(
        panel.key,
        as_block(
            F.col(FEATURES),
            FEATURES,
            [feature.prefix + measure for measure, feature in pairs],
        ),
    )
    types = {
        feature.prefix + measure: feature.type or columns[measure].type
        for measure, feature in pairs
        if measure in feature.measures
    }
    return features_df.select(
        panel.key,
        as_block(
            assemble_features(features_df, list(types)),
            FEATURES,
            list(types),
            list(types.values()),
        ),
    )


def order_features(
    df: DataFrame, measures: Sequence[str], panel: Panel = STATEMENTS
) -> DataFrame:
    """Return one row per entity with a block of the sort-based statistics, ``median`` and ``nunique``."""
    quantiles_df = history_quantiles(df, measures, {"median": 0.5}, panel)
    by_entity = quantiles_df.withColumn(
        "_values", F.array("median", "n_distinct")
    ).groupBy(panel.key)
    names = [
        group_feature_name(statistic, measure)
        for measure in measures
        for statistic in ("median", "nunique")
    ]
    return by_entity.agg(
        as_block(F.flatten(collect_in_slot_order("_values")), "order_features", names)
    )


def cadence_features(
    df: DataFrame,
    windows: Sequence[int] = (2, 3, 4),
    recent: Sequence[int] = (1, 2, 3),
    panel: Panel = STATEMENTS,
) -> DataFrame:
    """Compute each entity's billing cadence statistics and rename them to their feature names."""
    feature_names = {
        "n_dates": "fe_transaction_num",
        "full_history": "fe_is_transaction_num_over_13",
        **{f"gap_{name}": f"fe_transaction_days_{name}" for name in GAP_STATISTICS},
        **{f"gap_{n}": f"fe_recentPayDiffBeforePay_recent_{n}" for n in recent},
        **{
            f"rolling_{n}_{s}": f"fe_transaction_days_rolling_{n}_{s}"
            for n in windows
            for s in GAP_STATISTICS
        },
    }
    return cadence(df, windows, recent, panel=panel).withColumnsRenamed(feature_names)


@dataclass(eq=False)
class SummaryFeatures(FittedStage):
    """Aggregates prepared statements into one row per entity with only the summary statistics."""

    roles: Roles
    panel: Panel = STATEMENTS

    def _transform(self, statements: DataFrame) -> DataFrame:
        return measure_features(statements, summary_features(self.roles), self.panel)


@dataclass(eq=False)
class HistoryFeatures(Stage):
    """Determines the full feature list from training statements.

    Null counts that are constant across all entities (or across ``entities``, if given) are dropped as uninformative.
    """

    roles: Roles
    entities: DataFrame | None = None
    panel: Panel = STATEMENTS

    def _fit(self, statements: DataFrame) -> HistoryFeaturesModel:
        counts = missing_counts(statements, self.roles.measures, [self.panel.key])
        if self.entities is not None:
            # The optimizer would push a semi join below the aggregate, where hot keys still cause skew.
            counts = shuffle_join(
                counts, self.entities.select(self.panel.key), self.panel.key
            )
        return HistoryFeaturesModel(
            self.roles,
            measures_with_varying_null_counts(counts, self.roles.measures),
            self.panel,
        )


@dataclass(eq=False)
class HistoryFeaturesModel(FittedStage):
    """Aggregates prepared statements into one row per entity, with the same feature set for any input."""

    roles: Roles
    counted_measures: Sequence[str]
    panel: Panel = STATEMENTS

    def _transform(self, statements: DataFrame) -> DataFrame:
        continuous = self.roles.continuous
        features = [
            *summary_features(self.roles),
            *last_comparisons(continuous),
            recent_diff(continuous),
            recent_mean(continuous),
            null_count(self.counted_measures),
        ]
        cadence_df = cadence_features(statements, panel=self.panel)
        return shuffle_join(
            measure_features(statements, features, self.panel),
            cadence_df,
            self.panel.key,
        )
