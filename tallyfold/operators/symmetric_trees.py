"""Score history statistics with saved per-fold ensembles of symmetric (oblivious) trees.

A symmetric tree applies the same splits to every entity, and the outcomes form the bits of the leaf index. Spark
aggregates the histories into the features that the trees use, then evaluates the trees on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions import sql
from tallyfold.functions.blocks import SLOT, as_block, assemble_features, map_matrix
from tallyfold.functions.scalars import logistic
from tallyfold.operators.features import (
    group_feature_name,
    group_statistics,
    measure_features,
)
from tallyfold.operators.moments import column_moments
from tallyfold.operators.validation import FOLD_PREDICTIONS, mean_of
from tallyfold.panel import FOLD, PREDICTION, STATEMENTS, Panel
from tallyfold.session import create_small_dataframe


class Tree(NamedTuple):
    """Split j tests whether feature ``inputs[j]`` exceeds ``thresholds[j]``. Missing values evaluate to false."""

    number: int
    inputs: list[int]
    thresholds: np.ndarray
    leaves: np.ndarray

    def votes(self, batch: np.ndarray) -> np.ndarray:
        return self.leaves[
            (batch[:, self.inputs] > self.thresholds)
            @ (1 << np.arange(len(self.inputs)))
        ]


def _margin(trees: Sequence[Tree], batch: np.ndarray) -> np.ndarray:
    return sum((tree.votes(batch) for tree in trees), np.zeros(len(batch)))


def _loss_changes(
    folds: Sequence[Sequence[Tree]], means: np.ndarray, labelled: np.ndarray
) -> np.ndarray:
    """Compute each row's increase in log loss when each feature is replaced by its mean, averaged over folds."""
    batch = labelled[:, :-1]
    sign = 1 - 2 * labelled[:, -1]
    margins = [_margin(trees, batch) for trees in folds]
    loss_deltas = np.zeros(batch.shape)
    for index, mean in enumerate(means):
        ablated_batch = batch.copy()
        ablated_batch[:, index] = mean
        for trees, margin in zip(folds, margins):
            affected_trees = [tree for tree in trees if index in tree.inputs]
            ablated_margin = (
                margin
                + _margin(affected_trees, ablated_batch)
                - _margin(affected_trees, batch)
            )
            loss_deltas[:, index] += np.logaddexp(
                0, sign * ablated_margin
            ) - np.logaddexp(0, sign * margin)
    return loss_deltas / len(folds)


@dataclass(frozen=True)
class SymmetricEnsemble:
    """Each fold's trees in boosting order, and the (measure, statistic) pairs that define their input features."""

    statistics: Sequence[tuple[str, str]]
    folds: Mapping[int, Sequence[Tree]]

    @classmethod
    def load(cls, trees_df: DataFrame) -> SymmetricEnsemble:
        """Load an ensemble from a table with one row per tree: ``fold``, ``tree_no``, ``splits`` and ``leaves``."""
        rows = sorted(trees_df.collect(), key=lambda row: (row.fold, row.tree_no))
        if not rows:
            raise ValueError("the saved model has no trees")
        statistics = sorted(
            {(split.measure, split.stat) for row in rows for split in row.splits}
        )
        feature_indices = {pair: index for index, pair in enumerate(statistics)}
        folds: dict[int, list[Tree]] = {}
        for row in rows:
            inputs = [
                feature_indices[split.measure, split.stat] for split in row.splits
            ]
            thresholds = np.array(
                [split.threshold for split in row.splits], dtype=float
            )
            folds.setdefault(row.fold, []).append(
                Tree(row.tree_no, inputs, thresholds, np.array(row.leaves))
            )
        return cls(statistics, folds)

    @property
    def inputs(self) -> list[str]:
        return [
            group_feature_name(statistic, measure)
            for measure, statistic in self.statistics
        ]

    def features(
        self, statements_df: DataFrame, panel: Panel = STATEMENTS
    ) -> DataFrame:
        """Aggregate prepared statements into only the features that the trees split on."""
        measures_by_stat: dict[str, list[str]] = {}
        for measure, statistic in self.statistics:
            measures_by_stat.setdefault(statistic, []).append(measure)
        required_features = [
            feature
            for stat, measures in measures_by_stat.items()
            for feature in group_statistics(measures, [stat])
        ]
        return measure_features(statements_df, required_features, panel)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the per-fold probabilities as ``fold_predictions`` and their mean as ``prediction``."""
        folds = list(self.folds.values())
        margins = map_matrix(
            lambda batch: np.column_stack([_margin(trees, batch) for trees in folds]),
            assemble_features(features_df, self.inputs),
        )
        scored_df = features_df.withColumn(
            FOLD_PREDICTIONS, F.transform(margins, logistic)
        )
        return scored_df.withColumn(PREDICTION, mean_of(FOLD_PREDICTIONS))

    def staged_margins(
        self, features_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return each row's cumulative margin as ``prediction`` after each ``tree_no`` of its assigned ``fold``."""
        folds = self.folds
        max_trees = max(map(len, self.folds.values()))

        def compute_cumulative_margins(batch: np.ndarray) -> np.ndarray:
            margins = np.full((len(batch), max_trees), np.nan)
            for fold, trees in folds.items():
                fold_mask = batch[:, -1] == fold
                rows = batch[fold_mask]
                margins[fold_mask, : len(trees)] = np.column_stack(
                    [tree.votes(rows) for tree in trees]
                ).cumsum(axis=1)
            return margins

        tree_numbers_sql = ", ".join(
            f"{fold}, {sql.array_literal([tree.number for tree in trees], 'int')}"
            for fold, trees in folds.items()
        )
        margins = map_matrix(
            compute_cumulative_margins,
            assemble_features(features_df, [*self.inputs, FOLD]),
        )
        stages_df = features_df.select(
            *passthrough_cols, FOLD, F.posexplode_outer(margins).alias(SLOT, PREDICTION)
        )
        tree_no = F.expr(f"map({tree_numbers_sql})[{FOLD}][{SLOT}]").alias("tree_no")
        return stages_df.filter(F.col(PREDICTION).isNotNull()).select(
            *passthrough_cols, FOLD, tree_no, PREDICTION
        )

    def loss_changes(self, labelled: DataFrame, panel: Panel = STATEMENTS) -> DataFrame:
        """Compute each feature's ``importance`` as the increase in mean log loss when it is replaced by its mean.

        All features are ablated in one pass, and only the trees that split on a feature are re-evaluated.
        """
        folds = list(self.folds.values())
        means = np.array(
            [
                moments.mean
                for moments in column_moments(labelled, self.inputs).values()
            ],
            dtype=float,
        )
        loss_deltas = map_matrix(
            partial(_loss_changes, folds, means),
            assemble_features(labelled, [*self.inputs, panel.label]),
        )
        delta_moments = column_moments(
            labelled.select(as_block(loss_deltas, "changes", self.inputs)), self.inputs
        )
        rows = [
            (*pair, moments.mean)
            for pair, moments in zip(self.statistics, delta_moments.values())
        ]
        return create_small_dataframe(
            labelled.sparkSession,
            rows,
            "measure string, stat string, importance double",
        )
