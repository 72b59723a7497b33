"""Feature importance by ablation: the increase in each fold model's loss when a feature is replaced by its mean."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.blocks import SLOT, lookup_by_slot, map_matrix
from tallyfold.functions.scalars import logistic
from tallyfold.operators.boosting import (
    VECTOR,
    BoostedTreesModel,
    filled_values,
    vector_features,
)
from tallyfold.operators.moments import column_moments
from tallyfold.operators.narrowing import FLOAT_LIMIT
from tallyfold.operators.trees import (
    log_odds_without,
    read_trees,
    renumbered,
    tested_features,
)
from tallyfold.operators.validation import FoldModels, mean_of, stages_of
from tallyfold.panel import PREDICTION, STATEMENTS, Panel
from tallyfold.session import run_concurrently, create_small_dataframe

# Clip probabilities so that log loss stays finite for a fully confident wrong prediction.
_MIN_PROBABILITY = 1e-15


def loss_changes(
    models: FoldModels, df: DataFrame, panel: Panel = STATEMENTS
) -> DataFrame:
    """Return per-feature split counts (``fold_splits``), log loss changes (``fold_changes``) and mean change (``importance``).

    Each feature is ablated by replacing it with its mean in the labelled ``df``, without retraining. Any model that
    reads the ``vector`` column is supported. Models other than boosted trees have no splits and are scored once per feature.
    """
    fold_results = run_concurrently(
        df.sparkSession,
        lambda model: _compute_loss_changes(model, df, panel.label),
        models.models,
    )
    features = sorted({feature for changes in fold_results for feature in changes})
    records = [
        (feature, *zip(*(changes.get(feature, (0, 0.0)) for changes in fold_results)))
        for feature in features
    ]
    changes_df = create_small_dataframe(
        df.sparkSession,
        records,
        "feature string, fold_splits array<int>, fold_changes array<double>",
    )
    return changes_df.withColumn("importance", mean_of("fold_changes")).orderBy(
        F.desc("importance"), "feature"
    )


def _compute_loss_changes(
    model: Transformer, df: DataFrame, label_col: str
) -> dict[str, tuple[int, float]]:
    """Return the split count and the change in mean log loss for each feature of one model."""
    *preprocessing_stages, predictor = stages_of(model)
    input_df = PipelineModel(preprocessing_stages).transform(df)
    features = vector_features(input_df)
    trees = (
        read_trees(predictor.ensemble)
        if isinstance(predictor, BoostedTreesModel)
        else []
    )
    split_counts = Counter(index for tree in trees for index in tested_features(tree))
    used_indices = sorted(split_counts) if trees else range(len(features))
    means = [
        moments.mean
        for moments in column_moments(
            input_df, [features[index] for index in used_indices]
        ).values()
    ]
    baselines = {
        index: -FLOAT_LIMIT if mean is None else mean
        for index, mean in zip(used_indices, means)
    }

    if trees:
        # Send only features used in splits to Python. Trees with no splits still need one column for the row count.
        index_map = {index: new_index for new_index, index in enumerate(used_indices)}
        feature_values = (
            filled_values(input_df, [features[index] for index in used_indices])
            if used_indices
            else F.array(F.lit(0.0))
        )
        trees = [renumbered(tree, index_map) for tree in trees]
        log_odds = map_matrix(
            partial(log_odds_without, trees, dict(enumerate(baselines.values()))),
            feature_values,
        )
        predictions = input_df.select(
            label_col, F.posexplode_outer(log_odds).alias(SLOT, PREDICTION)
        )
        predictions = predictions.withColumn(PREDICTION, logistic(F.col(PREDICTION)))
    else:
        predictions = predictor.transform(
            _with_ablated_features(input_df.select(label_col, VECTOR), baselines)
        )
    true_class_prob = F.when(F.col(label_col) == 1, F.col(PREDICTION)).otherwise(
        1 - F.col(PREDICTION)
    )
    losses = dict(
        predictions.groupBy(SLOT)
        .agg(F.avg(-F.log(F.greatest(true_class_prob, F.lit(_MIN_PROBABILITY)))))
        .collect()
    )
    changes = {
        index: losses[slot] - losses[0]
        for slot, index in enumerate(used_indices, start=1)
        if losses
    }
    return {
        feature: (split_counts[index], changes.get(index, 0.0))
        for index, feature in enumerate(features)
    }


def _with_ablated_features(df: DataFrame, baselines: Mapping[int, float]) -> DataFrame:
    """Explode each row into the original (``slot`` 0) and one copy per feature, with that feature set to its baseline."""
    ablated_index = lookup_by_slot([-1, *baselines], "int")
    baseline = lookup_by_slot([None, *baselines.values()], "double")
    values = F.transform(
        vector_to_array(F.col(VECTOR)),
        lambda x, i: F.when(i == ablated_index, baseline).otherwise(x),
    )
    slots = F.explode(F.sequence(F.lit(0), F.lit(len(baselines))))
    return df.withColumn(SLOT, slots).withColumn(VECTOR, array_to_vector(values))
