"""Example training job with custom features, estimator and metric. Copy it and adapt it as needed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions import sql
from tallyfold.operators.custom import Phase
from tallyfold.operators.features import cadence_features
from tallyfold.operators.joins import join_lookup, union_by_name
from tallyfold.operators.metrics import squared_error
from tallyfold.operators.moments import column_moments
from tallyfold.operators.validation import Probabilities
from tallyfold.panel import FOLD, PREDICTION
from tallyfold.plans.inputs import KEY
from tallyfold.plans.scoring import score_statements
from tallyfold.plans.training import TrainingSettings, run_training
from tallyfold.session import resolve_output_dir
from tallyfold.sources.tables import Tables


@dataclass
class SharesAboveMean:
    """Computes the fraction of each customer's values above each measure's fitted mean, or 0 if undefined."""

    measures: Sequence[str]
    tolerance: float = 1e-9
    means: Sequence[float | None] = ()

    def __call__(self, statements: DataFrame, phase: Phase) -> DataFrame:
        if phase == "fit":
            self.means = [
                moments.mean
                for moments in column_moments(statements, self.measures).values()
            ]
        agg_exprs = []
        for measure, mean in zip(self.measures, self.means, strict=True):
            is_above = f"{sql.finite_or_null(sql.quote_identifier(measure))} - {sql.literal(mean)} > {sql.literal(self.tolerance)}"
            agg_exprs.append(
                F.expr(f"coalesce(avg(int({is_above})), 0)").alias(
                    f"fe_share_above_mean_{measure}"
                )
            )
        return statements.groupBy(KEY).agg(*agg_exprs)


def full_history_flag(statements: DataFrame, phase: Phase) -> DataFrame:
    """Select the full-history flag from the built-in cadence features. It is stateless, so ``phase`` is ignored."""
    return cadence_features(statements, windows=(), recent=()).select(
        KEY, "fe_is_transaction_num_over_13"
    )


def custom_training_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate a ridge logistic regression on raw values, then score the test set with the saved model.

    Training customers get their fold, out-of-fold prediction and that fold's squared error score; test customers get
    the mean prediction of the fold models. Writes the training ``run`` and the test ``scores``.
    """
    tables = Tables(spark, data_dir)
    path = resolve_output_dir(spark, output_dir, "custom_training")
    settings = TrainingSettings(
        transformers=[SharesAboveMean(tables.roles.continuous), full_history_flag],
        clusters=0,
        components=0,
        target_encoding=False,
        learner=Probabilities(
            LogisticRegression(
                regParam=0.01, standardization=False, maxIter=2000, tol=1e-12
            )
        ),
        metric=squared_error,
    )
    oof_df = run_training(tables.raw(), tables.labels, None, f"{path}/run", settings)
    fold_scores_df = squared_error(oof_df, [FOLD]).select(
        FOLD, F.col("score").alias("fold_score")
    )
    test_df = score_statements(
        tables.raw("test"), f"{path}/run", f"{path}/scores"
    ).withColumn("split", F.lit("test"))
    train_df = join_lookup(oof_df, fold_scores_df, [FOLD])
    return union_by_name([train_df, test_df]).select(
        "split", KEY, FOLD, PREDICTION, "fold_score"
    )
