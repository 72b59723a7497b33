"""Reports on the feature importances that experiments logged per run and fold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.scalars import finite_or_null, name_token
from tallyfold.operators.ordering import top_n_per_group


def mean_importances(importances: DataFrame) -> DataFrame:
    """Average each run's finite importances across folds, ignoring duplicate rows."""
    valid_df = importances.select("run_id", "fold", "feature", "importance").filter(
        finite_or_null(F.col("importance")).isNotNull()
    )
    return (
        valid_df.distinct()
        .groupBy("run_id", "feature")
        .agg(F.avg("importance").alias("importance"))
    )


def top_features(importances: DataFrame, n: int) -> DataFrame:
    """Return each run's ``n`` most important features, with their rank in ``place``. Ties are broken by name."""
    return top_n_per_group(
        importances, ["run_id"], [F.desc("importance"), "feature"], n
    )


def merge_selections(selections: DataFrame) -> DataFrame:
    """Return each selected feature with the number of selections that include it and its best rank."""
    return selections.groupBy("feature").agg(
        F.count("*").alias("n_runs"), F.min("place").alias("best_place")
    )


def roll_up_importances(importances: DataFrame) -> DataFrame:
    """Build six reports per run that group features by name tokens, each sorted by descending importance.

    The 'source' report uses the maximum importance per measure; the others use the mean importance per label.
    """
    name, separator = F.col("feature"), F.lit("_")
    labels = {
        "kind": name_token(name, 1),
        "source": F.concat(name_token(name, -2), separator, name_token(name, -1)),
        "aggregate": F.when(
            name.contains("group"), F.concat(name_token(name, 1), name_token(name, 2))
        ),
        "comparison": F.when(
            name.contains("group"),
            F.concat(name_token(name, 4), separator, name_token(name, 5)),
        ),
        "window": F.when(name.contains("rollingMean"), name_token(name, 3)),
        "interval": F.when(name.contains("recentDiff"), name_token(name, 3)),
    }
    pairs = [
        F.struct(F.lit(report).alias("report"), label.alias("label"))
        for report, label in labels.items()
    ]
    labelled_df = importances.select(
        "run_id", "importance", F.inline(F.array(*pairs))
    ).filter("label is not null")
    importance = F.when(F.col("report") == "source", F.max("importance")).otherwise(
        F.avg("importance")
    )
    reports = labelled_df.groupBy("run_id", "report", "label").agg(
        F.count("*").alias("n_features"), importance.alias("importance")
    )
    return reports.orderBy("run_id", "report", F.desc("importance"), "label")
