"""Validate and blend score files. Scores are matched by key and weights by source name, so order does not matter."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.scalars import finite_or_null
from tallyfold.operators.joins import shuffle_join
from tallyfold.panel import PREDICTION, STATEMENTS, Panel


def weighted_sum(terms: Iterable[tuple[Column, float]]) -> Column:
    """Sum weighted scores from left to right. Weights are not normalized, and a null score makes the sum null."""
    return reduce(operator.add, (weight * score for score, weight in terms))


def _score_range(condition: Column | None = None) -> tuple[Column, Column]:
    score = finite_or_null(F.col(PREDICTION))
    score = score if condition is None else F.when(condition, score)
    return F.min(score), F.max(score)


def blend(
    scores: DataFrame,
    weights: Mapping[str, float],
    source: str = "file_path",
    template: DataFrame | None = None,
    panel: Panel = STATEMENTS,
) -> DataFrame:
    """Blend the named sources into one ``prediction`` per template entity, or per scored entity without a template.

    ``sources`` lists each source's ``name``, ``score`` and ``problem``: 'absent' if it has no finite score, or
    'conflicting' if it has several distinct ones. Either problem makes the prediction null.
    """
    if not weights:
        raise ValueError("name at least one source to blend")
    aggregates = []
    for index, name in enumerate(weights):
        min_score, max_score = _score_range(F.col(source) == name)
        aggregates += [
            min_score.alias(f"low_{index}"),
            max_score.alias(f"high_{index}"),
        ]
    entity_scores = (
        scores.filter(F.col(source).isin(*weights)).groupBy(panel.key).agg(*aggregates)
    )
    if template is not None:
        entity_scores = shuffle_join(
            template.select(panel.key), entity_scores, panel.key, "left"
        )

    sources, terms = [], []
    for index, (name, weight) in enumerate(weights.items()):
        min_score = F.col(f"low_{index}")
        max_score = F.col(f"high_{index}")
        score = F.when(min_score == max_score, min_score)
        problem = F.when(min_score.isNull(), "absent").when(
            min_score < max_score, "conflicting"
        )
        sources.append(
            F.struct(
                F.lit(name).alias("name"),
                score.alias("score"),
                problem.alias("problem"),
            )
        )
        terms.append((score, weight))
    return entity_scores.select(
        panel.key,
        F.array(*sources).alias("sources"),
        weighted_sum(terms).alias(PREDICTION),
    )


def find_blend_problems(blended_df: DataFrame, panel: Panel = STATEMENTS) -> DataFrame:
    """Return one row for each entity and source that caused a null prediction in :func:`blend`."""
    sources = blended_df.select(panel.key, F.inline("sources"))
    return sources.filter(F.col("problem").isNotNull()).select(
        panel.key, F.col("name").alias("source"), "problem"
    )


def check_score_files(
    scores: DataFrame, template: DataFrame, panel: Panel = STATEMENTS
) -> DataFrame:
    """Validate score files for delivery, counting the invalid rows and entities per ``file_path``."""
    score = finite_or_null(F.col(PREDICTION))
    min_score, max_score = _score_range()
    entity_stats = scores.groupBy("file_path", panel.key).agg(
        F.count("*").alias("rows"),
        F.count_if(score.isNull()).alias("missing"),
        F.count_if(~score.between(0, 1)).alias("out_of_range"),
        (min_score < max_score).alias("conflicting"),
    )
    expected_keys = template.select(panel.key, F.lit(True).alias("listed"))
    error_counts = {
        "n_missing": F.sum("missing"),
        "n_out_of_range": F.sum("out_of_range"),
        "n_absent": template.count() - F.count("listed"),
        "n_foreign": F.count("*") - F.count("listed"),
        "n_repeated": F.count_if(F.col("rows") > 1),
        "n_conflicting": F.count_if("conflicting"),
    }
    by_file = shuffle_join(entity_stats, expected_keys, panel.key, "left").groupBy(
        "file_path"
    )
    file_stats = by_file.agg(
        F.sum("rows").alias("n_rows"),
        *(count.alias(name) for name, count in error_counts.items()),
    )
    return file_stats.withColumn("is_valid", F.greatest(*error_counts) == 0)
