"""Mix the sources of a corpus to target weights by systematic sampling.

Each document's expected copy count is ``target / source size``. A running total of these counts is computed per source
and shifted by a random offset, and a document is emitted once for every integer in its interval of the total.
Documents are ordered by size, so a source misses its target by at most the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.sql import array_literal
from tallyfold.llm.expressions import (
    quoted_col,
    pack_except,
    unpack,
    sanitize_text,
    split_words,
)
from tallyfold.operators.joins import shuffle_join, join_lookup
from tallyfold.operators.ordering import with_row_numbers, with_running_totals
from tallyfold.session import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Documents with the same source and size are hashed into this many buckets to avoid skewing copies into one task.
_NUM_BUCKETS = 1024
_STRATUM_KEYS = ["origin", "size", "lot"]


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. A budget of ``total_share`` times the corpus word count is split across sources by weight.

    Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed to other sources.
    """

    weigh: WeightFunction
    total_share: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Assign weights by source name. Unlisted sources, including null, get ``default``."""
    weight_sql = f"map_from_arrays({array_literal(weights, 'string')}, {array_literal(weights.values(), 'double')})[source]"
    return lambda df: df.withColumn(
        "weight", F.coalesce(F.expr(weight_sql), F.lit(default))
    )


def cycling_weights(*weights: float) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    weight_sql = (
        f"{array_literal(weights, 'double')}[int((place - 1) % {len(weights)})]"
    )

    def assign_weights(df: DataFrame) -> DataFrame:
        return with_row_numbers(
            df, [], [F.asc_nulls_last("source")], "place"
        ).withColumn("weight", F.expr(weight_sql))

    return assign_weights


def plan_copies(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Replace the text column with ``size`` (in words), the source's ``source_size`` and ``target``, and ``copies``.

    The result depends only on the data and config, not on partitioning or row order. Null and empty texts have size 0
    and are sampled normally. Null sources form their own group. A source with no words or no positive weight gets no
    copies. Rows with null or duplicate IDs are all counted. Empty input gives empty output.
    """
    stratified_df = docs.select(
        pack_except(docs, text_col),
        *_stratum_columns(config.seed, id_col, source_col, text_col),
    )
    return unpack(
        _with_copy_counts(stratified_df, config),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Replicate each document, unchanged, by its copy count from :func:`plan_copies`."""
    stratified_df = docs.select(
        F.struct("*").alias("row"),
        *_stratum_columns(config.seed, id_col, source_col, text_col),
    )
    return unpack(
        _with_copy_counts(stratified_df, config).selectExpr(
            "row", "explode(array_repeat(0, int(copies)))"
        )
    )


def compute_source_targets(
    sources_df: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Add each source's ``target`` word count, given its ``source_size`` and ``weight``.

    Uses water-filling: raise the words per unit weight until no more sources hit their cap. Each pass collects one row.
    """
    sources_df = materialize(
        sources_df.withColumn(
            "weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
        )
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        n_words, n_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources_df.withColumn("target", F.least(weight * scale, cap))
        scale = max(
            scale, (total_share * n_words - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _stratum_columns(
    seed: int, id_col: str, source_col: str, text_col: str
) -> list[Column]:
    """Return the stratum key columns and ``draw``, a seeded hash used to bucket and order documents."""
    text = sanitize_text(text_col)
    doc_hash = F.xxhash64(F.lit(seed), quoted_col(id_col), text)
    return [
        F.struct(quoted_col(source_col).cast("string").alias("source")).alias("origin"),
        F.coalesce(F.size(split_words(text)), F.lit(0)).cast("long").alias("size"),
        doc_hash.bitwiseAND(_NUM_BUCKETS - 1).alias("lot"),
        doc_hash.alias("draw"),
    ]


def _with_copy_counts(stratified_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add the ``copies`` column. The per-source sort and running total use stratum counts, not individual documents."""
    strata_df = materialize(
        stratified_df.groupBy(_STRATUM_KEYS).agg(F.count("*").alias("members"))
    )
    sources_df = strata_df.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("members")).alias("source_size")
    )
    sources_df = config.weigh(sources_df.withColumn("source", F.col("origin.source")))
    targets_df = compute_source_targets(
        sources_df, config.total_share, config.max_repeats
    )
    strata_df = join_lookup(
        strata_df, targets_df.select("origin", "source_size", "target"), ["origin"]
    )
    cumulative_df = with_running_totals(
        strata_df, ["origin"], ["size", "lot"], {"through": F.col("members")}
    )

    rank = (
        F.col("through")
        - F.col("members")
        + F.row_number().over(Window.partitionBy(_STRATUM_KEYS).orderBy("draw"))
    )
    ranked_df = shuffle_join(stratified_df, cumulative_df, _STRATUM_KEYS).withColumn(
        "place", rank
    )
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(config.seed), "origin"), F.lit(2**32)) / 2**32
    # The integer part is always emitted. Accumulate only the fractional part so rounding cannot add an extra copy.
    upper, lower = (
        F.floor(expected_copies % 1 * (F.col("place") - lag) + offset) for lag in (0, 1)
    )
    return ranked_df.withColumn(
        "copies", F.floor(expected_copies) + F.least(upper - lower, F.lit(1))
    )
