"""Document- and host-level quality filters, using only built-in Spark functions.

Text metrics are computed for each document and checked against the rules. Failures are counted per host, and each
host's failure rate is shrunk towards the mean of all hosts with a fitted beta prior, so that a few bad pages do not get
a small host rejected. If the smoothed rate is too high, all the host's documents are rejected, even those that passed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.expressions import (
    WORD_PATTERN,
    quoted_col,
    document_key,
    let,
    pack,
    unpack,
    sanitize_text,
    split_words,
)
from tallyfold.operators.joins import join_lookup
from tallyfold.session import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
# Minimum and maximum prior strength, as a document pseudo-count, regardless of the variance between hosts.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for word count, the ratios of repeated words, symbols and duplicate lines, and host failure rate."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.7
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        return {
            "too_short": F.col("n_words") < self.min_words,
            "repetitive": F.col("n_repeat_words")
            > self.max_repeat_share * F.col("n_words"),
            "symbol_heavy": F.col("n_symbols")
            > self.max_symbols_per_word * F.col("n_words"),
            "duplicate_lines": F.col("n_dup_lines")
            > self.max_duplicate_line_share * F.col("n_lines"),
        }


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``host``, :func:`measures`, rule results, host-level result and ``kept`` for each input row.

    ``host_col`` holds URLs or plain source names. Documents without a host skip the host-level check. Null and empty
    texts have zero counts and fail as too short. Duplicate rows and null ids are counted. Empty input gives empty output.
    """
    evaluated_df = _apply_quality_rules(docs, rules, id_col, host_col, text_col)
    return evaluated_df.select(
        F.col("key.id").alias(id_col), *evaluated_df.drop("key").columns
    )


def drop_rejected(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`evaluate_quality` rejects and return the rest unchanged."""
    rejected_keys = (
        _apply_quality_rules(docs, rules, id_col, host_col, text_col)
        .filter("not kept")
        .select("key")
        .distinct()
    )
    return unpack(
        join_lookup(
            pack(docs, key=_key(id_col, host_col, text_col)),
            rejected_keys,
            ["key"],
            "left_anti",
        )
    )


def measures(text: Column) -> Column:
    """Return a struct of metrics computed over the full text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those that duplicate an earlier line) and ``n_repeat_words`` (words in repeated word trigrams).
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(lines_with_words, lambda lines: build_metrics(words, lines)),
    )


def extract_host(source: Column) -> Column:
    """Extract a URL's lowercase host without ``www.``. Other values are returned as plain strings."""
    name = source.cast("string")
    host = F.regexp_extract(
        F.lower(name), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1
    )
    return F.when(host != "", host).otherwise(name)


def evaluate_hosts(checked_df: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute each host's smoothed ``host_failure_rate`` and ``host_rejected`` flag from ``host`` and ``failed``."""
    aggregates = F.count("*").alias("documents"), F.count_if("failed").alias("failures")
    host_stats = materialize(
        checked_df.filter("host is not null").groupBy("host").agg(*aggregates)
    )
    mean, strength = _estimate_beta_prior(host_stats)
    rate = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return host_stats.select(
        "host",
        rate.alias("host_failure_rate"),
        (rate > max_failure_rate).alias("host_rejected"),
    )


def _estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (in documents) by the method of moments, weighting hosts equally.

    A beta-binomial rate over n documents has variance ``mean * (1 - mean) * (1 / n + (1 - 1 / n) / (strength + 1))``.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, sampling_noise = host_stats.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not variance or sampling_noise == 1:
        return mean or 0.0, min_strength
    dispersion = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, max(1 / max(dispersion, 1 / (max_strength + 1)) - 1, min_strength)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting position-tagged n-grams makes duplicates adjacent without hashing."""

    def build_tagged_ngram(position: Column) -> Column:
        return F.concat_ws(
            " ",
            *(words[position + offset] for offset in range(_WINDOW_WORDS)),
            position.cast("string"),
        )

    def filter_to_duplicates(sorted_entries: Column, ngrams: Column) -> Column:
        def is_duplicate(_: Column, i: Column) -> Column:
            return (ngrams[i] == F.get(ngrams, i - 1)) | (
                ngrams[i] == F.get(ngrams, i + 1)
            )

        return F.filter(sorted_entries, is_duplicate)

    def find_repeated_ngrams(sorted_entries: Column) -> Column:
        untagged = F.transform(
            sorted_entries, lambda entry: F.substring_index(entry, " ", _WINDOW_WORDS)
        )
        return let(
            untagged, lambda ngrams: filter_to_duplicates(sorted_entries, ngrams)
        )

    positions = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    repeated_entries = let(
        F.sort_array(F.transform(positions, build_tagged_ngram)), find_repeated_ngrams
    )
    starts = F.transform(
        repeated_entries, lambda entry: F.substring_index(entry, " ", -1).cast("int")
    )
    covered_positions = F.flatten(
        F.transform(
            starts, lambda start: F.sequence(start, start + (_WINDOW_WORDS - 1))
        )
    )
    return F.size(F.array_distinct(covered_positions))


def _key(id_col: str, host_col: str, text_col: str) -> Column:
    return document_key(id_col, sanitize_text(text_col), quoted_col(host_col))


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, id_col: str, host_col: str, text_col: str
) -> DataFrame:
    """Apply the document and host rules. Metrics are computed once and materialized without the text."""
    key = _key(id_col, host_col, text_col)
    host = extract_host(quoted_col(host_col))
    metrics = F.inline(F.transform(F.array(sanitize_text(text_col)), measures))
    metrics_df = materialize(docs.select(key.alias("key"), host.alias("host"), metrics))
    failures = rules.failures()
    checked_df = metrics_df.withColumns(failures).withColumn(
        "failed", F.greatest(*failures)
    )
    evaluated_df = join_lookup(
        checked_df,
        evaluate_hosts(checked_df, rules.max_host_failure_rate),
        ["host"],
        "left",
    )
    return evaluated_df.fillna({"host_rejected": False}).withColumn(
        "kept", F.expr("not (failed or host_rejected)")
    )
