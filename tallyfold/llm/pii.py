"""Detect and redact PII with weak supervision, using only built-in Spark functions.

Well-formed email addresses, IP addresses, card numbers and international phone numbers are *certain* and always
reported. Ambiguous matches are *candidates*, on which regex, gazetteer and context labelers vote for, vote against or
abstain. Spark counts candidates by votes and features, producing a table whose size is independent of the corpus size.
Expectation-maximisation over these counts estimates each labeler's reliability (Dawid and Skene, 1979), and the
resulting soft labels train a logistic span classifier, which Spark applies row by row.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.sql import array_literal
from tallyfold.llm.expressions import quoted_col, let, prefix_scan, sanitize_text
from tallyfold.llm.pii_kinds import (
    CARD_PATTERN,
    EMAIL_PATTERN,
    IP_PATTERN,
    KINDS,
    PHONE_PATTERN,
    PiiKind,
)

LABELERS = ("regex", "gazetteer", "context")
AGAINST, ABSTAIN, FOR = range(3)

# Prior vote distribution (against, abstain, for) of each labeler, for non-PII and PII candidates.
_EXPECTED_VOTES = np.array(
    [[[0.30, 0.63, 0.07]] * len(LABELERS), [[0.01, 0.49, 0.50]] * len(LABELERS)]
)
# In order: the three votes, length bucket, quoted or assigned, part of a longer token, and hash of the preceding word.
_FEATURE_CARDINALITIES = (3, 3, 3, 4, 2, 2, 32)
_WEIGHT_OFFSETS = np.cumsum((0, *_FEATURE_CARDINALITIES[:-1]))
_CONTEXT_CHARS = 32
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, certain: boolean, probability: double>>"


@dataclass(frozen=True)
class SpanClassifier:
    """Feature ``weights`` and estimated labeler accuracies (``reliabilities``) for each PII kind."""

    kinds: Sequence[PiiKind]
    weights: Mapping[str, Sequence[float]]
    reliabilities: Mapping[str, Mapping[str, float]]


def fit(
    docs: DataFrame,
    text_col: str = "text",
    kinds: Sequence[PiiKind] = KINDS,
    prior_share: float = 1.0,
) -> SpanClassifier:
    """Train the classifier on unlabeled candidates from all texts.

    Three votes alone cannot identify which class is PII, so each labeler has a prior weighted at ``prior_share`` times
    the candidate count. A kind with no candidates, as with empty input, uses only the prior.
    """

    def extract_features(text: Column, kind: PiiKind) -> Column:
        return F.transform(
            _find_candidates(text, kind),
            lambda match: F.struct(F.lit(kind.name), match["features"]),
        )

    candidates = let(
        sanitize_text(text_col),
        lambda text: _find_for_kinds(text, kinds, extract_features),
    )
    counts_df = (
        docs.select(F.inline(candidates))
        .toDF("kind", "features")
        .groupBy("kind", "features")
        .count()
    )
    count_rows = sorted(counts_df.collect())
    weights, reliabilities = {}, {}
    for kind in kinds:
        features = np.array(
            [row.features for row in count_rows if row.kind == kind.name], int
        ).reshape(-1, len(_FEATURE_CARDINALITIES))
        counts = np.array(
            [row["count"] for row in count_rows if row.kind == kind.name], float
        )
        frequencies = counts / max(counts.sum(), 1)
        soft_labels, accuracies = estimate_labels(
            features[:, : len(LABELERS)], frequencies, prior_share
        )
        weights[kind.name] = _fit_logistic(features, frequencies, soft_labels).tolist()
        reliabilities[kind.name] = dict(zip(LABELERS, accuracies.tolist()))
    return SpanClassifier(tuple(kinds), weights, reliabilities)


def find_spans(
    docs: DataFrame,
    classifier: SpanClassifier,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``spans``: start, end (in code points, end exclusive), kind, certain and probability, ordered by start.

    Certain spans of different kinds may overlap. Other spans are dropped if an earlier or longer span covers them.
    Null and empty texts have no spans. Rows are processed independently, with no length limit or deduplication.
    """
    return docs.withColumn(
        "spans",
        let(
            sanitize_text(text_col),
            lambda text: _detect_spans(text, classifier, threshold),
        ),
    )


def redact(
    docs: DataFrame,
    classifier: SpanClassifier,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each span from :func:`find_spans` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged. Texts without spans, including nulls, are left unchanged.
    """

    def redact_text(text: Column) -> Column:
        return let(
            _detect_spans(text, classifier, threshold),
            lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)),
        )

    return docs.withColumn(
        text_col,
        F.coalesce(let(sanitize_text(text_col), redact_text), quoted_col(text_col)),
    )


def estimate_labels(
    votes: np.ndarray, frequencies: np.ndarray, prior_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the PII probability of each vote pattern and the accuracy of each labeler.

    The class prior is uniform. With a learned prior, a large majority of non-PII candidates would turn the few real
    ones into false negatives.
    """
    one_hot_votes = np.eye(3)[votes]
    confusion, delta = _EXPECTED_VOTES, 1.0
    while delta > 1e-9:
        likelihood = np.exp(np.einsum("plv,clv->pc", one_hot_votes, np.log(confusion)))
        posterior = likelihood / likelihood.sum(axis=1, keepdims=True)
        soft_counts = (
            np.einsum("p,pc,plv->clv", frequencies, posterior, one_hot_votes)
            + prior_share * _EXPECTED_VOTES
        )
        updated = soft_counts / soft_counts.sum(axis=2, keepdims=True)
        confusion, delta = updated, np.abs(updated - confusion).max()
    non_pii, pii = soft_counts
    correct = non_pii[:, AGAINST] + pii[:, FOR]
    incorrect = non_pii[:, FOR] + pii[:, AGAINST]
    return posterior[:, 1], correct / (correct + incorrect)


def _fit_logistic(
    features: np.ndarray,
    frequencies: np.ndarray,
    labels: np.ndarray,
    ridge: float = 0.01,
) -> np.ndarray:
    """Fit a logistic regression to soft labels, regularised towards the votes' prior log-likelihood ratios."""
    design = np.zeros((len(features), sum(_FEATURE_CARDINALITIES)))
    np.put_along_axis(design, features + _WEIGHT_OFFSETS, 1, axis=1)
    prior_weights = np.zeros(sum(_FEATURE_CARDINALITIES))
    prior_weights[: 3 * len(LABELERS)] = np.log(
        _EXPECTED_VOTES[1] / _EXPECTED_VOTES[0]
    ).ravel()
    # The second derivative of the logistic loss is at most 1/4, so steps using this Hessian bound always descend.
    inverse_bound = np.linalg.inv(
        design.T * frequencies @ design / 4 + ridge * np.eye(len(prior_weights))
    )
    weights, step = prior_weights, np.ones(1)
    while np.abs(step).max() > 1e-7:
        errors = 1 / (1 + np.exp(-design @ weights)) - labels
        step = inverse_bound @ (
            design.T @ (frequencies * errors) + ridge * (weights - prior_weights)
        )
        weights = weights - step
    return weights


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches with their offsets and context, or null if there are none.

    Offsets are prefix sums of the match and gap lengths, which avoids rescanning the text from the start.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(2)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_match)

    def locate_if_matched(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps)),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_matched)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
        terms = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
        return (
            F.aggregate(
                terms,
                F.lit(0),
                lambda total, term: total + term - 9 * (term > 9).cast("int"),
            )
            % 10
            == 0
        )

    return let(
        _extract_digits(value),
        lambda digits: F.when(F.length(digits).between(16, 19), passes_luhn(digits)),
    )


_CERTAIN_DETECTORS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (EMAIL_PATTERN, lambda value: F.lit(True)),
    "ip": (IP_PATTERN, _is_ip),
    "card": (CARD_PATTERN, _is_card),
    "phone": (
        PHONE_PATTERN,
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}
CERTAIN_KINDS = tuple(_CERTAIN_DETECTORS)


def _make_span(
    match: Column, kind: str, is_certain: bool, probability: Column
) -> Column:
    return F.struct(
        match["start"], match["end"], F.lit(kind), F.lit(is_certain), probability
    )


def _find_certain_spans(text: Column, kind: str) -> Column:
    pattern, is_valid = _CERTAIN_DETECTORS[kind]
    valid_matches = F.filter(
        _find_matches(text, pattern), lambda match: is_valid(match["value"])
    )
    return F.transform(
        valid_matches, lambda match: _make_span(match, kind, True, F.lit(1.0))
    ).cast(_SPANS_TYPE)


def _regex_alternation(entries: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, entries)) or '(?!)'})"


def _vote(text: Column, positive_pattern: str, negative_pattern: str) -> Column:
    return (
        F.when(text.rlike(negative_pattern), AGAINST)
        .when(text.rlike(positive_pattern), FOR)
        .otherwise(ABSTAIN)
    )


def _find_candidates(text: Column, kind: PiiKind) -> Column:
    """Return the candidate spans for a kind, with ``features`` ordered as in ``_FEATURE_CARDINALITIES``."""

    def build_candidate(match: Column) -> Column:
        value = match["value"]
        before = match["before"]
        after = match["after"]
        features = F.array(
            _vote(value, kind.usual_form, kind.harmless_form),
            _vote(
                value,
                kind.entry_place.format(_regex_alternation(kind.entries)),
                rf"(?iu)\b{_regex_alternation(kind.stop_words)}\b",
            ),
            _vote(
                before,
                rf"(?iu)(?<!\p{{L}}){_regex_alternation(kind.cues)}\b",
                rf"(?iu)\b{_regex_alternation(kind.counter_cues)}\W*$",
            ),
            F.least(F.floor(F.length(value) / 8), F.lit(3)).cast("int"),
            before.rlike(r"""["'=:] ?$""").cast("int"),
            (before.rlike(r"\w[./-]$") | after.rlike(r"^[./-]\w")).cast("int"),
            F.pmod(
                F.hash(F.lower(F.regexp_extract(before, r"(\p{L}+)\P{L}*$", 1))),
                F.lit(_FEATURE_CARDINALITIES[-1]),
            ),
        )
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            features.alias("features"),
        )

    return F.transform(_find_matches(text, kind.pattern), build_candidate)


def _concat_arrays(arrays: Sequence[Column]) -> Column:
    """Concatenate arrays, treating null as empty."""
    return F.flatten(F.filter(F.array(*arrays), lambda array: array.isNotNull()))


def _find_for_kinds(
    text: Column, kinds: Sequence[PiiKind], find: Callable[[Column, PiiKind], Column]
) -> Column:
    """Concatenate the results of ``find`` for all kinds. A single digit check lets most texts skip most patterns."""

    def find_all(has_digit: Column) -> Column:
        return _concat_arrays(
            [
                F.when(has_digit | F.lit(not kind.needs_digit), find(text, kind))
                for kind in kinds
            ]
        )

    return let(text.rlike("[0-9]"), find_all)


def _detect_spans(text: Column, classifier: SpanClassifier, threshold: float) -> Column:
    def classify(text: Column, kind: PiiKind) -> Column:
        weights = F.expr(array_literal(classifier.weights[kind.name], "double"))
        weight_offsets = F.expr(array_literal(_WEIGHT_OFFSETS.tolist(), "int"))

        def score_candidate(match: Column) -> Column:
            terms = F.zip_with(
                match["features"],
                weight_offsets,
                lambda value, offset: F.get(weights, offset + value),
            )
            return _make_span(
                match,
                kind.name,
                False,
                1 / (1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda a, b: a + b))),
            )

        return F.transform(_find_candidates(text, kind), score_candidate).cast(
            _SPANS_TYPE
        )

    certain_spans = F.when(
        text.rlike("[0-9@]"),
        _concat_arrays([_find_certain_spans(text, kind) for kind in CERTAIN_KINDS]),
    )
    predicted_spans = F.filter(
        _find_for_kinds(text, classifier.kinds, classify),
        lambda span: span["probability"] >= threshold,
    )
    return _drop_covered_spans(_concat_arrays([certain_spans, predicted_spans]))


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the preceding spans for each sorted span, followed by the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def _drop_covered_spans(spans: Column) -> Column:
    def drop_covered(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
        )

    keyed = F.transform(
        spans,
        lambda span: F.struct(
            span["start"], -span["end"], ~span["certain"], span.alias("span")
        ),
    )
    return let(
        F.sort_array(keyed)["span"],
        lambda ordered: let(
            _running_max_ends(ordered), lambda max_ends: drop_covered(ordered, max_ends)
        ),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. UTF-32 is fixed-width, so slicing by offset does not need to scan the text."""

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
            return F.decode(
                F.concat(
                    F.lit(b"\0\0\xfe\xff"),
                    utf32.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            _running_max_ends(spans), lambda max_ends: rebuild_text(utf32, max_ends)
        ),
    )
