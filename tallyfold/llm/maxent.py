"""Score texts with a hashed maximum-entropy language model.

Each text is split into words, with A-Z lower-cased, followed by an end token. Tokens are binned by frequency into the
slots of a few classes, and a token's probability has three factors:

    P(class | context) * P(slot | class, context) * P(token | slot)

The first two form a hierarchical softmax over hashed n-gram and skip-gram features of the context. The most frequent
tokens each get their own slot; the others share slots in proportion to their counts. Training aggregates gradients
across executors, one mini-batch of the corpus per step. Only the hashed weights and the most frequent tokens, both of
fixed size, are broadcast. Rare token counts stay in a DataFrame and are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.batches import (
    make_batch_udf,
    limit_arrow_batch_size,
    list_lengths,
    lengths_to_offsets,
)
from tallyfold.llm.expressions import pack_except, unpack, sanitize_text
from tallyfold.operators.joins import shuffle_join, join_lookup
from tallyfold.session import materialize

# Upper case, so it cannot collide with a lower-cased word.
END = "END"

# Longer tokens are never broadcast, which bounds the size of the frequent-token table.
_FREQUENT_TOKEN_BYTES = 48
_TOKEN_BATCH_SIZE = 1 << 16
_GRADIENT_BLOCKS = 1024
_BASELINE_PSEUDOCOUNT = 0.5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SCORE_SUMS_SCHEMA = "n_tokens long, context_gain double, log_counts double, log_smoothed double, rare array<string>"


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters.

    ``features`` lists each feature's lookback distances: a bigram, a trigram and two skip-grams by default. There are
    ``branching`` classes with ``branching`` slots each, and ``2 ** hash_bits`` weight rows. An epoch processes every
    text once, in ``steps`` gradient steps. The Good-Turing estimate of the unseen probability mass is divided among
    ``unseen_words`` words, so that gibberish gets a low probability.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    branching: int = 16
    hash_bits: int = 17
    frequent_tokens: int = 1 << 18
    steps: int = 4
    epochs: int = 1
    ridge: float = 5.0
    unseen_words: int = 4096

    def __post_init__(self):
        if self.branching < 2 or self.branching % 2:
            raise ValueError("branching must be a positive, even number")


@dataclass(frozen=True)
class LanguageModel:
    """Weights and vocabulary. ``frequent`` and ``rare`` hold the ``token`` and ``count`` of all training tokens."""

    settings: Settings
    frequent: pa.Table
    rare: DataFrame
    n_tokens: int
    n_distinct: int
    unseen_count: int
    weights: np.ndarray

    def broadcast(self) -> Broadcast:
        """Broadcast the constructor arguments for :class:`Predictor`."""
        other_count = (
            self.n_tokens
            + self.unseen_count
            - (pc.sum(self.frequent["count"]).as_py() or 0)
        )
        return self.rare.sparkSession.sparkContext.broadcast(
            (self.settings.features, self.frequent, other_count, self.weights)
        )


def fit(
    docs: DataFrame, settings: Settings = Settings(), text_col: str = "text"
) -> LanguageModel:
    """Build the vocabulary and train the model on the full text of every row.

    Nulls are treated as empty and rows are not deduplicated. Empty input gives a model in which every token is unseen.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(sanitize_text(text_col).alias("text"))
    model = _count_tokens(texts, settings)
    # Each step reads a fraction of every partition. Coalesce to keep a task's input large relative to its gradient.
    texts = texts.coalesce(
        max(1, math.ceil(texts.rdd.getNumPartitions() / settings.steps))
    )
    curvature = np.full_like(model.weights, settings.ridge)
    for step in range(settings.epochs * settings.steps):
        minibatch_df = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(settings.steps)) == step % settings.steps
        )
        observed, expected = _feature_counts(minibatch_df, model)
        # Scale the gradient by the accumulated curvature, and split the update across simultaneously active features.
        curvature += (observed + expected) / 2
        update = (observed - expected) / curvature * min(1, 2 / len(settings.features))
        model = replace(model, weights=model.weights + update)
    return model


def score(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Replace the text column with ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities.

    ``score`` comes from the model and ``base_score`` from an add-half smoothed unigram baseline; both cover the full
    text. Null and empty texts contain only the end token. Every row is scored regardless of its other columns, and
    empty input gives empty output.
    """
    broadcast_model = model.broadcast()
    sums = make_batch_udf(
        docs.sparkSession,
        lambda: Predictor(*broadcast_model.value).sums,
        _SCORE_SUMS_SCHEMA,
    )(sanitize_text(text_col))
    sums_df = docs.select(pack_except(docs, text_col), sums.alias("sums"))
    sums_df = materialize(
        sums_df.select("row", "sums.*", F.monotonically_increasing_id().alias("number"))
    )

    rare_counts_df = join_lookup(
        sums_df.select("number", F.explode("rare").alias("token")),
        model.rare,
        ["token"],
    )
    rare_sums_df = rare_counts_df.groupBy("number").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10("count")).alias("rare_log_counts"),
        F.sum(F.log10(F.col("count") + _BASELINE_PSEUDOCOUNT)).alias(
            "rare_log_smoothed"
        ),
    )
    totals_df = shuffle_join(
        sums_df.withColumn("rare", F.size("rare")), rare_sums_df, "number", "left"
    ).fillna(0)
    n_tokens = F.col("n_tokens")
    n_unseen = F.col("rare") - F.col("rare_known")
    score_cols = {
        "n_known": n_tokens - n_unseen,
        "base_score": F.expr("log_smoothed + rare_log_smoothed")
        + n_unseen * math.log10(_BASELINE_PSEUDOCOUNT)
        - n_tokens
        * math.log10(model.n_tokens + _BASELINE_PSEUDOCOUNT * (model.n_distinct + 1)),
        "score": F.expr("context_gain + log_counts + rare_log_counts")
        + n_unseen * math.log10(model.unseen_count / model.settings.unseen_words)
        - n_tokens * math.log10(model.n_tokens + model.unseen_count),
    }
    return unpack(totals_df.withColumns(score_cols), "n_tokens", *score_cols)


def tokenize(texts: pa.Array) -> pa.Array:
    with_end_token = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END, " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(with_end_token))


class Predictor:
    """Evaluate the model on an executor. Tokens not in ``frequent`` share the last slot and a single token ID."""

    def __init__(
        self,
        features: Sequence[Sequence[int]],
        frequent: pa.Table,
        other_count: int,
        weights: np.ndarray,
    ):
        self._features = features
        self._weights = weights
        self._branching = weights.shape[1]
        self._tokens = frequent["token"].combine_chunks()
        self._other = len(frequent)
        counts = frequent["count"].to_numpy()
        last_slot = self._branching**2 - 1
        slots_by_mass = last_slot * (
            lengths_to_offsets(counts)[:-1] / max(counts.sum(), 1)
        )
        self._slot = np.append(
            np.minimum(np.arange(len(counts)), slots_by_mass.astype(int)), last_slot
        )
        self._log_counts = np.append(np.log10(counts), 0)
        self._log_smoothed = np.append(np.log10(counts + _BASELINE_PSEUDOCOUNT), 0)
        masses = np.bincount(self._slot, np.append(counts, other_count)).reshape(
            self._branching, -1
        )
        # Context-independent priors: one row of P(slot | class) per class, then a final row of P(class).
        masses = np.vstack([masses, masses.sum(axis=1)])
        self._priors = (
            masses / np.maximum(masses.sum(axis=1, keepdims=True), 1)
        ).astype(np.float32)

    def sums(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count, log10 gain from context, frequent-token log-count sums and rare tokens."""
        tokens = tokenize(texts)
        token_ids = self._numbers(tokens)
        lengths = list_lengths(tokens)
        gains = np.zeros(len(token_ids))
        for chunk, _, priors, targets, probabilities in self._softmaxes(
            token_ids, lengths
        ):
            target_indices = np.arange(len(targets)), targets
            gains[chunk] += np.log10(
                probabilities[target_indices] / priors[target_indices]
            )
        offsets = lengths_to_offsets(lengths)
        is_rare = token_ids == self._other
        sums = {
            "n_tokens": lengths.astype(np.int64),
            "context_gain": np.add.reduceat(gains, offsets[:-1]),
            "log_counts": np.add.reduceat(self._log_counts[token_ids], offsets[:-1]),
            "log_smoothed": np.add.reduceat(
                self._log_smoothed[token_ids], offsets[:-1]
            ),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[offsets], tokens.flatten().filter(is_rare)
            ),
        }
        return pa.record_batch(sums).to_struct_array()

    def count_features(self, batches: Iterable[pa.Array]) -> np.ndarray:
        """Return the observed and expected count for every weight, i.e. every (hashed feature, target) pair.

        Scatter-adds dominate training time, so pairs of targets are packed into complex numbers and added at once.
        """
        n_rows = len(self._weights)
        observed = np.zeros(self._weights.shape)
        expected = np.zeros((self._branching // 2, n_rows), np.complex128)
        for tokens in map(tokenize, batches):
            for _, rows, _, targets, probabilities in self._softmaxes(
                self._numbers(tokens), list_lengths(tokens)
            ):
                np.add.at(
                    observed.ravel(), (rows * self._branching + targets).ravel(), 1.0
                )
                for totals, packed_probabilities in zip(
                    expected, probabilities.view(np.complex64).T
                ):
                    increments = packed_probabilities.astype(np.complex128)
                    for feature_rows in rows:
                        np.add.at(totals, feature_rows, increments)
        return np.stack(
            [observed, np.ascontiguousarray(expected.T).view(np.float64)],
            axis=-1,
            dtype=np.float32,
        )

    def _numbers(self, tokens: pa.Array) -> np.ndarray:
        """Map tokens to IDs. Looking up the vocabulary in the batch's distinct tokens keeps the hash table small."""
        encoded = tokens.flatten().dictionary_encode()
        dict_indices = (
            pc.index_in(self._tokens, encoded.dictionary).fill_null(-1).to_numpy()
        )
        token_ids = np.full(len(encoded.dictionary), self._other, np.int32)
        token_ids[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)
        return token_ids[encoded.indices.to_numpy()]

    def _softmaxes(self, token_ids: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield (slice, weight row indices, priors, targets, probabilities) for each chunk's class and slot softmax."""
        positions = np.arange(len(token_ids)) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        for start in range(0, len(token_ids), _TOKEN_BATCH_SIZE):
            chunk = slice(start, min(start + _TOKEN_BATCH_SIZE, len(token_ids)))
            contexts = self._contexts(token_ids, positions, chunk)
            classes, slots = np.divmod(self._slot[token_ids[chunk]], self._branching)
            for parents, targets in (
                (np.full_like(classes, self._branching), classes),
                (classes, slots),
            ):
                rows = (
                    _mix_hashes(contexts, parents) & np.uint64(len(self._weights) - 1)
                ).view(np.int64)
                logits = self._weights.take(rows[0], axis=0)
                for feature_rows in rows[1:]:
                    logits += self._weights.take(feature_rows, axis=0)
                priors = self._priors.take(parents, axis=0)
                probabilities = np.exp(logits, out=logits)
                probabilities *= priors
                probabilities /= np.einsum("ij->i", probabilities)[:, None]
                yield chunk, rows, priors, targets, probabilities

    def _contexts(
        self, token_ids: np.ndarray, positions: np.ndarray, chunk: slice
    ) -> np.ndarray:
        """Hash each context feature for each token. Positions before the start of a text use a padding ID."""
        indices = np.arange(chunk.start, chunk.stop)
        contexts = np.empty((len(self._features), len(indices)), np.uint64)
        for feature_idx, lags in enumerate(self._features):
            contexts[feature_idx] = (feature_idx + 1) << 40
            for lag in lags:
                lag_ids = np.where(
                    positions[chunk] >= lag,
                    token_ids.take(indices - lag, mode="clip"),
                    self._other + 1,
                )
                contexts[feature_idx] = _mix_hashes(contexts[feature_idx], lag_ids)
        return contexts


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ values.astype(np.uint64)) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def _count_tokens(texts: DataFrame, settings: Settings) -> LanguageModel:
    """Count tokens and return an untrained model that predicts from unigram counts only."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                tokenize(batch["text"]).flatten().value_counts().flatten(),
                ["token", "count"],
            )

    counts_df = texts.mapInArrow(count_batches, "token string, count long")
    counts_df = materialize(
        counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    # Find the frequent-token cutoff from a histogram of a few hundred frequency bands to avoid sorting the vocabulary.
    band = F.when(
        F.octet_length("token") <= _FREQUENT_TOKEN_BYTES, F.floor(8 * F.log2("count"))
    ).otherwise(-1)
    agg_exprs = map(
        F.expr,
        ["count(*) as kinds", "sum(count) as tokens", "count_if(count = 1) as once"],
    )
    histogram = sorted(
        counts_df.groupBy(band.alias("band")).agg(*agg_exprs).collect(), reverse=True
    )
    within_limit = (
        np.cumsum([row.kinds for row in histogram]) <= settings.frequent_tokens
    )
    is_frequent = band > max(
        [-1, *(row.band for row, fits in zip(histogram, within_limit) if not fits)]
    )
    return LanguageModel(
        settings=settings,
        frequent=counts_df.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")]),
        rare=counts_df.filter(~is_frequent),
        n_tokens=sum(row.tokens for row in histogram),
        n_distinct=sum(row.kinds for row in histogram),
        unseen_count=1 + sum(row.once for row in histogram),
        weights=np.zeros((1 << settings.hash_bits, settings.branching), np.float32),
    )


def _feature_counts(
    texts: DataFrame, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each weight's observed and expected count. Partial counts are shuffled by block and summed."""
    broadcast_model = model.broadcast()
    schema = "block long, counts binary"
    blocks_df = texts.mapInArrow(
        partial(_count_partition, broadcast_model), schema
    ).repartition("block")
    totals = np.zeros((*model.weights.shape, 2), np.float32)
    block_views = np.array_split(totals, _GRADIENT_BLOCKS)
    for block, counts in blocks_df.mapInArrow(_sum_blocks, schema).collect():
        block_views[block].flat = np.frombuffer(counts, np.float32)
    broadcast_model.destroy()
    return totals[..., 0], totals[..., 1]


def _count_partition(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = Predictor(*shared.value).count_features(batch["text"] for batch in batches)
    yield _blocks_to_record_batch(
        dict(enumerate(np.array_split(totals, _GRADIENT_BLOCKS)))
    )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(
            batch["block"].to_pylist(), batch["counts"].to_pylist()
        ):
            totals[block] = totals.get(block, 0) + np.frombuffer(
                counts, np.float32
            ).astype(np.float64)
    yield _blocks_to_record_batch(totals)


def _blocks_to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero = {
        block: counts.astype(np.float32).tobytes()
        for block, counts in blocks.items()
        if counts.any()
    }
    return pa.record_batch(
        {
            "block": pa.array([*nonzero], pa.int64()),
            "counts": pa.array(nonzero.values(), pa.binary()),
        }
    )
