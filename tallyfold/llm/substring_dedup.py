"""Deduplicate passages across a corpus using a sliding window of sentences.

Every span of a few consecutive sentences is hashed. A global aggregation finds the first occurrence of each hash, and
these are joined back to their documents. All other spans are duplicates, and their sentences are removed. Only first
occurrences are joined back, so even a passage that makes up a third of the corpus costs one row per task.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.batches import make_batch_udf, lengths_to_offsets
from tallyfold.llm.expressions import (
    quoted_col,
    document_key,
    pack_except,
    unpack,
    sanitize_text,
)
from tallyfold.operators.joins import shuffle_join

# A sentence ends after a newline, a CJK sentence terminator, or [.!?] with optional closing quotes and then whitespace.
_SENTENCE_END = re.compile(
    r"""[.!?\n。！？](?:(?<![.!?])|["')\]”’»]{0,3}[ \t-\r])[ \t-\r]*"""
)
_COUNT_COLUMNS = ("n_sentences", "n_removed_sentences", "n_removed_words")


@dataclass(frozen=True)
class SpanConfig:
    """Span size settings. A span is a window of ``sentences`` consecutive sentences.

    It is extended until it has ``min_words`` words, because short spans can repeat by chance. Fewer sentences also form
    a span once they reach ``long_words`` words, so that passages of a few long sentences are detected.
    """

    sentences: int = 3
    min_words: int = 12
    long_words: int = 20

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.long_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")

    def over(self, word_counts: list[int]) -> list[tuple[int, int]]:
        """Return the half-open ``(start, end)`` sentence range of every span, in order."""
        word_offsets = [0, *accumulate(word_counts)]
        num_sentences = len(word_counts)
        spans = []
        for start in range(num_sentences):
            long_end = bisect_left(
                word_offsets, word_offsets[start] + self.long_words, start
            )
            if long_end < start + self.sentences and long_end <= num_sentences:
                spans.append((start, long_end))
            end = bisect_left(
                word_offsets,
                word_offsets[start] + self.min_words,
                start + self.sentences,
            )
            if end <= num_sentences:
                spans.append((start, end))
        # Short trailing sentences cannot start a span, so build the final span backwards from the end.
        start = min(
            num_sentences - self.sentences,
            bisect_right(word_offsets, word_offsets[num_sentences] - self.min_words)
            - 1,
        )
        if start >= 0 and (start, num_sentences) not in spans:
            spans.append((start, num_sentences))
        return spans


def remove_duplicate_spans(
    docs: DataFrame,
    spans: SpanConfig = SpanConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the sentences of every span that also occurs in a document with a smaller id, or earlier in the same text.

    Adds ``n_sentences``, ``n_removed_sentences`` and ``n_removed_words``. Spans are compared by their words, ignoring
    ASCII case, and the remaining text is unchanged. No row is dropped, though its text may become empty. Null texts,
    empty texts and empty input pass through unchanged. Null ids sort last, and ties between texts with the same id are
    broken by hash. Rows with the same id and text are treated as one document and get the same result.
    """
    spark = docs.sparkSession
    key = document_key(id_col, sanitize_text(text_col)).alias("key")
    hash_spans_udf = make_batch_udf(
        spark,
        lambda: partial(_hash_spans, spans),
        "array<struct<high: long, low: int>>",
    )
    occurrences = docs.select(
        key, hash_spans_udf(sanitize_text(text_col)).alias("hashes")
    )
    occurrences = occurrences.select(
        "key", F.posexplode("hashes").alias("span", "hash")
    )
    first_occurrences = occurrences.groupBy("hash.high", "hash.low").agg(
        F.min(F.struct("key.*", "span")).alias("first")
    )
    first_doc_key = F.col("first").dropFields("span").alias("key")
    first_occurrences = (
        first_occurrences.select(first_doc_key, "first.span")
        .groupBy("key")
        .agg(F.collect_list("span").alias("firsts"))
    )

    keyed_df = docs.select(
        key, pack_except(docs, text_col), quoted_col(text_col).alias("text")
    )
    result_schema = ", ".join(
        ["text string", *(f"{name} long" for name in _COUNT_COLUMNS)]
    )
    remove_spans_udf = make_batch_udf(
        spark, lambda: partial(_remove_spans_from_batch, spans), result_schema
    )
    joined_df = shuffle_join(keyed_df, first_occurrences, "key", "left")
    joined_df = joined_df.withColumn(
        "cut", remove_spans_udf(F.struct(sanitize_text("text").alias("text"), "firsts"))
    )
    text = F.coalesce("cut.text", "text")
    output_row = F.struct(
        *(
            (text if name == text_col else F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )
    return unpack(
        joined_df.select(
            output_row.alias("row"), *(f"cut.{name}" for name in _COUNT_COLUMNS)
        ),
        *_COUNT_COLUMNS,
    )


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so that they concatenate back to the input."""
    boundaries = [
        0,
        *(match.end() for match in _SENTENCE_END.finditer(text)),
        len(text),
    ]
    return [
        text[start:end] for start, end in zip(boundaries, boundaries[1:]) if start < end
    ]


def _hash_spans(spans: SpanConfig, texts: pa.Array) -> pa.Array:
    """Hash each span to 96 bits. With trillions of spans, 64 bits would cause thousands of collisions."""
    digests, span_counts = [], []
    for text in texts.to_pylist():
        sentences = [
            sentence.encode().lower().split() for sentence in split_sentences(text)
        ]
        normalized = [b" ".join([*words, b""]) for words in sentences]
        span_ranges = spans.over(list(map(len, sentences)))
        digests += [
            xxhash.xxh3_128_digest(b"".join(normalized[start:end]))
            for start, end in span_ranges
        ]
        span_counts.append(len(span_ranges))
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    hashes = pa.record_batch(
        {"high": high.copy(), "low": low.astype(np.int32)}
    ).to_struct_array()
    return pa.ListArray.from_arrays(lengths_to_offsets(span_counts), hashes)


def _remove_spans_from_batch(spans: SpanConfig, documents: pa.Array) -> pa.Array:
    """Return each document's deduplicated text (null if unchanged) with its sentence and removal counts."""
    results = []
    for text, first_occurrences in zip(
        documents.field("text").to_pylist(), documents.field("firsts")
    ):
        sentences = split_sentences(text)
        word_counts = [len(sentence.encode().split()) for sentence in sentences]
        first_spans = (
            set(first_occurrences.values.to_numpy().tolist())
            if first_occurrences.is_valid
            else ()
        )
        keep_mask = [True] * len(sentences)
        for span_index, (start, end) in enumerate(spans.over(word_counts)):
            if span_index not in first_spans:
                keep_mask[start:end] = [False] * (end - start)
        deduped_text = (
            None if all(keep_mask) else "".join(compress(sentences, keep_mask))
        )
        num_removed_words = sum(word_counts) - sum(compress(word_counts, keep_mask))
        results.append(
            (deduped_text, len(sentences), keep_mask.count(False), num_removed_words)
        )
    return pa.array(
        results,
        pa.struct({"text": pa.string(), **dict.fromkeys(_COUNT_COLUMNS, pa.int64())}),
    )
