"""Reports that run each corpus operator on a full table in a data directory.

When an operator's output is as large as the corpus, the report contains SHA-256 digests of it, which can be used to
compare runs or implementations.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm import (
    bpe,
    chat,
    embedding_dedup,
    language,
    maxent,
    mixing,
    pii,
    quality,
    simhash,
    substring_dedup,
)
from tallyfold.llm.expressions import let
from tallyfold.sources.tables import Tables

VOCABULARY_FILE = "byte_bpe_50k.json"
STANDARD_MIX = mixing.MixConfig(
    mixing.cycling_weights(3, 1, 2), total_share=1.5, max_repeats=2
)


def standard_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir``, defaulting to the local path in ``TOKENIZER_DIR``."""
    vocabulary_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return bpe.read_vocabulary(spark, f"{vocabulary_dir}/{VOCABULARY_FILE}")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(
        Tables(spark, data_dir)["documents"], standard_vocabulary(spark, tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts by kind and a digest for ``certain`` spans."""
    docs = Tables(spark, data_dir)["documents"]
    classifier = pii.fit(docs)
    kinds = F.lit([*pii.CERTAIN_KINDS, *(kind.name for kind in classifier.kinds)])

    def serialize_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            serialized = F.concat_ws(":", span["kind"], span["start"], span["end"])
            return F.struct(
                F.array_position(kinds, span["kind"]),
                span["start"],
                serialized.alias("spelled"),
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["spelled"], ","
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter("certain", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans_df = pii.find_spans(docs, classifier).withColumn(
        "certain", F.filter("spans", lambda span: span["certain"])
    )
    return spans_df.select(
        "doc_id",
        *map(count_certain_spans, pii.CERTAIN_KINDS),
        _digest(serialize_spans(F.col("certain"))).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's same-label matches (cosine similarity >= 0.98), its component and whether it is kept."""
    return embedding_dedup.find_near_duplicates(
        Tables(spark, data_dir)["embeddings"], threshold=0.98
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and connected component, matching at Hamming distance <= 3."""
    components_df = simhash.near_duplicates(Tables(spark, data_dir)["documents"])
    return components_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Build training examples from conversations, then hash the turns and trainable text recovered from them.

    Turns are parsed from each conversation's longest example. Computing a digest collects the whole conversation into
    one row, which :func:`chat.build_training_examples` itself never does.
    """
    examples = chat.build_training_examples(turns, keep_unanswered=True).withColumn(
        "trained", chat.trainable_text()
    )
    parts = examples.groupBy("conv_id", "part").agg(
        chat.parse_turns(F.max_by("text", "n_turns")).alias("turns"),
        _concat_in_order("n_turns", F.col("trained")).alias("trained"),
        F.sum(F.length("text")).alias("chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        _digest(_concat_in_order("part", F.array_join(lines, ""))).alias(
            "turns_sha256"
        ),
        F.sum(F.length("trained")).alias("loss_chars"),
        _digest(_concat_in_order("part", F.col("trained"))).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, with its source's size and target."""
    plan_df = mixing.plan_copies(Tables(spark, data_dir)["documents"], STANDARD_MIX)
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies as taken", "copies"
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, whether it is too short or repetitive, and ``kept``, using its source as host."""
    return quality.evaluate_quality(Tables(spark, data_dir)["documents"]).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "too_short or repetitive as base_failed",
        "kept",
        "host_failure_rate",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and margin, training with a quarter of the documents held out.

    ``lang_accepted`` is ``und`` when the margin is too small to be reliable.
    """
    docs = Tables(spark, data_dir)["documents"].withColumn(
        "held_out", _assign_fold(4) == 2
    )
    return language.identify_language(
        docs, language.fit(docs.filter("not held_out"))
    ).selectExpr(
        "doc_id",
        "held_out",
        "closest_language as lang_pred",
        "margin as score",
        "language as lang_accepted",
    )


def maxent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a model trained with a fifth of the documents held out."""
    docs = Tables(spark, data_dir)["documents"].select(
        "doc_id", (_assign_fold(5) == 1).alias("held_out"), "text"
    )
    model = maxent.fit(docs.filter("not held_out"))
    scored_df = maxent.score(docs, model).withColumn(
        "train_tokens", F.lit(model.n_tokens).cast("long")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text after passage deduplication, with counts of what was removed."""
    deduped_df = substring_dedup.remove_duplicate_spans(
        Tables(spark, data_dir)["documents"].select("doc_id", "text")
    )
    return deduped_df.withColumn("has_repeats", F.col("n_removed_sentences") > 0)


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing the document id. Null ids go to fold 0."""
    return (
        F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
        % num_folds
    )


def _concat_in_order(order_col: str, text: Column) -> Column:
    entry = let(
        text,
        lambda fragment: F.when(
            fragment != "", F.struct(order_col, fragment.alias("piece"))
        ),
    )
    return F.array_join(F.sort_array(F.collect_list(entry))["piece"], "")
