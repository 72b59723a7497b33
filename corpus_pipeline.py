"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Each result is written
to Parquet and read back, so losing an executor only requires recomputing the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm import bpe, mixing, pii, quality, simhash
from tallyfold.llm.queries import STANDARD_MIX, standard_vocabulary
from tallyfold.session import build_session, resolve_output_dir
from tallyfold.sources.folders import publish_table
from tallyfold.sources.tables import Tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a rejected source."""
    return quality.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping one row per group with the smallest id."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=3, max_distance=3)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    return pii.redact(docs, pii.fit(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Repeated documents keep their id."""
    return mixing.mix(docs, STANDARD_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` (empty for null) and flag whether they decode to the original text."""
    return bpe.round_trip(docs, standard_vocabulary(spark)).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) as n_tokens",
        "decoded = coalesce(text, '') as round_trips",
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result. Empty input produces empty output.

    Each stage's output is published under ``out_dir``, which defaults to the session's shared directory.
    """
    output_root = resolve_output_dir(spark, out_dir, "corpus")
    docs = Tables(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        docs = publish_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("sf_dir", help="folder that holds documents.parquet")
    parser.add_argument("out_dir", help="folder for the result of each stage")
    run(build_session(), **vars(parser.parse_args()))
