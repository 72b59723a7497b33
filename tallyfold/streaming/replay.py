"""Replay a stored table as a stream so that backfills use the same code path as live data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfold.sources.folders import Folder

BATCH_BYTES = 16 << 30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a directory. A micro-batch is one file, or files totaling at most ``batch_bytes``."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def replay_as_stream(
    spark: SparkSession,
    path: str,
    work_dir: str,
    batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet table in roughly ``batches`` micro-batches, or more if needed to stay within ``batch_bytes``.

    A directory is read in place. The file source cannot stream a single file or part of one, so a single file is first
    split into smaller files under ``work_dir``, preserving row order. This happens only once, so a restarted stream
    sees the same files.
    """
    df = spark.read.parquet(path)
    source = Folder(spark, path)
    if source.is_file():
        chunks_dir = Folder(spark, work_dir)
        if not chunks_dir.is_published():
            with chunks_dir.publishing() as staging:
                df.write.option(
                    "maxRecordsPerFile", math.ceil(df.count() / batches)
                ).parquet(staging.path)
        source = chunks_dir.latest()
    return read_parquet_stream(
        spark, source.path, df.schema, min(batch_bytes, source.size() // batches + 1)
    )
