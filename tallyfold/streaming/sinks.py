"""Streaming sinks that recover from restarts without losing or double-counting rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyfold.operators.denoise import QuantizationRule, denoise
from tallyfold.sources.feed import parse_feed, with_outcome
from tallyfold.sources.keyed_table import KeyedTable


def upsert_into(
    updates_df: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Build a writer that syncs a table with a streaming aggregate by upserting each micro-batch's changed rows.

    ``transform`` converts those rows to the table's schema. Replaying a micro-batch after a restart is idempotent.
    """
    writer = updates_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(lambda batch_df, _: table.upsert(transform(batch_df)))


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["line_id"], return_index=True)[1])


def prepare_feed_lines(
    feed_df: DataFrame, rules: Mapping[str, QuantizationRule]
) -> DataFrame:
    """Deduplicate, parse and denoise feed lines. Duplicates can arrive arbitrarily late, so all line IDs stay in state.

    Streaming deduplication does no map-side aggregation. Each Arrow batch is therefore deduplicated before the shuffle,
    so that a producer repeatedly sending the same line does not overload a single task.
    """
    return with_outcome(
        denoise(
            parse_feed(feed_df.mapInArrow(_deduplicate_within_batches, feed_df.schema)),
            rules,
        )
    )


def append_lines(
    lines_df: DataFrame, path: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that appends lines to a Parquet table partitioned by ``outcome`` (accepted or quarantined).

    The sink's metadata log commits both partitions atomically and exactly once, provided readers load ``path`` itself.
    """
    writer = lines_df.writeStream.format("parquet").partitionBy("outcome")
    return writer.options(path=path, checkpointLocation=checkpoint_dir)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. To keep running, start the writer with a processing-time trigger."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
