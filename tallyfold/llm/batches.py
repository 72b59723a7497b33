"""Helpers for running Python UDFs on size-limited Arrow batches."""

from __future__ import annotations

import threading
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_STALL_SECONDS = 2.0


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured. Text can expand 10x or more during processing."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def make_batch_udf(
    spark: SparkSession,
    start: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``start`` once per task and applies the returned function to every batch."""
    limit_arrow_batch_size(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map_with_read_ahead(start(), batches)

    # The results are deterministic. The flag only prevents the optimizer from duplicating the UDF call in filters.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()


def map_with_read_ahead(
    func: Callable[[pa.Array], pa.Array], batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Map ``func`` over batches, prefetching input with exponential backoff while a result waits to be consumed.

    A Python worker communicates with its executor over one socket. When the buffers in both directions are full, the
    connection can deadlock because the kernel drops TCP window updates. Reading any input unblocks it.
    """
    prefetched: deque[pa.Array] = deque()

    def prefetch_until(consumed: threading.Event) -> None:
        while not consumed.wait(_STALL_SECONDS * 2 ** len(prefetched)):
            prefetched.extend(islice(batches, 1))

    with ThreadPoolExecutor(1) as pool:
        while (
            batch := prefetched.popleft() if prefetched else next(batches, None)
        ) is not None:
            result, consumed = func(batch), threading.Event()
            future = pool.submit(prefetch_until, consumed)
            try:
                yield result
            finally:
                consumed.set()
            future.result()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to Arrow offsets: the start of each list, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return lists.value_lengths().fill_null(0).to_numpy()
