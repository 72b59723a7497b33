"""Spark session setup, library configuration and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Skew threshold: a key with more rows than this is distributed across multiple tasks.
HOT_KEY_ROWS = "spark.tallyfold.hotKeyRows"
# A lookup table is broadcast only if its row count is known and does not exceed this threshold.
BROADCAST_ROWS = "spark.tallyfold.broadcastRows"
# Maximum number of independent model fits or writes submitted to the cluster concurrently.
CONCURRENT_JOBS = "spark.tallyfold.concurrentJobs"
# Maximum number of feature values per core across all concurrent model fits. A binned value takes four bytes.
FIT_CELLS_PER_CORE = "spark.tallyfold.fitCellsPerCore"

_DEFAULTS = {
    HOT_KEY_ROWS: 20_000,
    BROADCAST_ROWS: 200_000,
    CONCURRENT_JOBS: 8,
    FIT_CELLS_PER_CORE: 100_000_000,
}

_WIDE_ROW_OPTIONS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1000",
}

_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tallyfold").config(
        map={**_SESSION_OPTIONS, **(options or {})}
    )
    return tune_for_wide_rows(
        (builder.master(master) if master else builder).getOrCreate()
    )


def tune_for_wide_rows(spark: SparkSession) -> SparkSession:
    """Limit the codegen method size and cache batch size for wide rows, unless already configured.

    HotSpot does not JIT-compile methods above 8,000 bytes, which whole-stage codegen over all statement columns exceeds.
    Cached batches are built outside Spark's memory accounting, and 10,000 feature vectors take about 100 MB.
    """
    for key, value in _WIDE_ROW_OPTIONS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_setting(spark: SparkSession, key: str) -> int:
    """Read a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            if configured_dir is None and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyfold-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path for the job under the shared directory."""
    return (
        output_dir
        or f"{get_shared_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small local data, such as model or schema metadata, without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply ``func`` to independent items, submitting their Spark jobs concurrently. Return results in input order."""
    with ThreadPoolExecutor(max_workers or get_setting(spark, CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
