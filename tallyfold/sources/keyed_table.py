"""A merge-on-read Parquet table that supports upserts by key without a full rewrite."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.operators.joins import split_by_keys, union_by_name
from tallyfold.session import BROADCAST_ROWS, get_setting
from tallyfold.sources.folders import Folder

_MANIFEST = "table.json"
_PARTITION = "table_partition"
_WHOLE_TABLE = "all"
# Existing rows are shuffled only when a partition would otherwise be fragmented across more files than this.
_FILES_PER_PARTITION = 64


@dataclass(frozen=True)
class _Manifest:
    """Table schema and data file locations. ``buckets`` is 0 for a table small enough to fit in one partition."""

    schema: dict
    partitions: dict[str, str]
    buckets: int = 0
    changes: list[str] = field(default_factory=list)
    changed_keys: int = 0


class KeyedTable:
    """A table with non-null keys, stored as base partitions plus a few pending change sets.

    Each partition holds one hash bucket of the keys within one ``period``, an expression over the keys such as their
    month. An upsert writes only the changed rows. Once the pending keys exceed the broadcast threshold, or there are
    more than ``max_change_sets`` change sets, they are compacted into the affected partitions only. Reads therefore
    never shuffle the base rows, and writes only do so to consolidate fragmented files. The bucket count increases when
    a partition exceeds ``partition_rows``. Upserts are idempotent, so an interrupted job can safely be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        period: Column | None = None,
        max_change_sets: int = 32,
        partition_rows: int = 4_000_000,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._keys = list(keys)
        self._period = F.lit(_WHOLE_TABLE) if period is None else period
        self._max_change_sets = max_change_sets
        self._partition_rows = partition_rows

    def exists(self) -> bool:
        return self._folder.is_published()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        with self._folder.publishing() as staging:
            path = f"{staging.path}/snapshot"
            df.write.parquet(path)
            manifest = _Manifest(df.schema.jsonValue(), {_WHOLE_TABLE: path})
            self._save(self._split_if_large(manifest, [path], staging), staging)

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing all existing rows with matching keys."""
        if not self.exists():
            return self.replace(df)
        manifest = self._load()
        with self._folder.publishing() as staging:
            path = f"{staging.path}/changes"
            df.write.parquet(path)
            n_keys = (
                manifest.changed_keys
                + self._scan(manifest, [path]).select(self._keys).distinct().count()
            )
            manifest = replace(
                manifest, changes=[*manifest.changes, path], changed_keys=n_keys
            )
            if (
                n_keys > get_setting(self._spark, BROADCAST_ROWS)
                or len(manifest.changes) > self._max_change_sets
            ):
                affected = self._touched(
                    manifest, self._scan(manifest, manifest.changes)
                )
                manifest = self._rewrite(manifest, affected, f"{staging.path}/merged")
                manifest = self._split_if_large(
                    manifest, [manifest.partitions[name] for name in affected], staging
                )
            self._save(manifest, staging)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. If ``near`` is given, prune partitions that cannot contain any of its keys."""
        manifest = self._load()
        partitions = (
            self._touched(manifest, near)
            if near is not None and manifest.buckets
            else manifest.partitions
        )
        return self._current(manifest, partitions)

    def _current(self, manifest: _Manifest, partitions: Iterable[str]) -> DataFrame:
        base_df = self._partitions(manifest, partitions)
        if not manifest.changes:
            return base_df
        changes_df = self._changes(manifest)
        latest_versions_df = F.broadcast(
            changes_df.groupBy(self._keys).agg(F.max("_version").alias("_newest"))
        )
        all_versions_df = union_by_name([base_df, changes_df]).join(
            latest_versions_df, self._keys, "left"
        )
        return all_versions_df.filter("_version <=> _newest").select(base_df.columns)

    def _scan(self, manifest: _Manifest, paths: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )

    def _partitions(self, manifest: _Manifest, names: Iterable[str]) -> DataFrame:
        return self._scan(
            manifest,
            (
                manifest.partitions[name]
                for name in names
                if name in manifest.partitions
            ),
        )

    def _changes(self, manifest: _Manifest) -> DataFrame:
        change_sets = enumerate(manifest.changes)
        return union_by_name(
            self._scan(manifest, [path]).withColumn("_version", F.lit(version))
            for version, path in change_sets
        )

    def _partition_of(self, n_buckets: int) -> Column:
        if not n_buckets:
            return F.lit(_WHOLE_TABLE)
        return F.concat_ws(
            "-", self._period, F.pmod(F.xxhash64(*self._keys), F.lit(n_buckets))
        )

    def _touched(self, manifest: _Manifest, df: DataFrame) -> set[str]:
        return {
            name
            for (name,) in df.select(self._partition_of(manifest.buckets))
            .distinct()
            .collect()
        }

    def _rewrite(
        self, manifest: _Manifest, partitions: set[str], path: str
    ) -> _Manifest:
        """Rewrite the given partitions with all pending changes applied. No task has to process an entire partition.

        Unchanged rows are written by the tasks that read them, so each task adds a file to the partition.
        """

        def assign_partitions(df: DataFrame, rebalance: bool) -> DataFrame:
            df = df.withColumn(_PARTITION, self._partition_of(manifest.buckets))
            return df.hint("rebalance", _PARTITION) if rebalance else df

        base_df = self._partitions(manifest, partitions)
        if manifest.changes:
            # Only the latest change set can have pushed the pending keys over the broadcast threshold.
            *prior_paths, latest_path = manifest.changes
            latest_df = self._scan(manifest, [latest_path])
            unchanged_df, _ = split_by_keys(
                self._current(replace(manifest, changes=prior_paths), partitions),
                latest_df,
                self._keys,
            )
            is_fragmented = len(base_df.inputFiles()) > _FILES_PER_PARTITION * len(
                partitions
            )
            output_df = assign_partitions(
                unchanged_df, rebalance=is_fragmented
            ).unionByName(assign_partitions(latest_df, rebalance=True))
        else:
            output_df = assign_partitions(
                base_df, rebalance=base_df.rdd.getNumPartitions() > _FILES_PER_PARTITION
            )
        output_df.write.parquet(path, partitionBy=_PARTITION)
        prefix = f"{_PARTITION}="
        partition_dirs = [
            name
            for name in Folder(self._spark, path).names()
            if name.startswith(prefix)
        ]
        unchanged_paths = {
            name: location
            for name, location in manifest.partitions.items()
            if name not in partitions
        }
        written_paths = {
            name.removeprefix(prefix): f"{path}/{name}" for name in partition_dirs
        }
        return _Manifest(
            manifest.schema, unchanged_paths | written_paths, manifest.buckets
        )

    def _split_if_large(
        self, manifest: _Manifest, written_paths: Sequence[str], staging: Folder
    ) -> _Manifest:
        """Rebucket the table if a written partition exceeds the row limit, targeting half the limit to allow growth."""
        partition_counts_df = (
            self._scan(manifest, written_paths)
            .groupBy(self._partition_of(manifest.buckets).alias(_PARTITION))
            .count()
        )
        if (
            partition_counts_df.agg(F.max("count")).first()[0] or 0
        ) <= self._partition_rows:
            return manifest
        period_counts_df = (
            self._partitions(manifest, manifest.partitions)
            .groupBy(self._period.alias(_PARTITION))
            .count()
        )
        n_buckets = math.ceil(
            2 * period_counts_df.agg(F.max("count")).first()[0] / self._partition_rows
        )
        if n_buckets <= manifest.buckets:
            return manifest
        return self._rewrite(
            replace(manifest, buckets=n_buckets),
            set(manifest.partitions),
            f"{staging.path}/split",
        )

    def _save(self, manifest: _Manifest, staging: Folder) -> None:
        """Write the manifest with paths relative to the table root, or to ``.`` for files in this version."""

        def to_relative_path(path: str) -> str:
            suffix = path.removeprefix(staging.path)
            return (
                f".{suffix}"
                if suffix != path
                else path.removeprefix(f"{self._folder.path}/")
            )

        partitions = {
            name: to_relative_path(path) for name, path in manifest.partitions.items()
        }
        saved_manifest = replace(
            manifest,
            partitions=partitions,
            changes=list(map(to_relative_path, manifest.changes)),
        )
        staging.write_text(_MANIFEST, json.dumps(vars(saved_manifest)))

    def _load(self) -> _Manifest:
        version = self._folder.latest()

        def to_absolute_path(path: str) -> str:
            return (
                version.path + path[1:]
                if path.startswith("./")
                else f"{self._folder.path}/{path}"
            )

        manifest = _Manifest(**json.loads(version.read_text(_MANIFEST)))
        partitions = {
            name: to_absolute_path(path) for name, path in manifest.partitions.items()
        }
        return replace(
            manifest,
            partitions=partitions,
            changes=list(map(to_absolute_path, manifest.changes)),
        )
