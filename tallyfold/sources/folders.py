"""Versioned output directories with atomic publishing, on any file system that Spark can write to.

A job writes to a hidden staging directory, which is renamed to the next version (``v000001``, ``v000002``, ...) only
after all writes succeed. A commit marker is written last because renames may not be atomic on object stores.
Readers use the latest committed version, so partial output is never visible and a rerun never appends to an earlier
result. Old versions are not deleted; retention is the caller's responsibility.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyfold.session import resolve_output_dir

_MARKER = "_PUBLISHED"


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.getFileStatus(self._location).isFile()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._location).depth()

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def names(self) -> list[str]:
        """List file and subdirectory names, non-recursively."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._location).getLength()

    def _version_numbers(self) -> list[int]:
        return sorted(
            int(name[1:]) for name in self.names() if re.fullmatch(r"v\d{6,}", name)
        )

    def _version(self, number: int) -> Folder:
        return self / f"v{number:06d}"

    def versions(self) -> Iterator[Folder]:
        """Iterate over the published versions, latest first."""
        all_versions = map(self._version, reversed(self._version_numbers()))
        return (version for version in all_versions if (version / _MARKER).exists())

    def is_published(self) -> bool:
        return any(self.versions())

    def latest(self) -> Folder:
        """Return the latest published version."""
        for version in self.versions():
            return version
        raise FileNotFoundError(f"nothing has been published in {self.path}")

    @contextmanager
    def publishing(self) -> Iterator[Folder]:
        """Yield a staging directory and commit it as the next version on success. Not safe for concurrent writers."""
        staging = self / f".staging-{uuid.uuid4().hex}"
        try:
            yield staging
            version = self._version(max(self._version_numbers(), default=0) + 1)
            if not self._files.rename(staging._location, version._location):
                raise OSError(f"could not publish {version.path}")
            version.write_text(_MARKER, "")
        except BaseException:
            self._files.delete(staging._location, True)
            raise

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator[Folder]:
        """Yield a temporary directory under the shared directory and delete it on exit."""
        folder = cls(spark, resolve_output_dir(spark, None, "scratch"))
        try:
            yield folder
        finally:
            folder._files.delete(folder._location, True)


def publish_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Publish ``df`` as Parquet and return a DataFrame that reads the published files."""
    folder = Folder(df.sparkSession, path)
    with folder.publishing() as staging:
        df.write.parquet(staging.path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder.latest().path)
