"""A versioned Parquet table store with validated, all-or-nothing publishing.

Plain Parquet has no MERGE and overwriting a path that is being read destroys
it.  Each publish therefore writes a complete new version into a staging
folder, validates it there, and only then moves it into place as
``<table>/v<NNNNNN>``.  Readers always take the highest published version, so
they see either the old table or the new one, never a half-written one, and a
refused or failed write leaves the current version untouched.  Earlier
versions stay on disk for rollback; pruning them is left to retention tooling.

A small change to a large partitioned table needn't write all of it:
``replace_partitions`` rewrites some partitions of the current version in place.

File-system calls go through the Hadoop FileSystem of the session, so the
same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6})$")


class WriteRefused(RuntimeError):
    """A validation rejected the data about to be published."""


class TableStore:
    """Named tables under one root folder, each a sequence of immutable versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> list[int]:
        folder = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            match = _VERSION.match(status.getPath().getName())
            if status.isDirectory() and match:
                found.append(int(match.group(1)))
        return sorted(found)

    def current_path(self, name: str) -> str | None:
        """Path of the latest published version of ``name``, or ``None``."""
        versions = self._versions(name)
        return f"{self.root}/{name}/v{versions[-1]:06d}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame | None:
        path = self.current_path(name)
        return self.spark.read.parquet(path) if path else None

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        validate: Callable[[DataFrame], None] | None = None,
        writer: Callable[[DataFrame, str], None] | None = None,
    ) -> str:
        """Write ``df`` as the next version of ``name`` and return its path.

        ``validate`` receives the staged data as read back from storage and
        raises :class:`WriteRefused` to stop the publish; the staged folder,
        created by this call, is then removed.  ``writer`` replaces the default
        Parquet write when a custom layout is needed.
        """
        staging = f"{self.root}/{name}/staging-{uuid.uuid4().hex}"
        if writer is not None:
            writer(df, staging)
        else:
            out = df.write.mode("errorifexists")
            if partition_by:
                out = out.partitionBy(*partition_by)
            out.parquet(staging)
        if validate is not None:
            try:
                validate(self.spark.read.parquet(staging))
            except WriteRefused:
                self._fs.delete(self._Path(staging), True)
                raise
        versions = self._versions(name)
        target = f"{self.root}/{name}/v{(versions[-1] + 1 if versions else 1):06d}"
        if not self._fs.rename(self._Path(staging), self._Path(target)):
            raise RuntimeError(f"could not publish {staging} as {target}")
        return target

    def replace_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Rewrite those partitions of the current version that ``df`` has rows in; the others keep their files.

        ``df`` holds all rows that these partitions are to have, and may read the
        table itself: Spark puts the new files in place only once all are written.
        """
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(self.current_path(name))

    def create_empty(self, name: str, schema) -> bool:
        """Create ``name`` as an empty table with ``schema`` unless it exists; report creation."""
        if self.exists(name):
            return False
        self.publish(name, self.spark.createDataFrame([], schema))
        return True
