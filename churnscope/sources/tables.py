"""Stored tables with all-or-nothing replacement.

Each write of a table goes to a new version folder ``<root>/<name>/v=<id>``.
Spark's file committer creates ``_SUCCESS`` in that folder only after every
task's files are in place, and readers only ever open the newest version that
has it.  So a reader never sees a half-written table, a job stopped midway
leaves the previous version in force, and rerunning the job simply commits a
new version.  Writing with an explicit version id that is already committed
is a no-op, which lets a restarted job skip work it has finished.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

_SUCCESS = "_SUCCESS"
_PREFIX = "v="


def new_version_id() -> str:
    """Version ids sort in time order as text."""
    return f"{time.time_ns():020d}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system (local, HDFS, object stores)."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p))


class TableStore:
    """Versioned Parquet tables under one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file-system helpers (Hadoop FileSystem, so HDFS and object stores work)
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def version_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/{_PREFIX}{version}"

    def is_committed(self, name: str, version: str) -> bool:
        return self._exists(f"{self.version_path(name, version)}/{_SUCCESS}")

    def committed_versions(self, name: str) -> list[str]:
        folder = f"{self.root}/{name}"
        if not self._exists(folder):
            return []
        fs, p = self._path(folder)
        found = []
        for status in fs.listStatus(p):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith(_PREFIX):
                version = leaf[len(_PREFIX):]
                if self.is_committed(name, version):
                    found.append(version)
        return sorted(found)

    def exists(self, name: str) -> bool:
        return bool(self.committed_versions(name))

    def write(self, df: DataFrame, name: str, version: str | None = None,
              partition_by: list[str] | None = None) -> str:
        """Commit ``df`` as the newest version of ``name``; returns the version.

        With an explicit ``version`` that is already committed the write is
        skipped.  An uncommitted folder of that version (left by a stopped
        run of this same version) is overwritten.
        """
        version = version or new_version_id()
        if self.is_committed(name, version):
            return version
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(name, version))
        return version

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """The newest committed version of ``name`` (or the given one)."""
        if version is None:
            versions = self.committed_versions(name)
            if not versions:
                raise FileNotFoundError(f"no committed version of table {name!r} in {self.root}")
            version = versions[-1]
        return self.spark.read.parquet(self.version_path(name, version))
