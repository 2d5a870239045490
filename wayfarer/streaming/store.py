"""Versioned Parquet snapshots with commit markers: an idempotent sink for
``foreachBatch``.

Version ``n`` holds the tables written for micro-batch ``n``; it becomes
visible only when its marker ``_commits/<n>.<attempt>`` exists.  Each attempt
writes to a folder of its own and the marker names the attempt that won, so a retried
batch never has to delete what a failed attempt left behind.  A batch that
Spark replays after a restart finds its marker and is skipped, so every batch
is applied exactly once.  Of the versions written in a run, only the latest
``KEPT_VERSIONS`` stay, so readers of the one before are not cut off.  File operations go through Hadoop's FileSystem, so
the store works on any cluster file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wayfarer.session import hadoop_path


KEPT_VERSIONS = 3


class SnapshotStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: list[str] = []

    def _hadoop(self, path: str):
        return hadoop_path(self.spark, path)

    def _markers(self) -> dict[int, str]:
        """Committed versions and their attempts, from marker names ``<version>.<attempt>``."""
        d, fs = self._hadoop(f"{self.path}/_commits")
        if not fs.exists(d):
            return {}
        out: dict[int, str] = {}
        for st in fs.listStatus(d):
            version, _, attempt = st.getPath().getName().partition(".")
            if version.isdigit() and attempt:
                out.setdefault(int(version), attempt)
        return out

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def table_path(self, version: int, table: str, attempt: str | None = None) -> str:
        """Folder of ``table`` in ``version``: of the committed attempt unless one is named."""
        if attempt is None:
            attempt = self._markers()[version]
        return f"{self.path}/version-{version:012d}/{attempt}/{table}"

    def committed(self) -> list[int]:
        return sorted(self._markers())

    def is_committed(self, version: int) -> bool:
        return version in self._markers()

    def latest(self) -> int | None:
        versions = self.committed()
        return versions[-1] if versions else None

    def read(self, table: str, version: int | None = None) -> DataFrame | None:
        v = self.latest() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(self.table_path(v, table))

    def write(self, version: int, tables: dict[str, DataFrame], attempt: str | None = None) -> None:
        """Write all tables of a version into a fresh attempt folder, then the marker naming
        that attempt (the commit point)."""
        attempt = attempt or self.new_attempt()
        for name, df in tables.items():
            df.write.parquet(self.table_path(version, name, attempt))
        m, fs = self._hadoop(f"{self.path}/_commits/{version:012d}.{attempt}")
        fs.create(m, False).close()
        self._written.append(f"{self.path}/version-{version:012d}/{attempt}")
        for old in self._written[:-KEPT_VERSIONS]:
            folder, fs = self._hadoop(old)
            fs.delete(folder, True)
        self._written = self._written[-KEPT_VERSIONS:]
