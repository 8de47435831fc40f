"""Tables kept as numbered snapshots, so a rewrite never reads and writes one path.

Spark cannot overwrite a Parquet path that the same plan reads, and no
transactional table format is assumed. A ``VersionedTable`` writes each new
state to ``version=N`` under its root and marks it committed afterwards; readers take the greatest committed version. Writing the
same version again replaces it, which makes a retried step idempotent.
Versions a table object wrote earlier in the same run are removed once two
newer ones exist.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.commits import commit, is_committed

_VERSION = re.compile(r"^version=(\d+)$")


class VersionedTable:
    """A Parquet table under ``root`` stored as committed numbered snapshots."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        # Versions this object wrote in this run; all but the last two are
        # removed after each write (a retried batch reads the one before).
        self._written_here: list[int] = []

    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            m = _VERSION.match(status.getPath().getName())
            if m and is_committed(self.spark, str(status.getPath())):
                out.append(int(m.group(1)))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/version={version:012d}"

    def latest(self, at_most: int | None = None) -> int | None:
        """The greatest committed version (at most ``at_most`` when given), or None."""
        vs = [v for v in self.versions() if at_most is None or v <= at_most]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table at ``version`` (default: latest), or None when nothing is committed."""
        v = self.latest() if version is None else version
        if v is None:
            return None
        reader = self.spark.read
        if self.schema:
            reader = reader.schema(self.schema)
        return reader.parquet(self.path(v))

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` (replacing an earlier attempt) and read it back."""
        df.write.mode("overwrite").parquet(self.path(version))
        commit(self.spark, self.path(version))
        if version not in self._written_here:
            self._written_here.append(version)
        fs, jvm = self._fs()
        for old in [v for v in self._written_here if v < version - 1]:
            fs.delete(jvm.org.apache.hadoop.fs.Path(self.path(old)), True)
            self._written_here.remove(old)
        return self.read(version)
