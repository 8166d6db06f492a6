"""A write-once, resumable store for the outputs of multi-step jobs.

Every output of a job step is written to a fresh attempt folder
``<root>/<name>/attempt-<k>``. Spark's file committer writes ``_SUCCESS`` only
when a write job commits, so the committed attempt is the lowest-numbered one
holding ``_SUCCESS``. A job that stops half way leaves at most an uncommitted
attempt, which is ignored; a rerun writes the next attempt and reuses every
output already committed. Nothing is ever deleted or overwritten, and the
folders work on any Hadoop file system (local, HDFS, object stores).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class OutputStore:
    """Named, committed outputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(conf)

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _attempts(self, name: str) -> list[int]:
        folder = f"{self.root}/{name}"
        if not self._exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(self._Path(folder)):
            base = status.getPath().getName()
            if base.startswith("attempt-") and base[8:].isdigit():
                found.append(int(base[8:]))
        return sorted(found)

    def numbered(self, folder: str) -> list[int]:
        """Numeric names of the entries directly under ``folder``, ascending."""
        path = f"{self.root}/{folder}"
        if not self._exists(path):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))]
        return sorted(int(n) for n in names if n.isdigit())

    def committed_path(self, name: str) -> str | None:
        """Folder of the committed attempt of ``name``, or None."""
        for k in self._attempts(name):
            path = f"{self.root}/{name}/attempt-{k}"
            if self._exists(f"{path}/_SUCCESS"):
                return path
        return None

    def has(self, name: str) -> bool:
        return self.committed_path(name) is not None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        path = self.committed_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed output {name!r} under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def write(self, name: str, df: DataFrame, folders: str | None = None) -> DataFrame:
        """Commit ``df`` as ``name`` unless already committed; return the stored rows.

        ``folders`` names a column whose values get a folder each, so readers open only the ones they need.
        """
        if not self.has(name):
            attempts = self._attempts(name)
            k = (attempts[-1] + 1) if attempts else 0
            rows = df.hint("rebalance", folders).write.partitionBy(folders) if folders else df.write
            rows.mode("errorifexists").parquet(f"{self.root}/{name}/attempt-{k}")
        return self.read(name, df.schema)

    def step(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build and commit ``name`` only if no earlier run committed it."""
        if self.has(name):
            return self.read(name)
        return self.write(name, build())
