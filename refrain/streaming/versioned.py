"""Keyed tables maintained by merging increments, safe to stop and restart.

A ``KeyedTable`` is dealt into buckets by a hash of its key. Merging increment ``n`` rewrites
only the buckets that the increment touches, as ``v=<n>/_bucket=<b>``, so what it writes
follows the increment and not the table. The table is the newest committed version of each
bucket. A version counts only once its ``_SUCCESS`` marker exists, which Spark writes after
all tasks have committed, so a crash leaves no visible part of a version.

An increment that was committed is skipped, and an interrupted one is merged again into the
versions before it. So a restarted job neither loses nor repeats an increment.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 16


class KeyedTable:
    """A table whose rows with equal ``keys`` share a bucket.

    More buckets make small increments cheaper, and every bucket costs at least one file. The
    number belongs to the table and must not change.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str], buckets: int = BUCKETS):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        self._own: set[str] = set()
        self._replaced: list[str] = []

    def _path(self, version: int, bucket: int | None = None) -> str:
        return f"{self.root}/v={version:012d}" + (f"/_bucket={bucket}" if bucket is not None else "")

    def _files(self):
        """The file system, and a function from text to its paths."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _listed(self, folder: str, prefix: str) -> list[int]:
        files, path = self._files()
        if not files.exists(path(folder)):
            return []
        names = (status.getPath().getName() for status in files.listStatus(path(folder)))
        return sorted(int(name.removeprefix(prefix)) for name in names if name.startswith(prefix))

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        files, path = self._files()
        return [v for v in self._listed(self.root, "v=") if files.exists(path(f"{self._path(v)}/_SUCCESS"))]

    def _newest(self, below: int | None = None) -> dict[int, str]:
        """The folder of each bucket's newest version."""
        return {bucket: self._path(version, bucket) for version in self.versions() if below is None or version < below
                for bucket in self._listed(self._path(version), "_bucket=")}

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders).select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        """The whole table; empty before any merge."""
        return self._rows(list(self._newest().values()))

    def merge(self, version: int, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Commit ``version``: ``combine(old rows, changes)`` for the buckets that ``changes`` has keys of.

        Returns False and does nothing if the version is committed already. ``combine`` keeps
        every key, and gives the same rows when it is called again.
        """
        if version in self.versions():
            return False
        changes = changes.persist()  # read for its buckets, then for its rows
        touched = {row[0] for row in changes.select(self.bucket).distinct().collect()}
        before = {bucket: folder for bucket, folder in self._newest(below=version).items() if bucket in touched}
        rows = combine(self._rows(list(before.values())), changes).select(*self.schema.fieldNames())
        # Adaptive execution deals a large bucket to several tasks.
        (rows.withColumn("_bucket", self.bucket).hint("rebalance", "_bucket").write.mode("overwrite")
         .option("compression", "zstd").partitionBy("_bucket").parquet(self._path(version)))
        changes.unpersist()
        self._expire(list(before.values()))
        self._own |= {self._path(version, bucket) for bucket in touched}
        return True

    def _expire(self, replaced: list[str]) -> None:
        """Delete what the merge before this one replaced, if this object wrote it; readers may still use the rest."""
        files, path = self._files()
        for folder in self._replaced:
            files.delete(path(folder), True)
        self._replaced = [folder for folder in replaced if folder in self._own]
