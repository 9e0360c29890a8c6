"""A stored Parquet table with one row per key, kept current by upserts.

Spark's built-in Parquet tables cannot update rows in place, and a job
must never overwrite the files it is reading. An upsert here therefore
reads the current version, merges the new rows into it with an
associative "latest wins" reduction, and writes the result as the next
version folder (``version=000002`` after ``version=000001``). Readers take
the highest version whose write committed (its ``_SUCCESS`` marker is
present), so a job stopped half-way leaves the previous version current,
and rerunning the same upsert yields the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str, prefix: str = _PREFIX) -> list[int]:
    """Numbers of the ``<prefix><n>`` folders under ``root`` whose write
    finished (``_SUCCESS`` present), ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:06d}"


class KeyedTable:
    """One row per key; ``merge`` picks the surviving row among versions.

    ``merge`` takes a frame that may hold several rows per key and returns
    one row per key; it must be idempotent and order-insensitive.
    """

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root
        self.merge = merge

    def current_version(self) -> int | None:
        versions = committed_versions(self.spark, self.root)
        return versions[-1] if versions else None

    def read(self) -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(version_path(self.root, v))

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Merge ``rows`` into the table as a new version; returns it read back."""
        current = self.read()
        combined = rows if current is None else current.unionByName(rows.select(*current.columns))
        merged = self.merge(combined)
        v = (self.current_version() or 0) + 1
        merged.write.mode("overwrite").parquet(version_path(self.root, v))
        return self.spark.read.parquet(version_path(self.root, v))
