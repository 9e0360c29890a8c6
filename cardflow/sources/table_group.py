"""Keyed tables that change together, by one commit.

A table is a stack of layers. A layer replaces every row of the keys it
names and brings their new rows, so a change costs as much as the rows it
touches, not as the table. New layers are invisible until one commit record
names them for all tables at once: a job that stops before its commit leaves
every table as it was. Readers take the last complete record. A table with
``MOST_LAYERS`` layers is folded into one.

One writer at a time may change a group. Replaced layers stay on disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.sources.keyed_table import committed_versions, version_path

#: Layers from which a table is folded into one before the next change.
MOST_LAYERS = 8
RECORD = "TABLE_NAME string, POSITION int, PATH string, ROW_COUNT long"


class TableGroup:
    """Tables below ``root``; ``keys`` names each table's key columns.

    A key may have many rows: they are then replaced as a unit.
    """

    def __init__(self, spark: SparkSession, root: str, keys: dict[str, list[str]]):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), keys
        self._pending: dict[str, tuple[list[str], int]] = {}

    def _record(self) -> dict[str, tuple[list[str], int]]:
        """Layers, oldest first, and row count of every table at the last commit."""
        versions = committed_versions(self.spark, f"{self.root}/commits")
        if not versions:
            return {}
        rows = self.spark.read.schema(RECORD).parquet(version_path(f"{self.root}/commits", versions[-1])).collect()
        return {name: ([r.PATH for r in sorted(rows, key=lambda r: r.POSITION) if r.TABLE_NAME == name],
                       next(r.ROW_COUNT for r in rows if r.TABLE_NAME == name)) for name in {r.TABLE_NAME for r in rows}}

    def exists(self, name: str) -> bool:
        return name in self._record()

    def row_count(self, name: str) -> int:
        """Rows of the table at the last commit, from the record alone."""
        return self._record()[name][1]

    def read(self, name: str) -> DataFrame:
        """The table at the last commit."""
        return self._merged(name, self._record()[name][0])

    def _merged(self, name: str, layers: list[str]) -> DataFrame:
        table = self.spark.read.parquet(f"{layers[0]}/rows")
        for layer in layers[1:]:
            replaced = self.spark.read.parquet(f"{layer}/keys")
            table = table.join(replaced, self.keys[name], "left_anti").select(*table.columns) \
                .unionByName(self.spark.read.parquet(f"{layer}/rows"))
        return table

    def replace(self, name: str, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Prepare a layer in which ``rows`` replace all rows of ``keys`` (by default those of ``rows``).

        Nothing changes for readers before :meth:`commit`.
        """
        layers, count = self._record().get(name, ([], 0))
        if len(layers) >= MOST_LAYERS:
            whole = f"{self.root}/{name}/{uuid.uuid4().hex}"
            self._merged(name, layers).write.parquet(f"{whole}/rows")
            layers = [whole]
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{path}/rows")
        rows = self.spark.read.parquet(f"{path}/rows")
        (rows if keys is None else keys).select(*self.keys[name]).distinct().write.parquet(f"{path}/keys")
        keys = self.spark.read.parquet(f"{path}/keys")
        gone = self._merged(name, layers).join(keys, self.keys[name], "left_semi").count() if layers else 0
        self._pending[name] = ([*layers, path], count - gone + rows.count())

    def upsert(self, name: str, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> tuple[int, int]:
        """Prepare the rows that ``rows`` add to or change in a table with one row for each key.

        ``merge(stored, rows)`` gets the stored rows of the same keys and
        returns one row for each key. Keys are not null. Returns the number
        of new keys and of keys whose row differs from the stored one in any
        column; if there are none, the table stays as it is.
        """
        keys, columns = self.keys[name], rows.columns
        work = f"{self.root}/{name}/{uuid.uuid4().hex}"
        stored = self.read(name).select(*columns) if self.exists(name) else self.spark.createDataFrame([], rows.schema)
        stored.join(rows.select(*keys).distinct(), keys, "left_semi").select(*columns).write.parquet(f"{work}/before")
        before = self.spark.read.schema(rows.schema).parquet(f"{work}/before")
        was = before.select(*keys, F.struct(*columns).alias("_was"))
        merge(before, rows).select(*columns).join(was, keys, "left") \
            .where(F.col("_was").isNull() | ~F.struct(*columns).eqNullSafe(F.col("_was"))) \
            .select(*columns, F.col("_was").isNull().alias("_new")).write.parquet(f"{work}/changed")
        changed = self.spark.read.parquet(f"{work}/changed")
        added, updated = changed.agg(F.count_if("_new"), F.count_if(~F.col("_new"))).first()
        if added or updated or not self.exists(name):
            self.replace(name, changed.drop("_new"))
        return added, updated

    def commit(self) -> None:
        """Make all prepared layers current at once; without any, nothing is written."""
        if not self._pending:
            return
        tables = self._record() | self._pending
        rows = [(name, i, path, count) for name, (layers, count) in tables.items() for i, path in enumerate(layers)]
        versions = committed_versions(self.spark, f"{self.root}/commits")
        path = version_path(f"{self.root}/commits", versions[-1] + 1 if versions else 1)
        self.spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("overwrite").parquet(path)
        self._pending = {}
