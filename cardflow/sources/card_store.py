"""Stored transactions laid out for questions about one card or one month.

Rows are clustered along a Z-order curve over card and day: each file holds a
narrow range of both, so a card, a month or a card's month lies in few files.
A list of the files with their ranges is stored beside them, and a lookup
opens only files whose ranges fit. Bloom filters on the card let Parquet skip
what is left. A version becomes current when its file list is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators.cleaning import in_month, month_key_range
from cardflow.sources.keyed_table import committed_versions, version_path

#: Bits of each side of the curve: 64 ranges of cards by 64 ranges of days.
BITS = 6
#: Rows that the ranges are estimated from; they only balance the layout.
SAMPLE_ROWS = 20_000
#: Files of a small table, and rows of a file in a large one.
LEAST_FILES, FILE_ROWS = 256, 2_000_000


def _range_of(column: str, bounds: list) -> Column:
    """Number of sorted ``bounds`` up to the value, by a search tree; nulls are in range 0."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(column) >= F.lit(bounds[middle]), search(middle + 1, high)).otherwise(search(low, middle))
    return search(0, len(bounds))


def _bounds(values: list) -> list:
    """At most 2 ** BITS - 1 values that split ``values`` evenly; a frequent value stays in one range."""
    values, parts = sorted(v for v in values if v is not None), 1 << BITS
    return sorted({values[len(values) * i // parts] for i in range(1, parts)}) if values else []


def z_order(tx: DataFrame) -> Column:
    """Place of each row on a Z-order curve over ranges of cards and days."""
    sample = tx.select("CUST_CC_NO", "TIMEID").orderBy(F.xxhash64("TRANSACTION_ID")).limit(SAMPLE_ROWS).collect()
    card, day = (_range_of(c, _bounds([r[c] for r in sample])) for c in ("CUST_CC_NO", "TIMEID"))
    bits = [F.shiftleft(F.shiftright(side, i).bitwiseAND(F.lit(1)), 2 * i + j) for i in range(BITS) for j, side in enumerate((card, day))]
    return sum(bits[1:], bits[0])


class CardStore:
    """Versions of the clustered transactions below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, tx: DataFrame) -> None:
        """Store ``tx`` (clean transactions with date parts, one row for each id) as the new version."""
        versions = committed_versions(self.spark, f"{self.root}/files")
        version = versions[-1] + 1 if versions else 1
        data = version_path(f"{self.root}/data", version)
        files = max(LEAST_FILES, tx.count() // FILE_ROWS)
        tx.withColumn("_z", z_order(tx)).repartitionByRange(files, "_z", "CUST_CC_NO", "TIMEID") \
            .sortWithinPartitions("CUST_CC_NO", "TIMEID").drop("_z") \
            .write.mode("overwrite").option("parquet.bloom.filter.enabled#CUST_CC_NO", "true").parquet(data)
        ranges = [f(c).alias(f"{f.__name__}_{c}") for c in ("CUST_CC_NO", "TIMEID") for f in (F.min, F.max)]
        self.spark.read.parquet(data).groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"), *ranges) \
            .coalesce(1).write.mode("overwrite").parquet(version_path(f"{self.root}/files", version))

    def files(self) -> DataFrame:
        """The current version's files that hold rows, each with its ranges of cards and days."""
        return self.spark.read.parquet(version_path(f"{self.root}/files", committed_versions(self.spark, f"{self.root}/files")[-1]))

    def read(self) -> DataFrame:
        """All transactions of the current version."""
        return self.spark.read.parquet(version_path(f"{self.root}/data", committed_versions(self.spark, f"{self.root}/files")[-1]))

    def lookup(self, card: str | None = None, year: int | None = None, month: int | None = None) -> DataFrame:
        """Transactions of one card, of one month, or of both, from the files that can hold them."""
        files, rows = self.files(), self.read()
        if card is not None:
            files = files.where((F.col("min_CUST_CC_NO") <= card) & (F.col("max_CUST_CC_NO") >= card))
        if month is not None:
            first, last = month_key_range(year, month)
            files = files.where((F.col("min_TIMEID") <= last) & (F.col("max_TIMEID") >= first))
        found = [r.file for r in files.select("file").collect()]
        rows = self.spark.read.schema(rows.schema).parquet(*found) if found else rows.limit(0)
        if card is not None:
            rows = rows.where(F.col("CUST_CC_NO") == card)
        return rows if month is None else rows.where(in_month(year, month))

    def lookup_costs(self) -> DataFrame:
        """For every card and month: its transactions and the files that hold them."""
        rows = self.read().select("CUST_CC_NO", F.substring("TIMEID", 1, 6).alias("month"), F.col("_metadata.file_path").alias("file"))
        total = self.files().agg(F.count(F.lit(1)).alias("ALL_FILES"))

        def costs(kind: str, key: str) -> DataFrame:
            in_file = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("LOOKUP_KEY"), "file").agg(F.count(F.lit(1)).alias("n"))
            return in_file.groupBy("LOOKUP_KEY").agg(F.sum("n").alias("LINES"), F.count(F.lit(1)).alias("FILES")).select(F.lit(kind).alias("LOOKUP"), "*")

        return costs("card", "CUST_CC_NO").unionByName(costs("month", "month")).join(F.broadcast(total))
