"""Bringing stored tables up to date from landed feeds and delivered files.

Both jobs change several tables and make the changes current by one commit,
so a stopped run leaves all of them as they were, and running the same input
again changes none.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions import cents, from_cents, to_int
from cardflow.operators import cleaning, upserts
from cardflow.operators.snapshots import current_branches, current_customers, latest_per_key
from cardflow.plans.inputs import CardInputs
from cardflow.session import shared_dir
from cardflow.sources import feeds
from cardflow.sources.table_group import TableGroup

QUARANTINE = "QUARANTINE"


@dataclass(frozen=True)
class FeedTable:
    """How accepted records of a feed enter their stored table."""

    table: str
    key: str
    clean: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame, DataFrame], DataFrame]


def _last_sent(records: DataFrame) -> DataFrame:
    """Of several feed records of one transaction, the last by file and line."""
    last = latest_per_key(records, "TRANSACTION_ID", ["FILE_NAME", "LINE_NO"])
    return cleaning.clean_transactions(last.withColumn("RECEIVED_AT", F.lit(None).cast("timestamp")))


FEED_TABLES = {
    "customer": FeedTable("CUSTOMER", "SSN", cleaning.clean_customers, lambda old, new: current_customers(old.unionByName(new))),
    "branch": FeedTable("BRANCH", "BRANCH_CODE", cleaning.clean_branches, lambda old, new: current_branches(old.unionByName(new))),
    "transaction": FeedTable("TRANSACTION", "TRANSACTION_ID", _last_sent, lambda old, new: new),
}
FEED_REPORT = "FEED string, LINES long, REJECTED long, NO_KEY long, INSERTED long, UPDATED long, STORED_ROWS long"


def warehouse(spark: SparkSession, root: str) -> TableGroup:
    """The stored customer, branch and transaction tables below ``root``, and the lines they rejected."""
    keys = {t.table: [t.key] for t in FEED_TABLES.values()}
    return TableGroup(spark, root, keys | {QUARANTINE: ["FEED", "FILE_NAME", "LINE_NO"]})


def start_warehouse(tables: TableGroup, inputs: CardInputs) -> None:
    """Fill the tables with the current customers, branches and transactions, unless they exist."""
    start = {"CUSTOMER": inputs.current_customers, "BRANCH": inputs.current_branches,
             "TRANSACTION": upserts.latest_transactions(inputs.transactions)}
    if not all(tables.exists(name) for name in start):
        for name, rows in start.items():
            tables.replace(name, rows)
        tables.commit()


def update_from_feeds(tables: TableGroup, feed_lines: DataFrame) -> DataFrame:
    """Merge the accepted records of all feeds into their tables and account for every line.

    A customer or branch keeps its latest update, whether stored or new; a
    transaction in the feed replaces the stored one. Rejected lines, and
    records without a key, go to the quarantine with a reason.
    """
    spark, report, rejected = feed_lines.sparkSession, [], None
    work = f"{tables.root}/parsed/{uuid.uuid4().hex}"
    for feed, target in FEED_TABLES.items():
        no_key = to_int(F.col(f"REC.{target.key}")).isNull() if feed != "transaction" else F.col(f"REC.{target.key}").isNull()
        feeds.classify_lines(feed_lines, feed).withColumn("REASON", F.coalesce("REASON", F.when(no_key, F.lit("no key")))) \
            .write.parquet(f"{work}/{feed}")
        lines = spark.read.parquet(f"{work}/{feed}")
        unkeyed = F.coalesce(F.col("REASON") == "no key", F.lit(False))
        count = lines.agg(F.count(F.lit(1)), F.count_if(F.col("REASON").isNotNull() & ~unkeyed), F.count_if(unkeyed)).first()
        added, updated = tables.upsert(target.table, target.clean(feeds.good_records(lines, feed)), target.merge)
        report.append((feed, *count, added, updated))
        bad = lines.where(F.col("REASON").isNotNull()).select(F.lit(feed).alias("FEED"), "FILE_NAME", "LINE_NO", "LINE", "REASON")
        rejected = bad if rejected is None else rejected.unionByName(bad)
    tables.upsert(QUARANTINE, rejected, lambda old, new: new)
    tables.commit()
    return spark.createDataFrame([(*row, tables.row_count(FEED_TABLES[row[0]].table)) for row in report], FEED_REPORT)


def warehouse_feed_update(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the stored tables up to date from the landed JSON lines; one row for each feed."""
    inputs, tables = CardInputs(spark, data_dir), warehouse(spark, root or shared_dir(spark, "warehouse"))
    start_warehouse(tables, inputs)
    return update_from_feeds(tables, inputs.feed_lines)


# Tables of delivered files. All rows of a file are replaced together.
DELIVERED, DELIVERIES, INCOMPLETE = "TRANSACTION_LINE", "DELIVERY", "INCOMPLETE_DELIVERY"


def delivered_files(spark: SparkSession, root: str) -> TableGroup:
    """The stored lines of delivered transaction files, rejected lines, incomplete deliveries and the delivery report."""
    return TableGroup(spark, root, {name: ["FILE_NAME"] for name in (DELIVERED, QUARANTINE, DELIVERIES, INCOMPLETE)})


def _places(deliveries: DataFrame) -> DataFrame:
    """Every delivery's place among those of its file, its status and the complete delivery before it."""
    order = ["delivered_at", "delivery_id"]
    complete = F.coalesce(F.col("line_count") == F.greatest(F.size("lines"), F.lit(0)), F.lit(False))
    narrow = deliveries.select("delivery_id", "file_name", "delivered_at", complete.alias("complete"))
    in_file = Window.partitionBy("file_name").orderBy(*order)
    whole_id = F.when(F.col("complete"), F.col("delivery_id"))
    last = F.last(whole_id, ignorenulls=True)
    status = F.when(~F.col("complete"), "incomplete").when(F.col("delivery_id") == F.col("_last"), "stored").otherwise("replaced")
    return narrow.withColumns({
        "ATTEMPT": F.row_number().over(in_file),
        "_before": last.over(in_file.rowsBetween(Window.unboundedPreceding, -1)),
        "_last": last.over(in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    }).select("delivery_id", "ATTEMPT", status.alias("STATUS"), F.when(F.col("complete"), F.col("_before")).alias("_before"))


def _changed_lines(deliveries: DataFrame, places: DataFrame) -> DataFrame:
    """Line positions that differ from the file's complete delivery before; a null entry is an empty line."""
    text = F.transform(F.coalesce("lines", F.array().cast("array<string>")), lambda line: F.coalesce(line, F.lit("")))
    new = deliveries.select("delivery_id", text.alias("new"))
    old = deliveries.select(F.col("delivery_id").alias("_before"), text.alias("old"))
    pairs = places.select("delivery_id", "_before").join(old, "_before").join(new, "delivery_id")
    differ = F.filter(F.arrays_zip("old", "new"), lambda p: ~p["old"].eqNullSafe(p["new"]))
    return pairs.select("delivery_id", F.size(differ).cast("bigint").alias("CHANGED_LINES"))


def load_deliveries(tables: TableGroup, deliveries: DataFrame) -> DataFrame:
    """Store the good lines of each file's last complete delivery, and report every delivery.

    Only files with a delivery that the report does not know yet are worked
    on. All their rows are replaced as a unit: stored lines, rejected lines
    with a reason, incomplete deliveries as they came, and the report.
    """
    spark = deliveries.sparkSession
    work = f"{tables.root}/parsed/{uuid.uuid4().hex}"
    known = tables.exists(DELIVERIES)
    new = deliveries.join(tables.read(DELIVERIES).select(F.col("DELIVERY_ID").alias("delivery_id")), "delivery_id", "left_anti") if known else deliveries
    new.select(F.col("file_name").alias("FILE_NAME")).distinct().write.parquet(f"{work}/files")
    files = spark.read.parquet(f"{work}/files")
    if known and files.isEmpty():
        return tables.read(DELIVERIES)

    touched = deliveries.join(files, deliveries["file_name"] == files["FILE_NAME"], "left_semi")
    _places(touched).write.parquet(f"{work}/places")
    places = spark.read.parquet(f"{work}/places")
    lines = touched.select("delivery_id", "file_name", F.posexplode("lines").alias("_place", "_text")).select(
        "delivery_id", "file_name", (F.col("_place") + 1).cast("bigint").alias("line_no"), F.coalesce("_text", F.lit("")).alias("line"))
    feeds.parse_lines(lines, "transaction").join(places.select("delivery_id", "STATUS"), "delivery_id").write.parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")

    good, stored = F.col("REASON").isNull(), F.col("STATUS") == "stored"
    counts = lines.groupBy("delivery_id").agg(F.count_if(good).alias("good"), F.count_if(~good).alias("bad"),
                                              F.sum(F.when(good & stored, cents("REC.TRANSACTION_VALUE"))).alias("value"))
    report = touched.select("delivery_id", "file_name").join(places, "delivery_id").join(counts, "delivery_id", "left") \
        .join(_changed_lines(touched, places), "delivery_id", "left").select(
            F.col("delivery_id").alias("DELIVERY_ID"), F.col("file_name").alias("FILE_NAME"), "ATTEMPT", "STATUS",
            F.coalesce("good", F.lit(0)).alias("GOOD_LINES"), F.coalesce("bad", F.lit(0)).alias("BAD_LINES"),
            "CHANGED_LINES", from_cents("value").alias("STORED_VALUE"))
    kept = lines.where(stored).withColumnRenamed("delivery_id", "DELIVERY_ID")
    records = kept.where(good).select("DELIVERY_ID", "FILE_NAME", "LINE_NO", "REC.*").drop("_corrupt_line")
    incomplete = touched.join(places.where("STATUS = 'incomplete'"), "delivery_id", "left_semi").withColumnsRenamed(
        {c: c.upper() for c in touched.columns})
    tables.replace(DELIVERED, records, files)
    tables.replace(QUARANTINE, kept.where(~good).select("DELIVERY_ID", "FILE_NAME", "LINE_NO", "LINE", "REASON"), files)
    tables.replace(INCOMPLETE, incomplete, files)
    tables.replace(DELIVERIES, report, files)
    tables.commit()
    return tables.read(DELIVERIES)


def landing_delivery_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the delivered transaction files of a data folder; one row for each delivery."""
    tables = delivered_files(spark, root or shared_dir(spark, "deliveries"))
    return load_deliveries(tables, CardInputs(spark, data_dir).raw("feed_deliveries"))
