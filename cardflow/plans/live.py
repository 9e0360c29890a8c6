"""Jobs over the stored transaction table: compaction of change sets and live reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.functions import cents, from_cents
from cardflow.operators import cleaning, upserts
from cardflow.operators.quality import broadcast_if_small
from cardflow.plans.inputs import CardInputs
from cardflow.session import shared_dir
from cardflow.sources.keyed_table import KeyedTable, committed_versions, version_path
from cardflow.streaming.jobs import batch_path, read_batches, run_stream, table_stream
from cardflow.streaming.versions import version_changes

# Reports kept current, with the key of each as text.
REPORT_KEYS = {
    "month": "substring(TIMEID, 1, 6)",
    "type": "TRANSACTION_TYPE",
    "branch": "CAST(BRANCH_CODE AS STRING)",
    "customer": "CAST(CUST_SSN AS STRING)",
}
REPORTED = ["TIMEID", "TRANSACTION_TYPE", "BRANCH_CODE", "CUST_SSN", "TRANSACTION_VALUE"]

# Up to this many transaction ids are sent to every executor rather than shuffling the table to them.
FEW_IDS = 4_000_000

FOLD_REPORT = ("FOLDED_YEAR int, CHANGE_SETS long, CHANGE_ROWS long, ADDED long, REPLACED long, "
               "BASE_ROWS long, BASE_VALUE double")


def transaction_compaction(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fold monthly change sets into the transaction table year by year, and report each fold.

    A change set holds the latest version of every id that landed in one UTC
    month, under ``<root>/changes``. A compaction merges a year's sets into a
    new version of the base, ``<root>/base``; readers keep the old version
    until the new one is complete. Only ids that landed in several change
    sets are shuffled for it. Its row in ``<root>/report`` is written
    last, so a restarted run repeats only the year that was stopped, and
    folding that year again changes nothing.
    """
    root = root or shared_dir(spark, "transaction_compaction")
    landed = CardInputs(spark, data_dir).transactions.where(F.col("TRANSACTION_ID").isNotNull()) \
        .withColumns({"Y": F.year("RECEIVED_AT"), "M": F.month("RECEIVED_AT")})
    packed = F.max(F.struct(*upserts.TRANSACTION_ORDER, *[c for c in landed.columns if c not in upserts.TRANSACTION_ORDER]))
    landed.groupBy("TRANSACTION_ID", "Y", "M").agg(packed.alias("_row")).select("_row.*") \
        .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("Y", "M").parquet(f"{root}/changes")
    changes, year_of = spark.read.parquet(f"{root}/changes"), F.col("Y")
    # Ids in one change set only need no merging: they pass from set to base without a shuffle.
    ids = changes.groupBy("TRANSACTION_ID").agg(F.min("Y").alias("_first"), F.count("*").alias("_sets"))
    again = ids.where("_sets > 1").select("TRANSACTION_ID", "_first").checkpoint()
    landings = changes.select("TRANSACTION_ID", "Y").join(broadcast_if_small(again, FEW_IDS), "TRANSACTION_ID").distinct().checkpoint()
    replaced = {r.Y: r["count"] for r in landings.where("Y > _first").groupBy("Y").count().collect()}
    again_per_year = {r.Y: r["count"] for r in landings.groupBy("Y").count().collect()}
    sets = changes.groupBy("Y", "M").agg(F.count("*").alias("n")).groupBy("Y").agg(F.count("*").alias("sets"), F.sum("n").alias("rows"))
    once = changes.select("TRANSACTION_ID", "Y").join(broadcast_if_small(again.select("TRANSACTION_ID"), FEW_IDS), "TRANSACTION_ID", "left_anti")
    once_per_year = {r.Y: r["count"] for r in once.groupBy("Y").count().collect()}
    base, reports = f"{root}/base", KeyedTable(spark, f"{root}/report", _last_report)
    done = {r.FOLDED_YEAR for r in _read_reports(reports).collect()}
    for year, count, rows in sorted(map(tuple, sets.collect())):
        if year in done:
            continue
        merge = landings.where(year_of == year).select("TRANSACTION_ID")
        now = _fold(spark, base, year, changes.where(year_of == year), broadcast_if_small(merge, FEW_IDS)) \
            .agg(F.count(F.lit(1)).alias("n"), F.sum(cents("TRANSACTION_VALUE")).alias("c")).first()
        known = replaced.get(year, 0)
        added = once_per_year.get(year, 0) + again_per_year.get(year, 0) - known
        row = (year, count, rows, added, known, now.n, None if now.c is None else now.c / 100)
        reports.upsert(spark.createDataFrame([row], FOLD_REPORT))
    return _read_reports(reports)


def _fold(spark: SparkSession, base: str, year: int, changes: DataFrame, merge: DataFrame) -> DataFrame:
    """The base after ``year``, stored as the version of that number.

    Only ids in ``merge`` have several versions among the changes and the
    earlier base. A version that a stopped run completed stays as it is.
    """
    versions = committed_versions(spark, base)
    if year not in versions:
        columns = [f.name for f in schemas.CLEAN_TRANSACTION.fields]
        rows = changes.select(*columns)
        if earlier := [v for v in versions if v < year]:
            rows = spark.read.parquet(version_path(base, earlier[-1])).select(*columns).union(rows)
        merged = upserts.latest_transactions(rows.join(merge, "TRANSACTION_ID", "left_semi").select(*columns))
        rows.join(merge, "TRANSACTION_ID", "left_anti").select(*columns).union(merged).write.mode("overwrite").parquet(version_path(base, year))
    return spark.read.parquet(version_path(base, year))


def _last_report(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["FOLDED_YEAR"])


def _read_reports(reports: KeyedTable) -> DataFrame:
    stored = reports.read()
    return reports.spark.createDataFrame([], FOLD_REPORT) if stored is None else stored


def _report_differences(changes: DataFrame) -> DataFrame:
    """What each report and key gains and loses by signed transactions: counts, cents and amounts."""
    pairs = F.array(*[F.struct(F.lit(name).alias("REPORT"), F.expr(key).alias("GROUP_KEY")) for name, key in REPORT_KEYS.items()])
    rows = changes.select("SIGN", F.explode(pairs).alias("g"), cents("TRANSACTION_VALUE").alias("c")).where(F.col("g.GROUP_KEY").isNotNull())
    return rows.groupBy("g.REPORT", "g.GROUP_KEY").agg(
        F.sum("SIGN").alias("n"), F.coalesce(F.sum(F.col("SIGN") * F.col("c")), F.lit(0)).alias("c"),
        F.coalesce(F.sum(F.when(F.col("c").isNotNull(), F.col("SIGN"))), F.lit(0)).alias("v"))


def refresh_reports(spark: SparkSession, raw_stream: DataFrame, root: str) -> DataFrame:
    """Keep counts and values by month, type, branch and customer current as transactions land.

    The stream's checkpointed state holds the current version of every
    transaction, so a batch costs as much as its own rows, however long the
    history. Each batch stores what the reports lose by the versions it
    replaces and gain by the new ones; the reports are the sums of these
    differences. A replayed batch starts from the same state and overwrites
    its own files, so it adds nothing twice.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        _report_differences(batch).write.mode("overwrite").parquet(batch_path(f"{root}/differences", batch_id))

    run_stream(version_changes(cleaning.clean_transactions(raw_stream), REPORTED), sink, f"{root}/_checkpoint")
    totals = read_batches(spark, f"{root}/differences", "REPORT string, GROUP_KEY string, n long, c long, v long") \
        .groupBy("REPORT", "GROUP_KEY").agg(*[F.sum(c).alias(c) for c in "ncv"]).where("n > 0")
    return totals.select("REPORT", "GROUP_KEY", F.col("n").alias("TRANSACTION_COUNT"),
                         F.when(F.col("v") > 0, from_cents("c")).alias("TOTAL_VALUE"))


def live_report_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream a data folder's transactions into the live spend reports."""
    stream = table_stream(spark, data_dir, "card_transactions", schemas.RAW_TRANSACTION)
    return refresh_reports(spark, stream, root or shared_dir(spark, "live_reports"))
