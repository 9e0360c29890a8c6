"""Structured Streaming jobs: continuous ingest, live totals and edits.

Every job keeps a checkpoint, so a stopped job resumes where it stopped.
Sinks are written with ``foreachBatch`` and keyed by the micro-batch id:
when Spark replays a batch after a failure it gets the same id and the
same rows, and the sink overwrites exactly what the failed attempt wrote.
Together with the checkpoint this gives exactly-once results whatever the
batch boundaries, stops and restarts.

Results that combine batches are merged with operators that are
idempotent and order-insensitive (latest version wins, sums of per-batch
partials, winning edits), so the final table equals the batch job's over
the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.functions import cents, from_cents, key_date
from cardflow.operators import cleaning, updates, upserts
from cardflow.operators.history import day_end
from cardflow.plans.inputs import CardInputs
from cardflow.session import shared_dir, tune
from cardflow.sources import feeds
from cardflow.sources.keyed_table import committed_versions, version_path

# Days of grace after the purchase day before a row counts as late.
GRACE_DAYS = 2


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, with a declared
    schema; ``file_glob`` restricts the stream to matching file names."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


# Most files of a table that one batch takes, so that no batch reads a large table whole.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """One stored table of a data folder, read as a stream.

    The table may be one file or a folder of files. A file source needs a
    folder or a pattern, so the path is a pattern that only this table meets.
    """
    tune(spark)
    return read_stream(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]", schema, max_files_per_trigger=FILES_PER_BATCH)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def run_stream(stream: DataFrame, sink, checkpoint: str, available_now: bool = True,
         output_mode: str = "append"):
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch folders under ``root`` as one table, without the batch id."""
    empty = spark.createDataFrame([], schema)
    if not committed_any(spark, root):
        return empty
    return spark.read.parquet(root).select(*empty.columns)


def committed_any(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def latest_result(spark: SparkSession, root: str) -> DataFrame | None:
    versions = committed_versions(spark, root)
    return spark.read.parquet(version_path(root, versions[-1])) if versions else None


# Transactions -------------------------------------------------------------

def ingest_transactions(spark: SparkSession, raw_stream: DataFrame, root: str,
                        available_now: bool = True) -> DataFrame:
    """Merge landing transactions into the current table, batch by batch.

    Each batch writes the latest version of its own rows per id to
    ``<root>/changes/batch_id=<n>`` and its rows without an id to
    ``<root>/quarantine``, so writing costs the size of the batch, not of
    the table. The current table is the latest version per id over the
    compacted base and the change sets after it (see
    :func:`current_transactions` and :func:`compact_transactions`).
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        clean = cleaning.clean_transactions(batch).persist()
        upserts.transactions_without_id(clean).write.mode("overwrite").parquet(
            batch_path(f"{root}/quarantine", batch_id))
        upserts.latest_transactions(clean.where(F.col("TRANSACTION_ID").isNotNull())).write.mode(
            "overwrite").parquet(batch_path(f"{root}/changes", batch_id))
        clean.unpersist()

    run_stream(raw_stream, sink, f"{root}/_checkpoint", available_now)
    return current_transactions(spark, root)


_CHANGES = "batch_id="
_BASE = "upto="


def current_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The current transaction table: latest version per id over the last
    committed base and every change set written after it."""
    columns = [f.name for f in schemas.CLEAN_TRANSACTION.fields]
    bases = committed_versions(spark, f"{root}/base", _BASE)
    upto = bases[-1] if bases else -1
    parts = []
    if bases:
        parts.append(spark.read.parquet(f"{root}/base/{_BASE}{upto:06d}").select(*columns))
    if committed_versions(spark, f"{root}/changes", _CHANGES):
        changes = spark.read.parquet(f"{root}/changes")
        parts.append(changes.where(F.col("batch_id") > F.lit(upto)).select(*columns))
    if not parts:
        return spark.createDataFrame([], schemas.CLEAN_TRANSACTION)
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return upserts.latest_transactions(merged)


def compact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Fold the change sets into a new base, ``<root>/base/upto=<n>``.

    Readers switch to the new base only once its write has committed, so
    compaction can run beside the stream; it is idempotent.
    """
    batches = committed_versions(spark, f"{root}/changes", _CHANGES)
    bases = committed_versions(spark, f"{root}/base", _BASE)
    if not batches or (bases and bases[-1] >= batches[-1]):
        return current_transactions(spark, root)
    target = f"{root}/base/{_BASE}{batches[-1]:06d}"
    # Changes newer than the last batch seen here stay in the change sets.
    columns = [f.name for f in schemas.CLEAN_TRANSACTION.fields]
    parts = [spark.read.parquet(f"{root}/changes").where(
        (F.col("batch_id") > F.lit(bases[-1] if bases else -1)) & (F.col("batch_id") <= F.lit(batches[-1]))
    ).select(*columns)]
    if bases:
        parts.append(spark.read.parquet(f"{root}/base/{_BASE}{bases[-1]:06d}").select(*columns))
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    upserts.latest_transactions(merged).write.mode("overwrite").parquet(target)
    return current_transactions(spark, root)


def incremental_transaction_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream a data folder's landed transactions into the current table."""
    root = root or shared_dir(spark, "transaction_stream")
    stream = table_stream(spark, data_dir, "card_transactions", schemas.RAW_TRANSACTION)
    return ingest_transactions(spark, stream, root)


def live_type_totals(spark: SparkSession, raw_stream: DataFrame, root: str,
                     available_now: bool = True) -> DataFrame | None:
    """Keep per-type counts and values current as transactions land.

    A stateful streaming aggregation: Spark keeps one running row per type
    in the checkpointed state store, and every batch replaces the result
    table (``<root>/result``) with the complete, updated totals.
    """
    totals = cleaning.clean_transactions(raw_stream).groupBy("TRANSACTION_TYPE").agg(
        F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
        F.sum(cents("TRANSACTION_VALUE")).alias("_c"),
    ).select("TRANSACTION_TYPE", "TRANSACTION_COUNT", from_cents("_c").alias("TOTAL_VALUE"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(version_path(f"{root}/result", batch_id + 1))

    run_stream(totals, sink, f"{root}/_checkpoint", available_now, output_mode="complete")
    return latest_result(spark, f"{root}/result")


def streaming_type_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream a data folder's transactions into live per-type totals."""
    root = root or shared_dir(spark, "type_totals_stream")
    stream = table_stream(spark, data_dir, "card_transactions", schemas.RAW_TRANSACTION)
    return live_type_totals(spark, stream, root)


_DAILY_PARTIAL = "DATE date, ON_TIME_COUNT bigint, ON_TIME_CENTS bigint, ON_TIME_VALUES bigint, LATE_COUNT bigint"


def daily_totals_with_late(spark: SparkSession, raw_stream: DataFrame, root: str,
                           available_now: bool = True) -> DataFrame:
    """Daily totals as rows land, with late arrivals counted apart.

    A row is on time when it lands before midnight UTC ``GRACE_DAYS + 1``
    days after its purchase day; after that instant a day's on-time
    figures are closed and never change. Each batch writes its per-day
    partial sums to ``<root>/partials`` and its late rows to
    ``<root>/late``; the result sums the partials.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        clean = cleaning.clean_transactions(batch)
        dated = clean.withColumn("DATE", key_date("TIMEID")).where(F.col("DATE").isNotNull())
        closes = day_end(F.date_add(F.col("DATE"), GRACE_DAYS))
        marked = dated.withColumn("_on_time", F.col("RECEIVED_AT") < closes).persist()
        marked.groupBy("DATE").agg(
            F.count_if(F.col("_on_time")).alias("ON_TIME_COUNT"),
            F.sum(F.when(F.col("_on_time"), cents("TRANSACTION_VALUE"))).alias("ON_TIME_CENTS"),
            F.count(F.when(F.col("_on_time"), F.col("TRANSACTION_VALUE"))).alias("ON_TIME_VALUES"),
            F.count_if(~F.col("_on_time")).alias("LATE_COUNT"),
        ).write.mode("overwrite").parquet(batch_path(f"{root}/partials", batch_id))
        marked.where(~F.col("_on_time")).drop("_on_time").write.mode("overwrite").parquet(
            batch_path(f"{root}/late", batch_id))
        marked.unpersist()

    run_stream(raw_stream, sink, f"{root}/_checkpoint", available_now)
    partials = read_batches(spark, f"{root}/partials", _DAILY_PARTIAL)
    return partials.groupBy("DATE").agg(
        F.sum("ON_TIME_COUNT").alias("ON_TIME_COUNT"),
        F.when(F.sum("ON_TIME_VALUES") > 0, from_cents(F.sum("ON_TIME_CENTS"))).alias("ON_TIME_VALUE"),
        F.sum("LATE_COUNT").alias("LATE_COUNT"),
    )


def streaming_daily_totals_late(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream a data folder's transactions into daily totals with late rows apart."""
    root = root or shared_dir(spark, "daily_totals_stream")
    stream = table_stream(spark, data_dir, "card_transactions", schemas.RAW_TRANSACTION)
    return daily_totals_with_late(spark, stream, root)


# Customer edits -----------------------------------------------------------

def apply_edit_stream(spark: SparkSession, current: DataFrame, edit_stream: DataFrame, root: str,
                      available_now: bool = True) -> DataFrame:
    """Apply change requests as they arrive to the stored customer table.

    The first run stores ``current`` in ``<root>/start``; later runs start
    from that copy, whatever has been delivered since. Each batch stores its
    edits in ``<root>/edits`` and recomputes only the customers they touch,
    from all edits of those customers so far (the last compacted winners, see
    :func:`compact_edits`, plus later edits). It writes their rows to
    ``<root>/customers`` and the edits not applied to them to
    ``<root>/rejected``, both under the batch id. As every such row is
    rebuilt from all edits so far, an edit that arrives after a
    higher-numbered one never overrides it. :func:`edited_customers` and
    :func:`rejected_edits` read the latest rows of each customer.
    """
    start = _starting_customers(spark, current, root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        edits = batch.select(*updates.EDIT_COLUMNS)
        edits.write.mode("overwrite").parquet(batch_path(f"{root}/edits", batch_id))
        touched = spark.read.parquet(batch_path(f"{root}/edits", batch_id)).select("SSN").distinct()
        slices = [r[0] for r in touched.select(_slice()).distinct().collect()]  # at most START_SLICES numbers
        customers = start.where(F.col("slice").isin(slices)).drop("slice") \
            .join(touched.select(F.col("SSN").try_cast("int").alias("SSN")), "SSN", "left_semi")
        so_far = _edits_up_to(spark, root, batch_id).join(touched, "SSN", "left_semi")
        updates.edit_rejections(customers, so_far).write.mode("overwrite").parquet(batch_path(f"{root}/rejected", batch_id))
        updates.update_customers(customers, so_far).write.mode("overwrite").parquet(batch_path(f"{root}/customers", batch_id))

    run_stream(edit_stream, sink, f"{root}/_checkpoint", available_now)
    return edited_customers(spark, start.drop("slice"), root)


# The starting customers are stored in this many folders by SSN, so that a
# batch opens only those of the customers it touches.
START_SLICES = 32


def _slice() -> F.Column:
    return F.pmod(F.xxhash64(F.col("SSN").cast("bigint")), F.lit(START_SLICES)).cast("int").alias("slice")


def _starting_customers(spark: SparkSession, current: DataFrame, root: str) -> DataFrame:
    """The customers that the first run found, with their storage slice."""
    if not committed_versions(spark, f"{root}/start"):
        current.select("*", _slice()).repartition("slice").write.mode("overwrite") \
            .option("partitionOverwriteMode", "static").partitionBy("slice").parquet(version_path(f"{root}/start", 1))
    return spark.read.parquet(version_path(f"{root}/start", 1)).select(*current.columns, "slice")


def rejected_edits(spark: SparkSession, root: str) -> DataFrame:
    """Every stored edit that changes no customer, with the reason, as of the last batch.

    A batch lists anew all rejected edits of the SSNs it touches.
    """
    stored = spark.read.parquet(f"{root}/rejected")
    last = stored.groupBy("SSN").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(last, ["SSN", "batch_id"], "left_semi").drop("batch_id")


def _edits_up_to(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Edits stored up to ``batch_id``: the last compacted winners plus the
    raw edits of later batches."""
    bases = [b for b in committed_versions(spark, f"{root}/edit_base", _BASE) if b < batch_id]
    upto = bases[-1] if bases else -1
    later = spark.read.parquet(f"{root}/edits").where(
        (F.col("batch_id") > F.lit(upto)) & (F.col("batch_id") <= F.lit(batch_id))).select(*updates.EDIT_COLUMNS)
    if not bases:
        return later
    return spark.read.parquet(f"{root}/edit_base/{_BASE}{upto:06d}").select(*updates.EDIT_COLUMNS).unionByName(later)


def compact_edits(spark: SparkSession, current: DataFrame, root: str) -> None:
    """Fold the stored edits into the winning edit per (SSN, field), as
    ``<root>/edit_base/upto=<n>``.

    Winning is associative, so later batches rebuild customers from these
    winners plus their own edits with the same result, while reading far
    fewer rows. Idempotent; runs beside the stream.
    """
    batches = committed_versions(spark, f"{root}/edits", _CHANGES)
    bases = committed_versions(spark, f"{root}/edit_base", _BASE)
    if not batches or (bases and bases[-1] >= batches[-1]):
        return
    last = batches[-1]
    winners = updates.winning_edits(current, _edits_up_to(spark, root, last)).select(*updates.EDIT_COLUMNS)
    winners.write.mode("overwrite").parquet(f"{root}/edit_base/{_BASE}{last:06d}")


def edited_customers(spark: SparkSession, current: DataFrame, root: str) -> DataFrame:
    """The customer table after every stored batch of edits: per SSN, the
    row rewritten by the latest batch, else the starting row."""
    columns = current.columns
    start = current.select(*columns, F.lit(-1).cast("bigint").alias("_batch"))
    if committed_versions(spark, f"{root}/customers", _CHANGES):
        rewritten = spark.read.parquet(f"{root}/customers").select(
            *columns, F.col("batch_id").cast("bigint").alias("_batch"))
        start = start.unionByName(rewritten)
    latest = start.groupBy("SSN").agg(F.max_by(F.struct(*columns), "_batch").alias("_row"))
    return latest.select("_row.*")


def streaming_edit_apply(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream a data folder's change requests into the customer table."""
    root = root or shared_dir(spark, "edit_stream")
    inputs = CardInputs(spark, data_dir)
    start = inputs.current_customers
    stream = table_stream(spark, data_dir, "customer_edits", schemas.CUSTOMER_EDIT)
    return apply_edit_stream(spark, start, stream, root)


# Landing feed -------------------------------------------------------------

def ingest_feed_stream(spark: SparkSession, line_stream: DataFrame, root: str, feed: str = "transaction",
                       available_now: bool = True) -> DataFrame:
    """Parse landing lines as they arrive; good records to ``<root>/good``,
    bad lines to ``<root>/quarantine``, each (file, line) once.

    Lines seen before (a file delivered twice) are dropped by Spark's
    streaming deduplication, whose state of seen (file, line) keys lives in
    the checkpoint, so the check costs a state lookup per new line rather
    than a read of everything stored. A replayed batch sees the state as it
    was before that batch and rewrites its own output unchanged.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = feeds.classify_lines(batch, feed).persist()
        feeds.good_records(classified, feed).write.mode("overwrite").parquet(
            batch_path(f"{root}/good", batch_id))
        classified.where(F.col("REASON").isNotNull()).select(
            F.lit(feed).alias("FEED"), "FILE_NAME", "LINE_NO", "LINE", "REASON"
        ).write.mode("overwrite").parquet(batch_path(f"{root}/quarantine", batch_id))
        classified.unpersist()

    new_lines = line_stream.where(F.col("feed") == F.lit(feed)).dropDuplicates(["file_name", "line_no"])
    run_stream(new_lines, sink, f"{root}/_checkpoint", available_now)
    good_schema = "FILE_NAME string, LINE_NO bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in feeds.FEED_SCHEMAS[feed].fields)
    return read_batches(spark, f"{root}/good", good_schema)


def streaming_feed_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream a data folder's transaction landing lines into parsed records."""
    root = root or shared_dir(spark, "feed_stream")
    stream = table_stream(spark, data_dir, "feed_lines", schemas.FEED_LINE)
    return ingest_feed_stream(spark, stream, root)
