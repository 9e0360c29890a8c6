"""Jobs that store tables: the card and loan ETL, catalog saves, appends,
keyed upserts, quarantines and the statement run.

Each job writes below a folder it is given; when called with only a data
folder it takes a fresh folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``), never local disk. Every job returns the
stored result read back, so callers see what was written, not a
recomputation.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.operators import loans as loan_ops
from cardflow.operators import approx, cleaning, forecasts, models, quality, reports, updates, upserts
from cardflow.operators.cleaning import DEFAULT_AREA_CODE
from cardflow.operators.snapshots import current_branches, current_customers
from cardflow.plans.inputs import CardInputs
from cardflow.session import shared_dir
from cardflow.sources import catalog
from cardflow.sources.card_store import CardStore
from cardflow.sources.http import fetch_json
from cardflow.sources.keyed_table import KeyedTable
from cardflow.sources.tables import read_json_lines


class LoanLoadError(RuntimeError):
    """Raised when some loan page did not load; the loan table is untouched.

    ``failed_urls`` names every failed url, in order, and ``report_path``
    holds their fetch status.
    """

    def __init__(self, failed_urls: list[str], report_path: str):
        self.failed_urls = failed_urls
        self.report_path = report_path
        super().__init__(f"{len(failed_urls)} loan pages failed to load (status in {report_path}): " + ", ".join(failed_urls))


def _counts(spark: SparkSession, names: dict[str, str], label: str, extra: dict | None = None) -> DataFrame:
    parts = []
    for table, qualified in names.items():
        cols = [F.lit(table).alias("TABLE_NAME")]
        cols += [F.lit(v).alias(k) for k, v in (extra or {}).items()]
        parts.append(spark.table(qualified).agg(F.count(F.lit(1)).alias(label)).select(*cols, label))
    return reduce(DataFrame.unionByName, parts)


def _fresh_database(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def clustered_by_day(tx: DataFrame) -> DataFrame:
    """Transactions range-partitioned and sorted by day key and id before a write.

    Each written file then covers a contiguous span of days, so readers
    filtering on ``TIMEID`` (a month, a date range) skip whole files and
    row groups by their min/max statistics. The id splits a day that is too
    large for one task.
    """
    return tx.repartitionByRange("TIMEID", "TRANSACTION_ID").sortWithinPartitions("TIMEID", "TRANSACTION_ID")


def card_tables(inputs: CardInputs) -> dict[str, DataFrame]:
    """The three clean card tables under their stored names."""
    return {
        schemas.CUSTOMER_TABLE: inputs.customers,
        schemas.BRANCH_TABLE: inputs.branches,
        schemas.TRANSACTION_TABLE: clustered_by_day(inputs.transactions),
    }


def run_card_etl(spark: SparkSession, data_dir: str, database: str, location: str | None = None,
                 area_code: str = DEFAULT_AREA_CODE, mode: str = "overwrite") -> DataFrame:
    """Read, clean and store the three card tables; rows loaded per table.

    With mode ``overwrite`` a rerun, or a rerun after a stop, leaves each
    table equal to one load.
    """
    names = catalog.save_tables(spark, card_tables(CardInputs(spark, data_dir, area_code)), database, mode, location)
    return _counts(spark, names, "ROWS_LOADED")


def run_card_etl_from_json(spark: SparkSession, paths: dict[str, str], database: str,
                           location: str | None = None, area_code: str = DEFAULT_AREA_CODE,
                           mode: str = "overwrite") -> DataFrame:
    """The card ETL over JSON Lines files, as the source system lands them.

    ``paths`` maps any of ``customer``, ``branch`` and ``transaction`` to a
    file, folder or glob; each is read with its declared raw schema (no
    inference), cleaned and stored. Transaction lines carry no arrival
    time, so their ``RECEIVED_AT`` is null. Returns rows loaded per stored
    table.
    """
    readers = {
        "customer": (schemas.RAW_CUSTOMER, lambda df: cleaning.clean_customers(df, area_code), schemas.CUSTOMER_TABLE),
        "branch": (schemas.RAW_BRANCH, cleaning.clean_branches, schemas.BRANCH_TABLE),
        "transaction": (schemas.FEED_SCHEMAS["transaction"], cleaning.clean_transactions, schemas.TRANSACTION_TABLE),
    }
    unknown = set(paths) - set(readers)
    if unknown:
        raise ValueError(f"unknown inputs: {sorted(unknown)}")
    tables = {}
    for kind, path in paths.items():
        schema, clean, name = readers[kind]
        raw = read_json_lines(spark, path, schema)
        if kind == "transaction":
            raw = raw.withColumn("RECEIVED_AT", F.lit(None).cast("timestamp"))
        tables[name] = clustered_by_day(clean(raw)) if kind == "transaction" else clean(raw)
    names = catalog.save_tables(spark, tables, database, mode, location)
    return _counts(spark, names, "ROWS_LOADED")


def card_etl_load(spark: SparkSession, data_dir: str, area_code: str = DEFAULT_AREA_CODE) -> DataFrame:
    """The card ETL into a new catalog database under the shared folder."""
    database = _fresh_database("card_system")
    return run_card_etl(spark, data_dir, database, shared_dir(spark, "card_etl"), area_code)


def save_catalog_tables(spark: SparkSession, data_dir: str, mode: str = "overwrite",
                        database: str | None = None, runs: int = 2) -> DataFrame:
    """Store the clean card tables ``runs`` times in the given mode and
    report the rows read back: equal to one load with ``overwrite``,
    ``runs`` times it with ``append``."""
    database = database or _fresh_database("card_catalog")
    location = shared_dir(spark, "catalog")
    tables = card_tables(CardInputs(spark, data_dir))
    names: dict[str, str] = {}
    for _ in range(runs):
        names = catalog.save_tables(spark, tables, database, mode, location)
    return _counts(spark, names, "ROWS_READ_BACK", {"MODE": mode}).select("TABLE_NAME", "MODE", "ROWS_READ_BACK")


def append_transactions_load(spark: SparkSession, data_dir: str, target: str | None = None,
                             runs: int = 2) -> DataFrame:
    """Append the clean transactions to a stored table ``runs`` times, as
    the source's load does; the table is created on the first run."""
    target = target or shared_dir(spark, "appended_transactions")
    clean = CardInputs(spark, data_dir).transactions
    for _ in range(runs):
        catalog.write_parquet(clean, target, mode="append")
    return catalog.read_parquet(spark, target, schemas.CLEAN_TRANSACTION)


def transaction_upsert_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the landed transactions into the current table keyed by id.

    The current table lives in ``<root>/current`` and the distinct rows
    without an id in ``<root>/quarantine``. Merging the same rows again, or
    some of them, changes neither.
    """
    root = root or shared_dir(spark, "transactions")
    return merge_transactions(CardInputs(spark, data_dir).transactions, root)


def merge_transactions(tx: DataFrame, root: str) -> DataFrame:
    """Merge clean transactions into the tables below ``root``; returns the current table."""
    spark = tx.sparkSession
    KeyedTable(spark, f"{root}/quarantine", DataFrame.distinct).upsert(upserts.transactions_without_id(tx))
    table = KeyedTable(spark, f"{root}/current", upserts.latest_transactions)
    return table.upsert(tx.where(F.col("TRANSACTION_ID").isNotNull()))


def customer_current_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the customer deliveries into the stored table keyed by SSN."""
    root = root or shared_dir(spark, "customers")
    table = KeyedTable(spark, root, current_customers)
    return table.upsert(CardInputs(spark, data_dir).customers.where(F.col("SSN").isNotNull()))


def branch_current_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the branch deliveries into the stored table keyed by code."""
    root = root or shared_dir(spark, "branches")
    table = KeyedTable(spark, root, current_branches)
    return table.upsert(CardInputs(spark, data_dir).branches.where(F.col("BRANCH_CODE").isNotNull()))


def update_customers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the change requests to the current customers.

    The new table goes to ``<root>/customers``, never over its input, and
    the edits it does not apply go to ``<root>/rejected_edits``.
    """
    root = root or shared_dir(spark, "customer_update")
    i = CardInputs(spark, data_dir)
    catalog.write_parquet(updates.update_customers(i.current_customers, i.edits), f"{root}/customers")
    catalog.write_parquet(updates.edit_rejections(i.current_customers, i.edits), f"{root}/rejected_edits")
    return catalog.read_parquet(spark, f"{root}/customers", schemas.CLEAN_CUSTOMER)


def transaction_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Split the landed transactions: failing rows with their reasons to
    ``<root>/quarantine``, passing rows to ``<root>/clean``."""
    root = root or shared_dir(spark, "transaction_checks")
    tx = CardInputs(spark, data_dir).transactions
    catalog.write_parquet(quality.transaction_quarantine(tx), f"{root}/quarantine")
    catalog.write_parquet(quality.transactions_passing(tx), f"{root}/clean")
    return spark.read.parquet(f"{root}/quarantine")


def write_by_month(df: DataFrame, target: str) -> None:
    """Write rows partitioned by year and month, replacing only the months they hold.

    Rows are rebalanced by month: adaptive execution gives a small month one
    writer and splits a large one over several.
    """
    df.hint("rebalance", "YEAR", "MONTH").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("YEAR", "MONTH").parquet(target)


def monthly_statements(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write every card's monthly statement, partitioned by year and month."""
    target = target or shared_dir(spark, "statements")
    i = CardInputs(spark, data_dir)
    statements = reports.monthly_statements(i.transaction_parts, i.current_customers)
    write_by_month(statements, target)
    return spark.read.parquet(target).select(*statements.columns)


def customer_change_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the dated customer versions, rewritten from all deliveries."""
    target = target or shared_dir(spark, "customer_history")
    history = CardInputs(spark, data_dir).customer_history
    catalog.write_parquet(history, target)
    return spark.read.parquet(target).select(*history.columns)


def loan_applications_dedup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store applications with repeats collapsed to ``<root>/applications``
    and the rows of conflicting ids to ``<root>/conflicts``."""
    root = root or shared_dir(spark, "loan_dedup")
    loans = CardInputs(spark, data_dir).loans
    catalog.write_parquet(quality.loan_applications_dedup(loans), f"{root}/applications")
    catalog.write_parquet(quality.loan_conflicts(loans), f"{root}/conflicts")
    return catalog.read_parquet(spark, f"{root}/applications", schemas.LOAN_APPLICATION)


def failed_loan_pages(responses: DataFrame) -> DataFrame:
    """Fetch status of every url whose latest attempt did not load."""
    return loan_ops.loan_fetch_status(responses).where(~F.col("SUCCEEDED"))


def run_loan_etl(spark: SparkSession, responses: DataFrame, database: str, location: str | None = None
                 ) -> DataFrame:
    """Replace the loan table with the records of every url's latest page.

    When some url's latest attempt did not load, the loan table is not
    touched: the status of every failed url is written to ``failed_pages``
    below ``location`` (or a new shared folder) and :class:`LoanLoadError` is
    raised, naming every failed url. ``responses`` is read several times;
    pass a stored table, not pages that would be fetched again.
    """
    failed = failed_loan_pages(responses)
    if not failed.isEmpty():
        report = f"{location or shared_dir(spark, 'loans')}/failed_pages"
        failed.write.mode("overwrite").parquet(report)
        raise LoanLoadError([r["URL"] for r in spark.read.parquet(report).select("URL").orderBy("URL").toLocalIterator()], report)
    latest = loan_ops.latest_attempts(responses)
    rows = loan_ops.loan_applications(loan_ops.loan_records_from_responses(latest))
    catalog.ensure_database(spark, database, location)
    name = catalog.save_table(rows, database, schemas.LOAN_TABLE, "overwrite")
    return spark.table(name).select(*loan_ops.LOAN_COLUMNS)


def loan_etl_load(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The loan ETL over the logged page fetches of a data folder."""
    database = database or _fresh_database("loan_system")
    return run_loan_etl(spark, CardInputs(spark, data_dir).loan_responses, database, shared_dir(spark, "loans"))


def fetch_and_load_loans(spark: SparkSession, urls: DataFrame, database: str, location: str | None = None,
                         fetch: Callable[[DataFrame], DataFrame] = fetch_json) -> DataFrame:
    """Fetch every loan page once and replace the loan table if all are good.

    ``fetch`` turns a table of urls into answers (see
    :func:`cardflow.sources.http.fetch_json`). The answers are written below
    ``location`` before anything reads them, so the pages checked are the
    pages loaded. Ends normally either way and reports each url: the answer's
    status and error, whether it succeeded, its records, and how many of them
    this run loaded.
    """
    location = location or shared_dir(spark, "loan_fetch")
    catalog.write_parquet(fetch(urls.select("url").distinct()), f"{location}/answers")
    answers = spark.read.parquet(f"{location}/answers")
    try:
        run_loan_etl(spark, answers, database, location)
        loaded = True
    except LoanLoadError:
        loaded = False
    records = F.when(F.col("SUCCEEDED"), F.col("RECORDS"))
    return loan_ops.loan_fetch_status(answers).select(
        "URL", F.col("LAST_STATUS_CODE").alias("STATUS_CODE"), F.col("LAST_ERROR").alias("ERROR"), "SUCCEEDED",
        records.alias("RECORDS"), (records if loaded else F.lit(0)).cast("bigint").alias("LOADED_RECORDS"))


def loan_approval_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the approval model on the labelled loan table, store it, and
    score every record of the fetched loan pages.

    Below ``model_path`` lie the fitted pipeline (``model``), the scored
    records (``scored``) and the hit rate on those with a known status
    (``accuracy``). Returns the scored records without their status.
    """
    model_path = model_path or shared_dir(spark, "loan_model")
    i = CardInputs(spark, data_dir)
    model = models.fit_loan_approval(i.loans)
    model.write().overwrite().save(f"{model_path}/model")
    catalog.write_parquet(models.score_loans(model, loan_ops.loan_records_from_responses(i.loan_responses)), f"{model_path}/scored")
    scored = spark.read.parquet(f"{model_path}/scored")
    catalog.write_parquet(models.approval_accuracy(scored), f"{model_path}/accuracy")
    return scored.drop("Application_Status")


def card_lookup_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the current transactions for lookups by card and month; how many files each lookup concerns."""
    store = CardStore(spark, root or shared_dir(spark, "card_lookup"))
    store.write(cleaning.with_date_parts(upserts.latest_transactions(CardInputs(spark, data_dir).transactions)))
    return store.lookup_costs()


def approx_card_overlap(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store a sketch of each day's active cards, and estimate the overlap of every two months from them."""
    days = catalog.write_parquet(approx.daily_card_sketches(CardInputs(spark, data_dir).transaction_parts),
                                 root or shared_dir(spark, "daily_cards"))
    months = spark.read.parquet(days).withColumn("PERIOD", F.format_string("%04d%02d", "YEAR", "MONTH"))
    return approx.card_overlap(months).withColumnsRenamed({"PERIOD_A": "MONTH_A", "PERIOD_B": "MONTH_B"})


def branch_spend_forecast(spark: SparkSession, data_dir: str, root: str | None = None, last_month: str = "202112") -> DataFrame:
    """Store each branch's forecast in ``<root>/forecast``, and its test error beside last year's figures in ``<root>/errors``."""
    root = root or shared_dir(spark, "branch_forecast")
    catalog.write_parquet(forecasts.branch_spend_forecast(CardInputs(spark, data_dir).transactions, last_month), f"{root}/forecast")
    stored = spark.read.parquet(f"{root}/forecast")
    catalog.write_parquet(forecasts.forecast_errors(stored), f"{root}/errors")
    return stored.drop("LAST_YEAR")
