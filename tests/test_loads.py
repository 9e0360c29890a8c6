"""Jobs that store tables: reruns, appends, idempotent upserts."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardflow.operators import reports, upserts
from cardflow.plans import loads
from cardflow.plans.inputs import CardInputs
from cardflow.session import tune
from cardflow.sources.jdbc import slice_predicates
from cardflow.sources.keyed_table import KeyedTable, committed_versions


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_card_etl_rerun_loads_once(spark, small_dir, tmp_path):
    db = "etl_" + tmp_path.name.replace("-", "_")
    first = {r.TABLE_NAME: r.ROWS_LOADED for r in loads.run_card_etl(spark, small_dir, db, str(tmp_path)).collect()}
    second = {r.TABLE_NAME: r.ROWS_LOADED for r in loads.run_card_etl(spark, small_dir, db, str(tmp_path)).collect()}
    i = CardInputs(spark, small_dir)
    assert first == second == {
        "CDW_SAPP_CUSTOMER": i.raw("card_customers").count(),
        "CDW_SAPP_BRANCH": i.raw("bank_branches").count(),
        "CDW_SAPP_CREDIT_CARD": i.raw("card_transactions").count(),
    }
    assert rows(spark.table(f"{db}.CDW_SAPP_CREDIT_CARD")) == rows(i.transactions)


def test_catalog_append_doubles_and_overwrite_does_not(spark, small_dir):
    n = CardInputs(spark, small_dir).raw("bank_branches").count()
    over = {r.TABLE_NAME: r.ROWS_READ_BACK for r in loads.save_catalog_tables(spark, small_dir, "overwrite").collect()}
    app = {r.TABLE_NAME: r.ROWS_READ_BACK for r in loads.save_catalog_tables(spark, small_dir, "append").collect()}
    assert over["CDW_SAPP_BRANCH"] == n and app["CDW_SAPP_BRANCH"] == 2 * n


def test_append_load_repeats_every_row(spark, small_dir, tmp_path):
    out = loads.append_transactions_load(spark, small_dir, str(tmp_path / "t"))
    clean = CardInputs(spark, small_dir).transactions
    assert rows(out) == rows(clean.unionByName(clean))


def test_upsert_is_idempotent_and_keeps_latest(spark, small_dir, tmp_path):
    root = str(tmp_path / "tx")
    once = loads.transaction_upsert_merge(spark, small_dir, root)
    twice = loads.transaction_upsert_merge(spark, small_dir, root)
    assert rows(once) == rows(twice)
    assert committed_versions(spark, f"{root}/current") == [1, 2]
    tx = CardInputs(spark, small_dir).transactions
    half = KeyedTable(spark, str(tmp_path / "halves"), upserts.latest_transactions)
    half.upsert(tx.where(F.col("TRANSACTION_ID") % 2 == 0))
    merged = half.upsert(tx.where(F.col("TRANSACTION_ID").isNotNull()))
    assert rows(merged) == rows(once)


def test_unfinished_version_is_ignored(spark, small_dir, tmp_path):
    root = tmp_path / "cust"
    first = loads.customer_current_snapshot(spark, small_dir, str(root))
    (root / "version=000002").mkdir()
    (root / "version=000002" / "part-0.parquet").write_bytes(b"broken")
    table = KeyedTable(spark, str(root), lambda df: df)
    assert table.current_version() == 1 and rows(table.read()) == rows(first)


def test_statements_are_stored_by_month(spark, small_dir, tmp_path):
    target = tmp_path / "statements"
    stored = loads.monthly_statements(spark, small_dir, str(target))
    i = CardInputs(spark, small_dir)
    assert rows(stored) == rows(reports.monthly_statements(i.transaction_parts, i.current_customers))
    assert any(p.name.startswith("YEAR=") for p in target.iterdir())


def test_jdbc_slices_cover_the_range_once():
    preds = slice_predicates("ID", 1, 100, 7)
    assert len(preds) == 7 and "IS NULL" in preds[0]
    covered = []
    for v in range(1, 101):
        hits = [p for p in preds if eval(p.replace("ID", str(v)).replace("OR", "or").replace("AND", "and")
                                         .replace(f"{v} IS NULL", "False"))]
        covered.append(len(hits))
    assert covered == [1] * 100
    assert slice_predicates("ID", 5, 5, 8) == ["1 = 1"]  # also rows outside the bounds


def test_card_etl_from_json_lines_matches_the_parquet_load(spark, small_dir, tmp_path):
    from cardflow.sources.tables import read_json_lines
    i = CardInputs(spark, small_dir)
    paths = {}
    for kind, table in (("customer", "card_customers"), ("branch", "bank_branches"),
                        ("transaction", "card_transactions")):
        folder = tmp_path / kind
        i.raw(table).drop("RECEIVED_AT" if kind == "transaction" else "_none").write.json(str(folder))
        paths[kind] = str(folder)
    db = "json_" + tmp_path.name.replace("-", "_")
    counts = {r.TABLE_NAME: r.ROWS_LOADED for r in
              loads.run_card_etl_from_json(spark, paths, db, str(tmp_path / "db")).collect()}
    assert counts["CDW_SAPP_CREDIT_CARD"] == i.raw("card_transactions").count()
    assert rows(spark.table(f"{db}.CDW_SAPP_CUSTOMER")) == rows(i.customers)
    assert rows(spark.table(f"{db}.CDW_SAPP_BRANCH")) == rows(i.branches)
    stored = spark.table(f"{db}.CDW_SAPP_CREDIT_CARD").drop("RECEIVED_AT")
    assert rows(stored) == rows(i.transactions.drop("RECEIVED_AT"))
    assert read_json_lines(spark, paths["branch"]).count() == i.raw("bank_branches").count()


def test_shuffle_sizing_follows_input(spark):
    from cardflow.session import size_for_input
    keys = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"]
    before = {k: spark.conf.get(k) for k in keys}
    try:
        assert size_for_input(spark, 100 * 1024 ** 4) == 409600
        assert size_for_input(spark, 10) == 200
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_merging_a_part_again_keeps_the_quarantine(spark, small_dir, tmp_path):
    root = str(tmp_path / "tx")
    loads.transaction_upsert_merge(spark, small_dir, root)
    tx = CardInputs(spark, small_dir).transactions
    want = rows(upserts.transactions_without_id(tx).distinct())
    assert want
    current = rows(loads.merge_transactions(tx.where("TRANSACTION_ID > 100"), root))
    quarantine = KeyedTable(spark, f"{root}/quarantine", lambda df: df)
    assert rows(quarantine.read()) == want and current == rows(upserts.latest_transactions(tx.where("TRANSACTION_ID IS NOT NULL")))


def test_one_day_and_one_month_spread_over_tasks(spark, tmp_path):
    small = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        day = spark.range(4000).selectExpr("id AS TRANSACTION_ID", "'20200101' AS TIMEID")
        assert loads.clustered_by_day(day).select(F.spark_partition_id()).distinct().count() > 1
        month = spark.range(200_000).selectExpr("id", "uuid() AS text", "2020 AS YEAR", "1 AS MONTH").repartition(8)
        loads.write_by_month(month, str(tmp_path / "months"))
        assert len(list((tmp_path / "months").glob("YEAR=2020/MONTH=1/part-*"))) > 1
    finally:
        for key in small:
            spark.conf.unset(key)
        tune(spark)


def test_loan_model_stores_its_accuracy(spark, tmp_path):
    from conftest import data_root

    path = str(tmp_path / "model")
    scored = loads.loan_approval_model(spark, str(data_root() / "sf0.01"), path)
    assert scored.columns == ["Application_ID", "P_APPROVED", "PREDICTED_STATUS"]
    assert spark.read.parquet(f"{path}/accuracy").first().ACCURACY >= 0.85


def test_tasks_stay_small_whatever_the_session_allows(spark, small_dir):
    from cardflow.session import TASK_BYTES, prepare
    keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for given, kept in (("1g", str(TASK_BYTES)), ("1m", "1m")):
            for k in keys:
                spark.conf.set(k, given)
            prepare(spark, f"{small_dir}/card_transactions.parquet")
            assert [spark.conf.get(k) for k in keys] == [kept, kept]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
