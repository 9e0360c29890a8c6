"""Compaction reports and live reports, over several batches and restarts."""

from __future__ import annotations

import pandas as pd

from cardflow import schemas
from cardflow.operators import cleaning, upserts
from cardflow.plans import live
from cardflow.plans.inputs import CardInputs
from cardflow.sources.keyed_table import KeyedTable
from cardflow.streaming import jobs, versions
from compare import assert_same


def test_live_reports_equal_the_current_transactions(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 1)
    raw = CardInputs(spark, small_dir).raw("card_transactions")
    table, root = str(tmp_path / "card_transactions.parquet"), str(tmp_path / "out")
    raw.where("TRANSACTION_ID % 2 = 0").repartition(2).write.parquet(table)
    live.live_report_refresh(spark, str(tmp_path), root)
    raw.where("TRANSACTION_ID % 2 <> 0 OR TRANSACTION_ID IS NULL OR TRANSACTION_ID < 50").repartition(2).write.mode("append").parquet(table)
    assert_same(live.live_report_refresh(spark, str(tmp_path), root), small_dir, "live_report_refresh")
    # Nothing but the differences and the checkpoint is stored, so no batch can read earlier transactions.
    assert sorted(p.name for p in (tmp_path / "out").iterdir()) == ["_checkpoint", "differences"]


def test_version_changes_add_up_to_the_latest_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 1)
    # Made-up versions of few ids in three deliveries, with ties in time, NaN, nulls, a null id and exact repeats.
    for n in range(3):
        spark.range(n * 40, n * 40 + 60).selectExpr(
            "IF(id % 11 = 0, NULL, id % 17 * 1500) AS TRANSACTION_ID", "2020L AS YEAR", "1L AS MONTH", "IF(id % 5 = 0, NULL, id % 3) AS DAY",
            "IF(id % 7 < 3, NULL, CAST(id % 4 AS STRING)) AS CREDIT_CARD_NO", "IF(id % 3 = 0, NULL, id % 19) AS CUST_SSN", "IF(id % 4 = 0, NULL, id % 6) AS BRANCH_CODE",
            "IF(id % 9 = 0, NULL, 'Gas') AS TRANSACTION_TYPE", "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE id % 3 / 4D END AS TRANSACTION_VALUE",
            "timestamp_seconds(id % 2) AS RECEIVED_AT").coalesce(1).write.mode("append").parquet(str(tmp_path / "card_transactions.parquet"))
    stream = jobs.table_stream(spark, str(tmp_path), "card_transactions", schemas.RAW_TRANSACTION)
    columns, out = [versions.ID, "TRANSACTION_VALUE", "TIMEID", "CUST_CC_NO", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE"], str(tmp_path / "out")
    jobs.run_stream(versions.version_changes(cleaning.clean_transactions(stream), columns),
                    lambda batch, n: batch.write.mode("overwrite").parquet(jobs.batch_path(out, n)), str(tmp_path / "checkpoint"))
    changes = spark.read.parquet(out)
    assert changes.select("batch_id").distinct().count() == 3 and not changes.where("SIGN < 0").isEmpty()
    got = changes.groupBy(*columns).agg({"SIGN": "sum"}).where("`sum(SIGN)` <> 0")
    want = upserts.latest_transactions(CardInputs(spark, str(tmp_path)).transactions.where("TRANSACTION_ID IS NOT NULL")) \
        .replace(float("nan"), None, ["TRANSACTION_VALUE"]).selectExpr(*columns, "1L AS n")
    assert want.count() == got.count() == 17 and got.exceptAll(want).isEmpty()


def test_versions_of_ids_that_land_once_are_not_compared():
    once = pd.DataFrame({versions.ID: [3, 1, 2]})  # without the columns that decide between versions
    assert versions._latest(once) is once


def test_compaction_folds_every_year_once(spark, small_dir, tmp_path):
    root = str(tmp_path / "c")
    report = sorted(live.transaction_compaction(spark, small_dir, root).collect())
    tx = CardInputs(spark, small_dir).transactions
    assert [r.FOLDED_YEAR for r in report] == sorted({r[0].year for r in tx.where("TRANSACTION_ID IS NOT NULL").select("RECEIVED_AT").collect()})
    added = 0
    for r in report:
        so_far = upserts.latest_transactions(tx.where(f"year(RECEIVED_AT) <= {r.FOLDED_YEAR}"))
        added += r.ADDED
        assert r.BASE_ROWS == added == so_far.count() and 1 <= r.CHANGE_SETS <= 12 and r.CHANGE_ROWS >= r.ADDED + r.REPLACED
    base = KeyedTable(spark, f"{root}/base", lambda df: df).read()
    want = upserts.latest_transactions(tx)
    assert base.exceptAll(want.select(*base.columns)).isEmpty() and base.count() == want.count()
    assert sorted(live.transaction_compaction(spark, small_dir, root).collect()) == report


def test_compaction_merges_only_ids_that_landed_again(spark, tmp_path, monkeypatch):
    # Made-up transactions: 1 to 99 land once in 2020, 100 to 199 once in 2021, and 5 lands again then.
    rows = spark.range(1, 200).selectExpr("id", "id >= 100 AS late").union(spark.range(5, 6).selectExpr("id", "true"))
    rows.selectExpr(
        "id AS TRANSACTION_ID", "2020L AS YEAR", "1L AS MONTH", "2L AS DAY", "'c' AS CREDIT_CARD_NO", "1L AS CUST_SSN", "1L AS BRANCH_CODE",
        "'Gas' AS TRANSACTION_TYPE", "1.5D AS TRANSACTION_VALUE", "IF(late, TIMESTAMP'2021-03-01', TIMESTAMP'2020-03-01') AS RECEIVED_AT",
    ).write.parquet(str(tmp_path / "card_transactions.parquet"))
    merged, latest = [], upserts.latest_transactions
    monkeypatch.setattr(upserts, "latest_transactions", lambda df: merged.append(df.count()) or latest(df))
    report = sorted(map(tuple, live.transaction_compaction(spark, str(tmp_path), str(tmp_path / "c")).collect()))
    assert report == [(2020, 1, 99, 99, 0, 99, 148.5), (2021, 1, 101, 100, 1, 199, 298.5)]
    assert merged == [1, 2]
