"""The clustered transaction store: whole answers from few files."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardflow.operators import upserts
from cardflow.operators.cleaning import in_month, with_date_parts
from cardflow.plans.inputs import CardInputs
from cardflow.sources import card_store
from cardflow.sources.card_store import CardStore


def test_lookups_give_all_rows_from_few_files(spark, tmp_path):
    # Made-up transactions of 6,000 cards over four years; one card has a third of them.
    day = F.date_add(F.lit("2018-01-01").cast("date"), F.pmod(F.xxhash64("id"), F.lit(1461)).cast("int"))
    card = F.when(F.col("id") % 3 == 0, "9300000000000001").otherwise(F.concat(F.lit("42"), F.lpad((F.col("id") * 7919 % 6000).cast("string"), 14, "0")))
    tx = with_date_parts(spark.range(120_000).select(
        F.when(F.col("id") % 5000 != 1, card).alias("CUST_CC_NO"), F.when(F.col("id") % 5000 != 2, F.date_format(day, "yyyyMMdd")).alias("TIMEID"),
        F.col("id").alias("TRANSACTION_ID")))
    store = CardStore(spark, str(tmp_path))
    store.write(tx)
    assert store.read().count() == 120_000 and store.read().exceptAll(tx).isEmpty()

    costs = store.lookup_costs().cache()
    for kind, share in costs.groupBy("LOOKUP").agg(F.avg(F.col("FILES") / F.col("ALL_FILES"))).collect():
        assert share < 0.15, kind
    assert costs.where("FILES < 1 OR FILES > LINES OR FILES > ALL_FILES").isEmpty()
    assert costs.where("LOOKUP = 'card'").agg(F.sum("LINES")).first()[0] == tx.where("CUST_CC_NO IS NOT NULL").count()

    every = store.files().count()
    for wanted in ({"card": "9300000000000001"}, {"card": "42" + "17".zfill(14)}, {"year": 2020, "month": 2},
                   {"card": "9300000000000001", "year": 2020, "month": 2}, {"card": "none"}):
        rows = store.lookup(**wanted)
        want = tx.where(F.col("CUST_CC_NO") == wanted["card"]) if "card" in wanted else tx
        want = want.where(in_month(wanted["year"], wanted["month"])) if "month" in wanted else want
        assert sorted(r.TRANSACTION_ID for r in rows.collect()) == sorted(r.TRANSACTION_ID for r in want.collect())
        if wanted.get("card") != "9300000000000001" or "month" in wanted:
            assert len(rows.inputFiles()) < every / 4, wanted


def test_unfinished_version_stays_unread(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(card_store, "LEAST_FILES", 8)
    tx = with_date_parts(upserts.latest_transactions(CardInputs(spark, small_dir).transactions))
    store = CardStore(spark, str(tmp_path))
    store.write(tx.where("TRANSACTION_ID % 2 = 0"))
    half = store.read().count()
    tx.write.parquet(str(tmp_path / "data" / "version=000002"))  # as if the job stopped before the file list
    assert store.read().count() == half
    store.write(tx)
    assert store.read().count() == tx.count() > half
    empty = CardStore(spark, str(tmp_path / "empty"))
    empty.write(tx.limit(0))
    assert empty.lookup_costs().count() == 0 and empty.lookup(card="x").count() == 0
