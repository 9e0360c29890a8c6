"""Sequence operators and skew-safe joins against brute-force versions on
generated data with one hot card and SSN spread over many partitions."""

from __future__ import annotations

import datetime
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.operators import cleaning, windows
from cardflow.operators.joins import skew_safe_join

TS = datetime.datetime(2021, 1, 1, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def tx(spark):
    # Made-up transactions: one hot card and SSN with 40% of the rows.
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        hot = rnd.random() < 0.4
        card = "HOT" if hot else f"C{rnd.randint(1, 40)}"
        ssn = 1 if hot else rnd.randint(2, 60)
        day = rnd.randint(1, 40)
        tid = None if rnd.random() < 0.02 else i * 700_003          # ids span many id blocks
        value = None if rnd.random() < 0.03 else round(rnd.uniform(-50, 500), rnd.choice([2, 3]))
        rows.append((tid, 2020, 1 + (day - 1) // 28, 1 + (day - 1) % 28, card, ssn, 1, "Gas", value,
                     TS + datetime.timedelta(seconds=rnd.randint(0, 10**6))))
    rows += rows[:50]                                                 # exact repeats
    rows.append((1, 2020, 2, 30, "C1", 2, 1, "Gas", 1.0, TS))         # impossible date
    df = spark.createDataFrame(rows, schemas.RAW_TRANSACTION).repartition(16)
    return cleaning.clean_transactions(df)


def cents(v):
    from decimal import ROUND_HALF_UP, Decimal
    return None if v is None or v != v else int(Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)


def test_running_total_matches_sorted_cumulative_sum(tx):
    got = windows.running_total_per_card(tx).toPandas()
    pdf = tx.toPandas()
    pdf = pdf[pdf.CUST_CC_NO.notna() & pdf.TIMEID.notna()].copy()
    pdf["c"] = pdf.TRANSACTION_VALUE.map(cents)
    pdf["_id"] = pdf.TRANSACTION_ID.fillna(-1)
    pdf["_v"] = pdf.TRANSACTION_VALUE.fillna(-1e18)
    pdf = pdf.sort_values(["CUST_CC_NO", "TIMEID", "_id", "RECEIVED_AT", "_v"])
    pdf["cum"] = pdf.groupby("CUST_CC_NO")["c"].transform(lambda s: s.fillna(0).cumsum())
    pdf["n"] = pdf.groupby("CUST_CC_NO")["c"].transform(lambda s: s.notna().cumsum())
    expect = sorted(zip(pdf.CUST_CC_NO, pdf.TIMEID, pdf._id,
                        [None if n == 0 else round(c / 100, 2) for c, n in zip(pdf.cum, pdf.n)]), key=repr)
    got["_id"] = got.TRANSACTION_ID.fillna(-1)
    actual = sorted(zip(got.CUST_CC_NO, got.TIMEID, got._id,
                        [None if pd.isna(v) else round(v, 2) for v in got.RUNNING_TOTAL]), key=repr)
    assert actual == expect


def test_top_transactions_per_customer_matches_sort(tx):
    got = sorted((r.CUST_SSN, r.RANK, r.TRANSACTION_VALUE) for r in windows.top_transactions_per_customer(tx).collect())
    pdf = tx.toPandas()
    pdf = pdf[pdf.CUST_SSN.notna() & pdf.TRANSACTION_VALUE.notna()]
    expect = []
    for ssn, g in pdf.groupby("CUST_SSN"):
        vals = sorted(g.TRANSACTION_VALUE, reverse=True)[:3]
        expect += [(int(ssn), i + 1, v) for i, v in enumerate(vals)]
    assert got == sorted(expect)


def test_rolling_and_streaks_agree_with_daily_counts(tx):
    roll = windows.card_rolling_7day_spend(tx).toPandas()
    streaks = windows.card_activity_streaks(tx).toPandas()
    for card, g in roll.groupby("CUST_CC_NO"):
        days = {d: n for d, n in zip(g.DATE, g.DAY_COUNT)}
        for d, r7 in zip(g.DATE, g.ROLLING_7D_COUNT):
            assert r7 == sum(days.get(d - datetime.timedelta(k), 0) for k in range(7))
        s = streaks[streaks.CUST_CC_NO == card].sort_values("START_DATE")
        assert s.TRANSACTIONS.sum() == g.DAY_COUNT.sum() and s.DAYS.sum() == len(g)
        ends = list(s.END_DATE)
        starts = list(s.START_DATE)
        assert all((b - a).days >= 2 for a, b in zip(ends, starts[1:]))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_safe_join_equals_plain_join(spark, tx, how):
    holders = spark.createDataFrame([("HOT", "fleet"), ("HOT", "spare"), ("C1", "one"), ("NONE", "x")],
                                    "CARD string, LABEL string")
    salted = skew_safe_join(tx, holders, [("CUST_CC_NO", "CARD")], how=how, min_rows=100)
    plain = tx.join(holders, tx["CUST_CC_NO"] == holders["CARD"], how)
    assert sorted(map(repr, salted.collect())) == sorted(map(repr, plain.select(*salted.columns).collect()))
    assert salted.where("CUST_CC_NO = 'HOT'").count() == 2 * tx.where("CUST_CC_NO = 'HOT'").count()


def test_history_intervals_chain_across_buckets(spark):
    from cardflow.operators.snapshots import customer_change_history
    base = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)
    rnd = random.Random(5)
    # Made-up deliveries: one SSN with many versions, spread within and across hours.
    stamps = sorted({base + datetime.timedelta(minutes=rnd.randint(0, 60 * 24 * 3)) for _ in range(300)})
    rows = [(7, f"c{i}", ts) for i, ts in enumerate(stamps)] + [(8, "x", base)]
    df = spark.createDataFrame(rows, "SSN int, CREDIT_CARD_NO string, LAST_UPDATED timestamp")
    for c in ["FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "FULL_STREET_ADDRESS", "CUST_CITY", "CUST_STATE",
              "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = sorted((r.SSN, r.VALID_FROM, r.VALID_TO, r.IS_CURRENT) for r in customer_change_history(df).collect())
    naive = [ts.replace(tzinfo=None) for ts in stamps]
    expected = [(7, a, b, False) for a, b in zip(naive, naive[1:])] + [(7, naive[-1], None, True)]
    assert [g for g in got if g[0] == 7] == expected
    assert [g for g in got if g[0] == 8] == [(8, base.replace(tzinfo=None), None, True)]
