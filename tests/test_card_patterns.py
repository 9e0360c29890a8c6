"""Card-testing alerts, unusual spend, branches used together and overlaps of active cards, against plain loops."""

from __future__ import annotations

import datetime
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.operators import alerts, approx, baskets, billing, upserts
from cardflow.operators.cleaning import with_date_parts
from cardflow.plans.inputs import CardInputs


def date_of(timeid):
    try:
        return datetime.datetime.strptime(timeid, "%Y%m%d").date() if timeid and len(timeid) == 8 else None
    except ValueError:
        return None


def plain_alerts(rows, small=20, large=100, min_small=3, days=30):
    by_card = defaultdict(list)
    for r in rows:
        if r.CUST_CC_NO is not None and date_of(r.TIMEID) and r.TRANSACTION_VALUE is not None and r.TRANSACTION_VALUE > 0:
            by_card[r.CUST_CC_NO].append(r)
    out = []
    for own in by_card.values():
        own.sort(key=lambda r: (r.TIMEID, r.TRANSACTION_ID))
        for i, r in enumerate(own):
            run = []
            for e in reversed(own[:i]):
                if e.TRANSACTION_VALUE > small or (date_of(r.TIMEID) - date_of(e.TIMEID)).days > days:
                    break
                run.append(e)
            if r.TRANSACTION_VALUE >= large and len(run) >= min_small:
                out.append((r.TRANSACTION_ID, len(run), round(sum(round(e.TRANSACTION_VALUE + 1e-9, 2) for e in run), 2), run[-1].TIMEID))
    return sorted(out)


@pytest.mark.parametrize("bits", [20, 1])
def test_card_testing_equals_a_plain_loop(spark, small_dir, monkeypatch, bits):
    monkeypatch.setattr(alerts, "ID_BLOCK_BITS", bits)
    tx = CardInputs(spark, small_dir).transactions
    # Made-up purchases of one card, so that runs end in every way: by a larger one, by age, within a day.
    values = [5, 6, 7, 150, 8, 120, 9, 9, 9, 9, 30, 9, 9, 200, 1, 1, 1, 1, 100, 100, 2, 3, 4, 5, 500, 20, 20, 20, 99.5, 20, 20, 20, 100]
    made_up = [("card", f"2020{1 + i // 8:02d}{1 + i % 8 * 3:02d}" if i % 3 else f"2020{1 + i // 8:02d}15", None, None, None, float(v), 10**9 + i * 37 % 101, None)
               for i, v in enumerate(values * 3)]
    tx = tx.unionByName(spark.createDataFrame(made_up, schemas.CLEAN_TRANSACTION))
    want = plain_alerts(upserts.latest_transactions(tx).collect())
    got = sorted((r.TRANSACTION_ID, r.SMALL_COUNT, r.SMALL_TOTAL, r.FIRST_SMALL_TIMEID) for r in alerts.card_testing_alerts(tx).collect())
    assert got == want and len(want) > 5


def test_equal_amounts_are_no_history_to_deviate_from(spark):
    # Made-up card: equal purchases on days of different size, then a larger one.
    rows = [("c", f"202001{d:02d}", None, None, None, 1.02, 100 * d + i, None) for d in range(1, 7) for i in range(d)]
    tx = spark.createDataFrame(rows + [("c", "20200201", None, None, None, 5.0, 9999, None)], schemas.CLEAN_TRANSACTION)
    assert billing.unusual_card_spend(tx).count() == 0
    varied = tx.withColumn("TRANSACTION_VALUE", F.col("TRANSACTION_VALUE") + F.when(F.col("TRANSACTION_ID") == 100, 0.01).otherwise(0))
    assert [r.TRANSACTION_ID for r in billing.unusual_card_spend(varied).collect()] == [9999]


def test_branch_sets_equal_plain_counts(spark, small_dir):
    tx = CardInputs(spark, small_dir).transactions.withColumn("BRANCH_CODE", F.col("BRANCH_CODE") % 12)
    used = defaultdict(set)
    for r in upserts.latest_transactions(tx).collect():
        if r.CUST_SSN is not None and r.BRANCH_CODE is not None:
            used[r.CUST_SSN].add(r.BRANCH_CODE)
    n, want, size = len(used), {}, 2
    share = lambda s: sum(s <= b for b in used.values())
    codes = sorted({c for b in used.values() for c in b})
    while found := {s: k for s in combinations(codes, size) if 100 * (k := share(set(s))) >= 20 * n}:
        want, size = want | found, size + 1
    got = {tuple(r.BRANCHES): r for r in baskets.branches_used_together(tx, 20).collect()}
    assert {s: r.CUSTOMERS for s, r in got.items()} == want and want
    for s, r in got.items():
        alone = 1.0
        for c in s:
            alone *= share({c}) / n
        assert r.CUSTOMER_PCT == pytest.approx(100 * r.CUSTOMERS / n) and r.LIFT == pytest.approx(r.CUSTOMERS / n / alone)
    assert baskets.branches_used_together(tx, 100).count() == 0


def test_overlap_of_months_is_close(spark, small_dir):
    # Made-up busy months, larger than a sketch, beside the small table's.
    busy = spark.range(90_000).select(F.concat(F.lit("c"), (F.col("id") % 60_000).cast("string")).alias("CUST_CC_NO"),
                                      F.when(F.col("id") < 45_000, "20300110").otherwise("20300220").alias("TIMEID"))
    tx = with_date_parts(CardInputs(spark, small_dir).transactions.select("CUST_CC_NO", "TIMEID").unionByName(busy))
    months = defaultdict(set)
    for r in tx.collect():
        if r.CUST_CC_NO is not None and r.YEAR is not None and r.MONTH is not None and 1 <= r.MONTH <= 12:
            months[r.TIMEID[:6]].add(r.CUST_CC_NO)
    days = approx.daily_card_sketches(tx)
    got = approx.card_overlap(days.withColumn("PERIOD", F.format_string("%d%02d", "YEAR", "MONTH"))).collect()
    assert {(r.PERIOD_A, r.PERIOD_B) for r in got} == set(combinations(sorted(months), 2))
    for r in got:
        a, b = months[r.PERIOD_A], months[r.PERIOD_B]
        assert 0 <= r.APPROX_BOTH <= r.APPROX_EITHER
        assert abs(r.APPROX_BOTH - len(a & b)) <= 0.05 * len(a | b) and abs(r.APPROX_EITHER - len(a | b)) <= 0.05 * len(a | b)


def test_alerts_shuffle_no_column_they_do_not_need(spark, small_dir):
    plan = alerts.card_testing_alerts(CardInputs(spark, small_dir).transactions)._jdf.queryExecution().executedPlan().toString()
    assert "CUST_CC_NO" in plan and "TRANSACTION_TYPE" not in plan and "CUST_SSN" not in plan


def test_branch_sets_are_counted_in_small_packs(spark, small_dir, monkeypatch):
    tx = CardInputs(spark, small_dir).transactions.withColumn("BRANCH_CODE", F.col("BRANCH_CODE") % 9)
    want = sorted(map(tuple, baskets.branches_used_together(tx, 30).collect()))
    monkeypatch.setattr(baskets, "SETS_AT_ONCE", 2)
    monkeypatch.setattr(baskets, "PACKS_HELD", 1)
    assert want and sorted(map(tuple, baskets.branches_used_together(tx, 30).collect())) == want
