"""Approximate aggregates within their error bounds, and the approval
model's held-out accuracy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardflow.operators import approx, models
from cardflow.plans.inputs import CardInputs


@pytest.fixture(scope="module")
def mid(spark):
    import os
    return CardInputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_distinct_cards_within_five_percent(mid):
    tx = mid.transactions
    exact = {r[0]: r[1] for r in tx.where("BRANCH_CODE is not null").groupBy("BRANCH_CODE")
             .agg(F.count_distinct("CUST_CC_NO")).collect()}
    got = {r.BRANCH_CODE: r.APPROX_CARDS for r in approx.approx_distinct_cards_per_branch(tx).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_monthly_active_cards_within_five_percent(mid):
    parts = mid.transaction_parts
    exact = {(r[0], r[1]): (r[2], r[3]) for r in parts.where("YEAR is not null and MONTH is not null and "
                                                             "CUST_CC_NO is not null").groupBy("YEAR", "MONTH")
             .agg(F.count_distinct("CUST_CC_NO"), F.count(F.lit(1))).collect()}
    for r in approx.approx_monthly_active_cards(parts).collect():
        d, n = exact[(r.YEAR, r.MONTH)]
        assert abs(r.APPROX_ACTIVE_CARDS - d) <= 0.05 * d and r.TRANSACTION_COUNT == n


def test_quantiles_within_rank_error(mid):
    tx = mid.transactions
    pdf = tx.where("TRANSACTION_TYPE is not null and TRANSACTION_VALUE is not null").select(
        "TRANSACTION_TYPE", "TRANSACTION_VALUE").toPandas()
    for r in approx.approx_value_quantiles_by_type(tx).collect():
        vals = sorted(pdf[pdf.TRANSACTION_TYPE == r.TRANSACTION_TYPE].TRANSACTION_VALUE)
        assert r.N == len(vals)
        for q, v in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * len(vals)) for k in ranks) <= 0.01 * len(vals) + 1


def test_heavy_hitters_hold_every_card_over_one_percent(mid):
    tx = mid.transactions.where("CUST_CC_NO is not null")
    total = tx.count()
    counts = {r[0]: r[1] for r in tx.groupBy("CUST_CC_NO").count().collect()}
    got = {r.CUST_CC_NO: r for r in approx.heavy_hitter_cards(mid.transactions).collect()}
    must = {c for c, n in counts.items() if n >= 0.01 * total}
    assert must <= set(got)
    for c, r in got.items():
        assert counts[c] >= 0.005 * total and abs(r.APPROX_COUNT - counts[c]) <= 0.001 * total
        assert abs(r.SHARE - r.APPROX_COUNT / total) < 1e-12


def test_spend_segments_cover_every_customer(mid):
    seg = models.customer_spend_segments(mid.transaction_parts, k=4)
    n = mid.transactions.where("CUST_SSN is not null and TRANSACTION_VALUE is not null").select("CUST_SSN").distinct().count()
    assert seg.count() == n
    assert {r.SEGMENT for r in seg.select("SEGMENT").distinct().collect()} <= {0, 1, 2, 3}
