"""Masked extracts: linkable, complete, and free of the original numbers."""

from __future__ import annotations

import hmac

from cardflow.plans import queries
from cardflow.plans.inputs import CardInputs


def test_tokens_stand_for_their_originals(spark, small_dir):
    tx = CardInputs(spark, small_dir).transactions
    masked = queries.masked_transaction_extract(spark, small_dir, b"first").collect()
    assert len(masked) == tx.count()
    originals = {r.TRANSACTION_ID: (r.CUST_SSN, r.CUST_CC_NO) for r in tx.dropDuplicates(["TRANSACTION_ID"]).collect()}
    counts = tx.groupBy("TRANSACTION_ID").count().where("count = 1 AND TRANSACTION_ID IS NOT NULL").select("TRANSACTION_ID")
    single = {r[0] for r in counts.collect()}
    for column, at in (("CUSTOMER_TOKEN", 0), ("CARD_TOKEN", 1)):
        pairs = {(originals[r.TRANSACTION_ID][at], r[column]) for r in masked if r.TRANSACTION_ID in single}
        assert len({o for o, _ in pairs}) == len({t for _, t in pairs}) == len(pairs)
        assert all((o is None) == (t is None) and (o is None or str(o) not in t) for o, t in pairs)
    again = queries.masked_transaction_extract(spark, small_dir, b"first")
    assert {r.CARD_TOKEN for r in again.collect()} == {r.CARD_TOKEN for r in masked}
    card = next(r for r in tx.where("CUST_CC_NO IS NOT NULL").limit(1).collect()).CUST_CC_NO
    assert hmac.new(b"first", f"card:{card}".encode(), "sha256").hexdigest() in {r.CARD_TOKEN for r in masked}
    assert "first" not in again._jdf.queryExecution().toString()
    other = {r.CARD_TOKEN for r in queries.masked_transaction_extract(spark, small_dir, b"second").collect()}
    assert other & {r.CARD_TOKEN for r in masked} <= {None}
