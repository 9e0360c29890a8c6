"""Keyed merges: the latest version of every transaction id.

A correction arrives as a later row with the same transaction id. The
current table keeps, per id, the row with the greatest arrival time, then
the greatest value (null lowest), then the greatest day, card and further
columns. The reduction is associative and
commutative, so merging batches in any order, or merging a batch twice,
gives the same table: the basis of the idempotent upsert and of the
streaming ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.snapshots import latest_per_key

TRANSACTION_ORDER = ["RECEIVED_AT", "TRANSACTION_VALUE", "TIMEID", "CUST_CC_NO"]


def latest_transactions(tx: DataFrame) -> DataFrame:
    """One row per non-null transaction id: its latest version."""
    return latest_per_key(tx, "TRANSACTION_ID", TRANSACTION_ORDER)


def transactions_without_id(tx: DataFrame) -> DataFrame:
    """Rows that cannot be merged because they carry no transaction id."""
    return tx.where(F.col("TRANSACTION_ID").isNull())
