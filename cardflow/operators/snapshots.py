"""Current snapshots and dated version history of customers and branches.

Deliveries repeat records and send later versions of them. These operators
reduce the clean tables to one current row per key, or to one row per
dated version. The reduction is a single ``groupBy`` on the key with a
``max`` over a struct whose field order encodes the tie rule, so it is one
shuffle with map-side partial aggregation, and a hot key costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tie-break order among customer rows with equal LAST_UPDATED: greatest wins.
CUSTOMER_TIE_ORDER = (
    "CREDIT_CARD_NO", "FULL_STREET_ADDRESS", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL",
    "LAST_NAME", "FIRST_NAME", "MIDDLE_NAME",
)

# Tie-break order among branch rows with equal LAST_UPDATED: greatest wins.
BRANCH_TIE_ORDER = (
    "BRANCH_PHONE", "BRANCH_ZIP", "BRANCH_STREET", "BRANCH_CITY", "BRANCH_STATE",
    "BRANCH_NAME",
)

CUSTOMER_ATTRIBUTES = (
    "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "CREDIT_CARD_NO", "FULL_STREET_ADDRESS",
    "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL",
)


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-null ``key``: the greatest by ``order``, nulls lowest.

    Columns not named in ``order`` follow it in the comparison, so the pick
    is deterministic even for rows that tie on every ordered column.
    Struct comparison in Spark is field by field with null below any value
    and strings compared as binary, which is exactly the tie rule.
    """
    cols = df.columns
    rest = [c for c in cols if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_pick"))
    )
    return picked.select(*[F.col(key) if c == key else F.col("_pick")[c].alias(c) for c in cols])


def current_customers(customers: DataFrame) -> DataFrame:
    """One current clean row per SSN: the latest update wins.

    Rows with a null SSN are dropped; exact repeats collapse.
    """
    return latest_per_key(customers, "SSN", ["LAST_UPDATED", *CUSTOMER_TIE_ORDER])


def current_branches(branches: DataFrame) -> DataFrame:
    """One current clean row per branch code: the latest update wins."""
    return latest_per_key(branches, "BRANCH_CODE", ["LAST_UPDATED", *BRANCH_TIE_ORDER])


# Width of the time buckets that split one customer's versions, in seconds.
HISTORY_BUCKET_SECONDS = 3600


def customer_change_history(customers: DataFrame) -> DataFrame:
    """Dated versions of each customer with validity intervals.

    One version per (SSN, LAST_UPDATED), picked by the snapshot's tie rule.
    ``VALID_TO`` is the next version's ``VALID_FROM``; the latest version is
    current. The next version is found in two levels so that no task holds
    all versions of one SSN: within each (SSN, hour) bucket by a window,
    and across buckets by a window over one row per non-empty bucket.
    """
    attrs = CUSTOMER_TIE_ORDER + ("CUST_CITY", "CUST_STATE", "CUST_COUNTRY")
    versions = (
        customers.where(F.col("SSN").isNotNull() & F.col("LAST_UPDATED").isNotNull())
        .groupBy("SSN", "LAST_UPDATED")
        .agg(F.max(F.struct(*[F.col(c) for c in attrs])).alias("_v"))
        .withColumn("_b", F.floor(F.unix_seconds("LAST_UPDATED") / F.lit(HISTORY_BUCKET_SECONDS)))
    )
    in_bucket = Window.partitionBy("SSN", "_b").orderBy("LAST_UPDATED")
    local = versions.withColumn("_next", F.lead("LAST_UPDATED").over(in_bucket))
    buckets = versions.groupBy("SSN", "_b").agg(F.min("LAST_UPDATED").alias("_first"))
    following = buckets.select(
        "SSN", "_b", F.lead("_first").over(Window.partitionBy("SSN").orderBy("_b")).alias("_next_bucket"))
    joined = local.join(following, ["SSN", "_b"])
    return joined.select(
        "SSN",
        F.col("LAST_UPDATED").alias("VALID_FROM"),
        F.coalesce("_next", "_next_bucket").alias("VALID_TO"),
        F.coalesce("_next", "_next_bucket").isNull().alias("IS_CURRENT"),
        *[F.col("_v")[c].alias(c) for c in CUSTOMER_ATTRIBUTES],
    )


def customers_as_of(history: DataFrame, as_of) -> DataFrame:
    """The customer table as it stood at instant ``as_of``.

    Each SSN's version whose validity interval contains the instant; SSNs
    first seen later are absent. ``LAST_UPDATED`` is that version's start.
    """
    at = F.lit(as_of).cast("timestamp")
    valid = (F.col("VALID_FROM") <= at) & (F.col("VALID_TO").isNull() | (F.col("VALID_TO") > at))
    return history.where(valid).select(
        "SSN", *CUSTOMER_ATTRIBUTES, F.col("VALID_FROM").alias("LAST_UPDATED"),
    )
