"""Per-card and per-customer sequences: running totals, rolling windows,
streaks, month-over-month change and top-k per customer.

A single card or SSN can hold a large share of all rows, so no window
here is partitioned by the card or SSN alone over raw rows:

* day-grain questions first aggregate to one row per (card, day), which
  bounds a card's window partition by the number of days;
* the running total is a prefix sum in levels: a window inside each
  (card, day, id block), plus the prefix over the block subtotals;
* top-k per customer keeps the k best rows of each (customer, input
  split) first, so the final window sees at most k rows per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import cents, from_cents, key_date

# Transaction ids per block in the running-total prefix sum.
ID_BLOCK_BITS = 20


def running_total_per_card(tx: DataFrame) -> DataFrame:
    """Running total of each card's spend in (day, id, arrival, value) order.

    Rows with a null card or day key are left out. ``RUNNING_TOTAL`` sums
    the cent-rounded values up to and including the row; null while none
    has a value.
    """
    rows = tx.where(F.col("CUST_CC_NO").isNotNull() & F.col("TIMEID").isNotNull()).select(
        "CUST_CC_NO", "TIMEID", "TRANSACTION_ID", "RECEIVED_AT", "TRANSACTION_VALUE",
        cents("TRANSACTION_VALUE").alias("_c"),
        F.coalesce(F.shiftright(F.col("TRANSACTION_ID"), ID_BLOCK_BITS), F.lit(-1).cast("bigint")).alias("_blk"),
    )
    block = ["CUST_CC_NO", "TIMEID", "_blk"]
    within = Window.partitionBy(*block).orderBy(
        F.col("TRANSACTION_ID").asc_nulls_first(), F.col("RECEIVED_AT").asc(),
        F.col("TRANSACTION_VALUE").asc_nulls_first(),
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    subtotals = rows.groupBy(*block).agg(F.sum("_c").alias("_bc"), F.count("_c").alias("_bn"))
    before = Window.partitionBy("CUST_CC_NO").orderBy("TIMEID", "_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = subtotals.select(
        *block,
        F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_oc"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
    )
    local = rows.select(
        "*", F.coalesce(F.sum("_c").over(within), F.lit(0)).alias("_rc"),
        F.count("_c").over(within).alias("_rn"),
    )
    joined = local.join(offsets, block, "inner")
    total_n = F.col("_rn") + F.col("_on")
    return joined.select(
        "CUST_CC_NO", "TIMEID", "TRANSACTION_ID", "RECEIVED_AT", "TRANSACTION_VALUE",
        F.when(total_n > 0, from_cents(F.col("_rc") + F.col("_oc"))).alias("RUNNING_TOTAL"),
    )


def _card_days(tx: DataFrame) -> DataFrame:
    """One row per (card, real calendar date) with its row count and cents."""
    parts = tx.select("CUST_CC_NO", "TRANSACTION_VALUE", key_date("TIMEID").alias("DATE"))
    return parts.where(F.col("CUST_CC_NO").isNotNull() & F.col("DATE").isNotNull()).groupBy("CUST_CC_NO", "DATE").agg(
        F.count(F.lit(1)).alias("DAY_COUNT"),
        F.sum(cents("TRANSACTION_VALUE")).alias("_dc"),
    )


def card_rolling_7day_spend(tx: DataFrame) -> DataFrame:
    """Per card and active day: that day's spend and the spend of the seven
    calendar days ending that day."""
    days = _card_days(tx).withColumn("_d", F.unix_date("DATE"))
    last7 = Window.partitionBy("CUST_CC_NO").orderBy("_d").rangeBetween(-6, 0)
    return days.select(
        "CUST_CC_NO", "DATE", "DAY_COUNT",
        from_cents("_dc").alias("DAY_TOTAL"),
        F.sum("DAY_COUNT").over(last7).alias("ROLLING_7D_COUNT"),
        from_cents(F.sum("_dc").over(last7)).alias("ROLLING_7D_TOTAL"),
    )


def card_activity_streaks(tx: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days on which a card was used.

    Gaps and islands: within a card, date minus its rank among the card's
    active dates is constant along a run.
    """
    days = _card_days(tx)
    order = Window.partitionBy("CUST_CC_NO").orderBy("DATE")
    islands = days.withColumn("_grp", F.date_sub(F.col("DATE"), F.row_number().over(order)))
    return islands.groupBy("CUST_CC_NO", "_grp").agg(
        F.min("DATE").alias("START_DATE"),
        F.max("DATE").alias("END_DATE"),
        F.count(F.lit(1)).cast("int").alias("DAYS"),
        F.sum("DAY_COUNT").alias("TRANSACTIONS"),
    ).drop("_grp")


def month_over_month_by_type(tx_parts: DataFrame) -> DataFrame:
    """Monthly value per type with the previous calendar month's value and
    the percentage change."""
    monthly = tx_parts.where(F.col("TRANSACTION_TYPE").isNotNull() & F.col("TIMEID").isNotNull()) \
        .groupBy("TRANSACTION_TYPE", "YEAR", "MONTH").agg(F.sum(cents("TRANSACTION_VALUE")).alias("_c"))
    month_no = F.col("YEAR") * 12 + F.col("MONTH") - 1
    cur = monthly.select("TRANSACTION_TYPE", "YEAR", "MONTH", "_c", month_no.alias("_m"))
    prev = monthly.select(
        F.col("TRANSACTION_TYPE").alias("_t"), (month_no + 1).alias("_pm"), F.col("_c").alias("_pc"),
    )
    joined = cur.join(prev, (cur["TRANSACTION_TYPE"] == prev["_t"]) & (cur["_m"] == prev["_pm"]), "left")
    total = from_cents("_c")
    previous = from_cents("_pc")
    change = F.when(previous != 0, F.lit(100.0) * (total - previous) / previous)
    return joined.select(
        "TRANSACTION_TYPE", "YEAR", "MONTH",
        total.alias("TOTAL_VALUE"), previous.alias("PREV_TOTAL_VALUE"), change.alias("CHANGE_PCT"),
    )


def top_transactions_per_customer(tx: DataFrame, k: int = 3) -> DataFrame:
    """Each SSN's ``k`` largest transactions, ranked 1 to ``k``.

    Order: value descending, then id ascending (null last), then arrival.
    The first pass keeps the top ``k`` of every (SSN, input split), so the
    final per-SSN window holds at most ``k`` rows per split.
    """
    order = [
        F.col("TRANSACTION_VALUE").desc(), F.col("TRANSACTION_ID").asc_nulls_last(),
        F.col("RECEIVED_AT").asc(), F.col("TIMEID").asc_nulls_last(),
    ]
    rows = tx.where(F.col("CUST_SSN").isNotNull() & F.col("TRANSACTION_VALUE").isNotNull()).select(
        "CUST_SSN", "TRANSACTION_ID", "TIMEID", "TRANSACTION_VALUE", "RECEIVED_AT",
        F.spark_partition_id().alias("_split"),
    )
    local = Window.partitionBy("CUST_SSN", "_split").orderBy(*order)
    candidates = rows.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy("CUST_SSN").orderBy(*order)
    return candidates.withColumn("RANK", F.row_number().over(final)).where(F.col("RANK") <= k).select(
        "CUST_SSN", F.col("RANK").cast("int").alias("RANK"), "TRANSACTION_ID", "TIMEID", "TRANSACTION_VALUE",
    )
