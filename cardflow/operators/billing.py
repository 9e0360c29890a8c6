"""Bills that late rows changed, and transactions out of line with a card's past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import cents, from_cents
from cardflow.operators.upserts import TRANSACTION_ORDER, latest_transactions


def statement_corrections(tx_parts: DataFrame, grace_days: int = 3) -> DataFrame:
    """Monthly card bills whose lines or amount changed after the statement went out.

    A month's statement is issued ``grace_days`` after the month's end, from
    the latest version of each transaction that had landed by then. A row is
    on that statement if it had landed and the next version of its id had
    not, so one pass over each id's versions decides both bills.
    """
    rows = tx_parts.where(F.col("TRANSACTION_ID").isNotNull())
    rest = [c for c in ("CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE") if c not in TRANSACTION_ORDER]
    versions = Window.partitionBy("TRANSACTION_ID").orderBy(*TRANSACTION_ORDER, *rest)
    month_end = F.last_day(F.make_date("YEAR", "MONTH", F.lit(1)))
    issued = F.to_timestamp(F.date_add(month_end, 1 + grace_days))
    bills = rows.withColumn("_next", F.lead("RECEIVED_AT").over(versions)).where(
        F.col("CUST_CC_NO").isNotNull() & F.col("YEAR").isNotNull() & F.col("MONTH").between(1, 12))
    billed = (F.col("RECEIVED_AT") < issued) & (F.col("_next").isNull() | (F.col("_next") >= issued))
    correct, amount = F.col("_next").isNull(), F.coalesce(cents("TRANSACTION_VALUE"), F.lit(0))
    totals = bills.groupBy("CUST_CC_NO", "YEAR", "MONTH").agg(
        F.count_if(billed).alias("BILLED_LINES"), F.count_if(correct).alias("CORRECT_LINES"),
        F.sum(F.when(billed, amount).otherwise(0)).alias("_billed"), F.sum(F.when(correct, amount).otherwise(0)).alias("_correct"))
    return totals.where((F.col("BILLED_LINES") != F.col("CORRECT_LINES")) | (F.col("_billed") != F.col("_correct"))).select(
        "CUST_CC_NO", "YEAR", "MONTH", "BILLED_LINES", "CORRECT_LINES", from_cents("_billed").alias("BILLED_AMOUNT"),
        from_cents("_correct").alias("CORRECT_AMOUNT"), from_cents(F.col("_correct") - F.col("_billed")).alias("DIFFERENCE"))


def unusual_card_spend(tx: DataFrame, min_history: int = 10, threshold: float = 4.0) -> DataFrame:
    """Transactions more than ``threshold`` standard deviations above the card's earlier days.

    The past is summed per card and day first, so a card's window holds days
    rather than transactions, and a fleet card's rows never meet in one task.
    Values are summed as distances from the card's median day, which keeps
    the variance accurate beside a few very large amounts. A past of equal
    amounts has no deviation, whatever rounding leaves of it, and no result.
    """
    value = F.col("TRANSACTION_VALUE")
    rows = latest_transactions(tx).where(F.col("CUST_CC_NO").isNotNull() & F.col("TIMEID").isNotNull() & value.isNotNull())
    days = rows.groupBy("CUST_CC_NO", "TIMEID").agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), (F.var_pop(value) * F.count(F.lit(1))).alias("spread"),
        F.min(value).alias("least"), F.max(value).alias("most"))
    before = Window.partitionBy("CUST_CC_NO").orderBy("TIMEID").rowsBetween(Window.unboundedPreceding, -1)
    centre = F.median("mean").over(Window.partitionBy("CUST_CC_NO"))
    shifted = days.withColumn("shift", F.col("mean") - centre).withColumn("centre", centre)
    past = shifted.select(
        F.col("CUST_CC_NO").alias("_card"), F.col("TIMEID").alias("_day"), "centre",
        F.sum("n").over(before).alias("PRIOR_COUNT"), F.sum(F.col("n") * F.col("shift")).over(before).alias("first"),
        F.sum(F.col("spread") + F.col("n") * F.col("shift") ** 2).over(before).alias("second"),
        (F.min("least").over(before) < F.max("most").over(before)).alias("varies")
    ).where((F.col("PRIOR_COUNT") >= max(min_history, 2)) & F.col("varies")).select(
        "_card", "_day", "PRIOR_COUNT", (F.col("centre") + F.col("first") / F.col("PRIOR_COUNT")).alias("PRIOR_MEAN"),
        F.sqrt(F.greatest(F.col("second") - F.col("first") ** 2 / F.col("PRIOR_COUNT"), F.lit(0.0)) / (F.col("PRIOR_COUNT") - 1))
        .alias("PRIOR_STDDEV")).where(F.col("PRIOR_STDDEV") > 0)
    scored = rows.join(past, (F.col("CUST_CC_NO") == F.col("_card")) & (F.col("TIMEID") == F.col("_day"))) \
        .withColumn("SCORE", (value - F.col("PRIOR_MEAN")) / F.col("PRIOR_STDDEV"))
    return scored.where(F.col("SCORE") > threshold).select(
        "TRANSACTION_ID", "CUST_CC_NO", "TIMEID", "TRANSACTION_VALUE", "PRIOR_COUNT", "PRIOR_MEAN", "PRIOR_STDDEV", "SCORE")
