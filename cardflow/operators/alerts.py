"""Patterns of purchases that point to a misused card."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import cents, from_cents, key_date
from cardflow.operators.upserts import TRANSACTION_ORDER, latest_transactions
from cardflow.operators.windows import ID_BLOCK_BITS


def card_testing_alerts(tx: DataFrame, small: float = 20.0, large: float = 100.0, min_small: int = 3, days: int = 30) -> DataFrame:
    """Purchases of at least ``large`` that directly follow ``min_small`` or more purchases of at most ``small``.

    The run before a purchase reaches back to the last one above ``small``,
    and no further than ``days`` calendar days. Current transactions with a
    card, a real date and an amount above zero take part, in (day, id) order.

    Small purchases are numbered along each card, so a run is all of them
    between two numbers: the one reached at the purchase, and the highest of
    those reached at the last larger purchase and before the first day in
    reach. Each is a running sum or maximum, taken inside blocks of a card's
    day and then over one row for each block, so that no task holds all
    transactions of a busy card.
    """
    if large <= small:
        raise ValueError("large must be above small")
    day, block = ["CUST_CC_NO", "_day"], ["CUST_CC_NO", "_day", "_block"]
    is_small = F.col("TRANSACTION_VALUE") <= small
    # Of what decides between versions, the columns used here come first. All that follows derives from
    # four narrow columns, dealt by block once for both the blocks' totals and the purchases themselves.
    rows = latest_transactions(tx.select("TRANSACTION_ID", *TRANSACTION_ORDER)).select(
        "TRANSACTION_ID", "CUST_CC_NO", "TRANSACTION_VALUE", F.unix_date(key_date("TIMEID")).alias("_day"),
        F.shiftright("TRANSACTION_ID", ID_BLOCK_BITS).alias("_block")) \
        .where(F.col("CUST_CC_NO").isNotNull() & F.col("_day").isNotNull() & (F.col("TRANSACTION_VALUE") > 0) & ~F.isnan("TRANSACTION_VALUE")) \
        .repartition(*block).withColumns({"_small": is_small, "_cents": F.when(is_small, cents("TRANSACTION_VALUE")).otherwise(0)})

    # A place on the card is the number of small purchases up to it and their sum; both only grow.
    so_far = Window.partitionBy(*block).orderBy("TRANSACTION_ID").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("_at", F.struct(F.count_if("_small").over(so_far).alias("n"), F.sum("_cents").over(so_far).alias("c")))
    placed = placed.withColumn("_larger", F.max(F.when(~F.col("_small"), F.col("_at"))).over(so_far.rowsBetween(Window.unboundedPreceding, -1)))

    blocks = placed.groupBy(*block).agg(F.count_if("_small").alias("n"), F.sum("_cents").alias("c"),
                                        F.max(F.when(~F.col("_small"), F.col("_at"))).alias("larger"))
    earlier = Window.partitionBy("CUST_CC_NO").orderBy("_day", "_block").rowsBetween(Window.unboundedPreceding, -1)
    start = F.struct(*[F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(x) for x in "nc"])
    blocks = blocks.withColumn("start", start)
    blocks = blocks.withColumn("stop", F.max(_moved("start", "larger")).over(earlier))

    in_reach = Window.partitionBy("CUST_CC_NO").orderBy("_day").rangeBetween(-days, 0)
    reach = blocks.groupBy(*day).agg(F.min("start").alias("start"), F.sum("n").alias("n")) \
        .select(*day, F.min("start").over(in_reach).alias("first"),
                F.collect_list(F.when(F.col("n") > 0, F.struct(F.col("start.n").alias("n"), "_day"))).over(in_reach).alias("small_days"))

    found = placed.where((F.col("TRANSACTION_VALUE") >= large) & ~F.col("_small")) \
        .join(blocks.select(*block, "start", "stop"), block).join(reach, day) \
        .withColumn("_from", F.greatest("first", "stop", _moved("start", "_larger"))) \
        .withColumn("_to", _moved("start", "_at"))
    first_day = F.array_max(F.filter("small_days", lambda d: d["n"] <= F.col("_from.n")))["_day"]
    count = F.col("_to.n") - F.col("_from.n")
    as_key = lambda day: F.date_format(F.date_from_unix_date(day), "yyyyMMdd")
    return found.where(count >= max(min_small, 1)).select(
        "TRANSACTION_ID", "CUST_CC_NO", as_key("_day").alias("TIMEID"), "TRANSACTION_VALUE", count.alias("SMALL_COUNT"),
        from_cents(F.col("_to.c") - F.col("_from.c")).alias("SMALL_TOTAL"),
        as_key(first_day).alias("FIRST_SMALL_TIMEID"))


def _moved(start: str, place: str) -> F.Column:
    """A place counted from a block's start, counted from the card's first purchase; null stays null."""
    return F.when(F.col(place).isNotNull(), F.struct(*[(F.col(f"{start}.{x}") + F.col(f"{place}.{x}")).alias(x) for x in "nc"]))
