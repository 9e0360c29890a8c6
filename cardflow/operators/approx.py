"""Cheap aggregates over the full history: distinct counts by HyperLogLog++,
quantiles by Spark's approximate percentile, heavy-hitter cards.

All of them are ordinary grouped aggregations with fixed-size buffers, so
a hot branch or month costs no more memory than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ estimates (1%).
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most N / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_cards_per_branch(tx: DataFrame) -> DataFrame:
    """Estimated distinct cards per branch code, unknown codes included."""
    return tx.where(F.col("BRANCH_CODE").isNotNull()).groupBy("BRANCH_CODE").agg(
        F.approx_count_distinct("CUST_CC_NO", rsd=DISTINCT_RSD).alias("APPROX_CARDS"),
    )


def approx_monthly_active_cards(tx_parts: DataFrame) -> DataFrame:
    """Estimated distinct cards and the exact row count per calendar month."""
    return tx_parts.where(
        F.col("YEAR").isNotNull() & F.col("MONTH").isNotNull() & F.col("CUST_CC_NO").isNotNull()
    ).groupBy("YEAR", "MONTH").agg(
        F.approx_count_distinct("CUST_CC_NO", rsd=DISTINCT_RSD).alias("APPROX_ACTIVE_CARDS"),
        F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
    )


def approx_value_quantiles_by_type(tx: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of value per type."""
    q = F.percentile_approx("TRANSACTION_VALUE", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return tx.where(F.col("TRANSACTION_TYPE").isNotNull() & F.col("TRANSACTION_VALUE").isNotNull()) \
        .groupBy("TRANSACTION_TYPE").agg(F.count(F.lit(1)).alias("N"), q.alias("_q")) \
        .select("TRANSACTION_TYPE", "N", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90"),
                F.col("_q")[2].alias("P99"))


def heavy_hitter_cards(tx: DataFrame, share: float = 0.01) -> DataFrame:
    """Cards holding at least ``share`` of all rows with a non-null card.

    Counts come from one map-side-combined aggregation, so they are exact
    (zero error) and the hot card is reduced on every mapper before the
    shuffle. The total is a one-row aggregate of those counts.
    """
    per_card = tx.where(F.col("CUST_CC_NO").isNotNull()).groupBy("CUST_CC_NO").agg(
        F.count(F.lit(1)).alias("APPROX_COUNT"))
    total = per_card.agg(F.sum("APPROX_COUNT").alias("_t")).withColumn("_k", F.lit(1))
    return (
        per_card.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .where(F.col("APPROX_COUNT") >= F.lit(share) * F.col("_t"))
        .select("CUST_CC_NO", "APPROX_COUNT", (F.col("APPROX_COUNT") / F.col("_t")).alias("SHARE"))
    )


# Size of a day's sketch: 2 ** 14 hashes, at most 128 KB, for an error below 1 % in two of three cases.
SKETCH_SIZE = 14


def daily_card_sketches(tx_parts: DataFrame) -> DataFrame:
    """One theta sketch of the cards active on each day: YEAR, MONTH, DAY and CARDS.

    A sketch keeps the smallest hashes, so those of several days can be
    joined and intersected later without the transactions. Days are those of
    the day key, real dates or not.
    """
    active = tx_parts.where(F.col("CUST_CC_NO").isNotNull() & F.col("YEAR").isNotNull() & F.col("MONTH").between(1, 12))
    return active.groupBy("YEAR", "MONTH", "DAY").agg(F.theta_sketch_agg("CUST_CC_NO", SKETCH_SIZE).alias("CARDS"))


def card_overlap(periods: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Cards active in both and in either of two periods, from sketches alone.

    ``periods`` has PERIOD and CARDS (a sketch), any number of rows for each
    period; ``pairs`` has PERIOD_A and PERIOD_B, by default every period with
    every later one.
    """
    whole = periods.groupBy("PERIOD").agg(F.theta_union_agg("CARDS", SKETCH_SIZE).alias("CARDS"))
    a, b = (whole.select(F.col("PERIOD").alias(f"PERIOD_{x}"), F.col("CARDS").alias(f"_{x}")) for x in "AB")
    both = a.join(b, F.col("PERIOD_A") < F.col("PERIOD_B")) if pairs is None else pairs.join(a, "PERIOD_A").join(b, "PERIOD_B")
    either = F.theta_sketch_estimate(F.theta_union("_A", "_B", SKETCH_SIZE))
    common = F.theta_sketch_estimate(F.theta_intersection("_A", "_B"))
    return both.select("PERIOD_A", "PERIOD_B", F.least(common, either).alias("APPROX_BOTH"), either.alias("APPROX_EITHER"))
