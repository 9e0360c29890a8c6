"""Landing monitors: how late transactions arrive, and how transaction
types are spelt on arrival.

Both are single grouped aggregations over the clean transactions; the lag
percentiles use Spark's approximate percentile with a fixed-size buffer
per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import key_date

# Days after the purchase day within which a row is expected to land.
GRACE_DAYS = 2
# Accuracy of the lag percentiles: rank error at most rows / accuracy.
LAG_ACCURACY = 10_000


def arrival_lag_profile(tx: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per purchase month: rows, rows landing after the grace period, and
    the median, 90th percentile and largest landing lag in whole UTC days.

    Rows without a real purchase date are left out. The lag is the UTC day
    the row landed minus the purchase day.
    """
    day = key_date("TIMEID")
    landed_day = F.floor(F.unix_seconds("RECEIVED_AT") / F.lit(86400)).cast("int")
    lag = (landed_day - F.unix_date(day)).alias("_lag")
    rows = tx.select(F.year(day).alias("YEAR"), F.month(day).alias("MONTH"), lag).where(F.col("YEAR").isNotNull())
    q = F.percentile_approx("_lag", [0.5, 0.9], LAG_ACCURACY)
    return rows.groupBy("YEAR", "MONTH").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(F.col("_lag") > F.lit(grace_days)).alias("LATE_ROWS"),
        q.alias("_q"),
        F.max("_lag").alias("MAX_LAG_DAYS"),
    ).select(
        "YEAR", "MONTH", "ROWS", "LATE_ROWS",
        F.col("_q")[0].alias("P50_LAG_DAYS"), F.col("_q")[1].alias("P90_LAG_DAYS"), "MAX_LAG_DAYS",
    )


def transaction_type_variants(tx: DataFrame) -> DataFrame:
    """Raw spellings of each transaction type and their share.

    ``NORMALIZED_TYPE`` is the type trimmed and title cased; each raw
    spelling under it gets its row count and its share of the normalized
    type's rows. Null types are left out.
    """
    t = F.col("TRANSACTION_TYPE")
    per_variant = tx.where(t.isNotNull()).groupBy(
        F.initcap(F.trim(t)).alias("NORMALIZED_TYPE"), t.alias("VARIANT")
    ).agg(F.count(F.lit(1)).alias("ROWS"))
    per_type = per_variant.groupBy("NORMALIZED_TYPE").agg(F.sum("ROWS").alias("_total"))
    return per_variant.join(per_type, "NORMALIZED_TYPE").select(
        "NORMALIZED_TYPE", "VARIANT", "ROWS", (F.col("ROWS") / F.col("_total")).alias("SHARE"),
    )
