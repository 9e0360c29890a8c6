"""Validation and reconciliation: quarantined rows, orphan references,
card/SSN disagreements, shared cards, loan de-duplication and column
profiles of the raw tables.

Reference checks first reduce transactions to their distinct keys (a
map-side-combined aggregation), test those against the customer and
branch key sets, and only then go back to the transaction rows through a
skew-safe join, so a hot key is never shuffled to one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import key_date
from cardflow.operators.joins import hot_keys, skew_safe_join

# Dimension tables up to this many rows are broadcast to the join.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows;
    otherwise leave the join strategy to the planner."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def _checks() -> list[tuple[str, F.Column]]:
    """Quarantine checks in ascending order of their names."""
    return [
        ("bad_date", key_date("TIMEID").isNull()),
        ("no_branch", F.col("BRANCH_CODE").isNull()),
        ("no_card", F.col("CUST_CC_NO").isNull()),
        ("no_id", F.col("TRANSACTION_ID").isNull()),
        ("no_ssn", F.col("CUST_SSN").isNull()),
        ("no_value", F.col("TRANSACTION_VALUE").isNull()),
    ]


def _fails() -> F.Column:
    return reduce(lambda a, b: a | b, [cond for _, cond in _checks()])


def transaction_quarantine(tx: DataFrame) -> DataFrame:
    """Transactions unfit for billing or reporting, with ``REASONS``: every
    check the row fails, in ascending order.

    The reasons are joined and split as text, which keeps the expression
    inside generated code; the check names hold no comma.
    """
    joined = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in _checks()])
    return tx.where(_fails()).withColumn("REASONS", F.split(joined, ","))


def transactions_passing(tx: DataFrame) -> DataFrame:
    """Transactions that pass every quarantine check."""
    return tx.where(~_fails())


def orphan_transactions(tx: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Transactions whose SSN, card or branch code is unknown.

    Null references are not orphans. Customers include older versions. The
    transactions are read twice: once for their distinct (SSN, card) pairs
    and how often each occurs, and once for the rows themselves.
    """
    t = tx.select("TRANSACTION_ID", "CUST_CC_NO", "CUST_SSN", "BRANCH_CODE")
    pairs = t.groupBy("CUST_SSN", "CUST_CC_NO").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    ssn_ref = pairs.where(F.col("CUST_SSN").isNotNull()).select("CUST_SSN").distinct()
    unknown_ssn = ssn_ref.join(
        customers.select(F.col("SSN").alias("CUST_SSN")).distinct(), "CUST_SSN", "left_anti"
    ).select(F.col("CUST_SSN").alias("_ussn"), F.lit(True).alias("UNKNOWN_SSN"))
    card_ref = pairs.where(F.col("CUST_CC_NO").isNotNull()).select("CUST_CC_NO").distinct()
    unknown_card = card_ref.join(
        customers.select(F.col("CREDIT_CARD_NO").alias("CUST_CC_NO")).distinct(), "CUST_CC_NO", "left_anti"
    ).select(F.col("CUST_CC_NO").alias("_ucard"), F.lit(True).alias("UNKNOWN_CARD"))
    known_codes = broadcast_if_small(branches.select(F.col("BRANCH_CODE").alias("_kb")).distinct())

    flagged = skew_safe_join(t, unknown_ssn, [("CUST_SSN", "_ussn")], how="left", hot=hot_keys(pairs, ["CUST_SSN"], rows="_n"))
    flagged = skew_safe_join(flagged, unknown_card, [("CUST_CC_NO", "_ucard")], how="left",
                             hot=hot_keys(pairs, ["CUST_CC_NO"], rows="_n"))
    flagged = flagged.join(known_codes, flagged["BRANCH_CODE"] == known_codes["_kb"], "left")
    out = flagged.select(
        "TRANSACTION_ID", "CUST_CC_NO", "CUST_SSN", "BRANCH_CODE",
        F.coalesce("UNKNOWN_SSN", F.lit(False)).alias("UNKNOWN_SSN"),
        F.coalesce("UNKNOWN_CARD", F.lit(False)).alias("UNKNOWN_CARD"),
        (F.col("BRANCH_CODE").isNotNull() & F.col("_kb").isNull()).alias("UNKNOWN_BRANCH"),
    )
    return out.where(F.col("UNKNOWN_SSN") | F.col("UNKNOWN_CARD") | F.col("UNKNOWN_BRANCH"))


def card_ssn_mismatch(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions whose card is not on any customer row of their SSN,
    with the lowest SSN that does hold the card (null if none)."""
    t = tx.where(F.col("CUST_CC_NO").isNotNull() & F.col("CUST_SSN").isNotNull()).select(
        "TRANSACTION_ID", "CUST_CC_NO", "CUST_SSN")
    owned = customers.where(F.col("SSN").isNotNull() & F.col("CREDIT_CARD_NO").isNotNull()).select(
        F.col("SSN").alias("CUST_SSN"), F.col("CREDIT_CARD_NO").alias("CUST_CC_NO")).distinct()
    holders = customers.where(F.col("CREDIT_CARD_NO").isNotNull()).groupBy(
        F.col("CREDIT_CARD_NO").alias("CUST_CC_NO")).agg(F.min("SSN").alias("CARD_HOLDER_SSN"))
    bad_pairs = (
        t.select("CUST_SSN", "CUST_CC_NO").distinct()
        .join(owned, ["CUST_SSN", "CUST_CC_NO"], "left_anti")
        .join(holders, "CUST_CC_NO", "left")
        .select(F.col("CUST_SSN").alias("_bs"), F.col("CUST_CC_NO").alias("_bc"), "CARD_HOLDER_SSN")
    )
    joined = skew_safe_join(t, bad_pairs, [("CUST_SSN", "_bs"), ("CUST_CC_NO", "_bc")])
    return joined.select("TRANSACTION_ID", "CUST_CC_NO", "CUST_SSN", "CARD_HOLDER_SSN")


def shared_card_holders(current: DataFrame) -> DataFrame:
    """Cards held by two or more current customers, with their SSNs."""
    return (
        current.where(F.col("CREDIT_CARD_NO").isNotNull())
        .groupBy("CREDIT_CARD_NO")
        .agg(F.array_sort(F.collect_set("SSN")).alias("HOLDER_SSNS"))
        .select("CREDIT_CARD_NO", F.size("HOLDER_SSNS").cast("bigint").alias("HOLDER_COUNT"), "HOLDER_SSNS")
        .where(F.col("HOLDER_COUNT") >= 2)
    )


def _loan_versions(loans: DataFrame) -> DataFrame:
    row = F.struct(*[F.col(c) for c in loans.columns])
    return loans.groupBy("Application_ID").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))


def loan_applications_dedup(loans: DataFrame) -> DataFrame:
    """One row per application id that arrives with a single distinct
    content; exact repeats collapse. Ids with conflicting rows are left
    out (see :func:`loan_conflicts`)."""
    v = _loan_versions(loans)
    return v.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select("_lo.*")


def loan_conflicts(loans: DataFrame) -> DataFrame:
    """Every distinct row of the application ids that arrive with
    conflicting contents."""
    v = _loan_versions(loans)
    ids = v.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select("Application_ID")
    return loans.join(ids, "Application_ID", "left_semi").dropDuplicates()


def _as_text(df: DataFrame, name: str) -> F.Column:
    """A column's values as text that is equal exactly when the values are
    (floating zero of either sign counts once, as in Spark's own distinct)."""
    c = F.col(name)
    if dict(df.dtypes)[name] in ("double", "float"):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column of ``df``,
    and the table's count of duplicate rows.

    Distinct values are counted on narrow (column, value) pairs: every row
    is exploded into one small pair per column, pairs are deduplicated on
    the mappers first and shuffled once, and each column's distinct pairs
    are counted. This moves only the distinct values of each column, not a
    full-width copy of the row per column.
    """
    cols = df.columns
    totals = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), _as_text(df, c).alias("_v")) for i, c in enumerate(cols)
    ])).alias("_p")).select("_p._i", "_p._v").where(F.col("_v").isNotNull())
    distinct = pairs.distinct().groupBy("_i").agg(F.count(F.lit(1)).alias("DISTINCT_VALUES"))
    distinct_rows = df.groupBy(*cols).agg(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias("_drows"))
    spark = df.sparkSession
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "_i int, COLUMN_NAME string")
    one = F.lit(1).alias("_k")
    whole = totals.select("*", one).join(distinct_rows.select("*", one), "_k")
    per_col = names.join(distinct, "_i", "left").select("*", one).join(whole, "_k")
    nulls = F.col("_rows") - F.element_at(F.array(*[F.col(f"_nn{i}") for i in range(len(cols))]), F.col("_i") + 1)
    return per_col.select(
        F.lit(table_name).alias("TABLE_NAME"), "COLUMN_NAME", F.col("_rows").alias("ROWS"),
        nulls.alias("NULLS"),
        F.coalesce("DISTINCT_VALUES", F.lit(0)).cast("bigint").alias("DISTINCT_VALUES"),
        (F.col("_rows") - F.col("_drows")).alias("DUPLICATE_ROWS"),
    )


def data_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several named tables, stacked."""
    return reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in tables.items()])
