"""Reports: the aggregates behind the charts, and all-keys forms of the
console questions.

Every report is one aggregation (map-side partial aggregation, then one
shuffle on the group key) over the clean tables. Top-k reports end in
``orderBy(...).limit(k)``, which Spark plans as a distributed
``TakeOrderedAndProject``: each task keeps only its k best rows.
Where a report needs customer or branch attributes, transactions are
aggregated to the join key first, so the join sees one row per key
and the hot fleet account cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import cents, from_cents, money_avg, money_sum, percent, year_month


def customers_by_state(customers: DataFrame) -> DataFrame:
    """Customer records per state (rows, not distinct SSNs), largest first."""
    return (
        customers.groupBy("CUST_STATE")
        .agg(F.count(F.lit(1)).alias("CUSTOMER_COUNT"))
        .orderBy(F.col("CUSTOMER_COUNT").desc(), F.col("CUST_STATE").asc_nulls_last())
    )


def customers_by_state_distinct(current: DataFrame) -> DataFrame:
    """Distinct current customers per state, each SSN at its latest address."""
    return customers_by_state(current)


def transactions_by_type(tx: DataFrame) -> DataFrame:
    """Transactions per exact type text, largest first; null is a group."""
    return (
        tx.groupBy("TRANSACTION_TYPE")
        .agg(F.count(F.lit(1)).alias("TRANSACTION_COUNT"))
        .orderBy(F.col("TRANSACTION_COUNT").desc(), F.col("TRANSACTION_TYPE").asc_nulls_last())
    )


def top_transaction_type(tx: DataFrame) -> DataFrame:
    """The most frequent non-null type; a tie goes to the smallest text."""
    return (
        tx.where(F.col("TRANSACTION_TYPE").isNotNull())
        .groupBy("TRANSACTION_TYPE")
        .agg(F.count(F.lit(1)).alias("TRANSACTION_COUNT"))
        .orderBy(F.col("TRANSACTION_COUNT").desc(), F.col("TRANSACTION_TYPE").asc())
        .limit(1)
    )


def type_totals_all(tx: DataFrame) -> DataFrame:
    """Count and value for every non-null type at once."""
    return (
        tx.where(F.col("TRANSACTION_TYPE").isNotNull())
        .groupBy("TRANSACTION_TYPE")
        .agg(
            F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
            money_sum("TRANSACTION_VALUE").alias("TOTAL_TRANSACTION_VALUE"),
        )
        .orderBy(F.col("TRANSACTION_COUNT").desc(), F.col("TRANSACTION_TYPE").asc())
    )


def state_totals_all(tx: DataFrame, branches: DataFrame) -> DataFrame:
    """Count and value of transactions for every branch state at once.

    Transactions are first reduced to one row per branch code; the
    (code, state) pairs are made distinct, so a branch listed twice counts
    once per state. States without transactions show 0 and null.
    """
    per_code = tx.where(F.col("BRANCH_CODE").isNotNull()).groupBy("BRANCH_CODE").agg(
        F.count("TRANSACTION_ID").alias("_n"),
        F.sum(cents("TRANSACTION_VALUE")).alias("_c"),
    )
    code_state = branches.where(F.col("BRANCH_STATE").isNotNull()).select("BRANCH_CODE", "BRANCH_STATE").distinct()
    return (
        code_state.join(per_code, "BRANCH_CODE", "left")
        .groupBy(F.col("BRANCH_STATE").alias("STATE"))
        .agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("TOTAL_TRANSACTION"),
            from_cents(F.sum("_c")).alias("TOTAL_TRANSACTION_VALUE"),
        )
        .orderBy(F.col("TOTAL_TRANSACTION_VALUE").desc_nulls_last(), F.col("STATE").asc())
    )


def top_customers(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` SSNs with the largest total value; ties to the lower SSN."""
    return (
        tx.where(F.col("CUST_SSN").isNotNull())
        .groupBy("CUST_SSN")
        .agg(money_sum("TRANSACTION_VALUE").alias("TOTAL"))
        .orderBy(F.col("TOTAL").desc_nulls_last(), F.col("CUST_SSN").asc())
        .limit(n)
    )


def top_months(tx: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` ``yyyyMM`` months with the largest total value."""
    return (
        tx.where(F.col("TIMEID").isNotNull())
        .groupBy(year_month("TIMEID").alias("MONTH"))
        .agg(money_sum("TRANSACTION_VALUE").alias("TOT_TRANSACTION_VALUE"))
        .orderBy(F.col("TOT_TRANSACTION_VALUE").desc_nulls_last(), F.col("MONTH").asc())
        .limit(n)
    )


def top_branches(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` branch codes with the largest total value."""
    return (
        tx.where(F.col("BRANCH_CODE").isNotNull())
        .groupBy("BRANCH_CODE")
        .agg(
            F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
            money_sum("TRANSACTION_VALUE").alias("TOTAL_VALUE"),
        )
        .orderBy(F.col("TOTAL_VALUE").desc_nulls_last(), F.col("BRANCH_CODE").asc())
        .limit(n)
    )


def _rejection_measures() -> list:
    total = F.count(F.lit(1))
    rejected = F.count_if(F.col("Application_Status") == F.lit("N"))
    return [total.alias("TOTAL"), rejected.alias("REJECTED")]


def _with_rates(df: DataFrame) -> DataFrame:
    rate = percent("REJECTED", "TOTAL")
    return df.withColumn("REJECTION_PCT", rate).withColumn(
        "APPROVAL_PCT", F.lit(100.0) - F.col("REJECTION_PCT")
    )


def loan_rejection_rate(loans: DataFrame, gender: str = "Male", married: str = "Yes") -> DataFrame:
    """Rejected and approved shares of one applicant segment, one row.

    Approval is 100 minus rejection, so a missing status counts as
    approved. An empty segment gives zero counts and null shares.
    """
    seg = loans.where((F.col("Gender") == F.lit(gender)) & (F.col("Married") == F.lit(married)))
    out = seg.agg(*_rejection_measures())
    return _with_rates(out).select(
        F.lit(gender).alias("GENDER"), F.lit(married).alias("MARRIED"),
        "TOTAL", "REJECTED", "REJECTION_PCT", "APPROVAL_PCT",
    )


def loan_rejection_by_segment(loans: DataFrame) -> DataFrame:
    """Rejection shares per (gender, married) pair, per gender and overall,
    in one rollup pass. Null attribute values are groups of their own."""
    rolled = loans.rollup("Gender", "Married").agg(
        *_rejection_measures(), F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "pair").when(F.col("_g") == 1, "gender").otherwise("all")
    return _with_rates(rolled).select(
        level.alias("LEVEL"), F.col("Gender").alias("GENDER"), F.col("Married").alias("MARRIED"),
        "TOTAL", "REJECTED", "REJECTION_PCT", "APPROVAL_PCT",
    )


def loan_approval_rollup(loans: DataFrame) -> DataFrame:
    """Approval and rejection counts by property area and income band, with
    area subtotals and a grand total."""
    status = F.col("Application_Status")
    rolled = loans.rollup("Property_Area", "Income").agg(
        F.count(F.lit(1)).alias("TOTAL"),
        F.count_if(status == F.lit("Y")).alias("APPROVED"),
        F.count_if(status == F.lit("N")).alias("REJECTED"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "area_income").when(F.col("_g") == 1, "area").otherwise("all")
    return rolled.select(
        level.alias("LEVEL"),
        F.col("Property_Area").alias("PROPERTY_AREA"),
        F.col("Income").alias("INCOME"),
        "TOTAL", "APPROVED", "REJECTED",
        (F.col("TOTAL") - F.col("APPROVED") - F.col("REJECTED")).alias("OTHER"),
        percent("APPROVED", "TOTAL").alias("APPROVAL_PCT"),
    )


def year_month_rollup(tx_parts: DataFrame) -> DataFrame:
    """Count and value per (year, month), per year and overall, one pass."""
    rolled = tx_parts.where(F.col("TIMEID").isNotNull()).rollup("YEAR", "MONTH").agg(
        F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
        money_sum("TRANSACTION_VALUE").alias("TOTAL_VALUE"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "year").otherwise("all")
    return rolled.select(level.alias("LEVEL"), "YEAR", "MONTH", "TRANSACTION_COUNT", "TOTAL_VALUE")


def daily_transaction_totals(tx: DataFrame) -> DataFrame:
    """Count, value and distinct cards per day key, impossible dates kept."""
    return tx.where(F.col("TIMEID").isNotNull()).groupBy("TIMEID").agg(
        F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
        money_sum("TRANSACTION_VALUE").alias("TOTAL_VALUE"),
        F.count_distinct("CUST_CC_NO").alias("DISTINCT_CARDS"),
    )


def customer_monthly_spend(tx_parts: DataFrame) -> DataFrame:
    """Count and value per (SSN on the transaction, year, month)."""
    keys = ["CUST_SSN", "YEAR", "MONTH"]
    return tx_parts.where(F.col("CUST_SSN").isNotNull() & F.col("YEAR").isNotNull() & F.col("MONTH").isNotNull()) \
        .groupBy(*keys).agg(
            F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
            money_sum("TRANSACTION_VALUE").alias("TOTAL_VALUE"),
        )


def card_holders(current: DataFrame) -> DataFrame:
    """One holder per card: the current customer with the lowest SSN."""
    return (
        current.where(F.col("CREDIT_CARD_NO").isNotNull())
        .groupBy("CREDIT_CARD_NO")
        .agg(F.min(F.struct("SSN", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME")).alias("h"))
        .select(
            "CREDIT_CARD_NO",
            F.col("h.SSN").alias("HOLDER_SSN"),
            F.col("h.FIRST_NAME").alias("FIRST_NAME"),
            F.col("h.MIDDLE_NAME").alias("MIDDLE_NAME"),
            F.col("h.LAST_NAME").alias("LAST_NAME"),
        )
    )


def monthly_statements(tx_parts: DataFrame, current: DataFrame) -> DataFrame:
    """Bill totals for every (card, year, month) with the card holder.

    Aggregating before the holder join means the join sees one row per
    card and month, never the raw rows of a hot card.
    """
    bills = tx_parts.where(
        F.col("CUST_CC_NO").isNotNull() & F.col("YEAR").isNotNull() & F.col("MONTH").isNotNull()
    ).groupBy("CUST_CC_NO", "YEAR", "MONTH").agg(
        F.count(F.lit(1)).alias("LINES"),
        money_sum("TRANSACTION_VALUE").alias("TOTAL_AMOUNT"),
    )
    holders = card_holders(current)
    return bills.join(holders, bills["CUST_CC_NO"] == holders["CREDIT_CARD_NO"], "left").select(
        "CUST_CC_NO", "YEAR", "MONTH", "LINES", "TOTAL_AMOUNT",
        "HOLDER_SSN", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME",
    )


def zip_month_activity(tx_parts: DataFrame, current: DataFrame) -> DataFrame:
    """Residents' card activity per (ZIP, year, month), matched by card.

    Transactions are reduced to (card, year, month) first; each current
    customer holding the card then contributes that group's rows.
    """
    per_card = tx_parts.where(
        F.col("CUST_CC_NO").isNotNull() & F.col("YEAR").isNotNull() & F.col("MONTH").isNotNull()
    ).groupBy("CUST_CC_NO", "YEAR", "MONTH").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(cents("TRANSACTION_VALUE")).alias("_c"),
    )
    holders = current.where(F.col("CUST_ZIP").isNotNull() & F.col("CREDIT_CARD_NO").isNotNull()) \
        .select("SSN", "CREDIT_CARD_NO", "CUST_ZIP")
    pairs = per_card.join(holders, per_card["CUST_CC_NO"] == holders["CREDIT_CARD_NO"], "inner")
    return pairs.groupBy("CUST_ZIP", "YEAR", "MONTH").agg(
        F.sum("_n").alias("PAIRS"),
        F.count_distinct("SSN").alias("CUSTOMERS"),
        from_cents(F.sum("_c")).alias("TOTAL_VALUE"),
    )


# Output column for each exactly spelled transaction type; others go to OTHER.
PIVOT_TYPES = {
    "GAS": "Gas", "FOOD": "Food", "RETAIL": "Retail", "TRAVEL": "Travel",
    "UTILITIES": "Utilities", "HEALTHCARE": "Healthcare",
    "ENTERTAINMENT": "Entertainment", "EDUCATION": "Education",
}


def transaction_type_pivot(tx: DataFrame) -> DataFrame:
    """One row per SSN with its total spend per type as columns.

    Conditional sums in a single aggregation: no pivot pre-pass is needed
    because the type columns are fixed.
    """
    t = F.col("TRANSACTION_TYPE")
    c = cents("TRANSACTION_VALUE")
    known = list(PIVOT_TYPES.values())
    measures = [from_cents(F.sum(F.when(t == F.lit(v), c))).alias(k) for k, v in PIVOT_TYPES.items()]
    other = F.when(t.isNull() | ~t.isin(known), c)
    measures.append(from_cents(F.sum(other)).alias("OTHER"))
    return tx.where(F.col("CUST_SSN").isNotNull()).groupBy("CUST_SSN").agg(*measures)


def branch_ranking_by_state(tx: DataFrame, current_branch: DataFrame) -> DataFrame:
    """Rank each current branch within its state by transaction value."""
    per_code = tx.where(F.col("BRANCH_CODE").isNotNull()).groupBy("BRANCH_CODE").agg(
        F.count(F.lit(1)).alias("_n"),
        money_sum("TRANSACTION_VALUE").alias("TOTAL_VALUE"),
    )
    ranked = current_branch.select("BRANCH_CODE", "BRANCH_STATE").join(per_code, "BRANCH_CODE", "left")
    w = Window.partitionBy("BRANCH_STATE").orderBy(F.col("TOTAL_VALUE").desc_nulls_last(), F.col("BRANCH_CODE").asc())
    return ranked.select(
        "BRANCH_CODE", "BRANCH_STATE",
        F.coalesce(F.col("_n"), F.lit(0)).alias("TRANSACTION_COUNT"),
        "TOTAL_VALUE",
        F.row_number().over(w).alias("STATE_RANK"),
    )


# Hash slots per state in the first ranking pass of top_customers_per_state.
STATE_SLOTS = 256


def top_customers_per_state(tx: DataFrame, current: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest spenders per home state.

    Totals are computed per SSN before the join. Ranking is two-phase: the
    top ``k`` of each (state, hash slot of the SSN), then the top ``k`` of
    each state among those, so no task ranks a whole state's customers.
    """
    totals = tx.where(F.col("CUST_SSN").isNotNull()).groupBy("CUST_SSN").agg(
        money_sum("TRANSACTION_VALUE").alias("TOTAL"),
    ).where(F.col("TOTAL").isNotNull())
    joined = current.select("SSN", "CUST_STATE").join(totals, current["SSN"] == totals["CUST_SSN"], "inner") \
        .select("CUST_STATE", "SSN", "TOTAL", F.pmod(F.xxhash64("SSN"), F.lit(STATE_SLOTS)).alias("_slot"))
    order = [F.col("TOTAL").desc(), F.col("SSN").asc()]
    first = joined.withColumn("_r", F.row_number().over(Window.partitionBy("CUST_STATE", "_slot").orderBy(*order)))
    w = Window.partitionBy("CUST_STATE").orderBy(*order)
    return first.where(F.col("_r") <= k).select(
        "CUST_STATE", "SSN", "TOTAL", F.row_number().over(w).alias("STATE_RANK")
    ).where(F.col("STATE_RANK") <= k).select("CUST_STATE", "STATE_RANK", "SSN", "TOTAL")


def cross_state_spend(tx: DataFrame, current: DataFrame, current_branch: DataFrame) -> DataFrame:
    """Count and value by customer home state against branch state."""
    per_pair = tx.where(F.col("CUST_SSN").isNotNull() & F.col("BRANCH_CODE").isNotNull()) \
        .groupBy("CUST_SSN", "BRANCH_CODE").agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(cents("TRANSACTION_VALUE")).alias("_c"),
        )
    homes = current.select(F.col("SSN").alias("CUST_SSN"), F.col("CUST_STATE").alias("CUSTOMER_STATE"))
    sites = current_branch.select("BRANCH_CODE", "BRANCH_STATE")
    joined = per_pair.join(homes, "CUST_SSN", "inner").join(sites, "BRANCH_CODE", "inner")
    return joined.groupBy("CUSTOMER_STATE", "BRANCH_STATE").agg(
        F.sum("_n").alias("TRANSACTION_COUNT"),
        from_cents(F.sum("_c")).alias("TOTAL_VALUE"),
    ).select(
        "CUSTOMER_STATE", "BRANCH_STATE",
        F.coalesce(F.col("CUSTOMER_STATE") == F.col("BRANCH_STATE"), F.lit(False)).alias("IN_STATE"),
        "TRANSACTION_COUNT", "TOTAL_VALUE",
    )


def customer_lifetime_summary(tx: DataFrame) -> DataFrame:
    """Per SSN: transactions, total and mean value, cards and day span."""
    return tx.where(F.col("CUST_SSN").isNotNull()).groupBy("CUST_SSN").agg(
        F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
        money_sum("TRANSACTION_VALUE").alias("TOTAL_VALUE"),
        money_avg("TRANSACTION_VALUE").alias("AVG_VALUE"),
        F.min("TIMEID").alias("FIRST_TIMEID"),
        F.max("TIMEID").alias("LAST_TIMEID"),
        F.count_distinct("CUST_CC_NO").alias("DISTINCT_CARDS"),
    )


def dormant_customers(tx: DataFrame, current: DataFrame, start: str, end: str) -> DataFrame:
    """Current customers with no transaction in ``[start, end]``, with their
    last day key on or before ``end``."""
    per_ssn = tx.where(F.col("CUST_SSN").isNotNull() & F.col("TIMEID").isNotNull()).groupBy("CUST_SSN").agg(
        F.count_if(F.col("TIMEID").between(start, end)).alias("_active"),
        F.max(F.when(F.col("TIMEID") <= F.lit(end), F.col("TIMEID"))).alias("LAST_TIMEID"),
    )
    joined = current.select("SSN").join(per_ssn, current["SSN"] == per_ssn["CUST_SSN"], "left")
    return joined.where(F.coalesce(F.col("_active"), F.lit(0)) == 0).select("SSN", "LAST_TIMEID")


def card_usage_by_customer(tx: DataFrame, current: DataFrame) -> DataFrame:
    """Cards used per SSN, how often and when, and whether each is the
    customer's current card."""
    usage = tx.where(F.col("CUST_SSN").isNotNull() & F.col("CUST_CC_NO").isNotNull()) \
        .groupBy("CUST_SSN", "CUST_CC_NO").agg(
            F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
            F.min("TIMEID").alias("FIRST_TIMEID"),
            F.max("TIMEID").alias("LAST_TIMEID"),
        )
    cards = current.select(F.col("SSN").alias("CUST_SSN"), F.col("CREDIT_CARD_NO").alias("_current"))
    return usage.join(cards, "CUST_SSN", "left").select(
        "CUST_SSN", "CUST_CC_NO", "TRANSACTION_COUNT", "FIRST_TIMEID", "LAST_TIMEID",
        F.coalesce(F.col("_current") == F.col("CUST_CC_NO"), F.lit(False)).alias("IS_CURRENT_CARD"),
    )


def branch_type_mix(tx: DataFrame) -> DataFrame:
    """Count, value and share of each branch's spend per transaction type.

    Spellings of a type that differ in case or outer spaces are one type.
    """
    kind = F.lower(F.trim("TRANSACTION_TYPE")).alias("TRANSACTION_TYPE")
    totals = tx.where(F.col("BRANCH_CODE").isNotNull()).groupBy("BRANCH_CODE", kind).agg(
        F.count(F.lit(1)).alias("TRANSACTION_COUNT"), F.sum(cents("TRANSACTION_VALUE")).alias("_cents"))
    whole = F.sum("_cents").over(Window.partitionBy("BRANCH_CODE"))
    return totals.select("BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_COUNT", from_cents("_cents").alias("TOTAL_VALUE"),
                         percent("_cents", whole).alias("SHARE_PCT"))


def customer_retention_cohorts(tx_parts: DataFrame) -> DataFrame:
    """Share of the customers who started in a month that buy in each later month.

    Transactions are first reduced to one row per customer and month.
    """
    month = F.col("YEAR") * 12 + F.col("MONTH") - 1
    active = tx_parts.where(F.col("CUST_SSN").isNotNull() & F.col("YEAR").isNotNull() & F.col("MONTH").between(1, 12)) \
        .select("CUST_SSN", month.alias("_month")).distinct()
    started = active.groupBy("CUST_SSN").agg(F.min("_month").alias("_start"), F.collect_set("_month").alias("_months"))
    counts = started.select("_start", F.explode("_months").alias("_month")).groupBy("_start", "_month") \
        .agg(F.count(F.lit(1)).alias("_active"))
    # From here on the tables have a row per cohort, or per cohort and month.
    last = counts.agg(F.max("_month").alias("_last"))
    cohorts = counts.where(F.col("_start") == F.col("_month")).select("_start", F.col("_active").alias("CUSTOMERS"))
    grid = cohorts.join(F.broadcast(last)).select("_start", "CUSTOMERS", F.explode(F.sequence("_start", "_last")).alias("_month"))
    cohort = F.format_string("%04d%02d", F.floor(F.col("_start") / 12), F.col("_start") % 12 + 1)
    return grid.join(counts, ["_start", "_month"], "left").select(
        cohort.alias("COHORT"), (F.col("_month") - F.col("_start")).cast("int").alias("MONTHS_SINCE"), "CUSTOMERS",
        F.coalesce("_active", F.lit(0)).cast("bigint").alias("ACTIVE_CUSTOMERS"),
        percent(F.coalesce("_active", F.lit(0)), "CUSTOMERS").alias("ACTIVE_PCT"))
