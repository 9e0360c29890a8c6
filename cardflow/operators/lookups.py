"""Parameterised account questions asked at the console.

All parameters are bound as typed literals, never spliced into SQL text,
so a parameter holding quotes is just a value that matches nothing.
Filters are applied before joins, and the joins that can meet the hot
fleet card or SSN go through :func:`cardflow.operators.joins.skew_safe_join`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import money_sum
from cardflow.operators.cleaning import in_month
from cardflow.operators.joins import skew_safe_join



def newest_first() -> list:
    """Day key descending, then transaction id ascending."""
    return [F.col("TIMEID").desc(), F.col("TRANSACTION_ID").asc()]


def zip_month_transactions(tx_parts: DataFrame, current: DataFrame, zip_code: str,
                           year: int, month: int) -> DataFrame:
    """One month's transactions of a ZIP's residents, matched by card number.

    A card held by two current customers yields a row for each. Latest day
    first, then by transaction id.
    """
    residents = current.where(F.col("CUST_ZIP") == F.lit(zip_code)).select(
        "FIRST_NAME", "LAST_NAME", "CREDIT_CARD_NO", "FULL_STREET_ADDRESS", "CUST_ZIP",
    )
    month_tx = tx_parts.where(in_month(year, month) & F.col("CUST_CC_NO").isNotNull()).select(
        "CUST_CC_NO", "TRANSACTION_TYPE", "TRANSACTION_VALUE", "TIMEID", "TRANSACTION_ID",
    )
    joined = skew_safe_join(month_tx, residents, [("CUST_CC_NO", "CREDIT_CARD_NO")])
    return joined.select(
        "FIRST_NAME", "LAST_NAME", "CREDIT_CARD_NO", "FULL_STREET_ADDRESS", "CUST_ZIP",
        "CUST_CC_NO", "TRANSACTION_TYPE", "TRANSACTION_VALUE", "TIMEID", "TRANSACTION_ID",
    ).orderBy(*newest_first())


def zip_month_transactions_by_ssn(tx_parts: DataFrame, current: DataFrame, zip_code: str,
                                  year: int, month: int) -> DataFrame:
    """One month's transactions of a ZIP's residents, matched by the SSN on
    the transaction, with every transaction and customer column."""
    residents = current.where(F.col("CUST_ZIP") == F.lit(zip_code))
    month_tx = tx_parts.where(in_month(year, month) & F.col("CUST_SSN").isNotNull())
    joined = skew_safe_join(month_tx, residents, [("CUST_SSN", "SSN")])
    return joined.select(*tx_parts.columns, *current.columns).orderBy(*newest_first())


def type_totals(tx: DataFrame, transaction_type: str) -> DataFrame:
    """Count and total value of one transaction type, compared exactly.

    Always one row; no match gives count 0 and a null total.
    """
    return tx.where(F.col("TRANSACTION_TYPE") == F.lit(transaction_type)).agg(
        F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
        money_sum("TRANSACTION_VALUE").alias("TOTAL_TRANSACTION_VALUE"),
    ).select(
        F.lit(transaction_type).alias("TRANSACTION_TYPE"),
        "TRANSACTION_COUNT", "TOTAL_TRANSACTION_VALUE",
    )


def branch_state_totals(tx: DataFrame, branches: DataFrame, state: str) -> DataFrame:
    """Count and value of transactions made at branches in one state.

    The state's branch codes are reduced to a distinct set first, so a
    branch listed several times still counts each transaction once. The
    set is bounded by the number of branches in one state, and the join is
    a left-semi join, so no transaction row is duplicated. Null ids are
    summed but not counted.
    """
    codes = branches.where(F.col("BRANCH_STATE") == F.lit(state)).select("BRANCH_CODE").distinct()
    matched = tx.join(codes, "BRANCH_CODE", "left_semi")
    return matched.agg(
        F.count("TRANSACTION_ID").alias("TOTAL_TRANSACTION"),
        money_sum("TRANSACTION_VALUE").alias("TOTAL_TRANSACTION_VALUE"),
    ).select(F.lit(state).alias("STATE"), "TOTAL_TRANSACTION", "TOTAL_TRANSACTION_VALUE")


def customer_details(customers: DataFrame, ssn: int) -> DataFrame:
    """Every stored record of one customer, older versions included."""
    return customers.where(F.col("SSN") == F.lit(ssn).cast("int"))


def card_transaction_list(tx_parts: DataFrame, card_no: str) -> DataFrame:
    """Every transaction made with one card, unordered."""
    return tx_parts.where(F.col("CUST_CC_NO") == F.lit(card_no))


def monthly_bill_lines(tx_parts: DataFrame, card_no: str, year: int, month: int) -> DataFrame:
    """A card's transactions in one calendar month, unordered."""
    return tx_parts.where((F.col("CUST_CC_NO") == F.lit(card_no)) & in_month(year, month))


def monthly_bill_total(tx_parts: DataFrame, current: DataFrame, card_no: str,
                       year: int, month: int) -> DataFrame:
    """One row: the month's bill total for a card and its holder's names.

    The lines are summed before the holder is attached, so a card shared by
    two customers does not double the total; the holder is the one with
    the lowest SSN.
    """
    total = monthly_bill_lines(tx_parts, card_no, year, month).agg(
        money_sum("TRANSACTION_VALUE").alias("TOTAL_AMOUNT"),
    )
    holder = current.where(F.col("CREDIT_CARD_NO") == F.lit(card_no)).agg(
        F.min(F.struct("SSN", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME")).alias("h"),
    )
    one = F.lit(1).alias("_one")
    return total.select("*", one).join(holder.select("*", one), "_one", "left").select(
        F.lit(card_no).alias("CUST_CC_NO"),
        F.lit(year).cast("int").alias("YEAR"),
        F.lit(month).cast("int").alias("MONTH"),
        F.col("h.FIRST_NAME").alias("FIRST_NAME"),
        F.col("h.MIDDLE_NAME").alias("MIDDLE_NAME"),
        F.col("h.LAST_NAME").alias("LAST_NAME"),
        "TOTAL_AMOUNT",
    )


def customer_transactions_between(tx_parts: DataFrame, ssn: int, start: str, end: str) -> DataFrame:
    """A customer's transactions with ``start <= TIMEID <= end`` as text,
    newest first. Reversed bounds give no rows."""
    return tx_parts.where(
        (F.col("CUST_SSN") == F.lit(ssn).cast("int")) & F.col("TIMEID").between(start, end)
    ).orderBy(*newest_first())


def card_transactions_between(tx_parts: DataFrame, card_no: str, start: str, end: str) -> DataFrame:
    """A card's transactions with ``start <= TIMEID <= end``, newest first."""
    return tx_parts.where(
        (F.col("CUST_CC_NO") == F.lit(card_no)) & F.col("TIMEID").between(start, end)
    ).orderBy(*newest_first())
