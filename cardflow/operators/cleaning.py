"""Cleaning transforms: raw card records to the typed clean tables.

Each transform is a single ``select`` of column expressions, so it is a
narrow, map-only step: no shuffle, no action, every input row kept
(repeats and versions included), and Catalyst can push later filters and
column pruning straight through it to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import (
    parse_instant,
    phone_mask,
    phone_with_area_code,
    street_address,
    time_id,
    time_id_day,
    time_id_month,
    time_id_year,
    title_case,
    to_int,
    zip5,
)

DEFAULT_AREA_CODE = "555"


def clean_customers(raw: DataFrame, area_code: str = DEFAULT_AREA_CODE) -> DataFrame:
    """Raw customer records to the 13-column clean customer table.

    Names are title cased (middle name lower cased), street and apartment
    merge into one address, the ZIP is zero-padded to five characters, the
    local phone number gets ``area_code`` and the ``(XXX)XXX-XXXX`` mask,
    and ``LAST_UPDATED`` becomes an instant.
    """
    if not (len(area_code) == 3 and area_code.isdigit()):
        raise ValueError(f"area_code must be three digits, got {area_code!r}")
    return raw.select(
        to_int("SSN").alias("SSN"),
        title_case("FIRST_NAME").alias("FIRST_NAME"),
        F.lower("MIDDLE_NAME").alias("MIDDLE_NAME"),
        title_case("LAST_NAME").alias("LAST_NAME"),
        F.col("CREDIT_CARD_NO"),
        street_address("STREET_NAME", "APT_NO").alias("FULL_STREET_ADDRESS"),
        F.col("CUST_CITY"),
        F.col("CUST_STATE"),
        F.col("CUST_COUNTRY"),
        zip5("CUST_ZIP").alias("CUST_ZIP"),
        phone_with_area_code("CUST_PHONE", area_code).alias("CUST_PHONE"),
        F.col("CUST_EMAIL"),
        parse_instant("LAST_UPDATED").alias("LAST_UPDATED"),
    )


def clean_branches(raw: DataFrame) -> DataFrame:
    """Raw branch rows to the clean branch table.

    The numeric ZIP becomes zero-padded text (``99999`` when missing), the
    ten-character phone gets the ``(XXX)XXX-XXXX`` mask by position, and
    ``LAST_UPDATED`` becomes an instant.
    """
    return raw.select(
        to_int("BRANCH_CODE").alias("BRANCH_CODE"),
        F.col("BRANCH_NAME"),
        F.col("BRANCH_STREET"),
        F.col("BRANCH_CITY"),
        F.col("BRANCH_STATE"),
        F.coalesce(zip5("BRANCH_ZIP"), F.lit("99999")).alias("BRANCH_ZIP"),
        phone_mask("BRANCH_PHONE").alias("BRANCH_PHONE"),
        parse_instant("LAST_UPDATED").alias("LAST_UPDATED"),
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Raw card transactions to the clean transaction table.

    Year, month and day merge into the ``yyyyMMdd`` text key ``TIMEID``
    (no calendar check), the card column is renamed ``CUST_CC_NO`` and the
    SSN and branch code narrow to int. The 64-bit transaction id is kept.
    """
    return raw.select(
        F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"),
        time_id("YEAR", "MONTH", "DAY").alias("TIMEID"),
        to_int("CUST_SSN").alias("CUST_SSN"),
        to_int("BRANCH_CODE").alias("BRANCH_CODE"),
        F.col("TRANSACTION_TYPE"),
        F.col("TRANSACTION_VALUE").cast("double").alias("TRANSACTION_VALUE"),
        F.col("TRANSACTION_ID").cast("bigint").alias("TRANSACTION_ID"),
        F.col("RECEIVED_AT"),
    )


def with_date_parts(tx: DataFrame) -> DataFrame:
    """Add int ``YEAR``, ``MONTH`` and ``DAY`` cut from ``TIMEID``."""
    return tx.withColumns({
        "YEAR": time_id_year("TIMEID"),
        "MONTH": time_id_month("TIMEID"),
        "DAY": time_id_day("TIMEID"),
    })


def month_key_range(year: int, month: int) -> tuple[str, str]:
    """The ``TIMEID`` text range covering one calendar month.

    Filtering on this range instead of on the derived ``YEAR``/``MONTH``
    keeps the predicate on a stored column, where it can be pushed down.
    """
    prefix = f"{year}{month:02d}"
    return prefix + "00", prefix + "99"


def in_month(year: int, month: int) -> "F.Column":
    """Rows of one calendar month, as a pushable range plus the exact check."""
    low, high = month_key_range(year, month)
    return (
        F.col("TIMEID").between(low, high)
        & (time_id_year("TIMEID") == F.lit(year))
        & (time_id_month("TIMEID") == F.lit(month))
    )


def raw_month_superset(year: int, month: int) -> "F.Column":
    """A predicate on the raw ``YEAR``/``MONTH`` columns that keeps every
    row whose clean day key falls in the month (and possibly a few more).

    Applied to the raw table before cleaning, it is a plain column
    comparison that Spark pushes into the Parquet scan, where row-group
    statistics skip data of other months. Rows whose parts have unusual
    widths (a year outside 1000-9999, a month of three digits) are kept,
    because their day key can still spell the month; the exact month
    check after cleaning decides.
    """
    y, m = F.col("YEAR"), F.col("MONTH")
    odd_year = (y < 1000) | (y > 9999)
    return odd_year | ((y == F.lit(year)) & ((m == F.lit(month)) | (m > 99)))


def raw_years_superset(first_year: int, last_year: int) -> "F.Column":
    """Raw-column predicate keeping every row whose day key can fall in
    ``[first_year, last_year]``; pushed into the scan like
    :func:`raw_month_superset`."""
    y = F.col("YEAR")
    return (y < 1000) | (y > 9999) | y.between(first_year, last_year)


def raw_ssn_equals(ssn: int) -> "F.Column":
    """Raw-column form of ``CUST_SSN == ssn`` for an int ``ssn``: the clean
    column is the raw one narrowed to int, so the two are equivalent."""
    return F.col("CUST_SSN") == F.lit(int(ssn))
