"""Account questions and reports on small hand-made tables."""

from __future__ import annotations

import datetime

import pytest

from cardflow import schemas
from cardflow.operators import cleaning, lookups, reports
from cardflow.operators.snapshots import current_customers

TS = datetime.datetime(2021, 1, 1, tzinfo=datetime.timezone.utc)


def raw_tx(spark, rows):
    # Made-up transactions: (id, y, m, d, card, ssn, branch, type, value).
    return spark.createDataFrame([(*r, TS) for r in rows], schemas.RAW_TRANSACTION)


def raw_customers(spark, rows):
    # Made-up customers: (ssn, first, card, zip, state, last_updated).
    full = [(s, f, None, "Doe", card, "Main St", "1", "Town", st, "US", z, 1234567, None, lu)
            for s, f, card, z, st, lu in rows]
    return spark.createDataFrame(full, schemas.RAW_CUSTOMER)


@pytest.fixture
def tx(spark):
    return cleaning.with_date_parts(cleaning.clean_transactions(raw_tx(spark, [
        (1, 2020, 3, 5, "C1", 101, 10, "Gas", 10.0),
        (2, 2020, 3, 6, "C2", 101, 10, "Gas", 5.5),      # SSN 101 using card C2 of SSN 102
        (3, 2020, 3, 6, "C1", 101, 11, "Food", 1.25),
        (4, 2021, 3, 6, "C1", 101, 10, "Gas", 100.0),    # same month, other year
        (None, 2020, 3, 7, "C1", 101, 10, "gas", 2.0),
        (6, 2020, 3, 7, "C1", 101, 99, "Gas ", None),
    ])))


@pytest.fixture
def customers(spark):
    return cleaning.clean_customers(raw_customers(spark, [
        (101, "ann", "C1", "11111", "TX", "2020-01-01T00:00:00Z"),
        (102, "bob", "C2", "22222", "NY", "2020-01-01T00:00:00Z"),
        (103, "cat", "C1", "11111", "TX", "2020-01-01T00:00:00Z"),   # shares card C1
        (102, "bob", "C2", "11111", "TX", "2019-01-01T00:00:00Z"),   # older version
    ]))


def test_zip_month_by_card_and_by_ssn_differ(tx, customers):
    cur = current_customers(customers)
    by_card = lookups.zip_month_transactions(tx, cur, "11111", 2020, 3).collect()
    by_ssn = lookups.zip_month_transactions_by_ssn(tx, cur, "11111", 2020, 3).collect()
    # Card C1 is held by 101 and 103, so each C1 row appears twice; C2 belongs to 102 in ZIP 22222.
    assert sorted((r.TRANSACTION_ID, r.FIRST_NAME) for r in by_card if r.TRANSACTION_ID) == [
        (1, "Ann"), (1, "Cat"), (3, "Ann"), (3, "Cat"), (6, "Ann"), (6, "Cat")]
    assert sorted(r.TRANSACTION_ID or 0 for r in by_ssn) == [0, 1, 2, 3, 6]
    assert [r.TIMEID for r in by_ssn] == sorted([r.TIMEID for r in by_ssn], reverse=True)


def test_type_totals_matches_exact_text_only(tx):
    assert lookups.type_totals(tx, "Gas").first().asDict() == {
        "TRANSACTION_TYPE": "Gas", "TRANSACTION_COUNT": 3, "TOTAL_TRANSACTION_VALUE": 115.5}
    for t in ["x' OR '1'='1", "gas ", "GAS"]:
        row = lookups.type_totals(tx, t).first()
        assert (row.TRANSACTION_COUNT, row.TOTAL_TRANSACTION_VALUE) == (0, None)


def test_branch_state_totals_counts_ids_once_per_transaction(spark, tx):
    branches = cleaning.clean_branches(spark.createDataFrame([
        (10, "B", "s", "c", "TX", 1, "5550100123", "2020-01-01T00:00:00Z"),
        (10, "B", "s", "c", "TX", 1, "5550100123", "2020-02-01T00:00:00Z"),
        (11, "B", "s", "c", "NY", 1, "5550100123", "2020-01-01T00:00:00Z"),
    ], schemas.RAW_BRANCH))
    row = lookups.branch_state_totals(tx, branches, "TX").first()
    # Rows 1, 2, 4 and the id-less row are at branch 10: the null id is summed, not counted.
    assert (row.TOTAL_TRANSACTION, row.TOTAL_TRANSACTION_VALUE) == (3, 117.5)
    none = lookups.branch_state_totals(tx, branches, "ZZ").first()
    assert (none.TOTAL_TRANSACTION, none.TOTAL_TRANSACTION_VALUE) == (0, None)


def test_monthly_bill_total_not_doubled_for_shared_card(tx, customers):
    cur = current_customers(customers)
    row = lookups.monthly_bill_total(tx, cur, "C1", 2020, 3).first()
    lines = lookups.monthly_bill_lines(tx, "C1", 2020, 3).collect()
    assert len(lines) == 4
    assert row.TOTAL_AMOUNT == 13.25 and row.FIRST_NAME == "Ann"
    unknown = lookups.monthly_bill_total(tx, cur, "NOPE", 2020, 3).first()
    assert unknown.TOTAL_AMOUNT is None and unknown.FIRST_NAME is None


def test_between_bounds_are_inclusive_and_reversed_is_empty(tx):
    got = lookups.customer_transactions_between(tx, 101, "20200305", "20200306").collect()
    assert sorted(r.TRANSACTION_ID for r in got) == [1, 2, 3]
    assert lookups.customer_transactions_between(tx, 101, "20200306", "20200305").count() == 0
    assert lookups.card_transactions_between(tx, "C1", "20200307", "20200307").count() == 2


def test_top_customers_tie_goes_to_lower_ssn(spark):
    tx = cleaning.clean_transactions(raw_tx(spark, [
        (1, 2020, 1, 1, "A", 3, 1, "Gas", 5.0), (2, 2020, 1, 1, "A", 2, 1, "Gas", 5.0),
        (3, 2020, 1, 1, "A", 1, 1, "Gas", 1.0)]))
    assert [r.CUST_SSN for r in reports.top_customers(tx, 2).collect()] == [2, 3]


def test_top_months_keep_years_apart_and_rank_by_value(spark):
    tx = cleaning.clean_transactions(raw_tx(spark, [
        (1, 2019, 3, 1, "A", 1, 1, "Gas", 50.0), (2, 2020, 3, 1, "A", 1, 1, "Gas", 40.0),
        *[(10 + i, 2020, 4, 1, "A", 1, 1, "Gas", 1.0) for i in range(30)]]))
    assert [(r.MONTH, r.TOT_TRANSACTION_VALUE) for r in reports.top_months(tx, 2).collect()] == [
        ("201903", 50.0), ("202003", 40.0)]


def test_loan_rejection_rate(spark):
    loans = spark.createDataFrame(
        [(f"L{i}", "Male", "Yes", None, None, None, None, None, None, s) for i, s in enumerate(["N", "Y", "Y", None])],
        schemas.LOAN_APPLICATION)
    row = reports.loan_rejection_rate(loans).first()
    assert (row.TOTAL, row.REJECTED, row.REJECTION_PCT, row.APPROVAL_PCT) == (4, 1, 25.0, 75.0)
    empty = reports.loan_rejection_rate(loans, "Female", "No").first()
    assert (empty.TOTAL, empty.REJECTED, empty.REJECTION_PCT, empty.APPROVAL_PCT) == (0, 0, None, None)


def test_counts_sum_to_row_count(spark, small_dir):
    from cardflow.plans.inputs import CardInputs
    i = CardInputs(spark, small_dir)
    total = i.transactions.count()
    assert reports.transactions_by_type(i.transactions).agg({"TRANSACTION_COUNT": "sum"}).first()[0] == total
    assert reports.customers_by_state(i.customers).agg({"CUSTOMER_COUNT": "sum"}).first()[0] == i.customers.count()
