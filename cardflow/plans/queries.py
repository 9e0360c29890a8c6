"""Runnable questions and reports over a data folder.

Each function takes a ``SparkSession`` and the folder holding the raw
tables, plus the question's parameters with their usual defaults, and
returns a lazy ``DataFrame``. They are thin: the work is in
:mod:`cardflow.operators`.
"""

from __future__ import annotations

import datetime
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.operators import (
    alerts,
    approx,
    baskets,
    billing,
    identity,
    lookups,
    masking,
    models,
    monitoring,
    quality,
    reports,
    snapshots,
    updates,
    upserts,
    views,
    windows,
)
from cardflow.operators.cleaning import (
    DEFAULT_AREA_CODE,
    raw_month_superset,
    raw_ssn_equals,
    raw_years_superset,
)
from cardflow.plans.inputs import CardInputs
from cardflow.session import TASK_BYTES, prepare
from cardflow.sources.tables import table_path

FLEET_CARD = "9300000000000001"
FLEET_SSN = 150000000


def clean_customers(spark: SparkSession, data_dir: str, area_code: str = DEFAULT_AREA_CODE) -> DataFrame:
    """Raw customer records as the clean 13-column customer table."""
    return CardInputs(spark, data_dir, area_code).customers


def clean_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw branch rows as the clean branch table."""
    return CardInputs(spark, data_dir).branches


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw card transactions as the clean transaction table."""
    return CardInputs(spark, data_dir).transactions


def transaction_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions with int year, month and day cut from the day key."""
    return CardInputs(spark, data_dir).transaction_parts


def zip_month_transactions(spark: SparkSession, data_dir: str, zip_code: str = "82567",
                           year: int = 2020, month: int = 3) -> DataFrame:
    """One month's transactions of a ZIP's current residents, matched by card, newest first."""
    i = CardInputs(spark, data_dir)
    tx = i.transaction_parts_where(raw_month_superset(year, month))
    return lookups.zip_month_transactions(tx, i.current_customers, zip_code, year, month)


def zip_month_transactions_by_ssn(spark: SparkSession, data_dir: str, zip_code: str = "82567",
                                  year: int = 2020, month: int = 3) -> DataFrame:
    """One month's transactions of a ZIP's current residents, matched by SSN, newest first."""
    i = CardInputs(spark, data_dir)
    tx = i.transaction_parts_where(raw_month_superset(year, month))
    return lookups.zip_month_transactions_by_ssn(tx, i.current_customers, zip_code, year, month)


def type_totals(spark: SparkSession, data_dir: str, transaction_type: str = "Gas") -> DataFrame:
    """Count and total value of one transaction type."""
    return lookups.type_totals(CardInputs(spark, data_dir).transactions, transaction_type)


def branch_state_totals(spark: SparkSession, data_dir: str, state: str = "TX") -> DataFrame:
    """Count and total value of transactions at branches in one state."""
    i = CardInputs(spark, data_dir)
    return lookups.branch_state_totals(i.transactions, i.branches, state)


def customer_details(spark: SparkSession, data_dir: str, ssn: int = FLEET_SSN) -> DataFrame:
    """Every stored record of one customer."""
    return lookups.customer_details(CardInputs(spark, data_dir).customers, ssn)


def card_transaction_list(spark: SparkSession, data_dir: str, card_no: str = FLEET_CARD) -> DataFrame:
    """Every transaction made with one card."""
    return lookups.card_transaction_list(CardInputs(spark, data_dir).transaction_parts, card_no)


def monthly_bill_lines(spark: SparkSession, data_dir: str, card_no: str = FLEET_CARD,
                       year: int = 2020, month: int = 3) -> DataFrame:
    """One card's transactions in one calendar month."""
    tx = CardInputs(spark, data_dir).transaction_parts_where(raw_month_superset(year, month))
    return lookups.monthly_bill_lines(tx, card_no, year, month)


def monthly_bill_total(spark: SparkSession, data_dir: str, card_no: str = FLEET_CARD,
                       year: int = 2020, month: int = 3) -> DataFrame:
    """One card's monthly bill total with the holder's names."""
    i = CardInputs(spark, data_dir)
    tx = i.transaction_parts_where(raw_month_superset(year, month))
    return lookups.monthly_bill_total(tx, i.current_customers, card_no, year, month)


def _years_between(start: str, end: str):
    """Raw pre-filter for a day-key range, or no filter for odd bounds."""
    if start[:4].isdigit() and end[:4].isdigit() and len(start) >= 4 and len(end) >= 4:
        return raw_years_superset(int(start[:4]), int(end[:4]))
    return F.lit(True)


def customer_transactions_between(spark: SparkSession, data_dir: str, ssn: int = FLEET_SSN,
                                  start: str = "20200101", end: str = "20200331") -> DataFrame:
    """A customer's transactions between two day keys, newest first."""
    tx = CardInputs(spark, data_dir).transaction_parts_where(raw_ssn_equals(ssn) & _years_between(start, end))
    return lookups.customer_transactions_between(tx, ssn, start, end)


def card_transactions_between(spark: SparkSession, data_dir: str, card_no: str = FLEET_CARD,
                              start: str = "20200101", end: str = "20200331") -> DataFrame:
    """A card's transactions between two day keys, newest first."""
    tx = CardInputs(spark, data_dir).transaction_parts_where(_years_between(start, end))
    return lookups.card_transactions_between(tx, card_no, start, end)


def customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records per state, largest first."""
    return reports.customers_by_state(CardInputs(spark, data_dir).customers)


def customers_by_state_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct current customers per state, largest first."""
    return reports.customers_by_state_distinct(CardInputs(spark, data_dir).current_customers)


def transactions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per type, largest first."""
    return reports.transactions_by_type(CardInputs(spark, data_dir).transactions)


def top_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent transaction type."""
    return reports.top_transaction_type(CardInputs(spark, data_dir).transactions)


def type_totals_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and value for every transaction type."""
    return reports.type_totals_all(CardInputs(spark, data_dir).transactions)


def state_totals_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and value for every branch state."""
    i = CardInputs(spark, data_dir)
    return reports.state_totals_all(i.transactions, i.branches)


def top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n SSNs with the largest total value."""
    return reports.top_customers(CardInputs(spark, data_dir).transactions, n)


def top_months(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n calendar months with the largest total value."""
    return reports.top_months(CardInputs(spark, data_dir).transactions, n)


def top_branches(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n branches with the largest total value."""
    return reports.top_branches(CardInputs(spark, data_dir).transactions, n)


def loan_rejection_rate(spark: SparkSession, data_dir: str, gender: str = "Male", married: str = "Yes") -> DataFrame:
    """Rejection and approval shares of one applicant segment."""
    return reports.loan_rejection_rate(CardInputs(spark, data_dir).loans, gender, married)


def loan_rejection_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejection shares per gender and marital status, with subtotals."""
    return reports.loan_rejection_by_segment(CardInputs(spark, data_dir).loans)


def loan_approval_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval counts by property area and income band, with subtotals."""
    return reports.loan_approval_rollup(CardInputs(spark, data_dir).loans)


def year_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and value per month, per year and overall."""
    return reports.year_month_rollup(CardInputs(spark, data_dir).transaction_parts)


def daily_transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, value and distinct cards per day key."""
    return reports.daily_transaction_totals(CardInputs(spark, data_dir).transactions)


def customer_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and value per SSN and calendar month."""
    return reports.customer_monthly_spend(CardInputs(spark, data_dir).transaction_parts)


def monthly_statements_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements for every card and month, not stored."""
    i = CardInputs(spark, data_dir)
    return reports.monthly_statements(i.transaction_parts, i.current_customers)


def zip_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents' card activity per ZIP and month."""
    i = CardInputs(spark, data_dir)
    return reports.zip_month_activity(i.transaction_parts, i.current_customers)


def transaction_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per transaction type as columns, one row per SSN."""
    return reports.transaction_type_pivot(CardInputs(spark, data_dir).transactions)


def branch_ranking_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current branch's rank within its state by value."""
    i = CardInputs(spark, data_dir)
    return reports.branch_ranking_by_state(i.transactions, i.current_branches)


def top_customers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest spenders per home state."""
    i = CardInputs(spark, data_dir)
    return reports.top_customers_per_state(i.transactions, i.current_customers)


def cross_state_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and value by home state against branch state."""
    i = CardInputs(spark, data_dir)
    return reports.cross_state_spend(i.transactions, i.current_customers, i.current_branches)


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SSN: transactions, value, cards and day span."""
    return reports.customer_lifetime_summary(CardInputs(spark, data_dir).transactions)


def dormant_customers(spark: SparkSession, data_dir: str, start: str = "20210701", end: str = "20211231") -> DataFrame:
    """Current customers without transactions in a period."""
    i = CardInputs(spark, data_dir)
    return reports.dormant_customers(i.transactions, i.current_customers, start, end)


def card_usage_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards used per SSN and whether each is the current card."""
    i = CardInputs(spark, data_dir)
    return reports.card_usage_by_customer(i.transactions, i.current_customers)


def running_total_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each card's spend in date order."""
    return windows.running_total_per_card(CardInputs(spark, data_dir).transactions)


def card_rolling_7day_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card and day: that day's and the last seven days' spend."""
    return windows.card_rolling_7day_spend(CardInputs(spark, data_dir).transactions)


def card_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's runs of consecutive purchase days."""
    return windows.card_activity_streaks(CardInputs(spark, data_dir).transactions)


def month_over_month_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly value per type against the previous month."""
    return windows.month_over_month_by_type(CardInputs(spark, data_dir).transaction_parts)


def top_transactions_per_customer(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each SSN's k largest transactions."""
    return windows.top_transactions_per_customer(CardInputs(spark, data_dir).transactions, k)


def customer_change_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated customer versions, not stored."""
    return CardInputs(spark, data_dir).customer_history


def customer_as_of_snapshot(spark: SparkSession, data_dir: str,
                            as_of: datetime.datetime = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)
                            ) -> DataFrame:
    """The customer table as it stood at an instant."""
    return snapshots.customers_as_of(CardInputs(spark, data_dir).customer_history, as_of)


def transaction_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing transactions with their reasons, not stored."""
    return quality.transaction_quarantine(CardInputs(spark, data_dir).transactions)


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose SSN, card or branch is unknown."""
    i = CardInputs(spark, data_dir)
    return quality.orphan_transactions(i.transactions, i.customers, i.branches)


def card_ssn_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose card does not belong to their SSN."""
    i = CardInputs(spark, data_dir)
    return quality.card_ssn_mismatch(i.transactions, i.customers)


def shared_card_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards held by two or more current customers."""
    return quality.shared_card_holders(CardInputs(spark, data_dir).current_customers)


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of every raw column."""
    i = CardInputs(spark, data_dir)
    # Every value becomes a row of its own, so a task that keeps them apart needs many times the bytes it reads.
    prepare(spark, table_path(data_dir, "card_transactions"), TASK_BYTES // 4)
    names = ["card_customers", "bank_branches", "card_transactions", "customer_edits", "loan_applications"]
    return quality.data_quality_profile({n: i.raw(n) for n in names})


def edit_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change requests the update does not apply, with the reason."""
    i = CardInputs(spark, data_dir)
    return updates.edit_rejections(i.current_customers, i.edits)


def customer_current_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current clean row per SSN, not stored."""
    return CardInputs(spark, data_dir).current_customers


def branch_current_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current clean row per branch code, not stored."""
    return CardInputs(spark, data_dir).current_branches


def update_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after all change requests, not stored."""
    i = CardInputs(spark, data_dir)
    return updates.update_customers(i.current_customers, i.edits)


def transaction_upsert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current transaction table keyed by id, not stored."""
    return upserts.latest_transactions(CardInputs(spark, data_dir).transactions)


def loan_applications_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan applications with repeats collapsed and conflicting ids left out, not stored."""
    return quality.loan_applications_dedup(CardInputs(spark, data_dir).loans)


def approx_distinct_cards_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cards per branch."""
    return approx.approx_distinct_cards_per_branch(CardInputs(spark, data_dir).transactions)


def approx_value_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate value percentiles per type."""
    return approx.approx_value_quantiles_by_type(CardInputs(spark, data_dir).transactions)


def approx_heavy_hitter_cards(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Cards holding at least a given share of all rows."""
    return approx.heavy_hitter_cards(CardInputs(spark, data_dir).transactions, share)


def approx_monthly_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated active cards per calendar month."""
    return approx.approx_monthly_active_cards(CardInputs(spark, data_dir).transaction_parts)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """SSNs linked through shared cards, as clusters."""
    i = CardInputs(spark, data_dir)
    return identity.customer_identity_clusters(i.customers, i.transactions)


def customer_spend_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Customers clustered into spending segments."""
    return models.customer_spend_segments(CardInputs(spark, data_dir).transaction_parts, k)


def parameterised_view_query(spark: SparkSession, data_dir: str, sql: str = views.CARD_ACTIVITY_SQL,
                             args: dict | None = None) -> DataFrame:
    """Run console SQL with bound parameters over the clean tables."""
    i = CardInputs(spark, data_dir)
    tables = {
        schemas.CUSTOMER_TABLE: i.current_customers,
        schemas.BRANCH_TABLE: i.current_branches,
        schemas.TRANSACTION_TABLE: i.transactions,
    }
    args = args if args is not None else {"card": FLEET_CARD, "start": "20200101", "end": "20200331"}
    return views.query_views(spark, tables, sql, args)


def arrival_lag_profile(spark: SparkSession, data_dir: str, grace_days: int = monitoring.GRACE_DAYS) -> DataFrame:
    """How late transactions land, per purchase month."""
    return monitoring.arrival_lag_profile(CardInputs(spark, data_dir).transactions, grace_days)


def transaction_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings of each transaction type and their share."""
    return monitoring.transaction_type_variants(CardInputs(spark, data_dir).transactions)


def branch_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch's spend by transaction type, with shares."""
    return reports.branch_type_mix(CardInputs(spark, data_dir).transactions)


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each starting month still buy in later months."""
    return reports.customer_retention_cohorts(CardInputs(spark, data_dir).transaction_parts)


def statement_corrections(spark: SparkSession, data_dir: str, grace_days: int = 3) -> DataFrame:
    """Card bills that rows landing after the statement changed, with the difference."""
    return billing.statement_corrections(CardInputs(spark, data_dir).transaction_parts, grace_days)


def unusual_card_spend(spark: SparkSession, data_dir: str, min_history: int = 10, threshold: float = 4.0) -> DataFrame:
    """Transactions far above what their card spent before."""
    return billing.unusual_card_spend(CardInputs(spark, data_dir).transactions, min_history, threshold)


def masked_transaction_extract(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Transactions for analysts, with tokens in place of SSNs and card numbers.

    Pass the same secret ``key`` to link extracts of different runs. Without
    one, a key is drawn for this run alone and then forgotten.
    """
    i = CardInputs(spark, data_dir)
    return masking.masked_transactions(i.transactions, i.current_customers, key or secrets.token_bytes(32))


def card_testing_alerts(spark: SparkSession, data_dir: str, small: float = 20.0, large: float = 100.0,
                        min_small: int = 3, days: int = 30) -> DataFrame:
    """Large purchases that directly follow several small ones on the same card."""
    return alerts.card_testing_alerts(CardInputs(spark, data_dir).transactions, small, large, min_small, days)


def branches_used_together(spark: SparkSession, data_dir: str, min_percent: float = 5.0) -> DataFrame:
    """Groups of branches that many customers use together."""
    return baskets.branches_used_together(CardInputs(spark, data_dir).transactions, min_percent)
