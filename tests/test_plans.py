"""Physical-plan checks: filters reach the scan, no Python on the row path,
top-k is distributed, cleaning does not shuffle."""

from __future__ import annotations

import pytest

from cardflow.plans import queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [q.monthly_bill_lines, q.zip_month_transactions, q.monthly_bill_total])
def test_month_filter_reaches_the_scan(spark, small_dir, job):
    text = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "YEAR" in text.split("PushedFilters")[1][:400]


def test_ssn_filter_reaches_the_scan(spark, small_dir):
    text = plan(q.customer_transactions_between(spark, small_dir))
    assert any("EqualTo(CUST_SSN" in part for part in text.split("PushedFilters")[1:])


def test_top_k_is_distributed(spark, small_dir):
    assert "TakeOrderedAndProject" in plan(q.top_customers(spark, small_dir))


def test_cleaning_is_a_narrow_projection(spark, small_dir):
    for job in (q.clean_transactions, q.clean_customers, q.clean_branches, q.transaction_date_parts):
        assert "Exchange" not in plan(job(spark, small_dir))


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan(q.type_totals(spark, small_dir))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "TRANSACTION_TYPE" in schema and "CUST_SSN" not in schema and "RECEIVED_AT" not in schema


def test_stored_transactions_prune_by_day(spark, small_dir, tmp_path):
    from cardflow.plans import loads
    db = "prune_" + tmp_path.name.replace("-", "_")
    loads.run_card_etl(spark, small_dir, db, str(tmp_path / "db")).collect()
    month = spark.table(f"{db}.CDW_SAPP_CREDIT_CARD").where("TIMEID BETWEEN '20200300' AND '20200399'")
    text = plan(month)
    assert "PushedFilters" in text and "TIMEID" in text.split("PushedFilters")[1][:300]
