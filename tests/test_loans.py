"""Loan pages: record expansion, fetch status, the guarded table load and
fetching on the executors."""

from __future__ import annotations

import datetime
import io

import pytest

from cardflow import schemas
from cardflow.plans import loads

T0 = datetime.datetime(2021, 12, 31, tzinfo=datetime.timezone.utc)
REC = '{"Application_ID":"A1","Gender":"Male","Married":"Yes","Credit_History":1,"Application_Status":"Y"}'


def responses(spark, rows):
    # Made-up fetch log: (url, seconds after T0, status, body, error).
    return spark.createDataFrame(
        [(u, T0 + datetime.timedelta(seconds=s), c, b, e) for u, s, c, b, e in rows], schemas.LOAN_RESPONSE)


def test_loan_load_fails_before_writing_and_succeeds_otherwise(spark, tmp_path):
    ok = responses(spark, [("u1", 0, 503, "busy", "HTTP 503"), ("u1", 60, 200, "[" + REC + "]", None)])
    bad = responses(spark, [("u1", 0, 200, "[" + REC + "]", None), ("u2", 0, 404, "no", "HTTP 404")])
    db = "loan_test_" + tmp_path.name.replace("-", "_")
    loaded = loads.run_loan_etl(spark, ok, db, str(tmp_path / "db"))
    assert [r.Application_ID for r in loaded.collect()] == ["A1"]
    with pytest.raises(loads.LoanLoadError) as err:
        loads.run_loan_etl(spark, bad, db, str(tmp_path / "db"))
    assert err.value.failed_urls == ["u2"]
    assert [r.URL for r in spark.read.parquet(err.value.report_path).collect()] == ["u2"]
    assert [r.Application_ID for r in spark.table(f"{db}.{schemas.LOAN_TABLE}").collect()] == ["A1"]


def test_every_failed_page_is_named(spark, tmp_path):
    bad = responses(spark, [(f"u{i:04d}", 0, 404, None, "HTTP 404") for i in range(1200)])
    with pytest.raises(loads.LoanLoadError) as err:
        loads.run_loan_etl(spark, bad, "loan_never_created")
    assert err.value.failed_urls == [f"u{i:04d}" for i in range(1200)]
    assert spark.read.parquet(err.value.report_path).count() == 1200
