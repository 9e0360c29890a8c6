"""Customer change requests: winners, clears, unknown keys and rejections."""

from __future__ import annotations

import datetime

import pytest

from cardflow import schemas
from cardflow.operators import cleaning, updates
from cardflow.operators.snapshots import current_customers


def at(day):
    return datetime.datetime(2021, 1, day, tzinfo=datetime.timezone.utc)


@pytest.fixture
def current(spark):
    # Made-up customers.
    raw = spark.createDataFrame([
        (1, "ann", "m", "doe", "C1", "Main", "1", "Oldtown", "TX", "US", "11111", 1234567, "a@x", "2020-01-01T00:00:00Z"),
        (2, "bob", None, "roe", "C2", "Elm", "2", "Town", "NY", "US", "22222", 7654321, "b@x", "2020-01-01T00:00:00Z"),
    ], schemas.RAW_CUSTOMER)
    return current_customers(cleaning.clean_customers(raw))


@pytest.fixture
def edits(spark):
    # Made-up change requests.
    return spark.createDataFrame([
        (1, "CUST_CITY", "Midtown", 1, at(1)),
        (1, " cust_city ", "Newtown", 2, at(2)),
        (1, "CUST_CITY", "Newtown", 2, at(2)),          # exact repeat of the winner
        (1, "CUST_CITY", "Aardvark", 2, at(3)),         # same SEQ, smaller value
        (1, "MIDDLE_NAME", None, 3, at(4)),             # clears the field
        (2, "SSN", "5", 9, at(5)),                      # not editable
        (9, "CUST_CITY", "Nowhere", 1, at(6)),          # unknown SSN
        (2, "CUST_ZIP", "  33333 ", 1, at(7)),          # stored as given
    ], schemas.CUSTOMER_EDIT)


def test_highest_seq_wins_null_clears_unknown_ignored(current, edits):
    out = {r.SSN: r for r in updates.update_customers(current, edits).collect()}
    assert set(out) == {1, 2}
    assert out[1].CUST_CITY == "Newtown" and out[1].MIDDLE_NAME is None
    assert out[1].LAST_UPDATED == at(4).replace(tzinfo=None)
    assert out[2].CUST_ZIP == "  33333 " and out[2].LAST_UPDATED == at(7).replace(tzinfo=None)
    assert out[2].FIRST_NAME == "Bob"


def test_applying_twice_equals_once(current, edits):
    once = updates.update_customers(current, edits)
    twice = updates.update_customers(once, edits)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_rejections_give_the_first_reason(current, edits):
    got = sorted((r.SSN, r.FIELD, r.NEW_VALUE, r.REASON) for r in updates.edit_rejections(current, edits).collect())
    # The two "Newtown" requests differ only in the field's spelling; the
    # greater spelling wins and the other one is superseded.
    assert got == [
        (1, " cust_city ", "Newtown", "superseded"),
        (1, "CUST_CITY", "Aardvark", "superseded"),
        (1, "CUST_CITY", "Midtown", "superseded"),
        (2, "SSN", "5", "bad_field"),
        (9, "CUST_CITY", "Nowhere", "unknown_ssn"),
    ]
