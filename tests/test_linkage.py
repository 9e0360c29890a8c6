"""Customers recorded twice, among made-up records with known doubles."""

from __future__ import annotations

import numpy as np

from cardflow import schemas
from cardflow.operators import linkage


def made_up_customers(rng, people):
    """Invented people; every tenth is recorded again with a slip in one name and another card."""
    syllables = ["ba", "ro", "lin", "ta", "mes", "ko", "vi", "dar", "su", "pel"]
    word = lambda n: "".join(rng.choice(syllables, n)).title()
    rows, doubles = [], {}
    for ssn in range(1, people + 1):
        city = int(rng.integers(40))
        row = [ssn, word(2), word(2).lower() if rng.random() < 0.8 else None, word(3), f"94{ssn:014d}", f"{word(2)} Road,{rng.integers(2000)}",
               f"City{city}", "NY", "United States", f"{10000 + city}", f"(555){rng.integers(10**7)}", f"p{ssn}@example.org", None]
        rows.append(tuple(row))
        if ssn % 10 == 0:
            twin = people + ssn
            slip = row[3][:2] + row[3][3:]
            rows.append((twin, row[1], row[2], slip, None, None if ssn % 20 else row[5], *row[6:10], row[10] if ssn % 20 else None, None, None))
            doubles[ssn] = twin
    return rows, doubles


def test_finds_the_doubles_and_little_else(spark, monkeypatch):
    rows, doubles = made_up_customers(np.random.default_rng(8), 1500)
    customers = spark.createDataFrame(rows, schemas.CLEAN_CUSTOMER)
    found = {(r.SSN_A, r.SSN_B): r.P_MATCH for r in linkage.duplicate_links(customers).collect()}
    right = found.keys() & set(doubles.items())
    assert len(right) >= 0.9 * len(doubles) and len(right) >= 0.9 * len(found)
    assert all(0.5 <= p <= 1 for p in found.values())
    again = {(r.SSN_A, r.SSN_B): r.P_MATCH for r in linkage.duplicate_links(customers.repartition(7)).collect()}
    assert again == found


def test_a_phone_shared_by_all_costs_no_more_than_its_neighbours(spark):
    rows = [(i, f"N{i}", None, f"L{i}", None, None, None, None, None, None, "(555)0000000", None, None) for i in range(1, 2001)]
    keyed = linkage._records(spark.createDataFrame(rows, schemas.CLEAN_CUSTOMER)).selectExpr("*", "phone AS key")
    assert linkage._pairs(keyed, ["last", "SSN"]).count() <= 2000 * linkage.NEIGHBOURS
    assert linkage.duplicate_links(spark.createDataFrame([], schemas.CLEAN_CUSTOMER)).count() == 0
