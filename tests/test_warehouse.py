"""Tables that change together: feeds merged into the warehouse and delivered transaction files."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.plans import warehouse
from cardflow.plans.inputs import CardInputs
from cardflow.sources import table_group
from cardflow.sources.table_group import TableGroup

NUMBERS = ("TRANSACTION_ID", "YEAR", "MONTH", "DAY", "CUST_SSN", "BRANCH_CODE")


def rows_of(df):
    return sorted(map(repr, df.collect()))


def state(tables):
    return {name: rows_of(tables.read(name).select(*sorted(tables.read(name).columns))) for name in tables.keys if tables.exists(name)}


def test_layers_replace_keys_and_fold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_group, "MOST_LAYERS", 2)
    tables = TableGroup(spark, str(tmp_path), {"t": ["k"]})
    want = {}
    for step in range(6):
        new = {step: [step, 10 + step], step - 1: [100 + step]}
        rows = [(k, v) for k, vs in new.items() for v in vs]
        tables.replace("t", spark.createDataFrame(rows, "k int, v int"))
        tables.commit()
        want |= new
        assert sorted(map(tuple, tables.read("t").collect())) == sorted((k, v) for k, vs in want.items() for v in vs)
        assert tables.row_count("t") == tables.read("t").count()
    tables.replace("t", spark.createDataFrame([], "k int, v int"), spark.createDataFrame([(5,)], "k int"))
    assert tables.read("t").where("k = 5").count() == 2  # not committed yet
    tables.commit()
    assert tables.read("t").where("k = 5").count() == 0


def test_stop_between_tables_leaves_all_of_them_old(spark, small_dir, tmp_path, monkeypatch):
    inputs, tables = CardInputs(spark, small_dir), warehouse.warehouse(spark, str(tmp_path))
    warehouse.start_warehouse(tables, inputs)
    old = state(tables)
    upsert = TableGroup.upsert

    def stop(self, name, rows, merge):
        if name == "TRANSACTION":
            raise KeyboardInterrupt
        return upsert(self, name, rows, merge)

    monkeypatch.setattr(TableGroup, "upsert", stop)
    with pytest.raises(KeyboardInterrupt):
        warehouse.update_from_feeds(warehouse.warehouse(spark, str(tmp_path)), inputs.feed_lines)
    assert state(tables) == old
    monkeypatch.setattr(TableGroup, "upsert", upsert)
    assert sum(r.INSERTED for r in warehouse.update_from_feeds(warehouse.warehouse(spark, str(tmp_path)), inputs.feed_lines).collect()) > 0


def good_record(line):
    """The record of a good transaction line, by Python's own JSON reader; else None."""
    try:
        record = json.loads(line, parse_constant=lambda name: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    number = lambda v: isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63
    ok = isinstance(record, dict) and all(record.get(f) is None or number(record[f]) for f in NUMBERS) \
        and all(record.get(f) is None or isinstance(record[f], str) for f in ("CREDIT_CARD_NO", "TRANSACTION_TYPE")) \
        and (record.get("TRANSACTION_VALUE") is None or type(record["TRANSACTION_VALUE"]) in (int, float))
    return record if ok else None


def plain_load(deliveries):
    """Report rows and stored (delivery, line) pairs, file by file."""
    report, stored = [], set()
    for name in {d.file_name for d in deliveries}:
        own = sorted((d for d in deliveries if d.file_name == name), key=lambda d: (d.delivered_at, d.delivery_id))
        complete = [d.delivery_id for d in own if d.line_count is not None and d.line_count == len(d.lines or [])]
        before = None
        for attempt, d in enumerate(own, 1):
            lines = [line or "" for line in d.lines or []]
            records = [good_record(line) for line in lines]
            status = "incomplete" if d.delivery_id not in complete else "stored" if d.delivery_id == complete[-1] else "replaced"
            changed, value = None, None
            if status != "incomplete":
                if before is not None:
                    changed = sum(a != b for a, b in zip(lines, before)) + abs(len(lines) - len(before))
                before = lines
            if status == "stored":
                stored |= {(d.delivery_id, i + 1) for i, r in enumerate(records) if r is not None}
                values = [Decimal(repr(r["TRANSACTION_VALUE"])).quantize(Decimal("0.01"), ROUND_HALF_UP)
                          for r in records if r and r.get("TRANSACTION_VALUE") is not None]
                value = float(sum(values)) if values else None
            good = sum(r is not None for r in records)
            report.append((d.delivery_id, name, attempt, status, good, len(lines) - good, changed, value))
    return sorted(report), stored


def test_deliveries_replace_whole_files(spark, small_dir, tmp_path):
    everything = CardInputs(spark, small_dir).raw("feed_deliveries")
    # Made-up deliveries: a complete redelivery without lines, null lines, a null entry.
    line = '{"TRANSACTION_ID":1,"TRANSACTION_VALUE":1.005}'
    made_up = spark.createDataFrame([(-1, "f", 2, [line, None]), (-2, "g", 1, [line]), (-3, "g", 0, []), (-4, "h", None, None), (-5, "i", 0, None),
                                     (-6, "f", 2, [line, ""]), (-7, "f", 3, [line, "", ""])],
                                    "delivery_id long, file_name string, line_count long, lines array<string>") \
        .withColumn("delivered_at", F.timestamp_seconds(-F.col("delivery_id"))).select(*everything.columns)
    everything = everything.unionByName(made_up)
    want, stored = plain_load(everything.collect())

    first = everything.where("delivery_id % 3 <> 0 AND delivery_id <> -7")
    warehouse.load_deliveries(warehouse.delivered_files(spark, str(tmp_path)), first)
    tables = warehouse.delivered_files(spark, str(tmp_path))
    assert sorted(map(tuple, warehouse.load_deliveries(tables, everything).collect())) == want
    assert {(r.DELIVERY_ID, r.LINE_NO) for r in tables.read(warehouse.DELIVERED).collect()} == stored
    assert tables.read(warehouse.QUARANTINE).count() == sum(r[5] for r in want if r[3] == "stored")
    assert {r.DELIVERY_ID for r in tables.read(warehouse.INCOMPLETE).collect()} == {r[0] for r in want if r[3] == "incomplete"}
    commits = len(list((tmp_path / "commits").iterdir()))
    assert sorted(map(tuple, warehouse.load_deliveries(tables, everything).collect())) == want
    assert len(list((tmp_path / "commits").iterdir())) == commits == 2
    assert schemas.FEED_DELIVERY.fieldNames() == everything.columns
