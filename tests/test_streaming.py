"""Streaming jobs: several batches, a restart with new files and a replayed
batch all give the batch job's result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.operators import cleaning, reports, updates, upserts
from cardflow.operators.snapshots import current_customers
from cardflow.plans.inputs import CardInputs
from cardflow.streaming import jobs


def split_files(df, folder: Path, parts: int, order: str) -> list[Path]:
    """Write ``df`` as ``parts`` Parquet files in ``order`` and return
    them sorted; files later in the list land later."""
    tmp = folder.parent / (folder.name + "_all")
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(str(tmp))
    files = sorted(tmp.glob("part-*.parquet"))
    folder.mkdir()
    return files


def land(files: list[Path], folder: Path) -> None:
    for i, f in enumerate(files):
        target = folder / f"batch-{i:04d}-{f.name}"
        if not target.exists():
            os.link(f, target)


def replay_last_batch(checkpoint: Path) -> None:
    """Forget that the last batch was committed, as after a crash between
    writing its output and recording it."""
    commits = sorted((p for p in (checkpoint / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    crc = last.parent / f".{last.name}.crc"
    if crc.exists():
        crc.unlink()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_transaction_ingest_survives_restart_and_replay(spark, small_dir, tmp_path):
    raw = CardInputs(spark, small_dir).raw("card_transactions")
    src = tmp_path / "landing"
    files = split_files(raw, src, 4, "RECEIVED_AT")
    root = str(tmp_path / "out")
    land(files[:2], src)
    jobs.ingest_transactions(spark, jobs.read_stream(spark, str(src), schemas.RAW_TRANSACTION,
                                                     max_files_per_trigger=1), root)
    land(files, src)
    jobs.ingest_transactions(spark, jobs.read_stream(spark, str(src), schemas.RAW_TRANSACTION,
                                                     max_files_per_trigger=1), root)
    replay_last_batch(Path(root) / "_checkpoint")
    final = jobs.ingest_transactions(spark, jobs.read_stream(spark, str(src), schemas.RAW_TRANSACTION), root)
    expected = upserts.latest_transactions(cleaning.clean_transactions(raw))
    assert rows(final) == rows(expected)
    compacted = jobs.compact_transactions(spark, root)
    assert rows(compacted) == rows(expected)
    assert rows(jobs.compact_transactions(spark, root)) == rows(expected)
    land(files, src)
    again = jobs.ingest_transactions(spark, jobs.read_stream(spark, str(src), schemas.RAW_TRANSACTION), root)
    assert rows(again) == rows(expected)
    quarantined = spark.read.parquet(f"{root}/quarantine").count()
    assert quarantined == cleaning.clean_transactions(raw).where("TRANSACTION_ID is null").count()


def test_type_totals_stream_matches_batch_counts(spark, small_dir, tmp_path):
    raw = CardInputs(spark, small_dir).raw("card_transactions")
    src = tmp_path / "landing"
    files = split_files(raw, src, 3, "RECEIVED_AT")
    root = str(tmp_path / "out")
    land(files[:1], src)
    jobs.live_type_totals(spark, jobs.read_stream(spark, str(src), schemas.RAW_TRANSACTION), root)
    land(files, src)
    final = jobs.live_type_totals(spark, jobs.read_stream(spark, str(src), schemas.RAW_TRANSACTION,
                                                          max_files_per_trigger=1), root)
    clean = cleaning.clean_transactions(raw)
    expected = reports.transactions_by_type(clean).collect()
    got = {r.TRANSACTION_TYPE: r for r in final.collect()}
    assert {r.TRANSACTION_TYPE: r.TRANSACTION_COUNT for r in expected} == {
        k: v.TRANSACTION_COUNT for k, v in got.items()}
    gas = [r for r in reports.type_totals_all(clean).collect() if r.TRANSACTION_TYPE == "Gas"][0]
    assert got["Gas"].TOTAL_VALUE == gas.TOTAL_TRANSACTION_VALUE


def test_daily_totals_split_late_rows(spark, small_dir, tmp_path):
    raw = CardInputs(spark, small_dir).raw("card_transactions")
    src = tmp_path / "landing"
    files = split_files(raw, src, 3, "RECEIVED_AT")
    land(files, src)
    root = str(tmp_path / "out")
    got = jobs.daily_totals_with_late(spark, jobs.read_stream(spark, str(src), schemas.RAW_TRANSACTION,
                                                              max_files_per_trigger=1), root)
    pdf = cleaning.clean_transactions(raw).toPandas()
    import datetime

    import pandas as pd

    def real(t):
        try:
            return datetime.date(int(t[:4]), int(t[4:6]), int(t[6:8]))
        except (TypeError, ValueError):
            return None

    pdf["DATE"] = pdf["TIMEID"].map(lambda t: real(t) if isinstance(t, str) else None)
    pdf = pdf[pdf["DATE"].notna()]
    closes = pd.to_datetime(pdf["DATE"]) + pd.Timedelta(days=3)
    received = pd.to_datetime(pdf["RECEIVED_AT"])
    if received.dt.tz is not None:
        received = received.dt.tz_convert(None)
    pdf["on_time"] = received < closes
    expect = pdf.groupby("DATE").agg(on=("on_time", "sum"), late=("on_time", lambda s: int((~s).sum())))
    got_map = {r.DATE: (r.ON_TIME_COUNT, r.LATE_COUNT) for r in got.collect()}
    assert got_map == {d: (int(r.on), int(r.late)) for d, r in expect.iterrows()}
    assert spark.read.parquet(f"{root}/late").count() == int(expect["late"].sum())


def test_edit_stream_never_lets_a_lower_seq_override(spark, small_dir, tmp_path):
    i = CardInputs(spark, small_dir)
    current = i.current_customers
    edits = i.edits.withColumn("_order", -F.col("SEQ"))       # highest SEQ lands first
    src = tmp_path / "landing"
    files = split_files(edits.drop("_order").withColumn("_k", F.lit(0)).drop("_k"), src, 1, "SEQ")
    # Land the edits in descending SEQ order, several per file.
    ordered = edits.orderBy("_order").drop("_order").toPandas()
    chunks = [ordered.iloc[j:j + 10] for j in range(0, len(ordered), 10)]
    for n, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, schemas.CUSTOMER_EDIT).coalesce(1).write.parquet(str(tmp_path / f"c{n}"))
        part = sorted((tmp_path / f"c{n}").glob("part-*.parquet"))[0]
        os.link(part, src / f"edits-{n:04d}.parquet")
    assert files
    root = str(tmp_path / "out")
    later = sorted(src.iterdir())[len(chunks) // 2:]
    held = tmp_path / "held"
    held.mkdir()
    for f in later:
        os.rename(f, held / f.name)
    jobs.apply_edit_stream(spark, current, jobs.read_stream(spark, str(src), schemas.CUSTOMER_EDIT,
                                                            max_files_per_trigger=2), root)
    jobs.compact_edits(spark, current, root)
    for f in later:
        os.rename(held / f.name, src / f.name)
    final = jobs.apply_edit_stream(spark, current, jobs.read_stream(spark, str(src), schemas.CUSTOMER_EDIT,
                                                                    max_files_per_trigger=2), root)
    assert rows(final) == rows(updates.update_customers(current, i.edits))


def test_current_snapshot_of_ingested_customers(spark, small_dir):
    i = CardInputs(spark, small_dir)
    assert current_customers(i.customers).count() == i.customers.where("SSN is not null").select("SSN").distinct().count()
