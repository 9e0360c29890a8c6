"""Column profiles against direct counts, on the tables with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardflow.plans import queries as q
from cardflow.plans.inputs import CardInputs
from cardflow.session import TASK_BYTES

TABLES = ["card_customers", "bank_branches", "card_transactions", "customer_edits", "loan_applications"]


def test_profile_matches_direct_counts(spark, odd_dir):
    got = {(r.TABLE_NAME, r.COLUMN_NAME): tuple(r)[2:] for r in q.data_quality_profile(spark, odd_dir).collect()}
    inputs = CardInputs(spark, odd_dir)
    expected = {}
    for t in TABLES:
        df = inputs.raw(t)
        n = df.count()
        dup = n - df.distinct().count()
        for c in df.columns:
            expected[(t, c)] = (n, df.where(F.col(c).isNull()).count(),
                                df.where(F.col(c).isNotNull()).select(c).distinct().count(), dup)
    assert got == expected


def test_arrival_lag_profile_matches_direct_lags(spark, small_dir):
    import datetime

    from cardflow.operators.monitoring import arrival_lag_profile
    tx = CardInputs(spark, small_dir).transactions
    got = {(r.YEAR, r.MONTH): r for r in arrival_lag_profile(tx).collect()}
    pdf = tx.select("TIMEID", "RECEIVED_AT").toPandas()
    expect = {}
    for t, rcv in zip(pdf.TIMEID, pdf.RECEIVED_AT):
        try:
            day = datetime.date(int(t[:4]), int(t[4:6]), int(t[6:8]))
        except (TypeError, ValueError):
            continue
        landed = rcv.to_pydatetime()
        if landed.tzinfo is not None:
            landed = landed.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        expect.setdefault((day.year, day.month), []).append((landed.date() - day).days)
    assert set(got) == set(expect)
    for key, lags in expect.items():
        r = got[key]
        assert (r.ROWS, r.LATE_ROWS, r.MAX_LAG_DAYS) == (len(lags), sum(x > 2 for x in lags), max(lags))
        assert r.P50_LAG_DAYS in lags and r.P90_LAG_DAYS in lags


def test_broadcast_only_below_the_size_limit(spark):
    from cardflow.operators.quality import broadcast_if_small
    small = spark.range(5)
    joined_small = spark.range(100).join(broadcast_if_small(small, max_rows=10), "id")
    joined_big = spark.range(100).join(broadcast_if_small(small, max_rows=3), "id")
    assert joined_small.count() == joined_big.count() == 5
    hint = joined_small._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in hint.lower()
    no_hint = joined_big._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" not in no_hint.lower()


def test_profile_deals_its_values_into_small_tasks(spark, odd_dir):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"]
    before = {key: spark.conf.get(key) for key in keys}
    try:
        spark.conf.set(keys[1], str(TASK_BYTES))
        spark.conf.set(keys[2], str(TASK_BYTES))
        q.data_quality_profile(spark, odd_dir)
        assert all(int(spark.conf.get(key)) <= TASK_BYTES // 4 for key in keys[1:3])
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
