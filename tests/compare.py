"""Helpers that compare a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

from cardflow.plans import duckdb_sql

TABLES = ["card_transactions", "card_customers", "bank_branches", "customer_edits", "loan_applications",
          "loan_responses", "feed_lines"]


# Exact means often end in a half of the last digit kept; this moves them off the rounding edge.
OFF_EDGE = 2.3e-9


def duckdb_rows(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(duckdb_sql.statement(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v + OFF_EDGE, 6))
    if hasattr(v, "as_tuple") and not isinstance(v, tuple):
        return ("f", round(float(v) + OFF_EDGE, 6))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(spark_df, data_dir: str, name: str, order_keys: list[str] | None = None) -> None:
    """Spark and DuckDB results are equal as multisets of rows; with
    ``order_keys`` the sequence of those columns must also agree."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(data_dir, name)
    assert [c.upper() for c in s_cols] == [c.upper() for c in d_cols], (s_cols, d_cols)
    sn = [tuple(norm(v) for v in r) for r in s_rows]
    dn = [tuple(norm(v) for v in r) for r in d_rows]
    if Counter(sn) != Counter(dn):
        only_s = list((Counter(sn) - Counter(dn)).elements())[:5]
        only_d = list((Counter(dn) - Counter(sn)).elements())[:5]
        raise AssertionError(f"{name}: {len(sn)} vs {len(dn)} rows; spark only {only_s}; duckdb only {only_d}")
    if order_keys:
        idx = [[c.upper() for c in s_cols].index(k) for k in order_keys]
        assert [tuple(r[i] for i in idx) for r in sn] == [tuple(r[i] for i in idx) for r in dn], \
            f"{name}: same rows, different order"
