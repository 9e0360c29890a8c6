"""Equi-joins that stay balanced when one key holds a large share of rows.

Card data is skewed by nature: one fleet account can hold a tenth or more
of all transactions. A plain shuffle join sends every row of that key to
one task. :func:`skew_safe_join` finds the hot keys of the large side with
an exact, map-side-combined count, spreads each hot key's rows over
``ceil(rows / min_rows)`` sub-keys by a hash of the row (deterministic, so
a retried task recomputes the same split), and copies only the matching
small-side rows to every sub-key of their key. No (key, sub-key) bucket
then holds more than about ``min_rows`` rows, however large the key grows.
Keys below the threshold are joined as usual.

The hot-key set is broadcast. Its size is bounded: at most
``rows / min_rows`` keys can reach ``min_rows`` rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with at least this many rows on the large side is split into
# sub-keys of at most about this many rows each.
HOT_KEY_ROWS = 2_000_000
# Sub-keys over which rows with a null key are spread.
NULL_KEY_SALTS = 1000


def hot_keys(df: DataFrame, keys: list[str], min_rows: int | None = None, rows: str | None = None) -> DataFrame:
    """Non-null key tuples of ``df`` that occur at least ``min_rows`` times,
    with ``_salts``, the number of sub-keys to spread each over.
    ``min_rows`` defaults to :data:`HOT_KEY_ROWS`; ``rows`` names a column
    that counts rows if ``df`` is already aggregated."""
    min_rows = HOT_KEY_ROWS if min_rows is None else min_rows
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        df.where(not_null)
        .groupBy(*keys)
        .agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("_rows"))
        .where(F.col("_rows") >= F.lit(min_rows))
        .select(*keys, F.ceil(F.col("_rows") / F.lit(min_rows)).cast("int").alias("_salts"))
    )


def skew_safe_join(big: DataFrame, small: DataFrame, pairs: list[tuple[str, str]],
                   how: str = "inner", min_rows: int | None = None, condition=None,
                   hot: DataFrame | None = None) -> DataFrame:
    """Join ``big`` to ``small`` on ``big[a] == small[b]`` for each pair.

    ``how`` is ``inner`` or ``left`` (rows of ``big`` kept). ``condition``,
    if given, is a function of two column getters (big side, small side)
    returning an extra join condition, such as a validity range. ``hot`` is
    the result of :func:`hot_keys` over the same rows, if the caller has it.
    Rows with a null key match nothing and are spread by row hash. The result
    has all columns of both sides; the key columns of both are kept.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    big_keys = [a for a, _ in pairs]
    small_keys = [b for _, b in pairs]
    hot = hot_keys(big, big_keys, min_rows) if hot is None else hot

    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_marked = big.join(F.broadcast(hot), big_keys, "left")
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in big_keys])
    salts = F.when(no_key, F.lit(NULL_KEY_SALTS)).otherwise(F.coalesce("_salts", F.lit(1)))
    big_salted = big_marked.withColumn("_salt", F.pmod(row_hash, salts).cast("int")).drop("_salts")

    hot_small = hot.select(*[F.col(a).alias(b) for a, b in pairs], "_salts")
    small_marked = small.join(F.broadcast(hot_small), small_keys, "left")
    small_salted = small_marked.withColumn(
        "_salt",
        F.explode(F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1))
                  .otherwise(F.array(F.lit(0)))),
    ).drop("_salts")

    b = big_salted.alias("_b")
    s = small_salted.alias("_s")
    cond = F.col("_b._salt") == F.col("_s._salt")
    for a, k in pairs:
        cond = cond & (F.col(f"_b.{a}") == F.col(f"_s.{k}"))
    if condition is not None:
        cond = cond & condition(lambda c: F.col(f"_b.{c}"), lambda c: F.col(f"_s.{c}"))
    shared = set(big.columns) & set(small.columns)
    if shared:
        raise ValueError(f"columns on both sides: {sorted(shared)}")
    out_cols = [F.col(f"_b.{c}") for c in big.columns] + [F.col(f"_s.{c}") for c in small.columns]
    return b.join(s, cond, how).select(*out_cols)
