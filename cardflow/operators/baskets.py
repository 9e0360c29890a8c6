"""Branches that the same customers use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.upserts import latest_transactions

#: Sets of branches that a task counts at a time, and how many such packs it adds up before it passes their counts on.
SETS_AT_ONCE, PACKS_HELD = 1024, 32


def branches_used_together(tx: DataFrame, min_percent: float = 5.0) -> DataFrame:
    """Sets of two or more branches that at least ``min_percent`` of the customers use in full.

    Frequent sets grow by one branch at a time, as every part of a frequent
    set is frequent too. Customers are stored as one row of bits for each
    frequent branch, so a set is counted by combining a few rows of bits, for
    thousands of customers at once. LIFT compares a set's share of customers
    with what independent use would give.
    """
    # The type comes last in what decides between versions, after the columns used here.
    used = latest_transactions(tx.drop("TRANSACTION_TYPE")).where(F.col("CUST_SSN").isNotNull() & F.col("BRANCH_CODE").isNotNull()) \
        .groupBy("CUST_SSN").agg(F.collect_set("BRANCH_CODE").alias("codes")).select("codes").cache()
    customers = used.count()
    enough = 100 * F.col("CUSTOMERS") >= min_percent * customers
    # At most 100 / min_percent times as many branches as a customer uses on average.
    single = dict(used.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("CUSTOMERS")).where(enough).collect())
    codes = np.array(sorted(single), np.int64)
    users = used.mapInPandas(lambda batches: _user_bits(batches, codes), "users binary").checkpoint()
    used.unpersist()

    spark = tx.sparkSession
    sets = spark.createDataFrame([([i],) for i in range(len(codes))], "items array<int>")
    found = spark.createDataFrame([], "items array<int>, CUSTOMERS long")
    while count := sets.count():
        packs = sets.groupBy(F.pmod(F.xxhash64("items"), F.lit(-(-count // SETS_AT_ONCE))).alias("pack")).agg(F.collect_list("items").alias("sets"))
        larger = users.crossJoin(F.broadcast(packs)).mapInPandas(lambda batches: _count_larger(batches, len(codes)), found.schema)
        larger = larger.groupBy("items").agg(F.sum("CUSTOMERS").alias("CUSTOMERS")).where(enough).checkpoint()
        found, sets = found.union(larger), larger.select("items")

    branches = F.array(*[F.lit(int(code)) for code in codes]).cast("array<int>")
    shares = F.array(*[F.lit(single[code] / customers) for code in codes]).cast("array<double>")
    expected = F.aggregate("items", F.lit(1.0), lambda product, i: product * F.get(shares, i))
    return found.select(
        F.transform("items", lambda i: F.get(branches, i)).alias("BRANCHES"), "CUSTOMERS",
        (100.0 * F.col("CUSTOMERS") / customers).alias("CUSTOMER_PCT"), (F.col("CUSTOMERS") / customers / expected).alias("LIFT"))


def _user_bits(batches: Iterator[pd.DataFrame], codes: np.ndarray) -> Iterator[pd.DataFrame]:
    """For each batch of customers, a row of bits per branch in ``codes``: who uses it."""
    for batch in batches:
        if len(batch) and len(codes):
            customer, code = np.repeat(np.arange(len(batch)), batch["codes"].map(len)), np.concatenate(batch["codes"].to_list())
            place = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            known = codes[place] == code
            uses = np.zeros((len(codes), -(-len(batch) // 64) * 64), bool)
            uses[place[known], customer[known]] = True
            yield pd.DataFrame({"users": [np.packbits(uses, axis=1).tobytes()]})


def _count_larger(batches: Iterator[pd.DataFrame], branches: int) -> Iterator[pd.DataFrame]:
    """Customers of every set with one later branch added, as far as these batches tell."""
    held: dict[int, tuple[list, np.ndarray]] = {}

    def counted() -> Iterator[pd.DataFrame]:
        for sets, counts in held.values():
            which, added = np.nonzero(counts)
            if len(which):
                yield pd.DataFrame({"items": [[*sets[s], a] for s, a in zip(which, added)], "CUSTOMERS": counts[which, added]})
        held.clear()

    for batch in batches:
        for users, pack, sets in zip(batch["users"], batch["pack"], batch["sets"]):
            bits = np.frombuffer(users, np.uint64).reshape(branches, -1)
            if pack not in held and len(held) == PACKS_HELD:
                yield from counted()
            _, counts = held.setdefault(pack, (list(sets), np.zeros((len(sets), branches), np.int64)))
            for row, items in zip(counts, held[pack][0]):
                later = items[-1] + 1
                row[later:] += np.bitwise_count(bits[later:] & np.bitwise_and.reduce(bits[items])).sum(axis=1, dtype=np.int64)
    yield from counted()
