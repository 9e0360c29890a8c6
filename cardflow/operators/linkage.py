"""Customers recorded twice, found by how much their records agree.

Records are compared field by field. How often a field agrees between two
different people is counted on random pairs; how often it agrees between two
records of one person is learned from the candidate pairs by expectation
maximisation. Together they give each pair its probability of being one
person. A missing field is no evidence either way.

Candidates share a phone, a card, an address or parts of name and place.
Within such a block records are sorted by name and compared with the next
``NEIGHBOURS`` only, so candidates grow with the records, however many share
a key. Pairs with equal findings are judged once: the driver sees one row for
each combination of findings.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.session import shared_dir

NEIGHBOURS = 20
#: Findings of each comparison, from "differs" up; -1 is "missing".
LEVELS = {"first name": 3, "last name": 3, "middle name": 2, "phone": 2, "email": 2, "card": 2, "address": 2, "place": 2}
ROUNDS = 200


def _records(customers: DataFrame) -> DataFrame:
    """The compared fields of every customer, names in lower case."""
    names = {short: F.lower(F.trim(c)) for short, c in {"first": "FIRST_NAME", "middle": "MIDDLE_NAME", "last": "LAST_NAME", "email": "CUST_EMAIL"}.items()}
    return customers.where(F.col("SSN").isNotNull()).select(
        "SSN", *[F.nullif(c, F.lit("")).alias(n) for n, c in names.items()], F.col("CUST_PHONE").alias("phone"),
        F.col("CREDIT_CARD_NO").alias("card"), F.lower("FULL_STREET_ADDRESS").alias("address"),
        F.coalesce("CUST_ZIP", F.lower("CUST_CITY")).alias("place"))


def _block_keys() -> Column:
    """What candidates share. A name's first and last letters survive a slip in its middle."""
    shape = F.concat(F.substring("last", 1, 1), F.expr("right(last, 2)"))
    keys = [["phone"], ["email"], ["card"], ["address", "place"], ["place", shape, F.substring("first", 1, 1)], ["first", shape, "middle"]]
    text = [F.when(sum((F.col(c) if isinstance(c, str) else c).isNull().cast("int") for c in parts) == 0,
                   F.concat_ws("\n", F.lit(str(i)), *parts)) for i, parts in enumerate(keys)]
    return F.filter(F.array(*text), lambda k: k.isNotNull())


def _findings(a: Column, b: Column) -> Column:
    """The level of every comparison of two records."""
    def compare(field: str, *levels: Column) -> Column:
        found = F.when(a[field].isNull() | b[field].isNull(), -1)
        for i, level in enumerate(levels):
            found = found.when(level, len(levels) - i)
        return found.otherwise(0)

    same = lambda field: a[field] == b[field]
    slip = lambda field: F.levenshtein(a[field], b[field], 1) >= 0
    short = a["first"].startswith(b["first"]) | b["first"].startswith(a["first"])
    return F.array(compare("first", same("first"), short | slip("first")), compare("last", same("last"), slip("last")),
                   *[compare(f, same(f)) for f in ("middle", "phone", "email", "card", "address", "place")])


def _pairs(keyed: DataFrame, order: list) -> DataFrame:
    """SSN_A, SSN_B and findings of each record with the next ones that have its ``key``."""
    fields = [c for c in keyed.columns if c != "key"]
    ahead = Window.partitionBy("key").orderBy(*order).rowsBetween(1, NEIGHBOURS)
    near = keyed.select(F.struct(*fields).alias("a"), F.collect_list(F.struct(*fields)).over(ahead).alias("others"))
    return near.select("a", F.explode("others").alias("b")).select(
        F.least("a.SSN", "b.SSN").alias("SSN_A"), F.greatest("a.SSN", "b.SSN").alias("SSN_B"), _findings(F.col("a"), F.col("b")).alias("findings"))


def _shares(findings: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Share of each level of each comparison among the pairs that have it, never quite zero."""
    shares = []
    for field, levels in enumerate(LEVELS.values()):
        counts = np.array([weights[findings[:, field] == level].sum() for level in range(levels)]) + 0.5
        shares.append(counts / counts.sum())
    return shares


def match_probabilities(candidates: np.ndarray, counts: np.ndarray, different: list[np.ndarray], all_pairs: float) -> np.ndarray:
    """Probability of each combination of findings that both records are one person.

    ``different`` has the shares of levels among different people. Shares
    among matches, and how many of ``all_pairs`` match, are fitted.
    """
    matching = [np.array([0.1 / (levels - 1)] * (levels - 1) + [0.9]) for levels in LEVELS.values()]
    share = max(counts.sum(), 1) / 2 / max(all_pairs, 1)
    for _ in range(ROUNDS):
        evidence = np.full(len(counts), np.log(share / (1 - min(share, 0.5))))
        for field, (same, other) in enumerate(zip(matching, different)):
            level = candidates[:, field]
            evidence += np.where(level < 0, 0.0, np.log(same / other)[level])
        chance = 1 / (1 + np.exp(-np.clip(evidence, -500, 500)))
        matching = _shares(candidates, chance * counts)
        share = max((chance * counts).sum(), 1e-9) / max(all_pairs, 1)
    return chance


def duplicate_links(customers: DataFrame, seed: int = 42) -> DataFrame:
    """Pairs of customers that are probably one person: SSN_A, SSN_B and P_MATCH from 0.5 to 1.

    ``customers`` has one row for each SSN. SSNs are no evidence. ``seed``
    deals the random pairs.
    """
    spark = customers.sparkSession
    records = _records(customers)
    keyed = records.select("*", F.explode(_block_keys()).alias("key"))
    path = shared_dir(spark, "duplicate_links")
    _pairs(keyed, ["last", "first", "middle", "place", "SSN"]).dropDuplicates(["SSN_A", "SSN_B"]).write.parquet(path)
    pairs = spark.read.parquet(path)

    people = records.count()
    dealt = F.xxhash64(F.lit(seed), "SSN")
    random = _pairs(records.withColumn("key", F.pmod(dealt, F.lit(people // 1000 + 1))), [F.xxhash64(dealt), "SSN"])
    tables = []
    for found in (random, pairs):
        rows = found.groupBy("findings").count().orderBy("findings").collect()  # one for each combination of findings
        tables.append((np.array([r.findings for r in rows], int).reshape(-1, len(LEVELS)), np.array([r["count"] for r in rows], float)))
    (other, other_counts), (candidates, counts) = tables
    chance = match_probabilities(candidates, counts, _shares(other, other_counts), people * (people - 1) / 2)
    judged = spark.createDataFrame([(f.tolist(), float(p)) for f, p in zip(candidates, chance) if p >= 0.5], "findings array<int>, P_MATCH double")
    return pairs.join(F.broadcast(judged), "findings").select("SSN_A", "SSN_B", "P_MATCH")
