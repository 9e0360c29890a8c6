"""Near-duplicates by SimHash, with pigeonring filtering of candidate pairs.

A document's 64-bit fingerprint takes, bit by bit, the majority of the
hashes of its word shingles. Fingerprints are linked when they differ in at
most ``max_distance`` bits, and linked documents form groups.

Candidates come from the pigeonring principle. Lay the bits out as a ring
of m segments. If two fingerprints differ in k bits or fewer, then from some
segment on every chain of l consecutive segments holds at most l * k / m
differing bits. While that budget is below one, the chain must be equal, so
its bits are a bucket key; inside a bucket longer and longer chains are
checked, and the full distance last.

Only distinct fingerprints are compared. A bucket with more than
``CROWDED`` of them is not compared pair by pair: two fingerprints are at
most k apart exactly when some value lies within k / 2 bits of both, so its
members are linked through those middle values, a number of rows in
proportion to the bucket.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.components import connected_components
from cardflow.llm.tables import lookup, stored

BITS = 64
#: Most distinct fingerprints that one bucket compares pair by pair.
CROWDED = 512
#: Shingles whose bits are counted at a time, which bounds memory for very long texts.
AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 if it has no word.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text shorter than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    count = max(len(words) - shingle_words + 1, 1) if words else 0
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, AT_ONCE):
        shingles = (b" ".join(words[i:i + shingle_words]) for i in range(start, min(count, start + AT_ONCE)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (long) of every document, over its whole text."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return docs.select("doc_id", simhash(F.col("text").cast("binary")).alias("fingerprint"))


class Ring:
    """Chains of consecutive bit segments and the differences they may hold."""

    def __init__(self, max_distance: int):
        if max_distance < 2 or max_distance % 2:
            raise ValueError("max_distance must be 2 or another even number")
        self.distance, self.segments = max_distance, 2 * max_distance + 1
        self.edges = [BITS * i // self.segments for i in range(self.segments + 1)]
        #: Longest chain whose budget is still below one difference.
        self.equal = -(-self.segments // max_distance) - 1

    def mask(self, start: int, length: int) -> int:
        """Bits of the chain of ``length`` segments from ``start``, as an unsigned number."""
        chain = [(start + i) % self.segments for i in range(length)]
        return sum((1 << self.edges[s + 1]) - (1 << self.edges[s]) for s in chain)

    def close(self, start: int, different: np.ndarray) -> np.ndarray:
        """Positions in ``different`` (XORs of pairs that share the key at ``start``) within every budget."""
        left = np.arange(len(different))
        for length in range(self.equal + 1, self.segments + 1):
            budget = length * self.distance // self.segments
            left = left[np.bitwise_count(different[left] & np.uint64(self.mask(start, length))) <= budget]
        return left


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def spanning_links(members: np.ndarray, start: int, ring: Ring) -> list[tuple[int, int]]:
    """Links that join the members of a bucket as all its close pairs would."""
    values = np.asarray(members, np.int64).view(np.uint64)
    a, b = np.triu_indices(len(values), 1)
    close = ring.close(start, values[a] ^ values[b])
    a, b, root = a[close], b[close], np.arange(len(values))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
    return [(int(members[i]), int(members[r])) for i, r in enumerate(root) if i != r]


def fingerprint_links(values: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links a, b between distinct fingerprints that connect exactly those within reach of each other."""
    ring = Ring(max_distance)
    keys = [F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(_signed(ring.mask(i, ring.equal))).alias("key"))
            for i in range(ring.segments)]
    keyed = values.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "k.start", "k.key")
    crowded = lookup(keyed.groupBy("start", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED)
                     .select("start", "key"), "crowded")

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def compare(members: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([spanning_links(m, s, ring) for m, s in zip(members, starts)])

    buckets = keyed.join(crowded, ["start", "key"], "left_anti").groupBy("start", "key") \
        .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    pairs = buckets.select(F.explode(compare("members", "start")).alias("l")).select("l.a", "l.b")

    free = [[b for b in range(BITS) if not ring.mask(i, ring.equal) >> b & 1] for i in range(ring.segments)]
    flips = [[_signed(sum(1 << b for b in bits)) for r in range(max_distance // 2 + 1) for bits in combinations(f, r)] for f in free]
    changes: Column = F.lit(None).cast("array<bigint>")
    for i, values_ in enumerate(flips):
        changes = F.when(F.col("start") == i, F.array(*[F.lit(v).cast("bigint") for v in values_])).otherwise(changes)
    middles = keyed.join(crowded, ["start", "key"], "left_semi") \
        .select("fingerprint", F.explode(changes).alias("flip")) \
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle")) \
        .agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)
    starred = middles.select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
    return pairs.union(starred)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hex digits)
    and component_id, the smallest doc_id of the group. A null text counts
    as empty; texts without a word have fingerprint 0 and are linked like
    any other. A null doc_id never names a group unless all its ids are null.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    roots = connected_components(fingerprint_links(groups.select("fingerprint"), max_distance))
    rooted = stored(groups.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
                    .withColumn("root", F.coalesce("root", "fingerprint")), "rooted")
    named = rooted.select("fingerprint", "root").join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` that give their group its name: one document of each group.

    Rows that share a doc_id stand or fall together.
    """
    first = near_duplicates(docs, shingle_words, max_distance).where(F.col("doc_id").eqNullSafe(F.col("component_id"))) \
        .select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi")
