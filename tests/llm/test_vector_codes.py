"""Vector codes against a plain k-means over made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from cardflow.llm import vector_codes


def brute_force(rows, parts, entries, rounds, scale=256):
    """Every distance on its own, in plain Python numbers."""
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for _, v, _ in kept:
                members.setdefault(nearest(cut(v, p), book)[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(c) for c in zip(*members[n])] if n in members else e for n, e in enumerate(book)]
    coded = [(i, label, [nearest(cut(v, p), books[p]) for p in range(parts)]) for i, v, label in kept]
    by_label = {}
    for _, label, found in coded:
        by_label[label] = by_label.get(label, 0) + sum(d for d, _ in found)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((-1 if i is None else i, "".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found), by_label[label], digest)
                  for i, label, found in coded)


def found(frame):
    return sorted((-1 if r.vec_id is None else r.vec_id, r.code, r.error, r.label_error, r.codebooks_sha256) for r in frame.collect())


SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("subtree", [4096, 3])
def test_trie_finds_the_nearest_entry(monkeypatch, subtree):
    monkeypatch.setattr(vector_codes, "SUBTREE", subtree)
    rng = np.random.default_rng(2)
    parts, entries = rng.integers(-3, 4, (500, 3)), rng.integers(-3, 4, (20, 3))
    trie = vector_codes.PartTrie(parts)
    entry, distance = trie.nearest(entries)
    every = ((parts[:, None] - entries[None]) ** 2).sum(2)
    assert (entry[trie.leaf_of] == every.argmin(1)).all() and (distance[trie.leaf_of] == every.min(1)).all()
    assert trie.counts.sum() == 500 and len(trie.leaves) == len(np.unique(parts, axis=0))


def test_equals_plain_k_means(spark):
    rng = np.random.default_rng(11)
    # Coarse values, so that many parts share prefixes and many distances tie.
    rows = [(i, (rng.integers(-6, 7, 12) / 64).tolist(), int(i % 3) or None) for i in range(300)]
    rows += [(1000 + i, rows[7][1], 2) for i in range(150)] + [rows[3], (None, rows[5][1], 1)]
    odd = [(2000, None, 1), (2001, [], 1), (2002, [None] * 12, 1), (2003, [math.nan] + [0.0] * 11, 1), (2004, [math.inf] * 12, 1)]
    frame = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 AS code", "2 AS error", "3 AS of", "4 AS vector")
    got = found(vector_codes.compress(frame.repartition(5), parts=4, entries=20, rounds=2))
    assert got == brute_force(rows, 4, 20, 2)


def test_odd_tables(spark):
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).count() == 0
    assert vector_codes.compress(spark.createDataFrame([(1, None, 1)], SCHEMA)).count() == 0
    few = [(1, [3.0e30, 1.0], None), (2, [-3.0e30, 0.5], None), (3, [0.1, 0.2, 0.3], None)]
    rows = vector_codes.compress(spark.createDataFrame(few, SCHEMA)).collect()
    assert sorted((r.vec_id, len(r.code), r.error) for r in rows) == [(1, 32, 0), (2, 32, 0)]
