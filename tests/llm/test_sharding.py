"""Jump hashing against its definition, and shards of odd documents."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np

from cardflow.llm import sharding


def jump(key: int, shards: int) -> int:
    """The published loop, one key at a time."""
    at, following = -1, 0
    while following < shards:
        at = following
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        following = int((at + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return at


def test_equals_its_definition_and_moves_few_keys():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 5000).astype(np.uint64) * np.uint64(2)
    before, after = sharding.jump_hash(keys, 16), sharding.jump_hash(keys, 17)
    assert before[:500].tolist() == [jump(int(k), 16) for k in keys[:500]]
    moved = before != after
    assert set(after[moved]) == {16} and 0.04 < moved.mean() < 0.08
    assert np.bincount(before, minlength=16).min() > 200


def test_shards_of_odd_documents(spark):
    rows = [(i, f"text é {i}") for i in range(500)] + [(900, None), (901, ""), (None, "x"), (None, "y"), (3, "text é 3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS shard", "2 AS rows")
    out = sharding.assign_shards(docs).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in out) == sorted(
        (d or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in rows)
    slots, shard_of = defaultdict(list), defaultdict(set)
    for r in out:
        slots[r.shard].append(r.slot)
        shard_of[r.doc_id].add(r.shard)
        assert r.law == "key" and r.grown_shard in (r.shard, 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in shard_of.values())
    assert sharding.assign_shards(docs.limit(0)).count() == 0
