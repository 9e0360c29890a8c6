"""SimHash near-duplicates against brute force over made-up fingerprints and texts."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from cardflow.llm import simhash


def brute_force_groups(values: list[int], distance: int = 2) -> dict[int, int]:
    """Smallest value reachable from each, comparing all pairs."""
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= distance and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def clustered_values(rng, centres: int, around: int) -> list[int]:
    values = set()
    for centre in rng.integers(0, 1 << 63, centres):
        for _ in range(around):
            flips = rng.integers(0, 64, rng.integers(0, 4))
            values.add(int(centre) ^ int(sum(1 << int(b) for b in set(flips))))
    return sorted(values)


@pytest.mark.parametrize("crowded", [512, 3])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    values = clustered_values(np.random.default_rng(5), 12, 9)
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    root = {v: v for v in values}
    found = [(signed[r.a], signed[r.b]) for r in links.collect()]
    for _ in values:
        for a, b in found:
            root[a] = root[b] = min(root[a], root[b])
    assert root == brute_force_groups(values)


def test_pigeonring_budgets_lose_no_close_pair():
    ring = simhash.Ring(2)
    for a in range(64):
        for b in range(a, 64):
            different = np.array([(1 << a) | (1 << b)], np.uint64)
            starts = [i for i in range(ring.segments) if not int(different[0]) & ring.mask(i, ring.equal)]
            assert any(len(ring.close(i, different)) for i in starts)


def test_fingerprint_is_the_majority_of_the_shingle_hashes():
    text = "One two\tTHREE\nfour  Été one two three"
    words = "one two three four Été one two three".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text.encode()) % (1 << 64) == want
    assert simhash.fingerprint(b"Only two") % (1 << 64) == xxhash.xxh64_intdigest(b"only two", 42)
    assert simhash.fingerprint(b" \n") == simhash.fingerprint(None) == 0


def test_groups_of_odd_documents(spark):
    long_text = " ".join(f"w{i}" for i in range(70_000))
    rows = [(5, "a b c d", 1), (3, "A  b\nc d", 2), (9, None, 3), (8, "", 4), (7, " \t", 5), (None, "a b c d", 6),
            (11, long_text, 7), (12, long_text + " end", 8), (13, "quite another text here", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    out = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {k: v[1] for k, v in out.items()} == {5: 3, 3: 3, None: 3, 9: 7, 8: 7, 7: 7, 11: 11, 12: 11, 13: 13}
    assert out[9][0] == "0" * 16 and len(out[13][0]) == 16
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 7, 11, 13]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
