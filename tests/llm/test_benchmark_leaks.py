"""Benchmark leaks against a search for every window in every made-up document."""

from __future__ import annotations

import re

import numpy as np

from cardflow.llm import benchmark_leaks

CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def plain_words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(CAPITALS))


def brute_force(docs, items, longest=10):
    windows = {}
    for item, text in items:
        found = plain_words(text)
        size = min(len(found), longest)
        for i in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[i:i + size]), set()).add("" if item is None else str(item))
    rows = []
    for doc, text in docs:
        found, hit, leaked = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if tuple(found[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    leaked |= windows[tuple(found[i:i + size])]
        rows.append((-1 if doc is None else doc, len(found), sorted(hit), sorted(leaked)))
    return sorted(rows)


def found(frame):
    return sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, [i for s in r.spans for i in range(s.start, s.end)], list(r.item_ids))
                  for r in frame.collect())


def test_equals_search_for_every_window(spark):
    rng = np.random.default_rng(5)
    vocabulary = ["Ärger", "été", "x1", "İstanbul", "K"] + [f"w{i}" for i in range(12)]  # few words, so short windows recur
    text = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(i, text(int(n))) for i, n in enumerate(rng.integers(10, 40, 20))]
    items += [(100, "w1 w2, W3"), (101, "x1"), (102, text(9)), (103, items[0][1]), (None, items[1][1]), (104, None), (105, "?!"), (0, text(12)), items[3]]
    docs = []
    for doc in range(60):
        parts = [text(int(rng.integers(0, 30)))]
        for _ in range(int(rng.integers(0, 4))):
            source = plain_words(items[rng.integers(20)][1])
            start = int(rng.integers(len(source) - 8))
            parts += ["-".join(source[start:start + int(rng.integers(8, 20))]).upper(), text(int(rng.integers(0, 5)))]
        docs.append((doc, "; ".join(parts)))
    docs += [(200, None), (201, ""), (202, "..."), (203, "w1\tw2 w3"), (203, "other words"), docs[0], (None, items[2][1]), (204, text(30_000))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS text_hash", "2 AS item_ids").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 AS passage")
    assert found(benchmark_leaks.find_leaks(frame, benchmark)) == brute_force(docs, items)

    long_items = [i for i in items if len(plain_words(i[1])) >= 10]
    clean = benchmark_leaks.without_leaks(frame, spark.createDataFrame(long_items, "item_id long, text string"))
    assert clean.columns == frame.columns
    assert sorted((-1 if r.doc_id is None else r.doc_id, len(plain_words(r.text))) for r in clean.collect()) == \
        [r[:2] for r in brute_force(docs, long_items) if not r[2]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert found(benchmark_leaks.find_leaks(docs, nothing)) == [(1, 3, [], [])]
    assert benchmark_leaks.find_leaks(docs.limit(0), nothing).count() == 0


def test_runs_without_python(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    texts = docs.select(benchmark_leaks.words(docs["text"]).alias("words"))
    plan = benchmark_leaks.marks(texts, [10, 3])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
