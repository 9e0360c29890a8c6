"""Near-repeated lines against a comparison of all pairs of made-up lines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow.llm import line_dedup


def brute_force(docs, least=0.8):
    """Lines with an earlier line of Jaccard similarity ``least`` or more."""
    lines = sorted((-1 if d is None else d, i, frozenset(line.lower().split()))
                   for d, text in docs for i, line in enumerate((text or "").split("\n")) if line.split())
    return {(d, i) for n, (d, i, words) in enumerate(lines)
            if any(len(words & w) / len(words | w) >= least for e, j, w in lines[:n] if (e, j) != (d, i))}


def found(frame):
    return {(-1 if r.doc_id is None else r.doc_id, r.line) for r in frame.collect()}


def made_up_documents(rng, count):
    vocabulary = [f"w{i}" for i in range(400)]
    bases = [list(rng.choice(vocabulary, int(n))) for n in rng.integers(1, 200, 25)]
    docs = []
    for doc in range(count):
        lines = []
        for _ in range(int(rng.integers(1, 8))):
            line = list(bases[rng.integers(len(bases))]) if rng.random() < 0.7 else list(rng.choice(vocabulary, 12))
            for _ in range(int(rng.integers(0, max(2, len(line) // 6)))):
                line[rng.integers(len(line))] = rng.choice(vocabulary)
            lines.append(" ".join(line))
        docs.append((doc, "\n".join(lines)))
    return docs


@pytest.mark.parametrize("at_once", [1 << 19, 64])
def test_equals_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(line_dedup, "AT_ONCE", at_once)
    docs = made_up_documents(np.random.default_rng(at_once % 7), 90)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert found(line_dedup.repeated_lines(frame)) == brute_force(docs)


def test_lines_of_a_frequent_word_meet_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "AT_ONCE", 128)
    docs = spark.createDataFrame([(i, f"a b c d {i}") for i in range(600)], "doc_id long, text string")
    sets = line_dedup.line_sets(docs, 0.8).withColumnRenamed("doc_id", "doc")
    groups = line_dedup._meetings(sets).groupBy("word").agg(F.collect_list("doc").alias("docs")).collect()
    assert max(len(g.docs) for g in groups) <= 128
    met = {(a, b) for g in groups for a in g.docs for b in g.docs if a < b}
    shared = sets.select("doc", F.explode("prefix").alias("word")).groupBy("word").agg(F.collect_list("doc").alias("docs")).collect()
    assert met == {(a, b) for g in shared for a in g.docs for b in g.docs if a < b}


def test_odd_documents(spark):
    docs = [(2, "The end\nof THE line"), (1, "the  end\n\n \nthe end"), (3, None), (4, ""), (None, "line of the"), (5, "Été " * 3 + "\nÉté"),
            (6, " ".join(f"x{i}" for i in range(30_000)))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'a' AS key", "1 AS line")
    assert found(line_dedup.repeated_lines(frame)) == brute_force(docs) == {(1, 3), (2, 0), (2, 1), (5, 1)}
    kept = line_dedup.without_repeated_lines(frame)
    assert kept.columns == frame.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert (texts[1], texts[2], texts[3], texts[None], texts[5]) == ("the  end\n\n ", "", None, "line of the", "Été " * 3)
    assert line_dedup.repeated_lines(frame.limit(0)).count() == 0


@pytest.mark.parametrize("at_once", [1 << 19, 64])
def test_every_link_between_different_lines_is_counted(spark, monkeypatch, at_once):
    monkeypatch.setattr(line_dedup, "AT_ONCE", at_once)
    docs = made_up_documents(np.random.default_rng(5), 60) + [(100 + i, f"a b c d e f g h i {i % 40}") for i in range(80)]
    lines = {(d, i): frozenset(line.split()) for d, text in docs for i, line in enumerate(text.split("\n"))}
    links = {a: sum(a != b and len(a & b) / len(a | b) >= 0.8 for b in set(lines.values())) for a in set(lines.values())}
    want = {place: (min(p for p, other in lines.items() if other == words), links[words]) for place, words in lines.items()}
    got = line_dedup.linked_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line): ((r.class_doc_id, r.class_line), r.links) for r in got} == want and len(got) == len(want)
