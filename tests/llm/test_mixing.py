"""Source mixing: exact targets, bounded repeats, exact block quotas, and texts that match the plan."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow.llm import jobs, mixing


def test_targets_share_what_full_sources_cannot_take():
    assert mixing.targets([100, 100, 100], [3, 1, 2], 1.5, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.targets([10, 1000], [1, 1], 1.5, 2) == pytest.approx([20, 1495])
    assert mixing.targets([0, 10], [3, 1], 1.5, 2) == [0, 15]


def test_splitting_tree_deals_exact_quotas():
    blocks = [700, 13, 0, 401]
    dealt = mixing.split_blocks(blocks, 10, seed=3)
    assert dealt.sum(axis=0).tolist() == blocks and dealt.min() >= 0
    assert dealt.sum(axis=1).max() - dealt.sum(axis=1).min() <= 1
    assert (dealt == mixing.split_blocks(blocks, 10, seed=3)).all()


def made_up_documents(spark, shuffled=False):
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 60))), f"s{i % 5}" if i % 7 else None) for i in range(600)]
    rows += [(1000, None, "s1"), (1001, "", "only empty"), (None, "x  y\nz", "s2"), (1002, "v " * 30_000, "long")]
    rows += [rows[5]] * 3
    return spark.createDataFrame(rows[::-1] if shuffled else rows, "doc_id long, text string, source string").selectExpr("*", "1 AS name", "2 AS slice")


def test_sources_meet_their_targets(spark):
    docs = made_up_documents(spark)
    words = F.aggregate("_copies", F.lit(0).cast("long"), lambda n, c: n + c["words"])
    planned = mixing.plan_mix(mixing.with_sizes(docs)).documents.withColumn("taken", words)
    assert planned.count() == docs.count() and planned.where(F.col("taken") > 2 * F.col("_words")).count() == 0
    for row in planned.groupBy("source").agg(F.sum("taken").alias("taken"), F.sum("_words").alias("words"), F.first("_target").alias("target"),
                                             F.first("_source_words").alias("all")).collect():
        assert abs(row.taken - row.target) <= 1 and row.words == row["all"] and row.target <= 2 * row.words
    again = mixing.plan_mix(mixing.with_sizes(made_up_documents(spark, True))).documents.withColumn("taken", words)
    assert sorted(again.select("doc_id", "taken").na.fill(-1).collect()) == sorted(planned.select("doc_id", "taken").na.fill(-1).collect())


def test_mixed_texts_hold_the_planned_words(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART_WORDS", 3000)
    docs = made_up_documents(spark)
    mixed = mixing.mix(docs, shards=8)
    assert mixed.columns == docs.columns and mixed.rdd.getNumPartitions() > 8
    planned = mixing.plan_mix(mixing.with_sizes(docs), shards=8).documents.select("source", F.explode("_copies.words").alias("n")).groupBy("source").sum("n")
    got = mixed.select("source", F.regexp_count("text", F.lit(mixing.WORD)).alias("n")).groupBy("source").sum("n")
    assert sorted(map(str, got.collect())) == sorted(map(str, planned.collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mixed_documents_equal_a_plain_mix(spark, tmp_path):
    docs = made_up_documents(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in jobs.document_mix(spark, str(tmp_path)).collect()}

    by_source = {}
    for r in mixing.with_sizes(docs.select("doc_id", "source", "text")).collect():
        by_source.setdefault(r.source, []).append((r["_order"] % 2**64, r["_words"], r.doc_id))
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    sizes = [sum(w for _, w, _ in by_source[s]) for s in names]
    aims = mixing.targets(sizes, [(3, 1, 2)[i % 3] for i in range(len(names))], 1.5, 2)
    for name, size, aim in zip(names, sizes, aims):
        taken, left = {}, round(aim)
        for _, words, doc in sorted(by_source[name]) * 2:
            taken[doc] = taken.get(doc, 0) + min(words, left)
            left -= min(words, left)
        for _, words, doc in by_source[name]:
            assert (got[doc].taken, got[doc].size, got[doc].source_size) == (taken[doc], words, size) and got[doc].target == pytest.approx(aim)
    assert len(got) == docs.count()
