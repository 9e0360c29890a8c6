"""Exact duplicates against a plain grouping, over several batches of made-up texts."""

from __future__ import annotations

import hashlib
import re
import uuid

from cardflow.llm import exact_dedup


def normalised(text):
    return re.sub(r"[\x20\x09-\x0d]", "", text or "")


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(normalised(text), []).append((-len(text or ""), doc_id is None, doc_id, text))
    return {(doc_id, min(groups[normalised(text)], key=lambda r: r[:2] + (r[2] or 0,))[2], len(groups[normalised(text)]),
             hashlib.sha256(normalised(text).encode()).hexdigest()) for doc_id, text in rows}


def new_index(spark):
    return exact_dedup.open_index(spark, f"digests_{uuid.uuid4().hex}")


def found(frame):
    rows = frame.collect()
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)
    return {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows}


ROWS = [(4, "a b"), (2, "ab"), (3, "a\tb "), (9, "a  b"), (5, None), (6, ""), (7, " \n"), (8, "é x"), (10, "éx"), (11, "z" * 200_000),
        (12, "z" * 200_000), (None, "alone"), (None, "a b")]


def test_equals_plain_grouping(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "1 AS digest", "2 AS kept")
    assert found(exact_dedup.dedup_batch(docs, new_index(spark))) == brute_force(ROWS)
    assert exact_dedup.dedup_batch(docs.limit(0), new_index(spark)).count() == 0


def test_later_batches_keep_earlier_documents(spark):
    index = new_index(spark)
    first = spark.createDataFrame([(1, "x y"), (2, "q")], "doc_id long, text string")
    later = spark.createDataFrame([(0, "x  y  longer".replace("longer", "")), (3, "new")], "doc_id long, text string")
    exact_dedup.dedup_batch(first, index)
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.dedup_batch(later, index).collect()} == {(0, 1, False), (3, 3, True)}
    assert {(r.doc_id, r.kept) for r in exact_dedup.dedup_batch(first, index).collect()} == {(1, True), (2, True)}
    assert spark.table(index).count() == 3


def test_index_is_read_without_a_shuffle(spark):
    index = new_index(spark)
    assert "SORTED BY" in spark.sql(f"SHOW CREATE TABLE {index}").first()[0]
    spark.table(index).hint("merge").join(spark.table(index).hint("merge").withColumnRenamed("keep_id", "k"), "digest").collect()
    plan = spark.table(index).hint("merge").join(spark.table(index).withColumnRenamed("keep_id", "k"), "digest") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_filtering_keeps_columns_and_one_of_repeated_rows(spark):
    docs = spark.createDataFrame(ROWS + [ROWS[2]], "doc_id long, text string").selectExpr("*", "'n' AS sha", "1 AS id")
    kept = exact_dedup.without_duplicates(docs, new_index(spark))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text or "") for r in kept.collect()) == sorted(
        [(3, "a\tb "), (7, " \n"), (8, "é x"), (10, "éx"), (11, "z" * 200_000), (-1, "alone")])
