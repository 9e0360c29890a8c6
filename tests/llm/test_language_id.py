"""Language identification: held-out accuracy on the test tables, and texts without a known language."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cardflow.llm import language_id


def test_held_out_accuracy(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    found = language_id.identify_languages(docs)
    assert found.count() == docs.count()
    checked = found.where("held_out").join(docs.where("lang IS NOT NULL AND text IS NOT NULL"), "doc_id")
    assert checked.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.98
    assert checked.where("rejected").count() == 0


def test_texts_without_a_known_language(spark):
    english = "the quick brown fox jumps over the lazy dog while it rains in the old town "
    french = "le renard brun saute par dessus le chien paresseux pendant la pluie du soir "
    rows = [(i, english * (i % 5 + 1), "en") for i in range(40)] + [(100 + i, french * (i % 5 + 1), "fr") for i in range(40)]
    rows += [(200, None, "en"), (201, "", None), (202, "123 !?", "en"), (203, "быстрая лиса прыгает через ленивую собаку " * 5, None),
             (204, english.upper() * 20_000, None), (None, "le chien du soir", None), (205, "the dog", None),
             (206, "dog " * 9000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS score", "2 AS place")
    found = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert [found[i].lang_pred for i in (200, 201, 202, 204, None, 205, 206)] == ["und", "und", "und", "en", "fr", "en", "en"]
    assert found[203].lang_pred in ("en", "fr") and found[203].rejected and not found[204].rejected and not found[206].rejected
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = language_id.with_known_language(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()}.isdisjoint({200, 201, 202, 203})
    assert language_id.identify_languages(docs.limit(0)).count() == 0
    unlabelled = language_id.identify_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}
    assert language_id.with_known_language(docs.withColumn("lang", F.lit(None).cast("string"))).count() == len(rows)


def test_counting_in_pieces_repeats_only_the_seams(monkeypatch):
    text = "Some longer text, with gaps ... and Ünïcode letters " * 9
    whole = language_id.ngram_counts(text)
    monkeypatch.setattr(language_id, "AT_ONCE", 37)
    pieces = language_id.ngram_counts(text)
    assert whole[1] == pieces[1] and np.abs(whole[0] - pieces[0]).sum() <= 3 * (len(text) // 37)
