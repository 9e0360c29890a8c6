"""The corpus pipeline over the odd-rows table: every stage keeps the documents' columns and does its work."""

from __future__ import annotations

import corpus_pipeline
from cardflow.llm.tables import stored


def test_stages(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd_dir), name.replace(" ", "_"))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] >= counts[3] < counts[4]
    assert docs.where("text IS NULL").count() == 0


def test_run_packs_whole_sequences(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    sizes = [r["n"] for r in packed.groupBy("sequence_id").agg({"length": "sum"}).withColumnRenamed("sum(length)", "n").collect()]
    assert max(sizes) <= 1024 and sum(size < 1024 for size in sizes) <= 1
