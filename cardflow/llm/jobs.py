"""Corpus jobs over a data folder: each takes a session and the folder of tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import benchmark_leaks, exact_dedup, fill_in_middle, html_text, language_id, licences, line_dedup, mixing, packing, sharding, simhash, vector_codes, vector_search
from cardflow.llm.tables import read_table, stored


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles give nearly the same fingerprint."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text exactly, white space aside, and which one stays."""
    index = exact_dedup.open_index(spark, f"document_digests_{uuid.uuid4().hex}")
    return exact_dedup.dedup_batch(read_table(spark, data_dir, "documents"), index)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, counted in the mixed texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    taken = mixing.mix(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD))).alias("taken"))
    planned = mixing.plan_mix(stored(mixing.with_sizes(docs).drop("text"), "sizes")).documents
    return planned.join(taken, planned["doc_id"].eqNullSafe(taken["taken_id"]), "left").select(
        "doc_id", F.col("_words").alias("size"), F.col("_source_words").alias("source_size"),
        F.col("_target").alias("target"), F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard once another shard is added."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 1,024 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), with_ids=False)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth embedding."""
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of 16 codebook entries, with what the code loses."""
    return vector_codes.compress(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page, without menus, adverts, comments and markup."""
    return html_text.extract_pages(read_table(spark, data_dir, "pages"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence text or notice found in the documents."""
    return licences.find_licences(read_table(spark, data_dir, "documents"))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents with its class of equal lines, its number of links to others and its earliest match."""
    return line_dedup.linked_lines(read_table(spark, data_dir, "documents"))


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark passages, and a digest of the items they come from."""
    leaks = benchmark_leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return leaks.withColumn("n_hit", hit).select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"), "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as fill-in-the-middle text, by digest, with the digest of the text restored from it."""
    texts = fill_in_middle.rearrange(read_table(spark, data_dir, "documents"))
    return texts.withColumn("restored", fill_in_middle.restore("output", "form")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
