"""Exact duplicates, found through a persistent index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by
the SHA-256 of the text without white space. A new batch is reduced to one
row per digest, the digests already indexed are removed by a sort-merge
anti-join that reads the index in place, and the rest is appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.tables import stored, without_white_space
from cardflow.session import shared_dir


def open_index(spark: SparkSession, table: str, path: str | None = None, buckets: int | None = None,
               id_type: str = "bigint") -> str:
    """Create the digest index ``table`` if it does not exist, and return its name.

    ``path`` is where its files lie (a new shared folder by default); naming
    the folder of an existing index attaches it to this session's catalog.
    ``buckets`` fixes the number of buckets for the life of the index; the
    default is the session's number of shuffle partitions, with which a
    batch needs no second shuffle.
    """
    path = path or shared_dir(spark, "corpus", "digest_index")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {id_type}, n_chars BIGINT)
        USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'""")
    return table


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, digest of the text without white space, and code points of the text."""
    return docs.select("doc_id", F.unhex(F.sha2(without_white_space(F.col("text")), 256)).alias("digest"),
                       F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"))


def dedup_batch(docs: DataFrame, index: str) -> DataFrame:
    """Decide which documents of a batch stay, and add their texts to the index.

    Texts are equal when they differ in white space only; a null text counts
    as empty. Of equal texts in a batch the longest original stays, then the
    smallest doc_id (a null id comes last). A text that an earlier batch
    brought stays with the document of that batch, so running a batch again
    gives the same answer and adds nothing. Rows that repeat both id and text
    get the same answer each.

    Returns doc_id, keep_id (the document that stays), group_size (rows of
    this batch with the text), kept, text_sha256. An empty batch gives none.
    """
    spark = docs.sparkSession
    digests = stored(text_digests(docs), "digests")
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"))).alias("best")
    batch = stored(digests.groupBy("digest").agg(best, F.count(F.lit(1)).alias("group_size")), "batch_texts")

    new = batch.hint("merge").join(spark.table(index), "digest", "left_anti")
    new.select("digest", F.col("best.doc_id").alias("keep_id"), (-F.col("best.col1")).alias("n_chars")) \
        .write.insertInto(index)

    # Stored, so that the last join reads both sides through shuffles that adaptive execution can split for a hot text.
    texts = stored(batch.join(spark.table(index).select("digest", "keep_id"), "digest").select("digest", "keep_id", "group_size"), "texts")
    return digests.join(texts, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_duplicates(docs: DataFrame, index: str) -> DataFrame:
    """The rows of ``docs`` that ``dedup_batch`` keeps, with all their columns.

    Rows that repeat both id and text are one document and stay once.
    """
    kept = dedup_batch(docs, index).where("kept").select(
        F.col("text_sha256").alias("sha"), F.struct("doc_id").alias("id")).distinct()
    sha, own = "__text_sha256", "__doc_id"
    keyed = docs.withColumns({sha: F.sha2(without_white_space(docs["text"]), 256), own: F.struct(docs["doc_id"])})
    return keyed.join(kept, (keyed[sha] == kept["sha"]) & (keyed[own] == kept["id"]), "left_semi") \
        .dropDuplicates([sha, own]).drop(sha, own)
