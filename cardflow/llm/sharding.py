"""Stable sharding by jump consistent hashing.

A key's shard depends only on the key and the number of shards, with no
ring table to keep. Going from n to n + 1 shards moves about 1 / (n + 1) of
the keys, all of them into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.tables import stored

#: Blocks per shard within which rows are numbered, so that no task numbers a whole shard.
BLOCKS = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key, by Lamping and Veach's jump consistent hash."""
    state = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    while len(live := np.flatnonzero(ahead < shards)):
        shard[live] = ahead[live]
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[live] >> np.uint64(33)).astype(np.float64) + 1
        ahead[live] = ((shard[live] + 1) * (float(1 << 31) / draw)).astype(np.int64)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Column form of ``jump_hash`` over a 64-bit key column without nulls."""
    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards))
    return jump(key)


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Place every document in one of ``shards`` shards by its doc_id.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    ("key"), shard, slot (the row's place in its shard, gapless from 0) and
    grown_shard (its shard if there were one more). A null text has size 1
    and the checksum of an empty text; rows with the same id, or with a null
    id, share a shard. An empty table gives no rows.

    Slots are running numbers within hashed blocks of a shard plus the rows
    of the blocks before, so the largest sort is a small part of a shard.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    key = F.xxhash64("doc_id")
    rows = stored(rows.withColumns({
        "shard": shard_of(key, shards), "grown_shard": shard_of(key, shards + 1),
        "block": F.pmod(F.xxhash64(F.lit("block"), "doc_id", "text_crc32", "size"), F.lit(BLOCKS)).cast("int")}), "shards")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows")) \
        .select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("place", place).join(first, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("first") + F.col("place") - 1).alias("slot"), "grown_shard")
