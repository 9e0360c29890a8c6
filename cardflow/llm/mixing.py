"""Mixing sources to target weights.

The documents of a source, in a random but repeatable order, form one long
run of words; a second pass over them may follow. The mix takes the first
``target`` words of that run, so a source meets its target to the word and
no document appears more than ``passes`` times.

The run is cut into blocks. A splitting tree deals each source's exact
number of blocks out to the output shards: every node divides its blocks
between two halves of its shards by a multivariate hypergeometric draw, as
if blocks of all sources were drawn from one urn. A shard then takes its
own blocks of each source's permuted blocks and orders its documents by a
random key; a large shard is written in several parts. Only one row per
source passes through the driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A word is a run of characters other than white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Each source's random order is summed in this many slices, so that no task orders a whole source.
SLICE_BITS = 12
#: Blocks have at least this many words, and there are at most MOST_BLOCKS of them.
BLOCK_WORDS = 1024
MOST_BLOCKS = 10**8
#: Words that one output task writes, about.
PART_WORDS = 4_000_000


class MixPlan(NamedTuple):
    """What the mix takes of every document, and how many words that is in all."""

    documents: DataFrame
    words: int


def targets(sizes: list[float], weights: list[float], share: float, passes: int) -> list[float]:
    """Words to take from each source: ``share`` of all words by weight, at most ``passes`` times a source.

    What a full source cannot take is shared among the others by weight.
    """
    out, left, open_ = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > passes * sizes[i]}
        for i in full or open_:
            out[i] = float(passes * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def split_blocks(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (column) that each shard (row) gets; shards differ by one block at most."""
    out = np.zeros((shards, len(blocks)), np.int64)
    ends = np.linspace(0, sum(blocks), shards + 1).round().astype(np.int64)
    nodes = [(0, shards, np.array(blocks, np.int64))]
    while nodes:
        low, high, left = nodes.pop()
        if high - low == 1:
            out[low] = left
            continue
        middle = (low + high) // 2
        first = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(left, ends[middle] - ends[low])
        nodes += [(low, middle, first), (middle, high, left - first)]
    return out


def with_sizes(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Add the columns ``_words`` (0 for a null text) and ``_order`` (the document's random key)."""
    return docs.withColumns({
        "_words": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"),
        "_order": F.xxhash64(F.lit(seed), "doc_id", "text")})


def plan_mix(rows: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, passes: int = 2,
             shards: int = 64, seed: int = 17) -> MixPlan:
    """Decide what the mix takes of every document.

    ``rows`` has source, and _words and _order from ``with_sizes``. Sources in
    code-point order, a null source last, get ``weights`` in turn, repeated.
    Columns added to the rows: _source_words, _target, and _copies, an array with one
    struct (pass, words, shard) for each time the document is taken. A
    document without words is never taken; an empty table gives no rows.
    """
    spark = rows.sparkSession
    slice_ = F.shiftrightunsigned("_order", 64 - SLICE_BITS).cast("int")
    slices = rows.groupBy(F.col("source").alias("s"), slice_.alias("slice")).agg(F.sum("_words").alias("w"))
    found = sorted(((r.s is None, r.s or "", int(r.w)) for r in slices.groupBy("s").agg(F.sum("w").alias("w")).collect()))
    sizes = [n for _, _, n in found]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share, passes) if sum(sizes) else [0.0] * len(found)
    block = max(BLOCK_WORDS, math.ceil(share * sum(sizes) / MOST_BLOCKS))
    blocks = [math.ceil(round(t) / block) for t in aims]
    ends = split_blocks(blocks, shards, seed).cumsum(axis=0)

    steps = [next(k for k in range(max(1, int(n * 0.618)), n + 2) if math.gcd(k, max(n, 1)) == 1) for n in blocks]
    source_rows = [(None if null else name, n, t, round(t), max(1, b), k, ends[:, i].tolist())
                   for i, ((null, name, n), t, b, k) in enumerate(zip(found, aims, blocks, steps))]
    sources = spark.createDataFrame(source_rows, "name string, _source_words long, _target double, quota long, "
                                                 "blocks long, step long, ends array<long>")
    before = Window.partitionBy("s").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("first", F.coalesce(F.sum("w").over(before), F.lit(0))).drop("w") \
        .join(sources, F.col("s").eqNullSafe(F.col("name"))).drop("name").withColumn("s", F.struct(F.col("s").alias("source")))

    # As a struct a null source equals itself, so the join finds the rows where the window has put them.
    inside = Window.partitionBy("_source", "_slice").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.select(F.struct("*").alias("_row"), F.struct("source").alias("_source"), "_words", "_order") \
        .withColumn("_slice", slice_).withColumn("_before", F.coalesce(F.sum("_words").over(inside), F.lit(0)))
    placed = placed.join(starts, (F.col("_source") == F.col("s")) & (F.col("_slice") == F.col("slice")))

    def copy(number: int):
        at = F.col("first") + F.col("_before") + number * F.col("_source_words")
        words = F.greatest(F.lit(0), F.least(F.col("quota") - at, F.col("_words")))
        drawn = F.pmod(F.floor(at / block).cast("bigint") * F.col("step"), F.col("blocks"))
        shard = F.size(F.filter("ends", lambda end: end <= drawn))
        return F.struct(F.lit(number).alias("pass"), words.cast("bigint").alias("words"), shard.alias("shard"))

    copies = F.filter(F.array(*[copy(i) for i in range(passes)]), lambda c: c["words"] > 0)
    planned = placed.withColumn("_copies", copies).select("_row.*", "_source_words", "_target", "_copies")
    return MixPlan(planned, sum(round(t) for t in aims))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, passes: int = 2,
        shards: int = 64, seed: int = 17) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, one row for each time a document is taken.

    Every shard is one partition or several in a row, each in random order. At most one
    copy per source ends early, where the source meets its target: its text
    is cut after the last word taken (and n_chars, if present, follows).
    """
    rows = with_sizes(docs.select(F.struct("*").alias("_doc"), "doc_id", "text", "source"), seed).drop("doc_id", "text")
    plan = plan_mix(rows, weights, share, passes, shards, seed)
    taken = plan.documents.select("_doc", "_words", "_order", F.explode("_copies").alias("_copy"))
    text = F.when(F.col("_copy.words") == F.col("_words"), F.col("_doc.text")).otherwise(
        F.array_join(F.slice(F.regexp_extract_all("_doc.text", F.lit(WORD), 0), 1, F.col("_copy.words").cast("int")), " "))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_copy.words") == F.col("_words"), F.col("_doc.n_chars")) \
            .otherwise(F.length(text)).cast(docs.schema["n_chars"].dataType)
    parts = max(1, math.ceil(plan.words / shards / PART_WORDS))
    place = F.xxhash64("_order", "_copy.pass")
    part = F.col("_copy.shard") * parts + F.pmod(place, F.lit(parts)).cast("int")
    return taken.repartitionById(shards * parts, part).sortWithinPartitions(place) \
        .select(*[changed.get(c, F.col("_doc")[c]).alias(c) for c in docs.columns])
