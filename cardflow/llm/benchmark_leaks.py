"""Benchmark passages inside documents, found by winnowed fingerprints.

A leak is a window of ten consecutive words of a benchmark item that occurs
in a document; an item of fewer words is one window. Winnowing keeps the
smallest hash of word k-grams in every window, a choice that depends on the
window's words alone. A window that a document and an item share therefore
gives both the same fingerprint, so no leak is missed, while only a part of
all k-grams is stored and joined. Every hit is then extended to the windows
around it, and those that occur in the benchmark word for word are leaks.

Every step is a built-in function; no row passes through Python. Computed
arrays are exploded with ``explode_outer``: ``explode`` would make Spark
compute them once more, in a filter, to leave out empty ones.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.tables import lookup, stored

#: A word: characters other than ASCII controls, white space, punctuation and (once in lower case) capitals.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Low bits of a mark, which hold its place in the text; the rest is the fingerprint.
PLACE = (1 << 30) - 1


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none if it is null."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def gram_words(window: int) -> int:
    """Words of a fingerprint's k-gram for windows of ``window`` words: about half, which keeps few fingerprints."""
    return (window + 1) // 2


def marks(texts: DataFrame, windows: list[int]) -> DataFrame:
    """Add ``marks`` to rows with ``words``: fingerprint and place of the smallest k-gram of every window."""
    texts = texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn("marks", F.array().cast("array<bigint>"))
    for window in windows:
        k = gram_words(window)
        texts = texts.withColumn("grams", F.transform("hashes", lambda h, i: F.xxhash64(
            F.lit(window), h, *[F.get("hashes", i + j) for j in range(1, k)]).bitwiseAND(F.lit(~PLACE)) + i))
        ahead = range(1, window - k + 1)
        least = F.transform("grams", lambda g, i: F.least(g, *[F.get("grams", i + j) for j in ahead]) if ahead else g)
        least = F.slice(least, 1, F.greatest(F.size("words") - window + 1, F.lit(0)))
        texts = texts.withColumn("marks", F.concat("marks", F.array_distinct(least)))
    return texts.drop("hashes", "grams")


def window_text(start: Column, window: Column, longest: int) -> Column:
    """The ``window`` words from ``start`` (0 for the first) as one text."""
    return F.concat_ws(" ", *[F.when(window > j, F.get("words", start + j)) for j in range(longest)])


def benchmark_windows(benchmark: DataFrame, longest: int) -> DataFrame:
    """Distinct windows of all items: passage, and item_ids as a sorted list of text."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("words")) \
        .withColumn("window", F.least(F.size("words"), F.lit(longest))).where("window > 0")
    starts = F.sequence(F.lit(0), F.size("words") - F.col("window"))
    return items.select("item", "window", F.explode_outer(F.transform(starts, lambda s: window_text(s, F.col("window"), longest))).alias("passage")) \
        .groupBy("passage", "window").agg(F.array_sort(F.collect_set("item")).alias("item_ids"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, longest: int = 10) -> DataFrame:
    """Where every document repeats the benchmark.

    Returns one row per row of ``docs``: doc_id, text_hash, n_words, spans
    (start and end of each passage's words, 0 for the first word, joined
    where they overlap) and item_ids (text, sorted: items with a window in
    the document). A null or wordless text has no words and no spans. Items
    without words match nothing, a null item_id is listed as empty text, and
    items that share an id count once. An empty benchmark leaves every
    document clean. ``longest`` is the number of words of a full window.
    """
    passages = stored(benchmark_windows(benchmark, longest).withColumn("items", F.sha2(F.to_json("item_ids"), 256)), "benchmark_windows")
    sizes = sorted(r[0] for r in passages.select("window").distinct().collect())  # at most `longest` numbers
    split = passages.select("window", F.split("passage", " ").alias("words"))
    marked = [marks(split.where(F.col("window") == size), [size]) for size in sizes] or [marks(split, [])]
    fingerprints = lookup(reduce(DataFrame.union, marked).select("window", F.explode_outer("marks").alias("mark"))
                          .select("window", F.col("mark").bitwiseAND(F.lit(~PLACE)).alias("fingerprint")).distinct(), "benchmark_fingerprints")

    key = ["doc_id", "text_hash"]
    texts = docs.select(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"), docs["text"])
    marked = stored(marks(texts.select(*key, words(F.col("text")).alias("words")), sizes)
                    .select(*key, F.size("words").alias("n_words"), "marks"), "document_marks")
    hits = marked.select(*key, F.explode("marks").alias("mark")) \
        .select(*key, F.col("mark").bitwiseAND(F.lit(~PLACE)).alias("fingerprint"), F.col("mark").bitwiseAND(F.lit(PLACE)).cast("int").alias("place")) \
        .join(fingerprints, "fingerprint").groupBy(*key).agg(F.collect_set(F.struct("place", "window")).alias("hits"))

    # Every window around a hit, word for word. Start and size are one number, as numbers are cheap to make distinct.
    hits = stored(hits, "fingerprint_hits").toDF("hit_id", "hit_hash", "hits")
    hit = texts.join(hits, texts["doc_id"].eqNullSafe(hits["hit_id"]) & (texts["text_hash"] == hits["hit_hash"])) \
        .select(*key, "hits", words(F.col("text")).alias("words"))
    around = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.transform(
        F.sequence(F.greatest(h["place"] - F.floor(h["window"] / 2).cast("int"), F.lit(0)), F.least(h["place"], F.size("words") - h["window"])),
        lambda start: F.shiftleft(start.cast("bigint"), 32) + h["window"]))))

    def leak(start: Column, window: Column) -> Column:
        return F.struct(start.alias("start"), (start + window).alias("end"), window_text(start, window, longest).alias("passage"))

    found = hit.withColumn("around", around).select(*key, F.explode_outer(F.transform("around", lambda a: leak(F.shiftright(a, 32).cast("int"), a.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")))).alias("at")) \
        .select(*key, "at.*").join(passages.select("passage", "items"), "passage")
    leaks = stored(_joined(found, key), "leaks")

    # Documents that repeat the same passages share one list of items, made once.
    named = leaks.select("lists").distinct().select("lists", F.explode("lists").alias("items")) \
        .join(passages.select("items", "item_ids").dropDuplicates(["items"]), "items") \
        .groupBy("lists").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    leaks = leaks.join(stored(named, "leaked_items"), "lists").select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash"), "spans", "item_ids")
    return marked.join(leaks, marked["doc_id"].eqNullSafe(leaks["leak_id"]) & (marked["text_hash"] == leaks["leak_hash"]), "left") \
        .select(*key, "n_words", F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>")).alias("spans"),
                F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def _joined(found: DataFrame, key: list[str]) -> DataFrame:
    """One row for each document: its passages as spans, joined where they overlap or touch, and their lists of items."""
    in_order = Window.partitionBy(*key).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= reached, 0).otherwise(1)
    return found.withColumn("opens", opens).withColumn("span", F.sum("opens").over(in_order)) \
        .groupBy(*key, "span").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("items").alias("items")) \
        .groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
                           F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("lists"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, longest: int = 10) -> DataFrame:
    """The rows of ``docs`` that repeat no window of the benchmark, with all their columns."""
    leaks = find_leaks(docs, benchmark, longest).where(F.size("spans") > 0) \
        .select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash"))
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leak_id"]) & (F.xxhash64(docs["text"]) == leaks["leak_hash"]), "left_anti")
