"""Removing lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words; lines match when the Jaccard similarity of
their sets is at least ``least``. The words of a set are put in order of
rarity over the whole corpus. Two matching sets then share a word within
their first few words (the prefix), so only lines that meet at such a word
are compared. A pair is dropped without reading the lines if the sizes
differ too much (length filter), if too few words follow the shared one
(positional filter), or if parity bitmaps of the sets show more differing
words than a match may have. What is left is verified on the lines' words.

Equal sets are one entry of the join. All pairs of different sets that match
are found and counted where they are compared: every line comes with its
number of links, and no row is made per pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.tables import lookup, stored

#: Words are counted in this many hashed slots, dealt in arrays of SLOT_ROW to add them up.
SLOTS, SLOT_ROW = 1 << 20, 1 << 16
#: Sets of more words than this carry a bitmap of WIDE further longs.
LONG_SET, WIDE = 96, 4
#: Rows of the join that a task compares at a time, about. A word with more than half as many is split into blocks.
AT_ONCE = 1 << 19
#: Pairs of these rows that are compared at a time, unless one row has more.
PAIRS_AT_ONCE = 1 << 21
_FACTOR = 0x9E3779B97F4A7C15
#: For each byte, 0 if it is white space and 1 if not.
_SOLID = bytes(byte != 32 and not 9 <= byte <= 13 for byte in range(256))
#: Bytes of text that are hashed together, unless one text has more.
TEXT_AT_ONCE = 1 << 20


class WordHasher:
    """Hashes all words of a text at once, from running sums of a polynomial over its bytes."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word (A-Z in lower case) and the number of its line."""
        if len(self.up) <= len(text):
            powers = [np.full(2 * len(text) + 2, f % (1 << 64), np.uint64) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64))]
            for p in powers:
                p[0] = 1
            self.up, self.down = map(np.multiply.accumulate, powers)
        solid = np.frombuffer(b"\0" + text.translate(_SOLID) + b"\0", bool)
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        first, end = edges[::2], edges[1::2]
        sums = np.zeros(len(text) + 1, np.uint64)
        sums[1:] = np.frombuffer(text.lower(), np.uint8)
        sums[1:] += np.uint64(1)
        sums[1:] *= self.up[:len(text)]
        np.cumsum(sums, out=sums)
        words = (sums[end] - sums[first]) * self.down[first]
        for _ in range(2):
            words = (words ^ (words >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        words ^= words >> np.uint64(32)
        return words, np.searchsorted(np.flatnonzero(np.frombuffer(text, np.uint8) == 10), first)


def joined_texts(texts: pa.Array):
    """Texts joined by line feeds, many at a time: the first's position, the first line of each, and the bytes."""
    begun, first_lines, held, size = 0, [0], [], 0
    for position, text in enumerate(texts):
        held.append(text.as_py() or b"")
        first_lines.append(first_lines[-1] + held[-1].count(b"\n") + 1)
        size += len(held[-1])
        if size >= TEXT_AT_ONCE or position == len(texts) - 1:
            yield begun, np.array(first_lines[:-1]), b"\n".join(held)
            begun, first_lines, held, size = position + 1, [0], [], 0


def word_rarity(docs: DataFrame) -> np.ndarray:
    """For each hashed slot, the number of binary digits of how often its words occur in all texts."""
    def count(batches):
        counts, hasher = np.zeros(SLOTS, np.int64), WordHasher()
        for batch in batches:
            for _, _, text in joined_texts(batch["text"]):
                counts += np.bincount((hasher(text)[0] >> np.uint64(44)).astype(np.int64), minlength=SLOTS)
        rows = counts.reshape(-1, SLOT_ROW)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(rows)), pa.int32()), "counts": pa.array(list(rows))})

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [key[0]], "counts": [np.sum(np.stack(rows["counts"]), axis=0)]})

    kind = "part int, counts array<long>"
    parts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, kind)
    some = parts.withColumn("salt", F.spark_partition_id() % 64).groupBy("part", "salt").applyInPandas(add, kind)
    total = np.zeros((SLOTS // SLOT_ROW, SLOT_ROW), np.int64)
    for row in some.groupBy("part").applyInPandas(add, kind).toLocalIterator():
        total[row["part"]] = row["counts"]
    return np.ceil(np.log2(total.ravel() + 1)).astype(np.uint8)


def line_order(words: np.ndarray, rarity: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Positions of the words in order of line, rarity and word; ``lines`` ascend."""
    free = 58 - int(lines[-1]).bit_length()  # rarity takes 6 bits
    keys = (lines.astype(np.uint64) << np.uint64(free + 6)) | (rarity.astype(np.uint64) << np.uint64(free)) | (words >> np.uint64(64 - free))
    order = np.argsort(keys)
    keys, sorted_words = keys[order], words[order]
    if ((keys[1:] == keys[:-1]) & (sorted_words[1:] != sorted_words[:-1])).any():  # the words differ in their last bits only
        return np.lexsort((words, rarity, lines))
    return order


def wide_bitmaps(words: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The wide bitmap of every set of more than LONG_SET words, null for others; ``words`` holds one set after the other."""
    is_long, maps = sizes > LONG_SET, np.full(len(sizes), None, object)
    if is_long.any():
        words, sizes = words[np.repeat(is_long, sizes)], sizes[is_long]
        first, slot, bit = np.cumsum(sizes) - sizes, (words >> np.uint64(6)) & np.uint64(WIDE - 1), np.uint64(1) << (words & np.uint64(63))
        wide = np.column_stack([np.bitwise_xor.reduceat((slot == i) * bit, first) for i in range(WIDE)])
        maps[is_long] = [w.tobytes() for w in wide]
    return pa.array(maps, pa.binary())


def lists(values: np.ndarray, first: np.ndarray, chosen: np.ndarray) -> pa.Array:
    """The chosen values of each group as a list; groups begin at ``first``."""
    ends = np.append(0, np.cumsum(np.add.reduceat(chosen, first, dtype=np.int64)))
    return pa.ListArray.from_arrays(ends.astype(np.int32), values[chosen])


def line_sets(docs: DataFrame, least: float) -> DataFrame:
    """One row per line with a word: doc_id, line, and its set as key, size, bitmaps and prefix.

    ``frequent`` holds those words of the prefix that may have over AT_ONCE / 2 lines.
    """
    rarity, often = word_rarity(docs), np.ceil(np.log2(AT_ONCE // 2 + 2))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches):
        hasher = WordHasher()
        for batch in batches:
            for begun, first_lines, text in joined_texts(batch["text"]):
                words, lines = hasher(text)
                if not len(words):
                    continue
                order = line_order(words, rarity[words >> np.uint64(44)], lines)
                words, lines = words[order], lines[order]
                new = np.concatenate([[True], (words[1:] != words[:-1]) | (lines[1:] != lines[:-1])])
                words, lines = words[new], lines[new]
                first = np.flatnonzero(np.concatenate([[True], lines[1:] != lines[:-1]]))
                sizes = np.diff(np.append(first, len(words)))
                bits = np.bitwise_xor.reduceat(np.uint64(1) << (words & np.uint64(63)), first)
                prefix = sizes - np.ceil(least * sizes - 1e-9).astype(int) + 1
                doc = np.searchsorted(first_lines, lines[first], side="right") - 1
                tokens = (words >> np.uint64(32)).astype(np.uint32).view(np.int32)
                in_prefix = np.arange(len(words)) - np.repeat(first, sizes) < np.repeat(prefix, sizes)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(begun + doc)),
                    "line": pa.array(lines[first] - first_lines[doc], pa.int32()),
                    "key": np.add.reduceat(words, first).view(np.int64), "size": pa.array(sizes, pa.int32()), "bits": bits.view(np.int64),
                    "wide": wide_bitmaps(words, sizes),
                    "prefix": lists(tokens, first, in_prefix),
                    "frequent": lists(tokens, first, in_prefix & (rarity[words >> np.uint64(44)] >= often))})

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        describe, f"doc_id {kind}, line int, key long, size int, bits long, wide binary, prefix array<int>, frequent array<int>")


def partners(rows: pd.DataFrame, least: float):
    """Positions of the pairs of rows that pass all filters at a word they share, many pairs at a time.

    ``rows`` are in order of word and size, so the smaller sets that a set may
    match lie together before it. Pairs that also share the word before this
    one are left to that word; lines of one block, which meet in several
    groups, to the first of these.
    """
    word, size, at, is_long = (*(rows[c].to_numpy(np.int64) for c in ("word", "size", "position")), rows["size"].to_numpy() > LONG_SET)
    bits, wide = rows["bits"].to_numpy(np.int64).view(np.uint64), np.zeros((len(rows), WIDE), np.uint64)
    if is_long.any():
        wide[is_long] = np.frombuffer(b"".join(rows["wide"].to_numpy()[is_long]), np.uint64).reshape(-1, WIDE)
    before, own, group_of_blocks = rows["before"].to_numpy(), rows["own"].to_numpy(), word & 0xFFFFFFFF
    here, after, left = np.arange(len(rows)), int(size.max(initial=0)) + 1, size - at
    group = np.cumsum(np.concatenate([[0], word[1:] != word[:-1]])[:len(rows)]) * after
    first = np.searchsorted(group + size, group + np.ceil(least * size - 1e-9).astype(int))
    ends = np.cumsum(here - first)
    begun = 0
    while begun < len(rows):
        done = ends[begun - 1] if begun else 0
        end = max(begun + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, side="right")))
        asking = np.repeat(here[begun:end], (here - first)[begun:end])
        other = np.arange(done, done + len(asking)) - (ends - here)[asking]
        total = size[asking] + size[other]
        most = total - 2 * np.ceil(least / (1 + least) * total - 1e-9).astype(int)  # words that a match may have in one set only
        good = 2 * np.minimum(left[asking], left[other]) >= total - most
        asking, other, most = asking[good], other[good], most[good]
        good = np.bitwise_count(bits[asking] ^ bits[other]) <= most
        asking, other, most = asking[good], other[good], most[good]
        both = np.flatnonzero(is_long[asking] & is_long[other])
        good = np.ones(len(asking), bool)
        good[both] = np.bitwise_count(wide[asking[both]] ^ wide[other[both]]).sum(axis=1, dtype=int) <= most[both]
        asking, other = asking[good], other[good]
        good = (before[asking] != before[other]) | (at[asking] == 0) | (at[other] == 0)
        good &= (own[asking] != own[other]) | (group_of_blocks[asking] <= 1) | (group_of_blocks[asking] == own[asking])
        yield asking[good], other[good]
        begun = end


def _prefix_words(sets: DataFrame) -> DataFrame:
    """One row per line and word of its prefix, with what the filters need."""
    words = sets.select("doc", "line", "size", "bits", "wide", "prefix", F.posexplode("prefix").alias("position", "word"))
    return words.withColumn("before", F.coalesce(F.get("prefix", F.col("position") - 1), F.lit(0))).drop("prefix")


def _meetings(sets: DataFrame) -> DataFrame:
    """One row per line and group of lines it is compared with: those that share a prefix word.

    The lines of a frequent word are dealt into blocks, and every two blocks
    are a group, so that any two lines still meet and no group outgrows a task.
    """
    words = _prefix_words(sets)
    blocks = F.ceil(F.col("count") / max(1, AT_ONCE // 4)).cast("int")
    counts = sets.select(F.explode("frequent").alias("word")).groupBy("word").count()
    frequent = lookup(counts.where(F.col("count") > AT_ONCE // 2).select("word", blocks.alias("blocks")), "frequent_words")
    own = F.pmod(F.xxhash64("doc", "line"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda block: block != F.col("own"))
    pairs = F.transform(others, lambda block: F.least(block, F.col("own")).cast("long") * 65536 + F.greatest(block, F.col("own")))
    return words.join(frequent, "word", "left").withColumn("own", own) \
        .withColumn("pair", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs))) \
        .withColumn("word", F.shiftleft(F.col("word").cast("long"), 32) + F.col("pair")) \
        .withColumn("own", F.coalesce("own", F.lit(0))).drop("blocks", "pair")


def whole_words(batches, at_once: int):
    """Rows in order of word as frames of about ``at_once`` rows that hold all rows of their words, in order of word and size."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= at_once and len(batch):
            rows = pd.concat(held, ignore_index=True)
            last = int(np.searchsorted(rows["word"].to_numpy(), rows["word"].iloc[-1]))
            held = [rows.iloc[last:]]  # the last word may go on in the next batch
            if last:
                yield rows.iloc[:last].sort_values(["word", "size"], ignore_index=True)
    if held:
        yield pd.concat(held, ignore_index=True).sort_values(["word", "size"], ignore_index=True)


def _candidates(sets: DataFrame, least: float) -> DataFrame:
    """Those lines of each prefix word that pass all filters with another line of the word."""
    def compare(batches):
        for rows in whole_words(batches, AT_ONCE):
            paired = np.zeros(len(rows), bool)
            for pair in partners(rows, least):
                for side in pair:
                    paired[side] = True
            yield rows[paired]

    words = _meetings(sets).select("doc", "line", "size", "bits", "wide", "position", "word", "before", "own")
    return words.repartition("word").sortWithinPartitions("word").mapInPandas(compare, words.schema)


def _links(docs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """doc and line of each line that matches another, the number of lines it matches, and the earliest before it (other).

    A pair is counted in the task that compares it, at the first word that
    both sets share, so a group of similar lines makes no row per pair.
    """
    def count(batches):
        for rows in whole_words(batches, AT_ONCE // 8):
            rows = rows.drop_duplicates(["word", "doc", "line"], ignore_index=True)
            sets_of = {text: frozenset((text or b"").lower().split()) for text in set(rows["text"])}
            words, prefix = [sets_of[text] for text in rows["text"]], [frozenset(p[:at].tolist()) for p, at in zip(rows["prefix"], rows["position"])]
            order = np.lexsort((rows["line"], rows["doc"]))
            rank, links, first = np.empty(len(rows), int), np.zeros(len(rows), int), np.full(len(rows), len(rows))
            rank[order] = np.arange(len(rows))
            for a, b in partners(rows, least):
                same = np.fromiter((prefix[i].isdisjoint(prefix[j]) and _similar(words[i], words[j], least)
                                    for i, j in zip(a.tolist(), b.tolist())), bool, len(a))
                a, b = a[same], b[same]
                links += np.bincount(a, minlength=len(rows)) + np.bincount(b, minlength=len(rows))
                later = rank[a] > rank[b]
                np.minimum.at(first, np.where(later, a, b), np.where(later, rank[b], rank[a]))
            other = rows[["doc", "line"]].iloc[order[np.minimum(first, len(rows) - 1)]].reset_index(drop=True)
            found = pd.DataFrame({"doc": rows["doc"], "line": rows["line"], "links": links, "earlier": first < len(rows),
                                  "other_doc": other["doc"], "other_line": other["line"]})
            yield found[links > 0]

    met = stored(_candidates(sets, least), "compared_lines")
    places = lookup(met.select("doc", "line").distinct(), "compared_places")
    about = sets.select("doc", "line", "prefix").join(places, ["doc", "line"]).join(_line_texts(docs, places), ["doc", "line"])
    compared = met.join(about.withColumn("text", F.col("text").cast("binary")), ["doc", "line"])
    counted = compared.repartition("word").sortWithinPartitions("word") \
        .mapInPandas(count, "doc long, line int, links long, earlier boolean, other_doc long, other_line int")
    other = F.when(F.col("earlier"), F.struct(F.col("other_doc").alias("doc"), F.col("other_line").alias("line")))
    return counted.groupBy("doc", "line").agg(F.sum("links").alias("links"), F.min(other).alias("other"))


def _similar(a: frozenset, b: frozenset, least: float) -> bool:
    both = len(a & b)
    return both / max(len(a) + len(b) - both, 1) >= least


def _line_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """doc, line and text of the lines at ``places``."""
    wanted = lookup(places.distinct().groupBy("doc").agg(F.collect_list("line").alias("lines")), "wanted_lines")
    texts = docs.select(_place(docs["doc_id"]).alias("doc"), "text").join(wanted, "doc")
    pick = F.transform("lines", lambda i: F.struct(i.alias("line"), F.get(F.col("all"), i).alias("text")))
    return texts.select("doc", "lines", F.split("text", "\n").alias("all")).select("doc", F.explode(pick).alias("l")) \
        .groupBy("doc", "l.line").agg(F.max("l.text").alias("text"))


def _place(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(-(1 << 63)))


def linked_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Every line with a word, by doc_id and line (from 0), with its class, its number of links and its earliest match.

    Lines with the same words are a class, named by the place of its first
    line, class_doc_id and class_line. ``links`` is the number of other
    classes that the line matches. first_doc_id and first_line are the place
    of an earlier line that it matches: the first of its class, or for that
    line the earliest of the others; null if there is none.

    Lines come in order of doc_id, a null id first, and line number. Lines
    without a word are left out, and a null text has none. Rows that repeat a
    doc_id are one document: lines in the same place are one line. Words are
    told apart by 64-bit hashes when equal sets are merged.
    """
    docs, place = docs.select("doc_id", "text"), ["doc", "line"]
    lines = stored(line_sets(docs, least).withColumn("doc", _place(F.col("doc_id"))).drop("doc_id"), "lines")
    described = F.struct(*place, "size", "bits", "wide", "prefix", "frequent")
    sets = stored(lines.groupBy("key").agg(F.min(described).alias("first"), F.count("*").alias("lines")).select("key", "first.*", "lines"), "first_lines")
    classes = sets.select("key", *place, "lines").join(lookup(_links(docs, sets, least), "links"), place, "left") \
        .where("lines > 1 OR links > 0").select("key", F.struct(*place).alias("class"), "links", "other")
    own = F.struct(*place)
    known = lines.select("key", *place).join(lookup(classes, "line_classes"), "key", "left").withColumn("class", F.coalesce("class", own))
    first = F.when(own != F.col("class"), F.col("class")).otherwise(F.col("other"))
    id_type = docs.schema["doc_id"].dataType
    known_id = lambda doc: F.when(doc != -(1 << 63), doc).cast(id_type)
    return known.withColumn("first", first).select(
        known_id(F.col("doc")).alias("doc_id"), "line", known_id(F.col("class.doc")).alias("class_doc_id"), F.col("class.line").alias("class_line"),
        F.coalesce("links", F.lit(0)).alias("links"), known_id(F.col("first.doc")).alias("first_doc_id"), F.col("first.line").alias("first_line"))


def repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The lines of :func:`linked_lines` that match an earlier line."""
    return linked_lines(docs, least).where(F.col("first_line").isNotNull())


def without_repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with those lines taken out of their texts; other columns, and texts without such lines, stay as they are."""
    gone = repeated_lines(docs, least).distinct().groupBy(F.struct("doc_id").alias("id")).agg(F.collect_set("line").alias("gone"))
    kept = F.filter(F.transform(F.split("text", "\n"), lambda text, i: F.struct(text.alias("text"), i.alias("i"))),
                    lambda line: ~F.array_contains("gone", line["i"]))
    text = F.when(F.col("gone").isNull(), docs["text"]).otherwise(F.array_join(F.transform(kept, lambda line: line["text"]), "\n"))
    joined = docs.join(gone, F.struct(docs["doc_id"]) == gone["id"], "left")
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
