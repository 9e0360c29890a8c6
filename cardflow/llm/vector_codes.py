"""Compressing vectors to short codes, one codebook entry for each part.

A vector is cut into parts, and a part is stored as the number of the
nearest entry in its position's codebook. Codebooks are fitted by k-means
in whole numbers, so every run and every split of the input gives the same
codes.

Distances come from a trie. The distinct parts of a block are sorted, which
lays them out as the leaves of a trie with one level for each component. A
depth-first walk keeps, for the prefix it stands on, the squared distance to
every entry so far; parts with a common prefix share that sum. A leaf takes
the nearest entry and counts as often as its part occurs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.tables import lookup, stored

#: Leaves below which the walk takes a whole subtree at once, level by level.
SUBTREE = 4096


@dataclass(frozen=True)
class Codebooks:
    """Entries of every part position; ``edges`` are where the parts begin and end."""

    edges: list[int]
    entries: list[np.ndarray]
    scale: int

    def whole(self, vectors: pa.Array) -> np.ndarray:
        """Vectors as scaled whole numbers, small enough for exact 64-bit distances."""
        dims = self.edges[-1]
        limit = math.isqrt((1 << 63) // max(dims, 1)) // 2 - 1
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return np.clip(np.floor(values * self.scale), -limit, limit).astype(np.int64).reshape(len(vectors), dims)

    def sha256(self) -> str:
        """Digest of all components in decimal, by part, entry and place."""
        return hashlib.sha256(",".join(str(x) for part in self.entries for x in part.flat).encode()).hexdigest()


class PartTrie:
    """The distinct rows of ``parts`` as leaves of a trie over their components."""

    def __init__(self, parts: np.ndarray):
        order = np.lexsort(parts.T[::-1])
        ordered = parts[order]
        #: By level: whether a row starts another prefix than the row before.
        starts = np.ones(parts.shape, bool)
        starts[1:] = np.logical_or.accumulate(ordered[1:] != ordered[:-1], axis=1)
        first = np.flatnonzero(starts[:, -1])
        self.leaves, self.starts = ordered[first], starts[first]
        self.counts = np.diff(first, append=len(parts))
        #: The leaf of every row of ``parts``.
        self.leaf_of = np.empty(len(parts), np.int64)
        self.leaf_of[order] = np.repeat(np.arange(len(first)), self.counts)

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of every leaf; ties go to the lower entry."""
        entry, distance = zip(*self._visit(0, len(self.leaves), 0, np.zeros((1, len(entries)), np.int64), entries))
        return np.concatenate(entry), np.concatenate(distance)

    def _visit(self, low: int, high: int, level: int, so_far: np.ndarray, entries: np.ndarray) -> Iterator[tuple]:
        """Walk the leaves ``low`` to ``high``, which share ``level`` components at distances ``so_far``."""
        width = entries.shape[1]
        if high - low > SUBTREE and level < width:
            children = self._children(low, high, level)
            below = so_far + self._step(children, level, entries)
            for child, end, distances in zip(children, [*children[1:], high], below):
                yield from self._visit(child, end, level + 1, distances[None], entries)
            return
        nodes = np.array([low])
        for deeper in range(level, width):
            children = self._children(low, high, deeper)
            parent = np.searchsorted(nodes, children, "right") - 1
            so_far, nodes = so_far[parent] + self._step(children, deeper, entries), children
        entry = so_far.argmin(1)
        yield entry, so_far[np.arange(len(entry)), entry]

    def _children(self, low: int, high: int, level: int) -> np.ndarray:
        starts = self.starts[low:high, level].copy()
        starts[0] = True
        return low + np.flatnonzero(starts)

    def _step(self, nodes: np.ndarray, level: int, entries: np.ndarray) -> np.ndarray:
        return (self.leaves[nodes, level][:, None] - entries[None, :, level]) ** 2


def _tries(whole: np.ndarray, books: Codebooks) -> Iterator[tuple[int, np.ndarray, PartTrie]]:
    """Part position, its entries and the trie of its parts; positions without a component are passed over."""
    for part, entries in enumerate(books.entries):
        if len(whole) and entries.shape[1]:
            yield part, entries, PartTrie(whole[:, books.edges[part]:books.edges[part + 1]])


def _refit(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Move every entry to the rounded-down mean of the parts that are nearest to it."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One column for each component, and the number of parts in the last one.
        total = [np.zeros((len(e), e.shape[1] + 1), np.int64) for e in books.entries]
        for batch in batches:
            for part, entries, trie in _tries(books.whole(batch.column(0)), books):
                entry, _ = trie.nearest(entries)
                np.add.at(total[part], entry, np.column_stack([trie.leaves, np.ones_like(entry)]) * trie.counts[:, None])
        for part, table in enumerate(total):
            entry, place = np.nonzero(np.repeat(table[:, -1:], table.shape[1], 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(entry), part)), pa.array(entry), pa.array(place), pa.array(table[entry, place])],
                ["part", "entry", "place", "total"])

    # One row for each component of the codebooks, however large the input.
    rows = vectors.select("vector").mapInArrow(sums, "part long, entry long, place long, total long") \
        .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect()
    total = [np.zeros((len(e), e.shape[1] + 1), np.int64) for e in books.entries]
    for part, entry, place, value in rows:
        total[part][entry, place] = value
    moved = [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), e) for t, e in zip(total, books.entries)]
    return Codebooks(books.edges, moved, books.scale)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, label and vector of the rows whose vector has components, all of them finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return embeddings.where((F.size("embedding") > 0) & finite).select("vec_id", "label", F.col("embedding").alias("vector"))


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> Codebooks:
    """Codebooks for vectors as long as the one with the smallest vec_id.

    They start from the ``entries`` smallest vec_ids (equal ids by their
    vectors, a null id last) and move ``rounds`` times over all vectors.
    """
    by_id = [F.col("vec_id").asc_nulls_last(), "vector"]
    first = vectors.orderBy(*by_id).select("vector").first()
    dims = len(first[0]) if first else 0
    books = Codebooks([dims * i // parts for i in range(parts + 1)], [], scale)
    same = vectors.where(F.size("vector") == dims)
    start = [r[0] for r in same.orderBy(*by_id).select("vector").limit(entries).collect()] if dims else []
    whole = books.whole(pa.array(start, pa.list_(pa.float64()))) if dims else np.zeros((0, 0), np.int64)
    books = Codebooks(books.edges, [whole[:, a:b] for a, b in zip(books.edges, books.edges[1:])], scale)
    for _ in range(rounds if dims else 0):
        books = _refit(same, books)
    return books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Code (two hex digits for each part) and error (squared distance to the coded vector) of every vector."""
    @F.arrow_udf("struct<code: binary, error: long>")
    def coded(column: pa.Array) -> pa.Array:
        whole = books.whole(column)
        codes = np.zeros((len(whole), len(books.entries)), np.uint8)
        error = np.zeros(len(whole), np.int64)
        for part, entries, trie in _tries(whole, books):
            entry, distance = trie.nearest(entries)
            codes[:, part] = entry[trie.leaf_of]
            error += distance[trie.leaf_of]
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["code", "error"])
    return vectors.where(F.size("vector") == books.edges[-1]).withColumn("coded", coded("vector")) \
        .select("vec_id", "label", F.lower(F.hex("coded.code")).alias("code"), F.col("coded.error").alias("error"))


def compress(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """Fit codebooks to all vectors and encode each one.

    Components are scaled and rounded down. Rows whose vector is null, empty
    or holds a null or non-finite component are left out, and so are vectors
    of another length than that of the smallest vec_id. Components too large
    for exact distances (beyond 700,000 for 64 components) count as the
    largest possible. Parts are as equal as the length allows. Repeated rows
    are coded alike and each counts; an empty table gives no rows.

    Returns vec_id, code, error, label_error (the errors of the label's
    vectors, null labels together; null if the sum passes 64 bits) and
    codebooks_sha256. At most 256 ``entries`` fit a code.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be from 1 to 256")
    vectors = usable_vectors(embeddings)
    books = fit_codebooks(vectors, parts, entries, rounds, scale)
    codes = stored(encode(vectors, books), "vector_codes")
    errors = lookup(codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")), "label_errors")
    return codes.join(errors, codes["label"].eqNullSafe(errors["of"])) \
        .select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
