"""Exact top-k search by inner product, pruned with multi-resolution segment statistics.

Cut a vector into segments and keep each segment's mean m and deviation s.
For two vectors the squared distance is at least the sum over segments of
length * ((m1 - m2)^2 + (s1 - s2)^2). As the norms are known, that lower
bound of the distance is an upper bound of the inner product. Similar queries
are searched together: the exact products with a few vectors give each query a
product to beat; one segment, then four, then sixteen drop the vectors that can
beat it for none of them; exact products decide among what is left. Every step
is a product of matrices, so a pair of vectors costs little even if the bounds
drop nothing.

Queries and vectors are dealt into blocks, and every pair of blocks is one
bounded task; the best of each task are merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.tables import stored

#: Segments per vector, coarse to fine.
LEVELS = (1, 4, 16)
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096
#: Queries searched together, and one in how many vectors sets the product to beat.
TOGETHER, SEED_STEP = 256, 16
#: Below this size sums of products of whole numbers are exact in double precision.
EXACT = float(1 << 53)


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations scaled so that the product of two rows bounds the vectors' inner product."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.hstack([np.column_stack([p.mean(axis=1), p.std(axis=1)]) * math.sqrt(p.shape[1]) for p in parts])


def inner_products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors (rows) and queries (columns), held within the range of a long."""
    with np.errstate(all="ignore"):
        products = (vectors @ queries.T).astype(np.int64)
        large = ~(np.abs(vectors).max(axis=1)[:, None] < EXACT / np.maximum(np.abs(queries).sum(axis=1), 1))
    for v, q in np.argwhere(large):
        whole = sum(int(a) * int(b) for a, b in zip(vectors[v], queries[q]))
        products[v, q] = min(max(whole, -(1 << 63)), (1 << 63) - 1)
    return products


class SegmentIndex:
    """A block of vectors with their statistics at every level."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.levels = [segment_features(vectors, n) for n in LEVELS]

    def search(self, own_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
        """For every query the ``k`` best vectors other than its own, ties to the smaller id."""
        alike = np.argsort((queries @ queries[:SEED_STEP].T).argmax(axis=1), kind="stable")
        groups = [alike[i:i + TOGETHER] for i in range(0, len(alike), TOGETHER)]
        return pd.concat([self._search_together(own_ids[g], queries[g], k) for g in groups], ignore_index=True)

    def _search_together(self, own_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
        alive, to_beat = np.arange(len(self.ids)), np.full(len(queries), -(1 << 63))
        seeds = alive[::max(1, min(SEED_STEP, len(alive) // (k + 1)))]
        if len(seeds) > k:
            products = inner_products(self.vectors[seeds], queries)
            products[self.ids[seeds][:, None] == own_ids] = -(1 << 63)
            to_beat = np.partition(products, -k, axis=0)[-k]
            least = np.where(to_beat == -(1 << 63), -np.inf, to_beat)  # products below a long count as its least
            slack = 1e-9 * (1 + np.linalg.norm(queries, axis=1).max()) * (1 + np.linalg.norm(self.vectors, axis=1))
            for features, segments in zip(self.levels, LEVELS):
                bound = features[alive] @ segment_features(queries, segments).T
                alive = alive[~(bound + slack[alive, None] < least).all(axis=1)]
        products = inner_products(self.vectors[alive], queries)
        at, query = np.nonzero((products >= to_beat) & (self.ids[alive][:, None] != own_ids))
        found = pd.DataFrame({"query_id": own_ids[query], "vec_id": self.ids[alive[at]], "score": products[at, query]})
        return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def top_k(vectors: DataFrame, k: int = 20, query_step: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    ``vectors`` has vec_id and embedding; components x become
    floor(scale * x). Queries are the rows whose vec_id is divisible by
    ``query_step``, candidates all rows but the query's own. Returns query_id,
    rank (from 1), vec_id and score, ties to the smaller vec_id.

    Rows without an id, and vectors that are null, empty or have a null or
    non-finite component, take no part. Of rows that repeat a vec_id the
    smallest vector counts. Vectors of different lengths are not compared.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = stored(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                  .where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
                  .groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    queries = rows.where(F.col("vec_id") % query_step == 0)
    vector_blocks = max(1, math.ceil(rows.count() / BLOCK_VECTORS))
    query_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    def dealt(df: DataFrame, own: int, others: int, own_name: str, other_name: str) -> DataFrame:
        return df.withColumn(own_name, F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")) \
            .withColumn(other_name, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))) \
            .withColumn("length", F.size("embedding"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = SegmentIndex(held["vec_id"].to_numpy(), np.floor(scale * np.stack(held["embedding"])))
        return index.search(asked["vec_id"].to_numpy(), np.floor(scale * np.stack(asked["embedding"])), k)

    cell = ["query_block", "vector_block", "length"]
    best = dealt(queries, query_blocks, vector_blocks, "query_block", "vector_block").groupBy(*cell).cogroup(
        dealt(rows, vector_blocks, query_blocks, "vector_block", "query_block").groupBy(*cell)) \
        .applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
