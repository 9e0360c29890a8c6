"""Placing texts on a line so that related texts lie close together.

A text is the set of its terms, weighted by rarity. The directions in which
a sample of the texts differs most give every text a short vector. A tree parts
a larger sample again and again into two clusters; its leaves from left to
right make up the line, each as wide as its share of all terms.
The sample grows with the corpus, so leaves stay equally fine at any size.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms are hashed to this many slots to find the main directions, of which so many are kept.
SLOTS, DIRECTIONS = 1024, 32
#: Texts that the directions are learned from, about.
FIRST_TEXTS = 4096
#: One of so many texts shapes the tree; a leaf holds at most LEAF of them, unless they are alike.
EVERY, LEAF = 64, 8


def directions(terms: list[np.ndarray]) -> np.ndarray:
    """A vector for each term, from the distinct terms of some texts."""
    rng, known = np.random.default_rng(5), max((int(t.max()) for t in terms if len(t)), default=0) + 1
    found_in = np.bincount(np.concatenate(terms), minlength=known)
    weights = np.log((len(terms) + 1) / (found_in + 0.5)).clip(0) * rng.choice([-1.0, 1.0], known)
    slots = rng.integers(0, SLOTS, known)
    rows = np.stack([np.bincount(slots[t], weights[t], SLOTS) / max(np.sqrt((weights[t] ** 2).sum()), 1e-9) for t in terms])
    rows -= rows.mean(axis=0)
    main = np.linalg.eigh(rows.T @ rows)[1][:, -DIRECTIONS:]
    return np.column_stack([main[slots] * weights[:, None], weights ** 2]).astype(np.float32)


def vectors(terms: list[np.ndarray], of_term: np.ndarray) -> np.ndarray:
    """A vector for each text, from its distinct terms. Terms that ``directions`` did not see count nothing."""
    sums = np.stack([of_term[t[t < len(of_term)]].sum(axis=0) for t in terms]).astype(np.float64)
    return sums[:, :-1] / np.sqrt(sums[:, -1:]).clip(1e-9)


class Line(NamedTuple):
    """A tree over vectors. Node i's halves are nodes ``child[i]`` and ``child[i]`` + 1; a leaf's child is 0."""

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    start: np.ndarray
    width: np.ndarray

    def places(self, points: np.ndarray, within: np.ndarray) -> np.ndarray:
        """Place of each point, from 0 to 1; ``within``, also from 0 to 1, is its place in its leaf."""
        node, inner = np.zeros(len(points), np.int64), np.arange(len(points))
        while len(inner := inner[self.child[node[inner]] > 0]):
            at = node[inner]
            node[inner] = self.child[at] + ((points[inner] * self.axis[at]).sum(axis=1) > self.cut[at])
        return self.start[node] + self.width[node] * within


def line(points: np.ndarray, sizes: np.ndarray) -> Line:
    """Build the tree over sampled points; ``sizes`` are the points' shares of the line."""
    axis, cut, child, start, width = [np.zeros(points.shape[1])], [0.0], [0], [0.0], [1.0]
    todo = [(0, np.arange(len(points)))]
    while todo:
        node, held = todo.pop()
        if len(held) <= LEAF:
            continue
        here = points[held] - points[held].mean(axis=0)
        aim, middle = np.linalg.eigh(here.T @ here)[1][:, -1], None
        for _ in range(5):
            along = (points[held] * aim).sum(axis=1)
            low, high = np.quantile(along, [0.1, 0.9])
            middle = min(max(along.mean() if middle is None else middle, low), high)
            right = along > middle if along.max() > middle else along >= middle
            main = aim
            if right.all() or np.ptp(along) < 1e-9:
                break
            means = points[held[~right]].mean(axis=0), points[held[right]].mean(axis=0)
            aim = means[1] - means[0]
            middle = aim @ (means[0] + means[1]) / 2
        if right.all() or np.ptp(along) < 1e-9:
            continue
        middle = (along[~right].max() + along[right].min()) / 2
        share = width[node] * sizes[held[~right]].sum() / sizes[held].sum()
        axis[node], cut[node], child[node] = main, middle, len(child)
        for first, part, begin in ((share, ~right, start[node]), (width[node] - share, right, start[node] + share)):
            todo.append((len(child), held[part]))
            for column, value in ((axis, np.zeros_like(main)), (cut, 0.0), (child, 0), (start, begin), (width, first)):
                column.append(value)
    return Line(*map(np.array, (axis, cut, child, start, width)))


def _learned(rows: DataFrame, learn) -> list[np.ndarray]:
    """The arrays that ``learn`` makes of all ``rows`` in one task."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        np.savez(out := io.BytesIO(), *learn(frame))
        return pd.DataFrame({"arrays": [out.getvalue()]})

    found = rows.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(run, "arrays binary").first()
    return list(np.load(io.BytesIO(found["arrays"])).values())


def with_place(texts: DataFrame, count: int) -> DataFrame:
    """Add the column ``place``, from 0 to below 1, to ``count`` texts with the columns row (unique) and terms (distinct)."""
    drawn = F.xxhash64(F.lit(11), "row")
    some = texts.where(F.pmod(drawn, F.lit(max(1, count // FIRST_TEXTS))) == 0).select("row", "terms")
    of_term, = _learned(some, lambda frame: [directions(frame.sort_values("row")["terms"].tolist())])
    of_term = texts.sparkSession.sparkContext.broadcast(of_term)

    def shorten(batches):
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "size": batch["terms"].map(len),
                                "point": list(vectors(batch["terms"].tolist(), of_term.value))})

    every = min(EVERY, max(1, count // FIRST_TEXTS))
    points = texts.where(F.pmod(drawn, F.lit(every)) == 0).select("row", "terms").mapInPandas(shorten, "row long, size long, point array<double>")

    def build(frame: pd.DataFrame) -> Line:
        frame = frame.sort_values("row")
        return line(np.stack(frame["point"]), frame["size"].to_numpy(float))

    tree = texts.sparkSession.sparkContext.broadcast(Line(*_learned(points, build)))

    @F.pandas_udf("double")
    def place(terms: pd.Series, within: pd.Series) -> pd.Series:
        return pd.Series(tree.value.places(vectors(terms.tolist(), of_term.value), within.to_numpy()))

    within = F.pmod(F.xxhash64(F.lit(12), "row"), F.lit(1 << 30)) / (1 << 30)
    return texts.withColumn("place", F.least(place("terms", within), F.lit(1 - 1e-12)))
