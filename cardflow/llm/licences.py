"""Finding licence texts and notices inside documents.

A passage matches a licence template when the Dice coefficient of their word
bigrams, 2 * shared / (passage + template), reaches ``least``. Passages are
runs of sentences or lines. A passage much shorter or longer than a template
cannot reach the coefficient, so size bounds prune the templates to compare.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.licence_texts import licence_templates

WORD = re.compile(r"\w+")
#: A unit of a passage: up to the end of a sentence or line. The colon of an SPDX tag ends none.
UNIT = re.compile(r"[^\n]+?(?:(?:[.!?;]|(?<!-Identifier):)(?=\s)|(?=\n)|\Z)")


def bigrams(text: str) -> list[tuple[str, str]]:
    """Pairs of neighbouring words, in lower case and without punctuation."""
    words = WORD.findall(text.lower())
    return list(zip(words, words[1:]))


@dataclass
class Templates:
    """Templates as bigram counts, and the templates in which each bigram occurs."""

    texts: list[tuple[str, str]]
    least: float = 0.8
    counts: list[Counter] = field(init=False)
    holding: dict[tuple[str, str], list[int]] = field(init=False)

    def __post_init__(self):
        self.counts = [Counter(b for unit in UNIT.findall(text) for b in bigrams(unit)) for _, text in self.texts]
        self.holding = defaultdict(list)
        for i, counts in enumerate(self.counts):
            for pair in counts:
                self.holding[pair].append(i)

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """Licence, coefficient, start and end of the best matches that do not overlap, in order.

        The first and last unit of a best match share at least ``least`` / 2
        of their bigrams with the template, or the match would be better
        without them; only such units begin or end a passage.
        """
        units, ends = [], defaultdict(list)
        for found in UNIT.finditer(text or ""):
            pairs, shared = bigrams(found[0]), {}
            for pair in pairs:
                for i in self.holding.get(pair, ()):
                    shared[i] = shared.get(i, 0) + 1
            for i, count in shared.items():
                if count >= self.least / 2 * len(pairs):
                    ends[i].append(len(units))
            units.append((found.start(), found.end(), pairs))
        matches = []
        for i, edges in ends.items():
            template, edge = self.counts[i], set(edges)
            size = template.total()
            low, high = size * self.least / (2 - self.least), size * (2 - self.least) / self.least
            for first in edges:
                seen, length, shared, last = Counter(), 0, 0, first
                while last < len(units) and length + len(units[last][2]) <= high:
                    for pair in units[last][2]:
                        shared += seen[pair] < template[pair]
                        seen[pair] += 1
                    length += len(units[last][2])
                    score = 2 * shared / (length + size)
                    if last in edge and length >= low and score >= self.least:
                        matches.append((-score, units[first][0], -units[last][1], self.texts[i][0]))
                    last += 1
        chosen: list[tuple[int, int, str, float]] = []  # by start
        for score, start, end, licence in sorted(matches):
            at = bisect(chosen, (start,))
            if (at == 0 or chosen[at - 1][1] <= start) and (at == len(chosen) or chosen[at][0] >= -end):
                chosen.insert(at, (start, -end, licence, -score))
        return [(licence, score, start, end) for start, end, licence, score in chosen]


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """One row per licence text or notice in a document's whole text.

    Returns doc_id, licence (SPDX identifier), score, start and end (code
    points) and the passage. Documents without one, or with a null or empty
    text, give no row; repeated rows give theirs each.
    """
    known = Templates(templates or licence_templates(), least)

    @F.pandas_udf("array<struct<licence: string, score: double, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([known.find(text) for text in texts], dtype=object)

    found = docs.select("doc_id", "text", F.explode(scan("text")).alias("m"))
    return found.select("doc_id", "m.licence", "m.score", "m.start", "m.end",
                        F.substring("text", F.col("m.start") + 1, F.col("m.end") - F.col("m.start")).alias("passage"))
