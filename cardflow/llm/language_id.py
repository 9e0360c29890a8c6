"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of its character n-grams. Each
language is described by several centroids, found by clustering a bounded
sample of labelled texts, and a text gets the language of the centroid with
the highest cosine. Texts too far from every centroid are rejected; how far
is too far depends on how many different n-grams a text has, as texts with
few of them, short or repetitive, are never close.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.tables import lookup

UNKNOWN = "und"
#: Hashed n-gram dimensions, and the lengths of the n-grams.
DIMENSIONS, LENGTHS = 8192, (1, 2, 3)
#: Characters of a text that are counted at a time, which bounds memory for very long texts.
AT_ONCE = 1 << 20


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def ngram_counts(text: str | None) -> tuple[np.ndarray, int]:
    """Counts of hashed n-grams over the whole text, and its number of letters.

    Letters are taken in lower case; anything between them is one gap. Where
    a very long text is counted in pieces, up to three n-grams count twice.
    """
    counts, letters, last = np.zeros(DIMENSIONS), 0, np.zeros(1, np.uint32)
    for start in range(0, len(text or ""), AT_ONCE):
        codes = np.frombuffer(text[start:start + AT_ONCE].lower().encode("utf-32-le", "replace"), "<u4")
        codes = np.where(_letters()[codes], codes, 0).astype(np.uint32)
        letters += int(np.count_nonzero(codes))
        codes = np.concatenate([last, codes])
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        gram = np.zeros(len(codes), np.uint32)
        for n in range(1, max(LENGTHS) + 1):
            gram = gram[:len(codes) - n + 1] * np.uint32(1_000_003) + codes[n - 1:]
            if n in LENGTHS and len(gram):
                slots = (gram * np.uint32(2_654_435_761)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
                counts += np.bincount(slots, minlength=DIMENSIONS)
        last = codes[-max(LENGTHS) + 1:]
    return counts, letters


def evidence(counts: np.ndarray) -> int:
    """Binary digits of the number of different n-grams."""
    return int(np.count_nonzero(counts)).bit_length()


def unit_vector(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF vector of length 1; all zeros for a text without n-grams."""
    vector = np.log1p(counts) * rarity
    return vector / (np.linalg.norm(vector) or 1.0)


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Centroids of length 1 by spherical k-means, started from vectors far from each other."""
    centres = vectors[:1]
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.array([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


@dataclass
class LanguageModel:
    """Centroids (one per row) with their languages, n-gram weights and least cosine by a text's ``evidence``."""

    languages: list[str]
    centres: np.ndarray
    rarity: np.ndarray
    least: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether the text is rejected."""
        counts, letters = ngram_counts(text)
        if not letters or not self.languages:
            return UNKNOWN, 0.0, True
        cosines = self.centres @ unit_vector(counts, self.rarity)
        best = int(cosines.argmax())
        score = min(1.0, max(0.0, float(cosines[best])))
        return self.languages[best], score, score < self.least[evidence(counts)]


def fit(labelled: DataFrame, sample_per_language: int = 300, clusters: int = 4, slack: float = 0.5) -> LanguageModel:
    """Learn from the columns doc_id, text and lang; rows without a language are left out.

    At most ``sample_per_language`` whole texts of each language are used,
    chosen by a hash of the id. A text is later rejected if its cosine is
    under ``slack`` times the lowest that pieces of such texts with about as
    many different n-grams reach.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = lookup(labelled.where(F.col("lang").isNotNull()).select("doc_id", "lang")
                    .withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_per_language)
                    .select("doc_id", "lang"), "language_sample")
    sample = labelled.select("doc_id", "lang", "text").join(chosen, ["doc_id", "lang"], "left_semi").select("lang", "text")

    def presence(batches):
        seen, texts = np.zeros(DIMENSIONS), 0
        for batch in batches:
            for text in batch["text"]:
                seen, texts = seen + (ngram_counts(text)[0] > 0), texts + 1
        yield pd.DataFrame({"seen": [seen], "texts": [texts]})

    parts = sample.mapInPandas(presence, "seen array<double>, texts long").toPandas()
    total = parts["texts"].sum() if len(parts) else 0
    if not total:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS), np.zeros(1))
    rarity = np.log((1 + total) / (1 + np.sum(np.stack(parts["seen"]), axis=0))) + 1

    def describe(group: pd.DataFrame) -> pd.DataFrame:
        texts = sorted(t for t in group["text"] if t and ngram_counts(t)[1])
        if not texts:
            return pd.DataFrame({"lang": [], "centres": [], "least": []})
        centres = cluster(np.stack([unit_vector(ngram_counts(t)[0], rarity) for t in texts]), clusters)
        least = np.ones(24)
        for text in texts:
            for size in range(24):
                counts, letters = ngram_counts(text[:1 << size])
                if letters:
                    slot = evidence(counts)
                    least[slot] = min(least[slot], (centres @ unit_vector(counts, rarity)).max())
                if 1 << size >= len(text):
                    break
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "centres": [centres.ravel()], "least": [least]})

    found = sample.groupBy("lang").applyInPandas(describe, "lang string, centres array<double>, least array<double>") \
        .orderBy("lang").toPandas()
    centres = [np.reshape(c, (-1, DIMENSIONS)) for c in found["centres"]]
    least = np.minimum.accumulate(np.min(np.stack(found["least"]), axis=0)[::-1])[::-1]
    return LanguageModel([lang for lang, c in zip(found["lang"], centres) for _ in c],
                         np.vstack(centres).astype(np.float32), rarity, slack * np.where(least < 1, least, 0))


def predicted(text: Column, model: LanguageModel) -> Column:
    """Column form of ``LanguageModel.predict``: a struct of lang, score and rejected."""
    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "rejected"])
    return predict(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, kept from learning; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language from its whole text alone.

    Learns from the documents that are not held out. Returns doc_id,
    held_out, lang_pred, score (cosine to the nearest centroid, 0 to 1) and
    rejected. A text that is null or has no letter gets ``und``, score 0, and
    is rejected, as is every text if no document has a language.
    """
    model = fit(docs.where(~held_out(docs["doc_id"])).select("doc_id", "text", "lang"))
    return docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), predicted(docs["text"], model).alias("p")) \
        .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected")


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is recognised, with all their columns unchanged.

    If no document to learn from has a language, none can be judged and all stay.
    """
    model = fit(docs.where(~held_out(docs["doc_id"])).select("doc_id", "text", "lang"))
    return docs.where(~predicted(docs["text"], model)["rejected"]) if model.languages else docs
