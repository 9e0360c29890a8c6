"""Packing documents into fixed windows of tokens, related documents together.

Every document becomes its token ids and an end token. Whole windows of a
long document stand alone; what is left over at its end, or a short
document, is packed. These remainders are dealt into shards by content, so
that related documents meet however many shards there are; only a neighbour
just across the border between two shards is out of reach. A shard builds a
BM25 inverted index over the whole documents of its remainders; a seed
document asks it for its nearest unused neighbours, which fill the seed's
window in order of score, and the neighbour that no longer fits is cut to
fill the last gap. So only the last window of a shard can need padding.
"""

from __future__ import annotations

import base64
import os
import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.related import with_place
from cardflow.llm.tables import WHITE_SPACE, stored

WINDOW, END_ID = 1024, 0
#: Distinct terms of all documents in a shard, on average: about 4,000 documents.
SHARD_TERMS = 3 << 18
#: BM25 saturation and length weight.
K1, B = 1.2, 0.75
#: Terms in more than this share of a shard's texts are scored by matrix products, for so many seeds at once.
DENSE, AHEAD = 0.04, 32
#: Neighbours that are put in order first; the others follow only if these do not fill a window.
NEAREST = 32
#: How the vocabulary's byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space of this length is beyond the fast tokenizer.
LONG = 50_000
LONG_SPACE = re.compile(r"\s{%d}" % LONG)

BLANK, LETTERS = set(WHITE_SPACE.encode()), set(string.ascii_letters.encode())
#: Last bytes of white space beyond ASCII.
WIDE_BLANK = {char.encode()[-1] for char in map(chr, range(128, 0x3001)) if char.isspace()}
#: SPLIT always parts a byte from the next one if ENDS of the first and STARTS of the second share a bit:
#: 1 for anything but white space before white space, 2 for a letter before anything but a letter.
ENDS = np.array([(b not in BLANK | WIDE_BLANK) + 2 * (b in LETTERS) for b in range(256)], np.uint8)
STARTS = np.array([(b in BLANK) + 2 * (b < 128 and b not in LETTERS) for b in range(256)], np.uint8)
#: Stands between words that are encoded together. SPLIT keeps it apart from a word with at most one leading white space.
BREAK = "\v"
#: Characters of texts whose words are told apart at once.
AT_ONCE = 3 << 24


@lru_cache(2)
def _tokenizers(folder: str, name: str) -> tuple[tiktoken.Encoding, tokenizers.Tokenizer]:
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
    return tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), plain


@lru_cache(2)
def _named_tokens(folder: str, name: str) -> list[str]:
    """Tokens that the vocabulary adds by name, such as an end-of-text mark."""
    return [token.content for token in _tokenizers(folder, name)[1].get_added_tokens_decoder().values()]


def _beyond_fast(text: str, folder: str, name: str) -> bool:
    return any(token in text for token in _named_tokens(folder, name)) or len(text) >= LONG and bool(LONG_SPACE.search(text))


def token_ids(text: str | None, folder: str, name: str = "byte_bpe_50k") -> np.ndarray:
    """Ids of the whole text, then the end id. Both libraries give the same ids; one is four times as fast.

    A token that the vocabulary adds by name is one id wherever the text spells it.
    """
    fast, plain = _tokenizers(folder, name)
    text = text or ""
    ids = plain.encode(text, add_special_tokens=False).ids if _beyond_fast(text, folder, name) else fast.encode_ordinary(text)
    return np.array([*ids, END_ID], "<u4")


def _word_ids(words: pa.Array, fast: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all words in one array, and where each word's ids begin and how many they are."""
    size = pc.binary_length(words)
    indented = pc.greater(pc.subtract(size, pc.binary_length(pc.utf8_ltrim_whitespace(words))), 1)
    trailing = pc.less(pc.binary_length(pc.utf8_rtrim_whitespace(words)), size)
    alone = pc.or_(pc.or_(indented, trailing), pc.match_substring(words, BREAK))
    others = words.filter(pc.invert(alone))
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(others)], others), pa.scalar(BREAK, words.type))[0].as_py() + BREAK
    together = fast.encode_to_numpy(joined, disallowed_special=())
    single = [fast.encode_ordinary(word) for word in words.filter(alone).to_pylist()]

    alone = alone.to_numpy(zero_copy_only=False)
    begins, counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    if len(others):
        ends = np.flatnonzero(together == fast.encode_single_token(BREAK))
        counts[~alone] = np.diff(ends, prepend=-1) - 1
        begins[~alone] = ends - counts[~alone]
    counts[alone] = [len(ids) for ids in single]
    begins[alone] = len(together) + np.cumsum(counts[alone]) - counts[alone]
    return np.concatenate([together, *[np.array(ids, np.uint32) for ids in single]]), begins, counts


def _words(text: str) -> pa.Array:
    """The text cut where SPLIT parts it whatever follows, so the words' ids side by side are the text's."""
    data = np.frombuffer(text.encode(), np.uint8)
    cuts = np.flatnonzero(ENDS[data[:-1]] & STARTS[data[1:]]) + 1
    offsets = np.concatenate([[0], cuts, [len(data)] if len(data) else []]).astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))


def all_token_ids(texts: list[str | None], folder: str, name: str = "byte_bpe_50k") -> Iterator[np.ndarray]:
    """``token_ids`` of each text. A word is encoded once, however often the texts repeat it."""
    texts = [text or "" for text in texts]
    if len(texts) > 1 and sum(map(len, texts)) > AT_ONCE:
        yield from all_token_ids(texts[:len(texts) // 2], folder, name)
        yield from all_token_ids(texts[len(texts) // 2:], folder, name)
        return
    slow = [_beyond_fast(text, folder, name) for text in texts]
    parts = [_words("" if other else text) for text, other in zip(texts, slow)]
    ends = np.cumsum([len(part) for part in parts], dtype=np.int64)
    words = pa.chunked_array(parts, pa.string()).dictionary_encode().combine_chunks()
    del parts
    ids, begins, counts = _word_ids(words.dictionary, _tokenizers(folder, name)[0])
    for text, other, held in zip(texts, slow, np.split(words.indices.to_numpy(), ends[:-1])):
        if other:
            yield token_ids(text, folder, name)
            continue
        sizes = counts[held]
        places = np.repeat(begins[held] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        yield np.append(ids[places], END_ID).astype("<u4")


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


class Bm25Index:
    """Inverted index over the token ids of a shard's texts.

    Terms found in many texts are columns of a matrix, whose products give
    many texts' scores at once. Weights are whole multiples of 2 ** -24, so
    their sums are exact in any order, and equal texts get equal scores.
    """

    def __init__(self, texts: list[np.ndarray], times: list[np.ndarray] | None = None):
        """``texts`` are token ids; if ``times`` tells how often each occurs, they are distinct."""
        if times is None:
            texts, times = zip(*(np.unique(text, return_counts=True) for text in texts))
        self.count = len(texts)
        lengths = np.array([t.sum() for t in times])
        where, terms, times = np.repeat(np.arange(self.count), [len(t) for t in texts]), np.concatenate(texts), np.concatenate(times)
        order = np.argsort(terms, kind="stable")
        self.texts, times = where[order], times[order]
        _, self.starts, self.found_in = np.unique(terms[order], return_index=True, return_counts=True)
        rarity = np.log1p((self.count - self.found_in + 0.5) / (self.found_in + 0.5))
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        weights = np.repeat(rarity, self.found_in) * times * (K1 + 1) / (times + norm[self.texts])
        self.weights = np.ceil(weights * (1 << 24)) / (1 << 24)
        slots = np.repeat(np.arange(len(self.starts)), self.found_in)
        frequent = self.found_in > DENSE * self.count
        dense = frequent[slots]
        self.matrix = np.zeros((int(frequent.sum()), self.count))
        self.matrix[(np.cumsum(frequent) - 1)[slots[dense]], self.texts[dense]] = self.weights[dense]
        rare, owners = slots[~dense], self.texts[~dense]
        self.terms_of = np.split(rare[np.argsort(owners, kind="stable")], np.cumsum(np.bincount(owners, minlength=self.count))[:-1])
        self.columns = np.arange(self.count)
        self.ahead: dict[int, np.ndarray] = {}

    def drop_used(self, unused: np.ndarray) -> None:
        """Leave texts that are used for good out of later products, once they are a quarter of the matrix."""
        kept = unused[self.columns]
        if kept.sum() < 0.75 * len(kept):
            self.matrix, self.columns = self.matrix[:, kept], self.columns[kept]

    def look_ahead(self, texts: np.ndarray) -> None:
        """Score the frequent terms of texts that are soon asked for."""
        scores = np.zeros((len(texts), self.count))
        scores[:, self.columns] = (self.matrix[:, np.searchsorted(self.columns, texts)] > 0).T.astype(float) @ self.matrix
        self.ahead = dict(zip(texts.tolist(), scores))

    def neighbours(self, text: int, unused: np.ndarray, most: int | None = None) -> np.ndarray:
        """Unused texts that share a term with ``text``, best first, ties to the earlier text.

        With ``most``, only so many of the best and those that tie with the last of them.
        """
        if int(text) not in self.ahead:
            self.look_ahead(np.array([text]))
        terms = self.terms_of[text]
        sizes = self.found_in[terms]
        rows = np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores = (np.bincount(self.texts[rows], self.weights[rows], self.count) + self.ahead[int(text)]) * unused
        found = np.flatnonzero(scores)
        if most and len(found) > most:
            found = found[scores[found] >= np.partition(scores[found], -most)[-most]]
        return found[np.argsort(-scores[found], kind="stable")]


def fill_windows(texts: list[np.ndarray], window: int = WINDOW, index: Bm25Index | None = None) -> list[tuple[int, int, int, int, int]]:
    """Pack texts into windows: (text, start in it, length, window number, offset in the window) per piece.

    Seeds are taken from the longest text down. When no neighbour is left,
    the next seed candidate fills the window. ``index`` may know more of each
    text than is to be packed.
    """
    index, out, number = index or Bm25Index(texts), [], 0
    left, begun = np.array([len(t) for t in texts]), np.zeros(len(texts), np.int64)
    seeds = np.argsort(-left, kind="stable")
    at = 0
    while True:
        while at < len(seeds) and not left[seeds[at]]:
            at += 1
        if at == len(seeds):
            return out
        used, seed = 0, seeds[at]

        def take(text: int) -> None:
            nonlocal used
            length = int(min(left[text], window - used))
            out.append((int(text), int(begun[text]), length, number, used))
            begun[text], left[text], used = begun[text] + length, left[text] - length, used + length

        if int(seed) not in index.ahead:
            index.drop_used(left > 0)
            index.look_ahead(seeds[at:][left[seeds[at:]] > 0][:AHEAD])
        take(seed)
        for most in (NEAREST, None):
            for text in index.neighbours(seed, left > 0, most) if used < window else ():
                take(text)
                if used == window:
                    break
        filler = at
        while used < window and filler < len(seeds):
            if left[seeds[filler]]:
                take(seeds[filler])
            filler += 1
        number += 1


def pack(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """Pack every document's tokens, each exactly once, into sequences of at most ``window``.

    Returns one row per piece: doc_id, start (ids of the document before the
    piece), length, ids_crc32, doc_tokens, sequence_id, offset (place in the
    sequence, gapless from 0) and, unless ``with_ids`` is off, the ids. A
    null text is an empty one, which has only the end token. Repeated rows
    are packed each. ``tokenizer_dir`` defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            rows, ids_of, terms, times = [], [], [], []
            for doc, ids in zip(batch["doc_id"].to_pylist(), all_token_ids(batch["text"].to_pylist(), folder)):
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    rows.append((doc, start, len(piece), checksum(piece), len(ids)))
                    ids_of.append(piece.astype(np.int32) if with_ids or len(piece) < window else None)
                    found = np.unique(ids.astype(np.int32), return_counts=True) if len(piece) < window else (None, None)
                    terms.append(found[0])
                    times.append(found[1])
            doc, *numbers = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, batch.schema.field("doc_id").type), *[pa.array(n, pa.int64()) for n in numbers],
                 *[pa.array(column, pa.list_(pa.int32())) for column in (ids_of, terms, times)]],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "terms", "times"])

    columns = f"doc_id {doc_id}, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>, terms array<int>, times array<int>"
    pieces = stored(docs.select("doc_id", "text").mapInArrow(cut, columns)
                    .withColumn("row", F.monotonically_increasing_id()), "token_pieces")
    whole = pieces.where(F.col("length") == window)
    rest = pieces.where(F.col("length") < window)
    count, size = rest.agg(F.count("*"), F.sum(F.size("terms"))).first()
    shards = max(1, round((size or 0) / SHARD_TERMS))
    placed = with_place(rest, count) if shards > 1 else rest.withColumn("place", F.lit(0.0))

    def fill(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("row", ignore_index=True)
        texts = [np.asarray(ids) for ids in shard["ids"]]
        index = Bm25Index(shard["terms"].tolist(), shard["times"].tolist())
        placed = pd.DataFrame(fill_windows(texts, window, index), columns=["text", "from", "length", "window", "offset"])
        ids = [texts[t][a:a + n] for t, a, n in zip(placed["text"], placed["from"], placed["length"])]
        rows = shard.loc[placed["text"]].reset_index(drop=True)
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "start": rows["start"] + placed["from"], "length": placed["length"],
            "ids_crc32": [checksum(i) for i in ids], "doc_tokens": rows["doc_tokens"],
            "sequence_id": 2 * ((int(shard["shard"].iloc[0]) << 32) + placed["window"]), "offset": placed["offset"],
            "ids": ids if with_ids else None})

    filled = placed.withColumn("shard", F.floor(F.col("place") * shards).cast("int")).drop("place").groupBy("shard") \
        .applyInPandas(fill, f"doc_id {doc_id}, start long, length long, ids_crc32 long, doc_tokens long, "
                             "sequence_id long, offset long, ids array<int>")
    packed = whole.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (2 * F.col("row") + 1).alias("sequence_id"),
                          F.lit(0).cast("long").alias("offset"), "ids").union(filled)
    return packed if with_ids else packed.drop("ids")
