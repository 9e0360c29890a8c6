"""Packed sequences give back every document's token ids."""

from __future__ import annotations

import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import tokenizers

from cardflow.llm import packing


@lru_cache
def plain_tokenizer():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def plain_ids(text):
    return [*plain_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def check_round_trip(docs, packed):
    """Every id of every document in exactly one piece; sequences gapless and at most one window long."""
    whole, sequences = defaultdict(dict), defaultdict(list)
    for row in packed:
        assert row.length == len(row.ids) and row.ids_crc32 == packing.checksum(np.array(row.ids))
        assert row.start not in whole[row.doc_id]
        whole[row.doc_id][row.start] = row.ids
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in docs:
        ids = plain_ids(text)
        assert [i for start in sorted(whole[doc_id]) for i in whole[doc_id][start]] == ids
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.WINDOW
    return sequences


def test_round_trip_with_odd_texts(spark):
    rng = np.random.default_rng(1)
    words = [f"word{i}" for i in range(300)]
    docs = [(i, " ".join(rng.choice(words, int(rng.integers(1, 900))))) for i in range(120)]
    docs += [(1000, None), (1001, ""), (1002, " \n\t "), (1003, "<|endoftext|> é\U0001f600"), (1004, "x" * 30_000),
             (1005, " " * 60_000 + "y"), (None, "no id")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS shard", "2 AS row")
    sequences = check_round_trip(docs, packing.pack(frame).collect())
    lengths = [sum(n for _, n in pieces) for pieces in sequences.values()]
    assert sum(length < packing.WINDOW for length in lengths) <= 1
    assert packing.pack(frame.limit(0)).count() == 0


def test_ids_of_many_texts_are_those_of_each():
    rng = np.random.default_rng(7)
    # Made-up texts of whatever is hard to cut into words.
    parts = ["a", "B", "é", "à", "'s", "'ll", "t", " ", "  ", "\n", "\t", "\r\n", "\v", "\x1c", "\x85", "\xa0", "\u2003", "\u3000",
             "1", "²", "--", ".", "中文", "。", "\u0301", "😀", "\0", " the", " and", "<|endoftext|>"]
    texts = [None, "", " " * 60_000 + "y", *("".join(rng.choice(parts, int(rng.integers(1, 30)))) for _ in range(3000))]
    assert [ids.tolist() for ids in packing.all_token_ids(texts, os.environ["TOKENIZER_DIR"])] == [plain_ids(text) for text in texts]


def test_a_repeated_word_is_encoded_once(monkeypatch):
    folder, name, encoded = os.environ["TOKENIZER_DIR"], "byte_bpe_50k", []
    fast, plain = packing._tokenizers(folder, name)

    class Counting:
        encode_single_token = fast.encode_single_token

        def encode_ordinary(self, text):
            encoded.append(text)
            return fast.encode_ordinary(text)

        def encode_to_numpy(self, text, **options):
            encoded.append(text)
            return fast.encode_to_numpy(text, **options)

    texts = [" ".join(f"rareword{'abcdefgh'[(i + j) % 8]}" for j in range(200)) for i in range(50)]
    monkeypatch.setattr(packing, "_tokenizers", lambda *_: (Counting(), plain))
    assert [ids.tolist() for ids in packing.all_token_ids(texts, folder)] == [plain_ids(text) for text in texts]
    assert sum(map(len, encoded)) < 400


def test_neighbours_are_ranked_by_bm25():
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 400, int(rng.integers(5, 60))) for _ in range(80)]
    index, average = packing.Bm25Index(texts), np.mean([len(t) for t in texts])

    def score(query, text):
        total = 0.0
        for term in set(query):
            found, times = sum(term in t for t in texts), int((text == term).sum())
            norm = packing.K1 * (1 - packing.B + packing.B * len(text) / average)
            total += np.log1p((len(texts) - found + 0.5) / (found + 0.5)) * times * (packing.K1 + 1) / (times + norm)
        return total

    unused = np.arange(80) % 3 > 0
    for query in (0, 7):
        scores = {i: score(texts[query], t) for i, t in enumerate(texts) if unused[i]}
        want = sorted((i for i, s in scores.items() if s > 0), key=lambda i: -scores[i])
        got = index.neighbours(query, unused).tolist()
        assert sorted(got) == sorted(want) and np.allclose([scores[i] for i in got], [scores[i] for i in want])


def test_the_nearest_neighbours_begin_the_whole_ranking():
    rng = np.random.default_rng(8)
    index, unused = packing.Bm25Index([rng.integers(0, 30, 6) for _ in range(200)] + [np.arange(6)] * 20), np.arange(220) % 4 > 0
    ranked = index.neighbours(0, unused).tolist()
    for most in (1, 5, 40):
        first = index.neighbours(0, unused, most).tolist()
        assert most <= len(first) < len(ranked) and first == ranked[:len(first)]


def test_related_texts_share_a_window():
    rng = np.random.default_rng(3)
    topics = [np.arange(500) + 1000 * t for t in range(4)]
    texts = [rng.choice(topics[i % 4], 250) for i in range(64)]
    windows = defaultdict(set)
    for text, _, _, window, _ in packing.fill_windows(texts):
        windows[window].add(text % 4)
    assert sum(len(t) == 1 for t in windows.values()) >= 0.7 * len(windows)


def test_a_large_group_of_copies_has_neighbours():
    rng = np.random.default_rng(4)
    texts = [np.arange(100) if i % 3 == 0 else rng.integers(100, 5000, 100) for i in range(90)]
    near = packing.Bm25Index(texts).neighbours(0, np.arange(90) > 0)
    assert near[:29].tolist() == list(range(3, 90, 3))


def made_up_topics(rng, topics, each, words):
    """Texts of several topics in turn: random words of the vocabulary, 200 for each topic."""
    fast, _ = packing._tokenizers(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    known = [word for word in map(fast.decode, ([i] for i in range(1000, 40_000))) if word[0] == " " and word[1:].isalpha()]
    of_topic = rng.permutation(known)[:200 * topics].reshape(topics, 200)
    return ["".join(rng.choice(of_topic[t], words)) for _ in range(each) for t in range(topics)]


def test_related_texts_meet_across_shards(spark, monkeypatch):
    texts = made_up_topics(np.random.default_rng(5), 40, 24, 100)
    monkeypatch.setattr(packing, "SHARD_TERMS", 4000)
    packed = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len({row.sequence_id >> 33 for row in packed}) > 10
    assert sum(row.length for row in packed) == sum(len(packing.token_ids(t, os.environ["TOKENIZER_DIR"])) for t in texts)
    windows = defaultdict(list)
    for row in packed:
        windows[row.sequence_id].append(row.doc_id % 40)
    pairs = [a == b for held in windows.values() for i, a in enumerate(held) for b in held[:i]]
    assert np.mean(pairs) > 0.6


def test_long_documents_are_known_by_their_whole_text(spark):
    texts = [text.split() for text in made_up_topics(np.random.default_rng(6), 2, 21, 1020)]
    texts = [texts[0] + texts[1][-80:]] + [words[:60] for words in texts[1:]]
    docs = [(i, " " + " ".join(words)) for i, words in enumerate(texts)]
    packed = packing.pack(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    last = max((row for row in packed if row.doc_id == 0), key=lambda row: row.start)
    beside = [row.doc_id for row in packed if row.sequence_id == last.sequence_id and row.doc_id]
    assert last.start == packing.WINDOW and beside and all(doc % 2 == 0 for doc in beside)
