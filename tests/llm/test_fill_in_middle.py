"""Fill-in-the-middle texts against a plain string version, and back again."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa

from cardflow.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def brute_force(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted([h1 % (len(units) + 1), h2 % (len(units) + 1)])
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", text, None, None
    if h4 % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


PIECES = ["word", " ", "\n\t", "é", "漢字 ", "😀", "<", "S>", "<P", ">", " \x0b", " ", "\x1c", "."]


def test_equals_plain_strings_and_restores(spark):
    rng = np.random.default_rng(3)
    docs = [(i, "".join(rng.choice(PIECES, int(rng.integers(0, 30))))) for i in range(400)]
    docs += [(1001, None), (1002, ""), (1003, " \n "), (1004, "<M> marked"), (None, "no id at all"), docs[5], (7, "same id, other text")]
    docs += [(2000 + i, "long é text " * 90_000) for i in range(6)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS form", "2 AS output").repartition(3)
    rows = fill_in_middle.rearrange(frame).withColumn("restored", fill_in_middle.restore("output", "form")).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted([(r.doc_id, r.n, r.form, r.output, r.prefix_chars, r.middle_chars) for r in rows], key=key) == \
        sorted([(i, *brute_force(i, text)) for i, text in docs], key=key)
    assert sorted([(r.doc_id, r.restored) for r in rows], key=key) == sorted([(i, text or "") for i, text in docs], key=key)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_texts_beyond_one_block(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "BLOCK", 7)
    texts = ["", "ab cd ef gh ij kl mn", "é" * 20, "x", " a b ", ""]
    for form in ("plain", "psm", "spm"):
        for first, second in ((0, 0), (1, 2), (3, 1), (9, 4)):
            forms = pa.array([form] * len(texts))
            moved = fill_in_middle.moved_texts(pa.array(texts), forms, pa.array([first] * len(texts)), pa.array([second] * len(texts)))
            for text, output in zip(texts, moved.field("output").to_pylist()):
                units = UNIT.findall(text)
                low, high = sorted([first % (len(units) + 1), second % (len(units) + 1)])
                p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
                assert output == {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
            assert fill_in_middle.restored_texts(moved.field("output"), forms).to_pylist() == texts


def test_empty_table(spark):
    assert fill_in_middle.rearrange(spark.createDataFrame([], "doc_id long, text string")).count() == 0
