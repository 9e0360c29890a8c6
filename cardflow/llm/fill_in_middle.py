"""Fill-in-the-middle training texts: the middle of a document moved to its end.

A document is cut twice between words into prefix, middle and suffix, and
written as ``<P>prefix<S>suffix<M>middle`` (form psm) or
``<S>suffix<P>prefix<M>middle`` (spm). Some documents stay plain.

A block of documents is one run of bytes. Moving a piece shifts all its bytes
by the same number of places, so the shifts change only where a piece begins.
Those changes form a difference array; its running sum is every byte's shift,
and one scatter writes all outputs of the block. ``restore`` finds the pieces
by their markers and gathers the bytes back the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
MARKER = 3
#: Bytes of text that are rearranged together, and whose shifts are held at a time.
BLOCK = 4 << 20
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Where each form writes prefix, middle and suffix, and their markers.
PLACES = {"psm": (0, 2, 1), "spm": (1, 2, 0)}


def _blocks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of texts of about BLOCK bytes: rows, bytes and where each text begins (and the last one ends)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + BLOCK, "right")) - 1)
        yield slice(low, high), data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def _moved(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Runs of bytes and the places they move to; ``shifts`` hold from each of the sorted ``starts`` on."""
    changes, shift = np.diff(shifts, prepend=0), 0
    for low in range(0, size, BLOCK):
        high = min(size, low + BLOCK)
        here = slice(*np.searchsorted(starts, [low, high]))
        difference = np.zeros(high - low, np.int64)
        difference[0] = shift
        np.add.at(difference, starts[here] - low, changes[here])
        by_byte = np.cumsum(difference)
        shift = by_byte[-1]
        yield slice(low, high), np.arange(low, high) + by_byte


def _texts(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _layout(lengths: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the outputs of texts begin (and the last ends), and where their three pieces and markers go.

    ``lengths`` has the bytes of prefix, middle and suffix of every text;
    pieces of plain texts follow each other, and their markers are unused.
    """
    plain = forms == "plain"
    ends = np.concatenate([[0], np.cumsum(lengths.sum(1) + np.where(plain, 0, 3 * MARKER))])
    rank = np.array([PLACES.get(f, (0, 1, 2)) for f in forms]).reshape(-1, 3)
    marker = np.where(plain, 0, MARKER)[:, None]
    before = np.stack([(lengths * (rank < rank[:, [p]])).sum(1) for p in range(3)], 1)
    markers = ends[:-1, None] + before + rank * marker
    return ends, markers + marker, markers


def word_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words end, and how many end before each text begins (and after the last)."""
    last = np.append(WHITE[data[1:]], True) if len(data) else np.zeros(0, bool)
    last[offsets[offsets > 0] - 1] = True
    ends = np.flatnonzero(last & ~WHITE[data]) + 1
    return ends, np.searchsorted(ends, offsets, "right")


def _characters(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Code points of pieces of the bytes."""
    runs = np.stack([starts, starts + lengths], 1).ravel()
    counts = np.add.reduceat(np.append((data & 0xC0) != 0x80, False), runs, dtype=np.int64)[::2]
    return np.where(lengths > 0, counts, 0)


def moved_texts(texts: pa.Array, forms: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Cut texts after ``first`` and ``second`` (each modulo the number of cuts) and write them in their forms."""
    forms, draws = forms.to_numpy(zero_copy_only=False), np.stack([first.to_numpy(), second.to_numpy()], 1)
    done = [pa.array([], pa.struct([("output", pa.string()), *[(c, pa.int64()) for c in ("n", "prefix_chars", "middle_chars")]]))]
    for rows, data, offsets in _blocks(texts):
        ends, before = word_ends(data, offsets)
        begin, end = offsets[:-1], offsets[1:]
        words = np.diff(before)
        units = words + ((end > begin) & WHITE[data[end - 1]] if len(data) else 0)
        cuts = np.sort(draws[rows] % (units + 1)[:, None], 1)
        ends = np.append(ends, 0)
        at = np.where(cuts == 0, begin[:, None], np.where(cuts > words[:, None], end[:, None], ends[before[:-1, None] + cuts - 1]))
        starts = np.column_stack([begin, at])
        lengths = np.diff(np.column_stack([starts, end]), axis=1)
        out_ends, pieces, markers = _layout(lengths, forms[rows])
        out = np.empty(out_ends[-1], np.uint8)
        for here, there in _moved(starts.ravel(), (pieces - starts).ravel(), len(data)):
            out[there] = data[here]
        moved = forms[rows] != "plain"
        for column, marker in enumerate((PREFIX, MIDDLE, SUFFIX)):
            out[markers[moved, column][:, None] + np.arange(MARKER)] = np.frombuffer(marker.encode(), np.uint8)
        characters = [pa.array(_characters(data, starts[:, c], lengths[:, c]), mask=~moved) for c in (0, 1)]
        done.append(pa.StructArray.from_arrays([_texts(out, out_ends), pa.array(units), *characters],
                                               ["output", "n", "prefix_chars", "middle_chars"]))
    return pa.concat_arrays(done)


def restored_texts(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that ``moved_texts`` was given, from its outputs and their forms."""
    forms = forms.to_numpy(zero_copy_only=False)
    done = [pa.array([], pa.string())]
    for rows, data, offsets in _blocks(outputs):
        moved = forms[rows] != "plain"
        # A marker's place: "<", one of its letters, ">", all in the same text.
        found = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], [ord(m[1]) for m in MARKERS]))
        text = np.searchsorted(offsets, found, "right") - 1
        found = found[moved[text] & (found + MARKER <= offsets[text + 1])].reshape(-1, 3)
        # Pieces in the order written, then as prefix, middle and suffix.
        starts = np.repeat(offsets[:-1, None], 3, 1)
        stops = np.column_stack([offsets[1:], starts[:, 1:]])
        rank = np.array([PLACES[f] for f in forms[rows][moved]], int).reshape(-1, 3)
        starts[moved] = np.take_along_axis(found + MARKER, rank, 1)
        stops[moved] = np.take_along_axis(np.column_stack([found[:, 1:], offsets[1:][moved]]), rank, 1)
        lengths = stops - starts
        begins = np.concatenate([[0], np.cumsum(lengths.ravel())])
        text = np.empty(begins[-1], np.uint8)
        for here, there in _moved(begins[:-1], starts.ravel() - begins[:-1], len(text)):
            text[here] = data[there]
        done.append(_texts(text, begins[::3]))
    return pa.concat_arrays(done)


def restore(output: Column, form: Column) -> Column:
    """The exact text that ``rearrange`` was given, from its output and form alone."""
    return F.arrow_udf(restored_texts, "string")(output, form)


def rearrange(docs: DataFrame, plain_percent: int = 50, spm_percent: int = 80, seed: int = 42) -> DataFrame:
    """Write documents for fill-in-the-middle training.

    A unit is a word with the white space before it, or white space at the
    end of the text. Cuts and form follow from doc_id and ``seed``: about
    ``plain_percent`` of documents stay plain and ``spm_percent`` of the
    others take form spm. Empty texts and texts that hold a marker stay
    plain. A null text counts as empty, a null doc_id draws like the text
    "null", and rows that share an id share their draws.

    Returns one row per row of ``docs``: doc_id, n (units), form, output,
    and prefix_chars and middle_chars (code points; null if plain).
    """
    text = F.coalesce(docs["text"], F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit("null"))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    stays = (text == "") | (draws[2] % 100 >= 100 - plain_percent)
    for marker in MARKERS:
        stays |= text.contains(marker)
    form = F.when(stays, "plain").when(draws[3] % 100 < spm_percent, "spm").otherwise("psm")
    move = F.arrow_udf(moved_texts, "struct<output: string, n: bigint, prefix_chars: bigint, middle_chars: bigint>")
    return docs.select(docs["doc_id"], text.alias("text"), form.alias("form"), draws[0].alias("first"), draws[1].alias("second")) \
        .withColumn("cut", move("text", "form", "first", "second")) \
        .select("doc_id", "cut.n", "form", "cut.output", "cut.prefix_chars", "cut.middle_chars")
