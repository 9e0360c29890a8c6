"""Main text of web pages by a linear-chain conditional random field.

A page is a chain of leaf blocks. A block's features are the elements and
names around it and the shape of its text; the chain adds that neighbours
tend to belong together. The field is trained on labelled pages and a new
page is decoded by Viterbi's algorithm.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.html_blocks import Block, leaf_blocks
from cardflow.llm.page_layouts import labelled_pages

#: Labels: 0 for a block outside the article, 1 for one inside.
LABELS = 2


def features(block: Block) -> list[str]:
    """Names of the features that hold for a block."""
    words = block.text.count(" ") + 1
    found = [*block.around, f"own {block.tag}", f"words {min(words.bit_length(), 7)}", f"linked {round(block.linked * 4)}"]
    found += ["sentence"] * block.text.endswith((".", "!", "?", "…", ":", '"', "”")) + ["copyright"] * ("©" in block.text)
    return found


@dataclass
class BlockModel:
    """Weights by feature and label, for moving from label to label, and for the first label."""

    slots: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray
    first: np.ndarray

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labelling of a whole page: True for article blocks."""
        if not blocks:
            return []
        rows = [[i for f in features(b) if (i := self.slots.get(f)) is not None] for b in blocks]
        scores = np.array([self.weights[r].sum(axis=0) for r in rows])
        best, back = self.first + scores[0], []
        for own in scores[1:]:
            paths = best[:, None] + self.moves
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + own
        label = int(best.argmax())
        labels = [label]
        for step in reversed(back):
            label = int(step[label])
            labels.append(label)
        return [bool(x) for x in reversed(labels)]


def train(pages: list[tuple[list[Block], list[bool]]], steps: int = 120, rate: float = 1.0, decay: float = 1e-4) -> BlockModel:
    """Fit by gradient ascent on the likelihood of the labels, over all pages at once."""
    pages = [p for p in pages if p[0]]
    names = sorted({f for blocks, _ in pages for b in blocks for f in features(b)})
    slots = {name: i for i, name in enumerate(names)}
    place = np.array([(t, p) for p, (blocks, _) in enumerate(pages) for t in range(len(blocks))]).T
    on = np.zeros((place.shape[1], len(names)), np.float32)
    for row, block in zip(on, (b for blocks, _ in pages for b in blocks)):
        row[[slots[f] for f in features(block)]] = 1
    shape = (place[0].max() + 1, len(pages), LABELS)
    truth, real = np.zeros(shape), np.zeros(shape[:2] + (1,))
    truth[*place, [int(m) for _, marks in pages for m in marks]] = 1
    real[*place] = 1
    true_moves = np.einsum("tpi,tpj->ij", truth[:-1], truth[1:])
    values = [np.zeros((len(names), LABELS)), np.zeros((LABELS, LABELS)), np.zeros(LABELS)]
    squares = [np.zeros_like(v) + 1e-8 for v in values]
    for _ in range(steps):
        weights, moves, first = values
        scores = np.zeros(shape)
        scores[*place] = on @ weights.astype(np.float32)
        ahead, behind = np.zeros(shape), np.zeros(shape)
        ahead[0] = first + scores[0]
        for t in range(1, shape[0]):
            step = np.logaddexp(*(ahead[t - 1][:, :, None] + moves).swapaxes(0, 1)) + scores[t]
            ahead[t] = np.where(real[t] > 0, step, ahead[t - 1])
        for t in range(shape[0] - 2, -1, -1):
            step = np.logaddexp(*np.moveaxis(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2, 0))
            behind[t] = np.where(real[t + 1] > 0, step, 0)
        total = np.logaddexp(*ahead[-1].T)
        chance = np.exp(ahead + behind - total[:, None]) * real
        joint = ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]
        moved = (np.exp(np.minimum(joint, 0)) * real[1:, :, :, None]).sum(axis=(0, 1))
        slopes = [on.T @ (truth - chance)[*place].astype(np.float32), true_moves - moved, (truth[0] - chance[0]).sum(axis=0)]
        for value, square, slope in zip(values, squares, slopes):
            slope = slope / len(pages) - decay * value
            square += slope**2
            value += rate * slope / np.sqrt(square)
    return BlockModel(slots, *values)


@lru_cache(4)
def layout_model(pages: int = 800, seed: int = 0) -> BlockModel:
    """The model learned from ``pages`` labelled layouts; a few seconds, once per process."""
    examples = []
    for page, article in labelled_pages(pages, seed):
        blocks, left = leaf_blocks(page), list(article)
        marks = []
        for block in blocks:
            marks.append(bool(left) and block.text == left[0])
            del left[:marks[-1]]
        examples.append((blocks, marks))
    return train(examples)


def main_text(page: str | None, model: BlockModel) -> str:
    """Article blocks of a page, joined by one space; empty if there is none."""
    blocks = leaf_blocks(page)
    return " ".join(b.text for b, inside in zip(blocks, model.decode(blocks)) if inside)


def extracted(html: Column, model: BlockModel) -> Column:
    """Column form of ``main_text``."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, model) for page in pages], dtype=object)
    return extract(html)


def extract_pages(pages: DataFrame, model: BlockModel | None = None) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages``, from its whole html.

    A null or empty page, or one without an article, has an empty text.
    """
    return pages.select("page_id", "url", extracted(pages["html"], model or layout_model()).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))
