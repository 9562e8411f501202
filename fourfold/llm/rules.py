"""Quality rules: plain counts of a text plus a learned n-gram verdict.

The verdict is a logistic regression over shares of hashed word n-grams and
character n-grams, fitted on labelled rows and calibrated on rows kept apart.
Each Arrow batch is scored by table look-ups against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fourfold.llm import blocks
from fourfold.llm.samples import labelled_sample

SYMBOLS = blocks.byte_table(b"#*$%&|<>")
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: On labelled rows kept out of fitting, this loses no good text that the base rules keep.
THRESHOLD = 0.5
PER_CLASS = 2000
SLOTS = 1 << 11
CHAR_GRAM = 4
WORD_GRAMS = (1, 2)
PENALTY = 1e-3
#: Added to the number of n-grams, so that short texts give weak evidence.
STEADY = (30, 30, 150)
STEPS = 200


def counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Plain counts of each text; null and empty texts have zeros.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words in
    ``WINDOW``-word windows that occur twice or more in the text).
    """
    parts: dict[str, list[np.ndarray]] = {k: [np.zeros(0, np.int64)] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    for block in blocks.text_blocks(column):
        words = blocks.find_words(block)
        sums = blocks.running_hash(block.data)
        hashes = blocks.span_hash(sums, words.start, words.end)
        begins = (block.data & 0xC0) != 0x80
        parts["n_words"].append(np.diff(words.bounds))
        parts["word_chars"].append(blocks.count_per_text(begins & blocks.WORD_BYTE[block.data], block.offsets))
        parts["n_symbols"].append(blocks.count_per_text(SYMBOLS[block.data], block.offsets))
        parts["n_dup_lines"].append(repeated_lines(block, words, sums))
        parts["n_repeat_words"].append(repeated_words(hashes, words.bounds))
    return {k: np.concatenate(v) for k, v in parts.items()}


def repeated_lines(block: blocks.Block, words: blocks.Words, sums: np.ndarray) -> np.ndarray:
    breaks = np.flatnonzero(block.data == 10)
    start = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([block.offsets[1:], breaks]), kind="stable")
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    lines = blocks.span_hash(sums, start, end)
    bounds = np.searchsorted(start, block.offsets)
    return np.array([b - a - len(np.unique(lines[a:b])) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], np.int64)


def repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    windows, at = blocks.shingles(hashes, bounds, WINDOW)
    out = np.zeros(len(bounds) - 1, np.int64)
    for text, (a, b, n) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), np.diff(bounds).tolist())):
        if n <= WINDOW:
            continue
        own = windows[a:b]
        held = np.sort(own)
        if not (held[1:] == held[:-1]).any():
            continue
        twice = np.isin(own, held[1:][held[1:] == held[:-1]])
        change = np.zeros(n + 1, np.int64)
        change[:-WINDOW] += twice
        change[WINDOW:] -= twice
        out[text] = (np.cumsum(change) > 0).sum()
    return out


class Verdict(NamedTuple):
    """Weight of every hashed n-gram, words first, and the constant."""

    weights: np.ndarray
    constant: float


def grams(column: pa.Array) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """For each block: hashed n-grams and their bounds, words and then characters.

    The last ``CHAR_GRAM`` - 1 of a text's character n-grams reach beyond it
    and don't count.
    """
    for block in blocks.text_blocks(column):
        words = blocks.find_words(block)
        sums = blocks.running_hash(block.data)
        hashes = blocks.span_hash(sums, words.start, words.end)
        found = []
        for n in WORD_GRAMS:
            codes, bounds = blocks.shingles(hashes, words.bounds, n)
            found.append(((codes >> np.uint64(53)).astype(np.int32), bounds))
        start = np.flatnonzero((block.data & 0xC0) != 0x80)
        end = np.append(start[CHAR_GRAM:], np.full(min(CHAR_GRAM, len(start)), len(block.data)))
        codes = (blocks.span_hash(sums, start, end) >> np.uint64(53)).astype(np.int32)
        found.append((codes, np.searchsorted(start, block.offsets)))
        yield found


def sums_per_text(values: np.ndarray, bounds: np.ndarray, cut: int = 0) -> np.ndarray:
    """Sum of each text's values without its last ``cut``, apart from its neighbours'."""
    start, end = bounds[:-1], np.maximum(bounds[1:] - cut, bounds[:-1])
    out = np.zeros(len(start))
    full = np.flatnonzero(end > start)
    if len(full):
        pairs = np.column_stack([start[full], end[full]]).ravel()
        out[full] = np.add.reduceat(np.append(values, 0), pairs)[::2]
    return out


def margins(weights: np.ndarray, column: pa.Array) -> np.ndarray:
    out = [np.zeros(0)]
    for found in grams(column):
        total = np.zeros(len(found[0][1]) - 1)
        for k, (codes, bounds) in enumerate(found):
            cut = CHAR_GRAM - 1 if k == len(WORD_GRAMS) else 0
            size = np.maximum(np.diff(bounds) - cut, 0) + STEADY[k]
            total += sums_per_text(weights[k * SLOTS : (k + 1) * SLOTS][codes], bounds, cut) / size
        out.append(total)
    return np.concatenate(out)


def shares(column: pa.Array) -> np.ndarray:
    """The same n-grams as a matrix of shares, for fitting."""
    rows = []
    for found in grams(column):
        block = np.zeros((len(found[0][1]) - 1, SLOTS * len(found)), np.float32)
        for k, (codes, bounds) in enumerate(found):
            cut = CHAR_GRAM - 1 if k == len(WORD_GRAMS) else 0
            for row, a, b in zip(block, bounds[:-1].tolist(), bounds[1:].tolist()):
                if b - cut > a:
                    row[k * SLOTS : (k + 1) * SLOTS] = np.bincount(codes[a : b - cut], minlength=SLOTS) / (b - cut - a + STEADY[k])
        rows.append(block)
    return np.concatenate(rows)


def fit(sample: list[tuple[str, int]]) -> Verdict | None:
    """Learn from (text, 0 or 1); None unless both labels occur.

    Four fifths of the rows set the weights by accelerated gradient steps;
    the others set slope and constant of the final probability.
    """
    label = np.array([l for _, l in sample], np.float32)
    if len(np.unique(label)) < 2:
        return None
    rows = shares(pa.array([t for t, _ in sample], pa.large_string()))
    scale = 1 / np.sqrt(rows.mean(axis=0) / 50 + 1e-5)
    rows *= scale
    apart = np.arange(len(label)) % 5 == 4 if min(np.bincount(label.astype(int))) >= 50 else np.zeros(len(label), bool)
    x, y = rows[~apart], label[~apart]
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    weights, constant = descend(x, y, balance, PENALTY, STEPS)
    held = (rows @ weights)[apart if apart.any() else ~apart]
    slope, shift = descend(held[:, None], label[apart if apart.any() else ~apart], np.full(len(held), 1 / len(held)), 1e-3, STEPS)
    return Verdict((weights * scale * slope[0]).astype(np.float32), float(shift))


def descend(x: np.ndarray, y: np.ndarray, row_weight: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Penalised logistic regression by accelerated gradient steps."""
    centre = ((row_weight / row_weight.sum()).astype(x.dtype) @ x).astype(float)
    norm = float(row_weight @ np.einsum("ij,ij->i", x, x)) + row_weight.sum()
    rate = 1 / (0.25 * norm + penalty)
    ahead = np.zeros(x.shape[1] + 1)
    last = ahead
    for step in range(steps):
        margin = x @ ahead[:-1].astype(x.dtype) - centre @ ahead[:-1] + ahead[-1]
        miss = row_weight * (1 / (1 + np.exp(-np.clip(margin, -60, 60))) - y)
        slope = np.append(miss.astype(x.dtype) @ x - miss.sum() * centre + penalty * ahead[:-1], miss.sum())
        new = ahead - rate * slope
        ahead = new + step / (step + 3) * (new - last)
        last = new
    return last[:-1], float(last[-1] - centre @ last[:-1])


def probability(model: Verdict | None, column: pa.Array) -> np.ndarray:
    """Calibrated probability of label 1 for each text; 1 without a model."""
    column = pc.fill_null(column, "")
    if model is None:
        return np.ones(len(column))
    return 1 / (1 + np.exp(-np.clip(margins(model.weights, column) + model.constant, -60, 60)))


def train(labels: DataFrame, texts: DataFrame, per_class: int = PER_CLASS) -> Verdict | None:
    """Fit on about ``per_class`` labelled rows of each class; see ``labelled_sample``."""
    return fit([(t, int(l)) for t, l in labelled_sample(labels, texts, per_class)])


def judge(texts: DataFrame, model: Verdict | None, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Return ``id_col``, the counts, ``base_failed``, ``quality`` and ``kept``.

    A text fails the base rules with fewer than ``MIN_WORDS`` words or more
    than ``MAX_REPEATED_PERCENT`` percent of words in repeated windows; so
    null and empty texts fail. Others are kept if ``quality``, the calibrated
    probability, reaches ``threshold``. Very long texts are read whole, and
    equal texts get equal verdicts. Further input columns are ignored.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    rows = texts.select(texts[id_col].alias("id"), texts[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = counts(batch.column(1))
            quality = probability(shared.value, batch.column(1))
            failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
            yield pa.RecordBatch.from_pydict({id_col: batch.column(0), **found, "base_failed": failed, "quality": quality, "kept": ~failed & (quality >= threshold)})

    kind = texts.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, quality double, kept boolean")
