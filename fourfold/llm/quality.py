"""Text quality from document statistics by a regularised quadratic discriminant.

Each class is a normal distribution over transformed statistics of a text.
Covariances are shrunk towards a multiple of the identity and factorised
once; a score is the difference of two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fourfold.llm import blocks
from fourfold.llm.samples import labelled_sample

PER_CLASS = 4000
SHRINKAGE = 0.05
STEADY = 20
SYMBOLS = blocks.byte_table(b"#*$%&|<>")
MARKS = blocks.byte_table(b"!?\"'()[]{}=/\\_~^@+;:")
STOPS = blocks.byte_table(b".,")
UPPER = blocks.byte_table(bytes(range(65, 91)))
DIGITS = blocks.byte_table(b"0123456789")


def root_share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Square root of a share; short texts lean towards 0, for want of evidence."""
    return np.sqrt(part / (whole + STEADY))


def statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; an empty text has fixed ones."""
    rows = [np.zeros((0, 11))]
    for block in blocks.text_blocks(column):
        words = blocks.find_words(block)
        hashes = blocks.span_hash(blocks.running_hash(block.data), words.start, words.end)
        count = np.diff(words.bounds)
        size = np.diff(block.offsets)
        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        first = words.bounds[:-1][count > 0]
        again[first] = False
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())])
        letters = blocks.count_per_text(blocks.WORD_BYTE[block.data], block.offsets)
        share = lambda members: root_share(blocks.count_per_text(members[block.data], block.offsets), size)
        rows.append(
            np.column_stack([
                np.log1p(count),
                np.log1p((letters + 6 * STEADY) / (count + STEADY)),
                root_share(count - distinct, count),
                np.log1p(distinct) / np.log1p(np.maximum(count, 1)),
                root_share(blocks.count_per_text(again, words.bounds), count),
                share(SYMBOLS),
                share(MARKS),
                share(STOPS),
                share(UPPER),
                share(DIGITS),
                root_share(blocks.count_per_text(block.data == 10, block.offsets), count),
            ])
        )
    return np.concatenate(rows)


class Discriminant(NamedTuple):
    """Scaling of the statistics, then mean, inverse Cholesky factor and constant of each class."""

    centre: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]
    constants: list[float]


def fit(rows: np.ndarray, label: np.ndarray, shrinkage: float = SHRINKAGE, prior: float | None = None) -> Discriminant | None:
    """Learn from statistics and labels 0 or 1; None unless both occur.

    ``prior`` is the share of label 1 among all texts (default: in the rows).
    """
    if len(np.unique(label)) < 2:
        return None
    centre, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
    rows = (rows - centre) / scale
    prior = label.mean() if prior is None else prior
    means, factors, constants = [], [], []
    for k, share in ((0, 1 - prior), (1, prior)):
        own = rows[label == k]
        mean = own.mean(axis=0)
        spread = (own - mean).T @ (own - mean) / len(own)
        spread = (1 - shrinkage) * spread + shrinkage * (np.trace(spread) / len(spread) + 1e-3) * np.eye(len(spread))
        lower = np.linalg.cholesky(spread)
        means.append(mean)
        factors.append(np.linalg.inv(lower).T)
        constants.append(float(np.log(max(share, 1e-9)) - np.log(np.diag(lower)).sum()))
    return Discriminant(centre, scale, means, factors, constants)


def score(model: Discriminant | None, column: pa.Array) -> np.ndarray:
    """Probability of label 1 for each text; 0.5 without a model."""
    rows = statistics(column)
    if model is None:
        return np.full(len(rows), 0.5)
    rows = (rows - model.centre) / model.scale
    density = [c - 0.5 * np.square((rows - m) @ f).sum(axis=1) for m, f, c in zip(model.means, model.factors, model.constants)]
    return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def train(labels: DataFrame, texts: DataFrame, per_class: int = PER_CLASS) -> Discriminant | None:
    """Fit on about ``per_class`` labelled rows of each class; see ``labelled_sample``."""
    sample = labelled_sample(labels, texts, per_class)
    label = np.array([int(l) for _, l in sample], int)
    return fit(statistics(pa.array([t for t, _ in sample], pa.large_string())), label)


def rate(texts: DataFrame, model: Discriminant | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col`` and ``score`` (0 to 1, higher is better) for every row.

    Null counts as empty, and an empty text is scored by its statistics like
    any other. Very long texts are read whole, and equal texts get equal
    scores. Further input columns are ignored.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    rows = texts.select(texts[id_col].alias("id"), texts[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(shared.value, batch.column(1)))], names=[id_col, "score"])

    return rows.mapInArrow(run, f"`{id_col}` {texts.schema[id_col].dataType.simpleString()}, score double")
