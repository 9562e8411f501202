"""Language identification with string kernels.

Two texts are as similar as the share of byte n-grams that both contain
(blended spectrum of 2 to 4 bytes, presence only, hashed). Kernel ridge
regression against a few landmark texts learns one score per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fourfold.llm.blocks import text_blocks
from fourfold.llm.samples import labelled_sample

ORDERS = (2, 3, 4)
DIMENSIONS = 1 << 15
LANDMARKS = 320
PER_LANGUAGE = 600
RIDGE = 1e-2
ROWS = 128
UNKNOWN = "und"
#: Below this score a text is like none of the languages; 0.5 is undecided.
LEAST_SCORE = 0.25

#: ASCII bytes that are no letters all count as a space.
LETTERS = np.arange(256, dtype=np.uint32)
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


class LanguageModel(NamedTuple):
    """Languages and a column of n-gram weights for each."""

    languages: list[str]
    weights: np.ndarray


def presence(column: pa.Array) -> Iterator[np.ndarray]:
    """Rows of 0 and 1 over the hashed n-grams of each text, scaled to length 1."""
    for block in text_blocks(pc.utf8_lower(column)):
        letters = LETTERS[block.data]
        codes = []
        for n in ORDERS:
            gram = np.zeros(max(0, len(letters) - n + 1), np.uint32)
            for k in range(n):
                gram = (gram << np.uint32(8)) | letters[k : k + len(gram)]
            codes.append(((gram * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(17)).astype(np.int32))
        for first in range(0, len(block.offsets) - 1, ROWS):
            offsets = block.offsets[first : first + ROWS + 1]
            seen = np.zeros((len(offsets) - 1, DIMENSIONS), np.float32)
            for row, start, end in zip(seen, offsets[:-1].tolist(), offsets[1:].tolist()):
                for n, code in zip(ORDERS, codes):
                    if end - start >= n:
                        row[code[start : end - n + 1]] = 1
            seen /= np.sqrt(np.maximum(seen.sum(axis=1, keepdims=True), 1))
            yield seen


def fit(sample: list[tuple[str, str]], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Learn from (text, language) pairs; the first ones of each language are landmarks.

    The kernel of a text with all landmarks is a matrix product, and so is
    the regression on it, so both fold into one weight per n-gram and
    language.
    """
    languages = sorted({label for _, label in sample})
    if not languages:
        return LanguageModel([], np.zeros((DIMENSIONS, 0), np.float32))
    texts = pa.array([t for t, _ in sample], pa.large_string())
    label = np.array([languages.index(l) for _, l in sample])
    share = max(1, landmarks // len(languages))
    marks = np.concatenate([np.flatnonzero(label == k)[:share] for k in range(len(languages))])
    anchors = np.concatenate(list(presence(texts.take(pa.array(marks)))))
    kernel = np.concatenate([rows @ anchors.T for rows in presence(texts)]).astype(np.float64)
    inner = (anchors @ anchors.T).astype(np.float64)
    target = np.where(label[:, None] == np.arange(len(languages)), 1.0, -1.0)
    weight = (len(sample) / np.bincount(label))[label][:, None] / len(languages)
    left = kernel.T @ (kernel * weight) + ridge * len(sample) / len(marks) * inner + 1e-6 * np.eye(len(marks))
    solved = np.linalg.solve(left, kernel.T @ (target * weight))
    return LanguageModel(languages, (anchors.T @ solved).astype(np.float32))


def predict(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score (0 to 1) of each text; ``und`` and 0 without letters."""
    column = pc.fill_null(column, "")
    if not model.languages:
        return [UNKNOWN] * len(column), np.zeros(len(column))
    margins = np.concatenate([rows @ model.weights for rows in presence(column)] or [np.zeros((0, len(model.languages)))])
    best = margins.argmax(axis=1) if len(margins) else np.zeros(0, int)
    score = np.clip((margins.max(axis=1, initial=-1).astype(np.float64) + 1) / 2, 0, 1)
    spoken = pc.match_substring_regex(column, r"\pL").to_numpy(zero_copy_only=False)
    return [model.languages[k] if s else UNKNOWN for k, s in zip(best, spoken)], np.where(spoken, score, 0.0)


def identify(texts: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col``, ``lang_pred`` and ``score`` for every row.

    Null, empty and letterless texts get ``und`` with score 0, as does every
    text if the model was fitted on nothing. Very long texts are read whole,
    and equal texts get equal results.
    Further input columns are ignored.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    rows = texts.select(texts[id_col].alias("id"), texts[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, score = predict(shared.value, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(language, pa.string()), pa.array(score)], names=[id_col, "lang_pred", "score"])

    return rows.mapInArrow(run, f"`{id_col}` {texts.schema[id_col].dataType.simpleString()}, lang_pred string, score double")


def keep_known(texts: DataFrame, model: LanguageModel, least_score: float = LEAST_SCORE, text_col: str = "text") -> DataFrame:
    """The rows in a language of the model, with all their columns.

    Texts without letters go, and those that are like no language. A model
    without languages can only tell the former.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    at = texts.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if shared.value.languages:
                kept = pa.array(predict(shared.value, batch.column(at))[1] >= least_score)
            else:
                kept = pc.match_substring_regex(pc.fill_null(batch.column(at), ""), r"\pL")
            yield batch.filter(kept)

    return texts.mapInArrow(run, texts.schema)


def train(labels: DataFrame, texts: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` rows of each label; see ``labelled_sample``."""
    return fit(labelled_sample(labels, texts, per_language))
