"""Small made-up tables with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import random


def words(count: int, seed: int, letters: str = "abdeiklmnorstu") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 8))) for _ in range(count))


#: Null, empty, blank, one word, one very long word, a repeated pair, and characters of every width.
ODD = [None, "", " \n\t ", "word", "a" * 20_000, "same text twice here now", "same text twice here now", "é 😀 ñ x y\r\nz", "ab " * 5_000]


def frame(spark, texts: list[str | None], **extra):
    """doc_id and text, with extra columns that bear the operators' own names."""
    rows = [(k, t, "x", 1.5, k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score double, n long")
