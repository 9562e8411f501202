"""Compress vectors to a few bytes: one small codebook for each part of a vector.

The codebooks are learned by k-means over all vectors, on integers, so every
run gives the same codes. An entry and the parts assigned to it form a ball.
Only entries within twice the ball's radius are its neighbours. Once entries
have moved, parts nearer to their entry than half the way to its nearest
neighbour keep it (the stable core), and each ring further out is compared
only with the neighbours that can reach it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourfold.sources.sinks import materialize, work_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Components are rounded down to multiples of 1 / SCALE and held within MOST / SCALE.
SCALE = 256
MOST = 1 << 26
#: Numbers that a comparison holds in memory at a time.
HELD = 1 << 21


class Book(NamedTuple):
    """Entries of one part; for each, the others from the nearest on, with squared distances."""

    entries: np.ndarray
    around: np.ndarray
    gaps: np.ndarray


def make_book(entries: np.ndarray) -> Book:
    gaps = np.stack([np.square(entries - e).sum(axis=1) for e in entries]) if len(entries) else np.zeros((0, 0), np.int64)
    np.fill_diagonal(gaps, -1)
    around = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
    return Book(entries, around, np.take_along_axis(gaps, around, axis=1))


def integers(column: pa.Array, width: int) -> np.ndarray:
    """A column of vectors, each with ``width`` finite numbers, as scaled integers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * SCALE), -MOST, MOST).astype(np.int64).reshape(-1, width)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equals, and its squared distance."""
    code = np.zeros(len(points), np.int64)
    best = np.square(points - entries[0]).sum(axis=1)
    for k in range(1, len(entries)):
        apart = np.square(points - entries[k]).sum(axis=1)
        closer = apart < best
        code[closer], best[closer] = k, apart[closer]
    return code, best


def reassign(points: np.ndarray, book: Book, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``nearest``, given the entry that each point had before the entries moved.

    An entry can only win a point if it is at most twice as far from the
    point's own entry as the point is.
    """
    code, best = before.copy(), np.square(points - book.entries[before]).sum(axis=1)
    rivals = np.zeros(len(points), np.int64)
    for ball in np.unique(before).tolist():
        own = np.flatnonzero(before == ball)
        neighbours = book.gaps[ball][: np.searchsorted(book.gaps[ball], 4 * best[own].max(), "right")]
        rivals[own] = np.searchsorted(neighbours, 4 * best[own], "right")
    outside = np.flatnonzero(rivals)
    step = max(1, HELD // max(1, book.entries.size))
    for rows in (outside[a : a + step] for a in range(0, len(outside), step)):
        many = rivals[rows]
        first = np.cumsum(many) - many
        rival = book.around[np.repeat(before[rows], many), np.arange(many.sum()) - np.repeat(first, many)]
        apart = np.square(points[np.repeat(rows, many)] - book.entries[rival]).sum(axis=1)
        least = np.minimum.reduceat(apart, first)
        winner = np.minimum.reduceat(np.where(apart == np.repeat(least, many), rival, len(book.entries)), first)
        wins = (least < best[rows]) | ((least == best[rows]) & (winner < before[rows]))
        code[rows[wins]], best[rows[wins]] = winner[wins], least[wins]
    return code, best


def cuts(width: int, parts: int) -> list[tuple[int, int]]:
    """Where each part of a vector begins and ends."""
    at = [k * width // parts for k in range(parts + 1)]
    return list(zip(at[:-1], at[1:]))


def packed(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as bytes."""
    size = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def unpacked(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def assign(books: list[Book], width: int, again: bool) -> Callable:
    """Give every vector its codes; with ``again``, starting from the ones that it has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            if again:
                points = unpacked(batch.column("vector"), np.int32, width).astype(np.int64)
                before = unpacked(batch.column("code"), np.uint8, len(books)).astype(np.int64)
            else:
                points = integers(batch.column("vector"), width)
            codes, error = np.zeros((len(points), len(books)), np.uint8), np.zeros(len(points), np.int64)
            for k, (a, b) in enumerate(cuts(width, len(books))):
                part = points[:, a:b]
                code, apart = reassign(part, books[k], before[:, k]) if again else nearest(part, books[k].entries)
                codes[:, k] = code
                error += apart
            columns = [batch.column("row"), packed(points.astype(np.int32)), packed(codes), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "vector", "code", "error"])

    return run


def add_up(width: int, parts: int, entries: int) -> Callable:
    """For each task, the sum and number of the components assigned to each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((width, entries), np.int64), np.zeros((width, entries), np.int64)
        for batch in batches:
            points = unpacked(batch.column(0), np.int32, width)
            codes = unpacked(batch.column(1), np.uint8, parts)
            for k, (a, b) in enumerate(cuts(width, parts)):
                for at in range(a, b):
                    np.add.at(total[at], codes[:, k], points[:, at])
                    count[at] += np.bincount(codes[:, k], minlength=entries)
        at, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, entry, total[at, entry], count[at, entry])], names=["at", "entry", "total", "count"])

    return run


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (), parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Return a code for every vector, and the codebooks that explain the codes.

    The rows have ``id_col``, the columns ``keep``, ``code`` (one byte for
    each part) and ``error`` (squared distance from what the code stands
    for, in units of 1 / SCALE). A codebook is an integer matrix with a row
    for each entry. It starts as that part of the vectors with the smallest
    ids; ``rounds`` times every part is assigned to its nearest entry (the
    first of equals) and each entry moves to the mean of its parts, rounded
    down. ``entries`` is at most 256.

    Vectors that are null, empty or hold a null, NaN or infinite number are
    left out, as are those whose length is not that of the first one. A
    length that ``parts`` does not divide gives parts that differ by one.
    Repeated rows each count. Rows without an id never start an entry. An
    empty table gives no rows and no codebooks. Other columns are ignored.

    Each round's codes are saved, so a lost executor costs no earlier round.
    Only the codebooks and the sums that move them reach the driver.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.struct(id_col, *keep).alias("row"), F.col(vector_col).alias("vector")).where((F.size("vector") > 0) & finite)
    order = [F.col("row")[id_col], F.col("vector")]
    start = rows.where(order[0].isNotNull()).orderBy(*order).limit(1).collect() or rows.limit(1).collect()
    coded = f"row {rows.schema['row'].dataType.simpleString()}, vector binary, code binary, error long"
    if not start:
        return spark.createDataFrame([], coded).select("row.*", "code", "error"), []
    width = len(start[0]["vector"])
    rows = rows.where(F.size("vector") == width)
    first = rows.where(order[0].isNotNull()).orderBy(*order).limit(entries).collect() or start
    seeds = integers(pa.array([r["vector"] for r in first]), width)
    books = [make_book(seeds[:, a:b]) for a, b in cuts(width, parts)]
    for k in range(rounds):
        rows = materialize(rows.mapInArrow(assign(books, width, k > 0), coded), work_dir(spark, "codes"))
        sums = rows.select("vector", "code").mapInArrow(add_up(width, parts, len(seeds)), "at long, entry long, total long, count long")
        means = seeds.copy()
        for r in sums.groupBy("at", "entry").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).collect():
            means[r["entry"], r["at"]] = r["total"] // r["count"]
        seeds = means
        books = [make_book(seeds[:, a:b]) for a, b in cuts(width, parts)]
    rows = rows.mapInArrow(assign(books, width, rounds > 0), coded).select("row.*", "code", "error")
    return materialize(rows, work_dir(spark, "codes")), [b.entries for b in books]


def restore(code: bytes, books: list[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[k] for book, k in zip(books, code)]) / SCALE


def group_errors(coded: DataFrame, group_col: str) -> DataFrame:
    """Add ``group_error``, the error summed over all rows with an equal ``group_col`` (nulls together).

    The sums are saved first, so Spark knows their size and sends them to all
    tasks only where they are few.
    """
    sums = coded.groupBy(F.col(group_col).alias("group")).agg(F.sum("error").alias("group_error"))
    sums = materialize(sums, work_dir(coded.sparkSession, "codes"))
    return coded.join(sums, coded[group_col].eqNullSafe(sums["group"])).drop("group")
