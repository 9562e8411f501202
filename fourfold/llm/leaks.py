"""Find benchmark items inside texts, verbatim or slightly changed.

Every window of a text that is as long as an item gets a 64-bit SimHash of
its word shingles. The fingerprints of the items are cut into blocks; two
fingerprints within the radius must be close in at least one block, so the
blocks find all of them. The shingles of each candidate are then compared,
each weighted by how often it occurs. Items too short for a shingle are
looked for as exact sequences of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourfold.llm import blocks

WORDS = 5
PERCENT = 75
#: Windows of equal size at 75 % differ in 11 of 64 bits on average, with a deviation of 3.
#: Of prints that have nothing in common, one in seven is near in some block.
RADIUS = 19
BLOCKS = 4
#: Items searched for in one pass over the texts; more take further passes.
ITEMS_AT_ONCE = 20_000


class Size(NamedTuple):
    """Items with the same number of shingles, and their fingerprints in blocks."""

    items: np.ndarray
    prints: np.ndarray


class Short(NamedTuple):
    """Items with the same number of words, too few for a shingle, by the hash of all."""

    hashes: np.ndarray
    items: np.ndarray


class Index(NamedTuple):
    """Items by size, their shingles with weights, and all shingles for a first look."""

    ids: list
    weights: list[tuple[np.ndarray, np.ndarray]]
    sizes: dict[int, Size]
    short: dict[int, Short]
    shingles: np.ndarray
    hint: np.ndarray
    percent: int


def word_hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words (A-Z taken as a-z) and bounds of the texts of each block."""
    for block in blocks.text_blocks(column):
        words = blocks.find_words(block)
        yield blocks.span_hash(blocks.running_hash(block.data, blocks.FOLDED_CODE), words.start, words.end), words.bounds


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and bounds of all runs of ``size`` words; texts with fewer words have none."""
    found, at = blocks.shingles(hashes, bounds, size)
    short = np.diff(bounds) < size
    keep = ~np.repeat(short, np.diff(at))
    return found[keep], np.concatenate([[0], np.cumsum(np.where(short, 0, np.diff(at)))])


def bit_sums(shingles: np.ndarray) -> np.ndarray:
    """Running sums of +1 and -1 for each bit of the hashes."""
    bits = np.unpackbits(shingles.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum(2 * bits.astype(np.int8) - 1, axis=0, out=sums[1:], dtype=np.int32)
    return sums


def fingerprints(sums: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """SimHash of each window in ``BLOCKS`` blocks of 16 bits."""
    return np.packbits(sums[start + size] - sums[start] > 0, axis=1).view(np.uint16)


def build_index(items: list[tuple], percent: int = PERCENT) -> Index:
    """Index (id, text) items; those without a word can't be found."""
    column = pa.array([t for _, t in items], pa.large_string())
    own, words = [], []
    for hashes, bounds in word_hashes(column):
        found, at = windows(hashes, bounds, WORDS)
        own += [found[a:b] for a, b in zip(at[:-1], at[1:])]
        words += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    size, count = (np.fromiter(map(len, x), np.int64, len(x)) for x in (own, words))
    sizes, short = {}, {}
    for m in np.unique(size[size > 0]).tolist():
        members = np.flatnonzero(size == m)
        sizes[m] = Size(members, np.concatenate([fingerprints(bit_sums(own[k]), np.zeros(1, int), m) for k in members]))
    for m in range(1, WORDS):
        members = np.flatnonzero(count == m)
        if len(members):
            hashes = np.concatenate([windows(words[k], np.array([0, m]), m)[0] for k in members])
            short[m] = Short(np.sort(hashes), members[np.argsort(hashes, kind="stable")])
    every = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
    hint = np.zeros(1 << 20, bool)
    hint[(every >> np.uint64(44)).astype(np.int64)] = True
    return Index([i for i, _ in items], [np.unique(s, return_counts=True) for s in own], sizes, short, every, hint, percent)


def similarity(window: np.ndarray, item: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of a window with an item."""
    have, many = np.unique(window, return_counts=True)
    _, a, b = np.intersect1d(have, item[0], assume_unique=True, return_indices=True)
    common = int(np.minimum(many[a], item[1][b]).sum())
    return common / (len(window) + int(item[1].sum()) - common)


def search(index: Index, column: pa.Array) -> list[dict[int, tuple[float, int, int]]]:
    """For each text, its items with the best similarity, first word and number of words.

    A window that reaches the similarity must hold enough shingles of the
    benchmark, so all others are passed over before any fingerprint.
    """
    out: list[dict[int, tuple[float, int, int]]] = []
    for hashes, word_bounds in word_hashes(column):
        found, bounds = windows(hashes, word_bounds, WORDS)
        texts: list[dict[int, tuple[float, int, int]]] = [{} for _ in bounds[1:]]
        for size, items in index.short.items():
            search_short(items, size, hashes, word_bounds, texts)
        hits = np.flatnonzero(index.hint[(found >> np.uint64(44)).astype(np.int64)])
        if len(hits):
            place = np.minimum(np.searchsorted(index.shingles, found[hits]), len(index.shingles) - 1)
            hits = hits[index.shingles[place] == found[hits]]
        for text in np.unique(np.searchsorted(bounds, hits, "right") - 1).tolist():
            own = hits[(hits >= bounds[text]) & (hits < bounds[text + 1])]
            search_text(index, found[bounds[text] : bounds[text + 1]], own - bounds[text], texts[text])
        out += texts
    return out


def search_short(items: Short, size: int, hashes: np.ndarray, bounds: np.ndarray, best: list[dict[int, tuple[float, int, int]]]) -> None:
    """Find the first place of each short item in each text."""
    found, at = windows(hashes, bounds, size)
    first, last = np.searchsorted(items.hashes, found, "left"), np.searchsorted(items.hashes, found, "right")
    for w in np.flatnonzero(last > first).tolist():
        text = int(np.searchsorted(at, w, "right")) - 1
        for k in items.items[first[w] : last[w]].tolist():
            best[text].setdefault(k, (1.0, w - int(at[text]), size))


def search_text(index: Index, shingles: np.ndarray, hits: np.ndarray, best: dict[int, tuple[float, int, int]]) -> None:
    known = np.zeros(len(shingles) + 1, np.int64)
    known[hits + 1] = 1
    known = np.cumsum(known)
    sums = None
    for size, items in index.sizes.items():
        width = min(size, len(shingles))
        inside = known[width:] - known[:-width]
        start = np.flatnonzero(100 * inside >= index.percent * (size + width - inside))
        if not len(start):
            continue
        sums = bit_sums(shingles) if sums is None else sums
        for part in np.array_split(start, -(-len(start) * len(items.items) // (1 << 22))):
            prints = fingerprints(sums, part, width)
            near = np.zeros((len(part), len(items.items)), bool)
            for k in range(BLOCKS):
                near |= np.bitwise_count(prints[:, None, k] ^ items.prints[None, :, k]) <= RADIUS // BLOCKS
            window, item = np.nonzero(near)
            apart = np.bitwise_count(prints[window] ^ items.prints[item]).sum(axis=1)
            for w, k in zip(part[window[apart <= RADIUS]].tolist(), items.items[item[apart <= RADIUS]].tolist()):
                alike = similarity(shingles[w : w + width], index.weights[k])
                if 100 * alike >= index.percent and (k not in best or alike > best[k][0]):
                    best[k] = alike, w, width + WORDS - 1


def indexes(items: DataFrame, id_col: str, text_col: str, percent: int, at_once: int, short: bool = True) -> Iterator[Index]:
    """Indexes of all items, at most about ``at_once`` in each; without ``short``, of those with a shingle."""
    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    passes = -(-rows.count() // at_once)
    for k in range(passes):
        own = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()
        index = build_index(sorted(((r["id"], r["text"]) for r in own), key=str), percent)
        yield index if short else index._replace(short={})


def find_leaks(texts: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", percent: int = PERCENT, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Return a row for each text and item found in it, with the best match.

    Columns: ``id_col``, ``item_col``, ``similarity``, ``first_word`` (from
    0) and ``n_words``. Items of fewer than ``WORDS`` words are found where
    exactly these words stand. Null and empty texts hold no items; repeated
    items are each reported. Item ids are unique. With more than ``at_once``
    items the texts are read once for each part of them. Further input
    columns are ignored.
    """
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type, item_type = (t.simpleString() for t in (texts.schema[id_col].dataType, items.schema[item_col].dataType))
    schema = f"`{id_col}` {id_type}, `{item_col}` {item_type}, similarity double, first_word long, n_words long"
    found = texts.sparkSession.createDataFrame([], schema)
    for index in indexes(items, item_col, text_col, percent, at_once):
        found = found.union(rows.mapInArrow(report(texts.sparkSession.sparkContext.broadcast(index)), schema))
    return found


def report(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, index = batch.column(0).to_pylist(), shared.value
            rows = [(ids[k], index.ids[i], *match) for k, own in enumerate(search(index, batch.column(1))) for i, match in sorted(own.items())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["id", "item", "similarity", "first_word", "n_words"])

    return run


def without_leaks(texts: DataFrame, items: DataFrame, text_col: str = "text", percent: int = PERCENT, at_once: int = ITEMS_AT_ONCE, item_col: str = "item_id") -> DataFrame:
    """The rows whose text holds no item, with all their columns.

    Items of fewer than ``WORDS`` words drop no text: such words stand in many
    texts that never saw the benchmark. Null and empty texts stay.
    """
    at = texts.columns.index(text_col)

    def clean(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not own for own in search(shared.value, batch.column(at))], pa.bool_()))

        return run

    kept = texts
    for index in indexes(items, item_col, text_col, percent, at_once, short=False):
        kept = kept.mapInArrow(clean(texts.sparkSession.sparkContext.broadcast(index)), texts.schema)
    return kept
