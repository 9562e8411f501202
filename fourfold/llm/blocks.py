"""Words, hashes and shingles of many texts at once, as numpy arrays.

An Arrow column of texts is cut into blocks of about half a megabyte of UTF-8
bytes. Words are runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. A text that is longer than a block makes
a block of its own; null counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
SPACES = b" \t\n\v\f\r"
ODD = 0x9E3779B97F4A7C15
ODD_INVERSE = pow(ODD, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def byte_table(members: bytes) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


WORD_BYTE = ~byte_table(SPACES)
BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD))
#: The same with A-Z taken as a-z.
FOLDED_CODE = BYTE_CODE.copy()
FOLDED_CODE[65:91] = BYTE_CODE[97:123]
_powers = {ODD: np.ones(1, np.uint64), ODD_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2^64."""
    if len(_powers[base]) < count:
        factors = np.full(max(count, BLOCK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:count]


class Block(NamedTuple):
    """Texts ``first`` to ``last`` - 1 of a column, their bytes end to end."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte positions of words; text i has words bounds[i] to bounds[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts or bytes into blocks of about ``limit`` bytes."""
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = pc.fill_null(column, b"" if binary else "")
    column = column.cast(pa.large_binary() if binary else pa.large_string())
    if not len(column):
        return
    _, at, held = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        last = min(max(last, row + 1), len(column))
        yield Block(row, last, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def text_groups(batch: pa.RecordBatch, limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Slices of a batch (id, text or bytes) with about ``limit`` bytes each."""
    size = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
    row = 0
    while row < batch.num_rows:
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield batch.slice(row, last - row)
        row = last


def find_words(block: Block, member: np.ndarray = WORD_BYTE) -> Words:
    """The runs of ``member`` bytes in each text."""
    data, offsets = block.data, block.offsets
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = member[data]
    body = inside[1:-1]
    filled = offsets[:-1][np.diff(offsets) > 0]
    opens = body & ~inside[:-2]
    opens[filled] = body[filled]
    closes = body & ~inside[2:]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    closes[ends] = body[ends]
    start = np.flatnonzero(opens)
    return Words(start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


def running_hash(data: np.ndarray, code: np.ndarray = BYTE_CODE) -> np.ndarray:
    """Prefix sums from which ``span_hash`` reads the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = code[data]
    terms *= powers(ODD, len(data))
    np.cumsum(terms, out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes anywhere."""
    values = sums[end] - sums[start]
    values *= powers(ODD_INVERSE, len(sums))[start]
    return mix(values)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every window of ``size`` words, and each text's bounds in them.

    A text with fewer words gives one window of all its words; one without
    words gives none.
    """
    counts = np.diff(bounds)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    windows = np.zeros(len(words), np.uint64)
    for k in range(size):
        windows += padded[k : k + len(words)] * factors[k]
    keep = np.repeat(bounds[1:], counts) - np.arange(len(words)) >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    first = bounds[short]
    whole = np.zeros(len(short), np.uint64)
    for k in range(size):
        whole += np.where(k < counts[short], padded[first + k] * factors[k], np.uint64(0))
    windows[first] = whole
    keep[first] = True
    made = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix(windows[keep]), np.concatenate([[0], np.cumsum(made)])


def count_per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked bytes (or words) lie between neighbouring offsets."""
    sums = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
