"""Byte-level BPE: encode texts into token ids and decode ids into bytes.

Each Arrow batch is cut into pieces by the split pattern. Pieces not seen
before by the task are encoded together in padded matrices of equal-length
rows: each round, every row merges its leftmost pair of least rank, found by
a hashed pair table, and rows without a further merge leave the matrix.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fourfold.llm.blocks import text_groups

#: The split pattern published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer pieces are merged with a heap, as padding them would be quadratic.
LONG_PIECE = 128
#: Pieces that a task remembers before it starts afresh.
REMEMBERED = 200_000
NO_PAIR = np.iinfo(np.int32).max


class PairTable:
    """Open-addressing hash table from a pair of ids to the id it merges into."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_PAIR, np.int32)
        self.probes = 0
        slots = self.slot(pairs)
        while len(pairs):
            free = np.flatnonzero(self.keys[slots] < 0)
            _, once = np.unique(slots[free], return_index=True)
            put = free[once]
            self.keys[slots[put]], self.values[slots[put]] = pairs[put], merged[put]
            rest = np.ones(len(pairs), bool)
            rest[put] = False
            pairs, merged, slots = pairs[rest], merged[rest], (slots[rest] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def slot(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, or NO_PAIR."""
        shape = left.shape
        pairs = ((left.astype(np.int64) << 32) | right).ravel()
        slots = self.slot(pairs)
        found = np.where(self.keys[slots] == pairs, self.values[slots], NO_PAIR)
        open_ = np.flatnonzero((self.keys[slots] != pairs) & (self.keys[slots] >= 0))
        for _ in range(self.probes):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slots[open_]]
            hit = open_[held == pairs[open_]]
            found[hit] = self.values[slots[hit]]
            open_ = open_[(held != pairs[open_]) & (held >= 0)]
        return found.reshape(shape)


class Vocabulary:
    """Tokens by rank, and every pair of tokens whose bytes make another token."""

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines()) if token}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        pairs, merged = [], []
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    merged.append(rank)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairTable(np.array(pairs, np.int64), np.array(merged, np.int32))

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece."""
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(sizes, kind="stable")
        for size, rows in itertools.groupby(order.tolist(), key=sizes.__getitem__):
            rows = list(rows)
            if size > LONG_PIECE:
                for r in rows:
                    out[r] = self.merge_long(pieces[r])
            elif size:
                data = np.frombuffer(b"".join(map(pieces.__getitem__, rows)), np.uint8)
                self.merge_rows(self.single[data].reshape(len(rows), size), np.array(rows), out)
        return out

    def merge_rows(self, ids: np.ndarray, rows: np.ndarray, out: list[np.ndarray]) -> None:
        """Merge rows of equal length; each round shortens every row by one."""
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        while len(rows):
            if ids.shape[1] == 1:
                going = np.zeros(len(rows), bool)
            else:
                best = ranks.argmin(axis=1)
                least = ranks[np.arange(len(rows)), best]
                going = least < NO_PAIR
            if not going.all():
                for r, done in zip(rows[~going].tolist(), ids[~going]):
                    out[r] = done
                if not going.any():
                    return
                ids, ranks, rows, best, least = ids[going], ranks[going], rows[going], best[going], least[going]
            every, width = np.arange(len(rows)), ids.shape[1] - 1
            ids[every, best] = least
            columns = np.arange(width)
            ids = np.take_along_axis(ids, columns + (columns > best[:, None]), axis=1)
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns > best[:, None]), axis=1)
            for side, at in ((best > 0, best - 1), (best < width - 1, best)):
                r, c = every[side], at[side]
                ranks[r, c] = self.pairs.find(ids[r, c], ids[r, c + 1])

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges in the same order for one long piece, by a heap."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self.pairs.find(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, at, ids[at], ids[at + 1]) for at, rank in enumerate(first) if rank < NO_PAIR]
        heapq.heapify(heap)
        known: dict[tuple[int, int], int] = {}

        def offer(at: int) -> None:
            if at >= 0 and after[at] < n:
                pair = ids[at], ids[after[at]]
                if pair not in known:
                    known[pair] = int(self.pairs.find(np.array([pair[0]]), np.array([pair[1]]))[0])
                if known[pair] < NO_PAIR:
                    heapq.heappush(heap, (known[pair], at, *pair))

        while heap:
            rank, at, left, right = heapq.heappop(heap)
            nxt = after[at]
            if ids[at] != left or nxt >= n or ids[nxt] != right:
                continue
            ids[at], ids[nxt] = rank, -1
            after[at] = after[nxt]
            if after[at] < n:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return np.array([i for i in ids if i >= 0], np.int32)


@functools.lru_cache(maxsize=2)
def vocabulary(ranks_file: bytes) -> Vocabulary:
    return Vocabulary(ranks_file)


class Numbered(dict):
    """Numbers keys in order of first use."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts, remembering the pieces it has met."""

    def __init__(self, words: Vocabulary):
        self.vocabulary, self.split = words, regex.compile(SPLIT)
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbered()
        self.ids, self.start, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        known = len(self.numbers)
        found = []
        for text in texts:
            pieces = self.split.findall(text)
            found.append(np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces)))
        new = self.vocabulary.encode_pieces([p.encode() for p in itertools.islice(self.numbers, known, None)])
        if new:
            size = np.fromiter(map(len, new), np.int64, len(new))
            self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
            self.size = np.concatenate([self.size, size])
            self.ids = np.concatenate([self.ids, *new])
        out = []
        for pieces in found:
            size = self.size[pieces]
            shift = np.repeat(self.start[pieces] - np.cumsum(size) + size, size)
            out.append(self.ids[shift + np.arange(len(shift))].astype("<u4").tobytes())
        return out


def decode_ids(known: Vocabulary, rows: list[bytes | None]) -> list[bytes]:
    """The bytes that each row of little-endian 32-bit ids stands for."""
    token = known.tokens.__getitem__
    return [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in rows]


def encode(texts: DataFrame, ranks_file: bytes, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = (), decoded: bool = False) -> DataFrame:
    """Token ids of every whole text.

    Returns ``id_col``, ``token_ids`` (binary: little-endian unsigned 32-bit
    ids) and the columns named in ``keep``; with ``decoded`` also what the
    ids decode to, made in the same pass as by ``decode``. ``ranks_file`` is the content of a .tiktoken rank file. Null
    and empty texts give no ids; repeated rows are encoded like any other;
    further input columns are ignored.
    """
    shared = texts.sparkSession.sparkContext.broadcast(ranks_file)
    rows = texts.select(texts[id_col].alias("id"), texts[text_col].alias("text"), *[texts[c] for c in keep])
    more = "".join(f", `{c}` {texts.schema[c].dataType.simpleString()}" for c in keep) + ", decoded binary" * decoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary(shared.value))
        for batch in batches:
            for part in text_groups(batch):
                ids = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                again = [pa.array(decode_ids(encoder.vocabulary, ids), pa.binary())] if decoded else []
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), *part.columns[2:], *again], names=[id_col, "token_ids", *keep, *["decoded"] * decoded])

    return rows.mapInArrow(run, f"`{id_col}` {texts.schema[id_col].dataType.simpleString()}, token_ids binary{more}")


def decode(encoded: DataFrame, ranks_file: bytes, id_col: str = "doc_id", ids_col: str = "token_ids", keep: tuple[str, ...] = ()) -> DataFrame:
    """Bytes of every row's token ids: ``id_col``, ``decoded`` (binary) and the columns in ``keep``.

    Null ids give empty bytes; an id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks_file)
    rows = encoded.select(encoded[id_col].alias("id"), encoded[ids_col].alias("ids"), *[encoded[c] for c in keep])
    more = "".join(f", `{c}` {encoded.schema[c].dataType.simpleString()}" for c in keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_groups(batch):
                texts = decode_ids(vocabulary(shared.value), part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.binary()), *part.columns[2:]], names=[id_col, "decoded", *keep])

    return rows.mapInArrow(run, f"`{id_col}` {encoded.schema[id_col].dataType.simpleString()}, decoded binary{more}")
