"""Remove passages that occur more than once anywhere in a corpus.

A byte goes if a string of ``LENGTH`` bytes around it also starts elsewhere,
in the same text or another. Every such string has an anchor: the first
32-byte gram with the least hash in it. Strings with the same anchor lie
side by side and form a segment, and equal strings have equal anchors, so
each task needs only the segments around its own anchors.

First, segments are compared whole. What is left goes to an index of suffix
arrays that grows by batches: the suffixes of a new batch are sorted,
merge-scanned against every level of the index, and become a level, which
merges with levels of its size. Suffixes stand in the order of their first
``LENGTH`` bytes' fingerprint, as only matches of that length count.

A common line can be the anchor of a segment in very many texts. The strings
of such segments are dealt out by their own fingerprints instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourfold.llm import blocks
from fourfold.llm.jaccard import fragment, home, packets, ragged
from fourfold.sources.sinks import materialize, work_dir

LENGTH = 200
GRAM = 32
#: Bytes of text for each part of the anchors.
PART_BYTES = 16 << 20
LEAST_PARTS = 64
#: Bytes of segments with one anchor that may go to one task.
ANCHOR_BYTES = 4 << 20
#: Marks an anchor with more.
COMMON = 1 << 32
PACKET = "part int, runs binary, sizes binary, grams binary, ranks binary"
#: A segment's start and number of strings are kept in one integer.
WIDTH = 1 << 16


def unpack(table: pa.Table, width: int, kind: type) -> tuple[np.ndarray, ...]:
    read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    return read("runs", np.int64).reshape(-1, width), read("sizes", np.int32).astype(np.int64), read("grams", kind), read("ranks", np.int32)


def segments(block: blocks.Block, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor.

    Returns each run's text, first string and number of strings, with hashes
    of its anchor and of all its bytes. Positions are those in the block.
    """
    data, offsets = block.data, block.offsets
    size = np.diff(offsets)
    long = np.flatnonzero(size >= length)
    none = np.zeros(0, np.int64)
    if not len(long):
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums = blocks.running_hash(data)
    grams = len(data) - GRAM + 1
    start = np.arange(grams)
    order = sums[GRAM:] - sums[:-GRAM]
    order *= blocks.powers(blocks.ODD_INVERSE, grams)
    order = (blocks.mix(order) & np.uint64(0xFFFFFFFF00000000)) | start.astype(np.uint64)
    wide = length - GRAM + 1
    rows = np.full(-(-grams // wide) * wide + wide, np.iinfo(np.uint64).max)
    rows[:grams] = order
    rows = rows.reshape(-1, wide)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.ascontiguousarray(np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1]).ravel()
    strings = ragged(offsets[long], size[long] - length + 1)
    anchor = (np.minimum(back[strings], ahead[strings + wide - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(long, size[long] - length + 1)
    cuts = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    first, many = strings[cuts], np.diff(np.append(cuts, len(strings)))
    at = anchor[cuts]
    # Anchors have the least hashes, so these are mixed again before they deal out work.
    return owner[cuts], first, many, blocks.mix(blocks.span_hash(sums, at, at + GRAM) ^ np.uint64(GRAM)), blocks.span_hash(sums, first, first + many + length - 1)


def cut_segments(length: int, parts: int):
    """Send each segment's hashes to the part of its anchor.

    Of equal segments in a batch only one is sent there; the others, known
    to be repeated, go home at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for block in blocks.text_blocks(batch.column(1)):
                text, first, many, anchor, whole = segments(block, length)
                if not len(text):
                    continue
                runs = np.column_stack([ids[block.first + text], (first - block.offsets[text]) * WIDTH + many, np.zeros(len(text), np.int64)])
                _, one, copies = np.unique(whole, return_index=True, return_counts=True)
                sent = np.zeros(len(text), bool)
                sent[one] = True
                runs[one[copies > 1], 2] = 1
                order = np.argsort(~sent, kind="stable")
                count = int(sent.sum())
                runs = runs[order]
                runs[count:, 2] = 1
                part = np.concatenate([fragment(anchor[order][:count], parts), home(runs[count:, 0], parts)])
                yield packets(part, runs, (np.arange(len(runs)) < count).astype(np.int64), whole[order][:count], anchor[order][:count] & np.uint64(0x7FFFFFFF))

    return run


def repeated_segments(length: int, parts: int, most: int):
    """Among segments with one anchor, tell those repeated whole from those that need their text.

    Both go home, with their anchor, marked if its segments have over ``most``
    bytes; segments with an anchor of their own are dropped.
    """

    def run(table: pa.Table) -> pa.Table:
        runs, sizes, whole, anchor = unpack(table, 3, np.uint64)
        sent = runs[sizes > 0]
        order = np.lexsort((whole, anchor))
        new_anchor = np.diff(anchor[order], prepend=-1) != 0
        new_whole = new_anchor | (np.diff(whole[order], prepend=np.uint64(0)) != 0)
        count = lambda new: np.repeat(np.diff(np.append(np.flatnonzero(new), len(new))), np.diff(np.append(np.flatnonzero(new), len(new))))
        again = (count(new_whole) > 1) | (sent[order, 2] > 0)
        groups = np.flatnonzero(new_anchor)
        kinds = np.add.reduceat(new_whole.astype(np.int64), groups) if len(groups) else groups
        near = np.repeat(kinds > 1, np.diff(np.append(groups, len(order))))
        held = np.where(new_whole, sent[order, 1] % WIDTH + length - 1, 0)
        held = np.add.reduceat(held, groups) if len(groups) else groups
        name = anchor[order] + np.repeat(np.where(held > most, COMMON, 0), np.diff(np.append(groups, len(order))))
        state = np.where(again, -1, name)
        keep = again | near
        done = runs[sizes == 0]
        found = np.concatenate([
            np.column_stack([sent[order][keep, :2], state[keep]]),
            np.column_stack([done[:, :2], np.full(len(done), -1)]),
        ])
        # One segment of each repeated kind still stands for the others in the index.
        lead = sent[order][again & near & new_whole]
        found = np.concatenate([found, np.column_stack([lead[:, :2], name[again & near & new_whole]])]) if len(lead) else found
        return pa.Table.from_batches([packets(home(found[:, 0], parts), found, np.zeros(len(found), np.int64), np.zeros(0, np.uint64))])

    return run


def gather(table: pa.Table) -> pa.Table:
    """One row for each text with all its segments."""
    runs, *_ = unpack(table, 3, np.uint64)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    cuts = np.flatnonzero(np.diff(runs[:, 0], prepend=runs[:1, 0] - 1) != 0)
    ends = np.append(cuts[1:], len(runs))
    return pa.table({"id": runs[cuts, 0], "segments": pa.array([np.ascontiguousarray(runs[a:b, 1:]).tobytes() for a, b in zip(cuts.tolist(), ends.tolist())], pa.binary())})


def send_texts(length: int, parts: int):
    """Send the bytes of segments that need it to the part of their anchor, or deal out their strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts, held = [], [], 0
            for text, own, listed in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                for place, anchor in np.frombuffer(listed, np.int64).reshape(-1, 2).tolist():
                    if anchor >= 0:
                        first, many = divmod(place, WIDTH)
                        texts.append(data[first : first + many + length - 1])
                        runs.append((own, place, anchor))
                        held += len(texts[-1])
                if held > 2 * blocks.BLOCK_BYTES:
                    yield from text_packets(runs, texts, length, parts)
                    runs, texts, held = [], [], 0
            if runs:
                yield from text_packets(runs, texts, length, parts)

    return run


def text_packets(runs: list, texts: list[bytes], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    table = np.array(runs, np.int64)
    common = table[:, 2] >= COMMON
    for kind, make in ((common, string_packets), (~common, byte_packets)):
        if kind.any():
            own = [texts[k] for k in np.flatnonzero(kind).tolist()]
            yield make(table[kind], np.fromiter(map(len, own), np.int64, len(own)), np.frombuffer(b"".join(own), np.uint8), length, parts)


def byte_packets(runs: np.ndarray, sizes: np.ndarray, data: np.ndarray, length: int, parts: int) -> pa.RecordBatch:
    return packets(home(runs[:, 2], parts), runs, sizes, data)


def string_packets(runs: np.ndarray, sizes: np.ndarray, data: np.ndarray, length: int, parts: int) -> pa.RecordBatch:
    """Deal strings out by fingerprint, to parts that follow those of the anchors.

    Of equal strings only one is sent there; all of them, known to be
    repeated, go to the part of their text.
    """
    many = runs[:, 1] % WIDTH
    start = ragged(np.cumsum(sizes) - sizes, many)
    prints = blocks.span_hash(blocks.running_hash(data), start, start + length)
    place, owner = ragged(np.zeros(len(many), np.int64), many), np.repeat(np.arange(len(many)), many)
    _, one, code, copies = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
    again = np.flatnonzero(copies[code] > 1)
    string = np.concatenate([one, again])
    known = np.repeat([0, 1], [len(one), len(again)])
    part = parts + np.concatenate([fragment(prints[one], parts), home(runs[owner[again], 0], parts)])
    order = np.lexsort((string, known, part))
    string, known, part = string[order], known[order], part[order]
    new = (np.diff(part, prepend=-1) != 0) | (np.diff(known, prepend=-1) != 0) | (np.diff(owner[string], prepend=-1) != 0)
    cuts = np.flatnonzero(new)
    return packets(part[cuts], np.column_stack([runs[owner[string[cuts]], :2], known[cuts]]), np.diff(np.append(cuts, len(string))), prints[string], place[string])


class SuffixIndex:
    """Suffix arrays in levels, each at least twice as large as the next.

    ``add`` takes the sorted suffixes of a batch and tells which suffixes,
    new or old, now have a match.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, names: np.ndarray) -> np.ndarray:
        """Names of all suffixes found to have a match by this batch."""
        order = np.argsort(keys, kind="stable")
        keys, names = keys[order], names[order]
        same = keys[1:] == keys[:-1]
        found = [names[1:][same], names[:-1][same]]
        single = np.concatenate([[True], ~same]) if len(keys) else np.zeros(0, bool)
        keys, names = keys[single], names[single]
        for old, owner in self.levels:
            at = np.minimum(np.searchsorted(old, keys), len(old) - 1)
            hit = old[at] == keys
            found += [names[hit], owner[at[hit]]]
            keys, names = keys[~hit], names[~hit]
        while self.levels and len(self.levels[-1][0]) < 2 * len(keys):
            old, owner = self.levels.pop()
            keys, names = np.concatenate([old, keys]), np.concatenate([owner, names])
            order = np.argsort(keys, kind="stable")
            keys, names = keys[order], names[order]
        if len(keys):
            self.levels.append((keys, names))
        return np.concatenate(found)


def match_strings(table: pa.Table, parts: int) -> pa.Table:
    """Find the strings that occur again among those dealt out by fingerprint."""
    runs, sizes, prints, place = unpack(table, 3, np.uint64)
    owner = np.repeat(np.arange(len(runs)), sizes)
    known = runs[owner, 2] == 1
    hit = np.union1d(np.flatnonzero(known), SuffixIndex().add(prints[~known], np.flatnonzero(~known)))
    own = runs[owner[hit]]
    spans = np.column_stack([own[:, 0], (own[:, 1] // WIDTH + place[hit]) * WIDTH + 1, np.full(len(hit), -1)])
    return pa.Table.from_batches([packets(home(spans[:, 0], parts), spans, np.zeros(len(spans), np.int64), np.zeros(0, np.uint64))])


def match_suffixes(length: int, parts: int):
    """In a part, find all strings that occur again, batch by batch."""

    def run(table: pa.Table) -> pa.Table:
        if table.column("part")[0].as_py() >= parts:
            return match_strings(table, parts)
        index, found, base = SuffixIndex(), [], 0
        every, counts = [np.zeros((0, 3), np.int64)], [np.zeros(0, np.int64)]
        for row in range(table.num_rows):
            runs, sizes, data, _ = unpack(table.slice(row, 1), 3, np.uint8)
            sums = blocks.running_hash(data)
            many = runs[:, 1] % WIDTH
            start = ragged(np.cumsum(sizes) - sizes, many)
            found.append(index.add(blocks.span_hash(sums, start, start + length), base + np.arange(len(start))))
            base += len(start)
            every.append(runs)
            counts.append(many)
        runs, many = np.concatenate(every), np.concatenate(counts)
        hit = np.zeros(base + 1, bool)
        hit[np.concatenate([np.zeros(0, np.int64), *found])] = True
        names = np.flatnonzero(hit)
        ends = np.cumsum(many)
        owner = np.searchsorted(ends, names, "right")
        cuts = np.flatnonzero((np.diff(names, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
        size = np.diff(np.append(cuts, len(names)))
        own = owner[cuts]
        first = runs[own, 1] // WIDTH + names[cuts] - (ends - many)[own]
        spans = np.column_stack([runs[own, 0], first * WIDTH + size, np.full(len(own), -1)])
        return pa.Table.from_batches([packets(home(spans[:, 0], parts), spans, np.zeros(len(spans), np.int64), np.zeros(0, np.uint64))])

    return run


def removed_runs(listed: bytes | None, length: int) -> list[tuple[int, int]]:
    """Byte runs that repeated strings cover, in order and apart from each other."""
    if not listed:
        return []
    places = np.frombuffer(listed, np.int64).reshape(-1, 2)
    places = np.sort(places[places[:, 1] < 0, 0])
    start, end = places // WIDTH, places // WIDTH + places % WIDTH + length - 1
    if not len(start):
        return []
    end = np.maximum.accumulate(end)
    new = np.concatenate([[True], start[1:] > end[:-1]])
    return list(zip(start[new].tolist(), end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)].tolist()))


def remove_repeats(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """Cut every repeated passage out of every text.

    Returns ``id_col`` (long), ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept`` (binary: the other bytes, end to
    end). Texts count as UTF-8 bytes; a passage may begin or end inside a
    character. Null and empty texts and those shorter than ``length`` lose
    nothing. All copies of a passage go, the first too. Ids must be distinct
    integers; rows without one are left out, and a row that is there twice
    repeats itself. Segments with one anchor and over ``anchor_bytes`` in all
    are spread over tasks. Further input columns are ignored.
    """
    spark = texts.sparkSession
    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("id is not null")
    parts = max(LEAST_PARTS, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES))
    listed = "id long, segments binary"
    told = rows.mapInArrow(cut_segments(length, parts), PACKET).groupBy("part").applyInArrow(repeated_segments(length, parts, anchor_bytes), PACKET)
    told = materialize(told.groupBy("part").applyInArrow(gather, listed), work_dir(spark, "segments"))
    sent = rows.join(told, "id").select("text", "id", "segments").mapInArrow(send_texts(length, parts), PACKET)
    matched = sent.groupBy("part").applyInArrow(match_suffixes(length, parts), PACKET).groupBy("part").applyInArrow(gather, listed)
    every = told.union(matched).groupBy("id").agg(F.array_join(F.transform(F.collect_list("segments"), F.hex), "").alias("segments"))
    found = rows.join(every.select("id", F.unhex("segments").alias("segments")), "id", "left").select("id", "text", "segments")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                out = []
                for own, text, segments_ in zip(*(c.to_pylist() for c in batch.slice(first, 500).columns)):
                    data, runs = text.encode(), removed_runs(segments_, length)
                    edges = [0, *(x for run in runs for x in run), len(data)]
                    out.append((own, len(data), sum(b - a for a, b in runs), len(runs), b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(),) * 4 + (pa.binary(),))], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return found.mapInArrow(run, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")
