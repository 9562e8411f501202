"""Similarity join of texts on their word n-grams, cut by n-gram.

The space of n-gram hashes is cut into fragments. Each fragment sees only
its own part of every text: it finds which n-grams occur elsewhere, and how
many a pair of texts share; partial counts are summed per pair. Texts too
unlike all others leave early, texts with equal n-grams are joined once, and
pairs inside a group already known to hang together are not compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourfold.llm import blocks
from fourfold.llm.components import components
from fourfold.sources.sinks import materialize, work_dir

WORDS = 5
PERCENT = 75
#: Bytes of text, and n-grams of likely copies, for each fragment.
FRAGMENT_BYTES = 8 << 20
FRAGMENT_GRAMS = 2 << 20
LEAST_FRAGMENTS = 16
#: Texts in which common n-grams are looked for, and how many of them such an n-gram is in.
SAMPLED_TEXTS = 4000
COMMON_PERCENT = 1
#: Rows with one signature are dealt out into as many parts.
SALTS = 64
#: Bytes of text whose n-grams are packed at a time.
PACKED_BYTES = 4 << 20
#: Texts with one n-gram that a task compares with as many others.
GROUP_TEXTS = 2048
PACKET = "part int, runs binary, sizes binary, grams binary, ranks binary"


def ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each run, end to end."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def packets(part: np.ndarray, runs: np.ndarray, sizes: np.ndarray, grams: np.ndarray, ranks: np.ndarray | None = None) -> pa.RecordBatch:
    """Pack runs of n-grams into one row for each part.

    ``runs`` has a row of integers for each run, ``sizes`` the number of its
    n-grams; ``grams`` and ``ranks`` hold them end to end.
    """
    order = np.argsort(part, kind="stable")
    starts = np.cumsum(sizes) - sizes
    take = ragged(starts[order], sizes[order])
    part, runs, sizes, grams = part[order], runs[order], sizes[order], grams[take]
    ranks = np.zeros(0, np.int32) if ranks is None else ranks[take].astype(np.int32)
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(cuts[1:], len(part))
    at = np.concatenate([[0], np.cumsum(sizes)])
    rows = list(zip(cuts.tolist(), ends.tolist()))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(part[cuts].astype(np.int32)),
            pa.array([np.ascontiguousarray(runs[a:b], np.int64).tobytes() for a, b in rows], pa.binary()),
            pa.array([sizes[a:b].astype(np.int32).tobytes() for a, b in rows], pa.binary()),
            pa.array([grams[at[a] : at[b]].tobytes() for a, b in rows], pa.binary()),
            pa.array([ranks[at[a] : at[b]].tobytes() for a, b in rows], pa.binary()),
        ],
        names=["part", "runs", "sizes", "grams", "ranks"],
    )


def unpack(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs, sizes, n-grams and ranks of all packets in a table."""
    read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    return read("runs", np.int64).reshape(-1, width), read("sizes", np.int32).astype(np.int64), read("grams", np.uint64), read("ranks", np.int32)


def home(ids: np.ndarray, parts: int) -> np.ndarray:
    """The part in which a text's own rows meet."""
    return (blocks.mix(ids.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)


def fragment(grams: np.ndarray, parts: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def by_fragment(ids: np.ndarray, extra: np.ndarray, sizes: np.ndarray, grams: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each text's sorted n-grams into runs of one fragment: part, attributes and size."""
    owner = np.repeat(np.arange(len(ids)), sizes)
    part = fragment(grams, parts)
    cuts = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
    return part[cuts], np.column_stack([ids, extra])[owner[cuts]], np.diff(np.append(cuts, len(grams)))


def grams_of(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams, A-Z taken as a-z."""
    for block in blocks.text_blocks(column):
        found = blocks.find_words(block)
        hashes = blocks.span_hash(blocks.running_hash(block.data, blocks.FOLDED_CODE), found.start, found.end)
        grams, bounds = blocks.shingles(hashes, found.bounds, words)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = np.sort(grams[a:b])
            yield own[np.diff(own, prepend=own[:1] + np.uint64(1)) != 0]


class Common(NamedTuple):
    """N-grams of many texts, ascending, and about how many texts have each."""

    grams: np.ndarray
    texts: np.ndarray


def common_grams(rows: DataFrame, words: int) -> Common:
    """Find the n-grams that many texts have, in a sample of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, texts = np.unique(np.concatenate([np.zeros(0, np.uint64), *grams_of(batch.column(0), words)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(texts)], names=["gram", "texts"])

    total = rows.count()
    share = min(1.0, SAMPLED_TEXTS / max(total, 1))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("text")
    least = max(2, int(min(total, SAMPLED_TEXTS) * COMMON_PERCENT / 100))
    found = sample.mapInArrow(run, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least).collect()
    grams = np.array([r["gram"] for r in found], np.int64).view(np.uint64)
    texts = np.minimum(np.array([r["texts"] for r in found], np.float64) / share, (1 << 31) - 1).astype(np.int32)
    order = np.argsort(grams)
    return Common(grams[order], texts[order])


def cut_texts(words: int, parts: int, common: Common) -> Callable:
    """Send each text's n-grams to their fragments, and its size to its home.

    Common n-grams are known to occur elsewhere. They go home at once, so
    that no fragment has to hold every text with one of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks.text_groups(whole, PACKED_BYTES)):
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            own = list(grams_of(batch.column(1), words))
            total = np.fromiter(map(len, own), np.int64, len(own))
            grams = np.concatenate([np.zeros(0, np.uint64), *own])
            place = np.minimum(np.searchsorted(common.grams, grams), len(common.grams) - 1)
            known = common.grams[place] == grams if len(common.grams) else np.zeros(len(grams), bool)
            shared = blocks.count_per_text(known, np.concatenate([[0], np.cumsum(total)]))
            some = shared > 0
            if some.any():
                yield packets(home(ids[some], parts), np.column_stack([ids, total])[some], shared[some], grams[known], common.texts[place[known]])
            sizes, grams = total - shared, grams[~known]
            part, runs, counts = by_fragment(ids, total, sizes, grams, parts)
            yield packets(
                np.concatenate([part, home(ids, parts)]),
                np.concatenate([runs, np.column_stack([ids, total])]),
                np.concatenate([counts, np.zeros(len(ids), np.int64)]),
                grams,
            )

    return run


def shared_grams(parts: int) -> Callable:
    """In a fragment, keep n-grams of several texts and send them home, with how many texts have each.

    Packets that have these numbers already are at home and stay as they are.
    """

    def run(table: pa.Table) -> pa.Table:
        done = pc.greater(pc.binary_length(table.column("ranks")), 0)
        at_home = table.filter(done)
        runs, sizes, grams, _ = unpack(table.filter(pc.invert(done)), 2)
        order = np.argsort(grams)
        held = grams[order]
        first = np.flatnonzero(np.diff(held, prepend=held[:1] + np.uint64(1)) != 0)
        texts = np.empty(len(grams), np.int32)
        texts[order] = np.repeat(np.diff(np.append(first, len(held))), np.diff(np.append(first, len(held))))
        keep = texts > 1
        left = blocks.count_per_text(keep, np.concatenate([[0], np.cumsum(sizes)]))
        stay = (left > 0) | (sizes == 0)
        sent = packets(home(runs[stay, 0], parts), runs[stay], left[stay], grams[keep], texts[keep])
        return pa.concat_tables([pa.Table.from_batches([sent]), at_home.select(sent.schema.names).cast(sent.schema)])

    return run


def likely_copies(percent: int) -> Callable:
    """Put each text together again; keep the n-grams of those that share enough of them.

    N-grams come rarest first. Texts whose n-grams all occur elsewhere get a
    signature of them, others their id.
    """

    def run(table: pa.Table) -> pa.Table:
        runs, sizes, grams, ranks = unpack(table, 2)
        order = np.argsort(runs[:, 0], kind="stable")
        take = ragged((np.cumsum(sizes) - sizes)[order], sizes[order])
        runs, sizes, grams, ranks = runs[order], sizes[order], grams[take], ranks[take]
        first = np.flatnonzero(np.diff(runs[:, 0], prepend=runs[:1, 0] - 1) != 0)
        held = np.concatenate([[0], np.cumsum(sizes)])
        start, end = held[first], held[np.append(first[1:], len(runs))]
        signatures, kept = [], []
        for text, total, a, b in zip(*(x.tolist() for x in (runs[first, 0], runs[first, 1], start, end))):
            if not total or 100 * (b - a) < percent * total:
                signatures.append(None)
                kept.append(None)
                continue
            own, at = np.unique(grams[a:b], return_index=True)
            own = own[np.argsort(ranks[a:b][at], kind="stable")]
            signatures.append(hashlib.blake2b(np.sort(own).tobytes(), digest_size=16).hexdigest() if len(own) == total else str(text))
            kept.append(own.tobytes())
        return pa.table({"id": runs[first, 0], "n": runs[first, 1], "signature": pa.array(signatures, pa.string()), "grams": pa.array(kept, pa.binary())})

    return run


def read_texts(batch: pa.RecordBatch) -> tuple[list[np.ndarray], ...]:
    own = [np.frombuffer(g, np.uint64) for g in batch.column("grams").to_pylist()]
    return own, *(batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("id", "n", "component"))


def cut_prefixes(percent: int, parts: int) -> Callable:
    """Send each text's rarest n-grams to their fragments, each with how many are left from it on.

    Two similar texts share one of the first n - ceil(n * percent / 100) + 1
    in any common order; those found nowhere else come first and are gone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, ids, n, component = read_texts(batch)
            shared = np.fromiter(map(len, own), np.int64, len(own))
            first = n + (-percent * n // 100) + 1 - (n - shared)
            orders = [np.argsort(g[:k]) for g, k in zip(own, first.tolist())]
            sizes, grams = np.fromiter(map(len, orders), np.int64, len(orders)), np.concatenate([np.zeros(0, np.uint64), *(g[o] for g, o in zip(own, orders))])
            left = np.repeat(shared, sizes) - np.concatenate([np.zeros(0, np.int64), *orders])
            part, runs, counts = by_fragment(ids, np.column_stack([n, shared, component]), sizes, grams, parts)
            yield packets(part, runs, counts, grams, left)

    return run


def partner_lists(texts: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> pa.Table:
    """One row for each text with its partners; a pair is x * len(texts) + y."""
    x, y = pairs // max(len(texts), 1), pairs % max(len(texts), 1)
    first = np.flatnonzero(np.diff(x, prepend=-1) != 0)
    offsets = pa.array(np.append(first, len(x)).astype(np.int32))
    return pa.table({
        "id": texts[x[first]],
        "partners": pa.ListArray.from_arrays(offsets, pa.array(texts[y])),
        "sizes": pa.ListArray.from_arrays(offsets, pa.array(n[y])),
    })


def typical_partners(percent: int) -> Callable:
    """In a fragment, pair each rare n-gram's texts with the one that shares most of its n-grams elsewhere.

    Pairs whose sizes rule them out are left out.
    """

    def run(table: pa.Table) -> pa.Table:
        runs, sizes, grams, _ = unpack(table, 4)
        texts, at = np.unique(runs[:, 0], return_index=True)
        n, shared = runs[at, 1], runs[at, 2]
        owner = np.searchsorted(texts, np.repeat(runs[:, 0], sizes))
        best = np.empty(len(texts), np.int64)
        best[np.lexsort((texts, -shared / np.maximum(n, 1)))] = np.arange(len(texts))
        order = np.lexsort((best[owner], grams))
        held, x = grams[order], owner[order]
        start = np.flatnonzero(np.diff(held, prepend=held[:1] + np.uint64(1)) != 0)
        y = np.repeat(x[start], np.diff(np.append(start, len(held))))
        least = np.minimum(shared[x], shared[y])
        ok = (100 * least >= percent * (n[x] + n[y] - least)) & (x != y)
        return partner_lists(texts, n, np.unique(x[ok] * len(texts) + y[ok]))

    return run


def deal_groups(percent: int) -> Callable:
    """In a fragment, lay out the texts of each rare n-gram for comparison.

    From the first n-gram that two texts have in common, both must have
    enough n-grams left to be similar. So each text has a reach there, the
    largest size of a partner, and n-grams none of whose texts reach another
    are done. Large groups are cut into blocks, and every two blocks that may
    hold a pair go to a task of their own. Texts of the most common component
    are compared only with others.
    """

    def run(table: pa.Table) -> pa.Table:
        runs, sizes, grams, left = unpack(table, 4)
        here = table.column("part")[0].as_py()
        owner = np.repeat(np.arange(len(runs)), sizes)
        order = np.lexsort((runs[owner, 1], grams))
        held, owner = grams[order], owner[order]
        ids, n, component = runs[owner, 0], runs[owner, 1], runs[owner, 3]
        reach = (100 + percent) * left[order].astype(np.int64) // percent - n
        start = np.flatnonzero(np.diff(held, prepend=held[:1] + np.uint64(1)) != 0)
        size = np.diff(np.append(start, len(held)))
        met = np.zeros(len(held), bool)
        met[:-1] = (held[1:] == held[:-1]) & (n[1:] <= reach[:-1])
        if len(start):
            open_ = np.logical_or.reduceat(met, start) & (np.minimum.reduceat(component, start) != np.maximum.reduceat(component, start))
            start, size = start[open_], size[open_]
        members, parts, marks, unit = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0

        def send(x: np.ndarray, y: np.ndarray, inside: bool, part: int) -> None:
            nonlocal unit
            members.extend((x, y))
            parts.append(np.full(len(x) + len(y), part))
            marks.append(4 * unit + np.repeat([2 if inside else 0, 1], [len(x), len(y)]))
            unit += 1

        for a, k in zip(start.tolist(), size.tolist()):
            own = np.arange(a, a + k)
            _, code, many = np.unique(component[a : a + k], return_inverse=True, return_counts=True)
            common = code == many.argmax()
            if k <= GROUP_TEXTS:
                send(own[~common], own[common], True, here)
                continue
            cut = lambda texts: [texts[c : c + GROUP_TEXTS] for c in range(0, len(texts), GROUP_TEXTS)]
            others = cut(own[~common])
            every = others + cut(own[common])
            small, far = [n[x].min() for x in every], [reach[x].max() for x in every]
            for i, x in enumerate(others):
                for j in range(i, len(every)):
                    if small[j] <= far[i] and small[i] <= far[j]:
                        place = blocks.mix(held[a : a + 1] + np.uint64(i << 32 | j))[0]
                        send(x, every[j] if j > i else own[:0], j == i, int(place) & 0x3FFFFFFF | 0x40000000)
        at = np.concatenate(members)
        rows = np.column_stack([ids[at], n[at], reach[at], component[at], np.concatenate(marks)])
        return pa.Table.from_batches([packets(np.concatenate(parts), rows, np.zeros(len(rows), np.int64), np.zeros(0, np.uint64))])

    return run


def reached_partners(table: pa.Table) -> pa.Table:
    """Name the pairs of texts of different components that reach each other; see ``deal_groups``."""
    found, held = [np.zeros(0, np.int64)], 0
    runs = [np.frombuffer(r, np.int64).reshape(-1, 5) for r in table.column("runs").to_pylist()]
    texts, at = np.unique(np.concatenate([r[:, 0] for r in runs]), return_index=True)
    sizes = np.concatenate([r[:, 1] for r in runs])[at]
    for packet in runs:
        index = np.searchsorted(texts, packet[:, 0])
        _, n, reach, component, mark = packet.T
        cuts = np.flatnonzero(np.diff(mark >> 2, prepend=-1) != 0)
        for a, b in zip(cuts.tolist(), np.append(cuts[1:], len(packet)).tolist()):
            side = mark[a:b] & 3
            y = a + np.flatnonzero(side != 0)
            every = a + np.flatnonzero(side != 1)
            for x in (every[c : c + 256, None] for c in range(0, len(every), 256)):
                i, j = np.nonzero((n[y] <= reach[x]) & (n[x] <= reach[y]) & (component[x] != component[y]))
                one, two = index[x[i, 0]], index[y[j]]
                found.append(np.minimum(one, two) * len(texts) + np.maximum(one, two))
                held += len(i)
            if held > 1 << 22 or len(found) > 4096:
                found, held = [np.unique(np.concatenate(found))], 0
    return partner_lists(texts, sizes, np.unique(np.concatenate(found)))


def cut_pairs(parts: int) -> Callable:
    """Send each text's n-grams to their fragments, its partners with them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, ids, n, _ = read_texts(batch)
            own = [np.sort(g) for g in own]
            sizes, grams = np.fromiter(map(len, own), np.int64, len(own)), np.concatenate([np.zeros(0, np.uint64), *own])
            index = np.arange(len(ids))
            part, runs, counts = by_fragment(ids, np.column_stack([np.full(len(ids), -1), index]), sizes, grams, parts)
            partners = []
            for found, lengths in zip(batch.column("partners").to_pylist(), batch.column("sizes").to_pylist()):
                listed = np.array([sum(found or [], []), sum(lengths or [], [])], np.int64)
                partners.append(np.unique(listed.T, axis=0))
            many = np.fromiter(map(len, partners), np.int64, len(partners))
            listed = np.concatenate([np.zeros((0, 2), np.int64), *partners])
            row = runs[:, 2]
            take = ragged((np.cumsum(many) - many)[row], many[row])
            again = np.repeat(np.arange(len(row)), many[row])
            pairs = np.column_stack([ids[row[again]], n[row[again]] + listed[take, 1], listed[take, 0]])
            yield packets(
                np.concatenate([part, part[again]]),
                np.concatenate([np.column_stack([runs[:, 0], np.full(len(runs), -1), runs[:, 0]]), pairs]),
                np.concatenate([counts, np.zeros(len(pairs), np.int64)]),
                grams,
            )

    return run


def partial_overlaps(parts: int) -> Callable:
    """In a fragment, count the n-grams that each text shares with its partners."""

    def run(table: pa.Table) -> pa.Table:
        runs, sizes, grams, _ = unpack(table, 3)
        starts = np.cumsum(sizes) - sizes
        texts = np.flatnonzero(runs[:, 1] < 0)
        texts = texts[np.argsort(runs[texts, 0])]
        ids = runs[texts, 0]
        pairs = runs[runs[:, 1] >= 0]
        pairs = pairs[np.lexsort((pairs[:, 2], pairs[:, 0]))]
        values, code = np.unique(grams, return_inverse=True)
        mark = np.zeros(len(values), bool)
        other = np.searchsorted(ids, pairs[:, 2])
        there = ids[np.minimum(other, len(ids) - 1)] == pairs[:, 2] if len(ids) else np.zeros(len(pairs), bool)
        pairs, other = pairs[there], texts[other[there]]
        count = np.zeros(len(pairs), np.int64)
        first = np.flatnonzero(np.diff(pairs[:, 0], prepend=pairs[:1, 0] - 1) != 0)
        for a, b in zip(first.tolist(), np.append(first[1:], len(pairs)).tolist()):
            mine = texts[np.searchsorted(ids, pairs[a, 0])]
            own = code[starts[mine] : starts[mine] + sizes[mine]]
            mark[own] = True
            for c in range(a, b, 4096):
                theirs = other[c : min(b, c + 4096)]
                count[c : c + len(theirs)] = np.add.reduceat(mark[code[ragged(starts[theirs], sizes[theirs])]], np.cumsum(sizes[theirs]) - sizes[theirs], dtype=np.int64)
            mark[own] = False
        some = count > 0
        pairs = np.column_stack([pairs, count])[some]
        return pa.Table.from_batches([packets(home(pairs[:, 0], parts), pairs, np.zeros(len(pairs), np.int64), np.zeros(0, np.uint64))])

    return run


def sum_overlaps(percent: int) -> Callable:
    """Add up each pair's partial counts and keep the similar pairs."""

    def run(table: pa.Table) -> pa.Table:
        runs, *_ = unpack(table, 4)
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        first = np.flatnonzero((np.diff(runs[:, 0], prepend=-1) != 0) | (np.diff(runs[:, 2], prepend=-1) != 0))
        common = np.add.reduceat(runs[:, 3], first) if len(first) else first
        pairs = runs[first]
        near = 100 * common >= percent * (pairs[:, 1] - common)
        return pa.table({"a": pairs[near, 0], "b": pairs[near, 2]})

    return run


def links_between(texts: DataFrame, percent: int, parts: int, every: bool) -> DataFrame:
    """Similar pairs among typical partners or, with ``every``, all pairs between components."""
    heads = texts.mapInArrow(cut_prefixes(percent, parts), PACKET)
    listed = "id long, partners array<long>, sizes array<long>"
    if every:
        partners = heads.groupBy("part").applyInArrow(deal_groups(percent), PACKET).groupBy("part").applyInArrow(reached_partners, listed)
    else:
        partners = heads.groupBy("part").applyInArrow(typical_partners(percent), listed)
    partners = partners.groupBy("id").agg(F.collect_list("partners").alias("partners"), F.collect_list("sizes").alias("sizes"))
    cut = texts.join(partners, "id", "left").mapInArrow(cut_pairs(parts), PACKET)
    counted = cut.groupBy("part").applyInArrow(partial_overlaps(parts), PACKET)
    return counted.groupBy("part").applyInArrow(sum_overlaps(percent), "a long, b long")


def equal_texts(likely: DataFrame) -> DataFrame:
    """The smallest id (``first``) of each signature that several texts have, for each salt among them.

    However many texts are equal, no join or task sees more than a part of
    them: what is joined on the signature alone is one row for each salt.
    """
    salted = likely.groupBy("signature", "salt").agg(F.min("id").alias("first"), F.count("*").alias("texts"))
    whole = salted.groupBy("signature").agg(F.min("first").alias("first"), F.sum("texts").alias("texts")).where("texts > 1")
    return salted.select("signature", "salt").join(whole.select("signature", "first"), "signature")


def similar_texts(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group texts whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns ``id_col`` (long), ``n_shingles`` (size of the set) and
    ``component_id`` (smallest id reachable by links, itself included) for
    every row. Ids must be distinct integers; rows without one are left out,
    and a repeated row counts once. A text with fewer than
    ``words`` words has all of them as its one n-gram; null, empty and blank
    texts have none and are linked with nothing. Further input columns are
    ignored.

    The search is exact: after a first round of comparisons with the most
    typical texts, every pair of texts in different groups that may still be
    similar is compared.
    """
    spark = texts.sparkSession
    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_FRAGMENTS, -(-size // FRAGMENT_BYTES))
    known = (
        rows.mapInArrow(cut_texts(words, parts, common_grams(rows, words)), PACKET)
        .groupBy("part").applyInArrow(shared_grams(parts), PACKET)
        .groupBy("part").applyInArrow(likely_copies(percent), "id long, n long, signature string, grams binary")
    )
    known = materialize(known, work_dir(spark, "grams"))
    likely = known.where("grams is not null").withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    copies = materialize(equal_texts(likely), work_dir(spark, "same"))
    again = likely.join(copies, ["signature", "salt"]).where("id != first").select("id")
    distinct = likely.join(again, "id", "left_anti").select("id", "n", "grams")
    total = distinct.agg(F.sum(F.octet_length("grams"))).first()[0] or 0
    parts = max(1, -(-total // (8 * FRAGMENT_GRAMS)))
    links = materialize(links_between(distinct.withColumn("component", F.col("id")), percent, parts, False), work_dir(spark, "near"))
    groups = components(links)
    placed = distinct.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    more = links_between(placed, percent, parts, True)
    joined = components(links.union(more))
    joined = materialize(joined, work_dir(spark, "groups"))
    placed = copies.join(joined.withColumnRenamed("id", "first"), "first", "left").select("signature", "salt", F.coalesce("component", "first").alias("component"))
    alone = joined.join(copies.select(F.col("first").alias("id")), "id", "left_anti")
    found = likely.join(placed, ["signature", "salt"]).select("id", "component").union(alone.select("id", "component"))
    return known.select("id", "n").join(found, "id", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
