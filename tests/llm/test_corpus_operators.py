"""Operators that compare texts with each other, against brute force."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fourfold.llm import jaccard, leaks, passages, warc
from fourfold.llm.components import components
from fourfold.sources.sinks import work_dir
from texts import ODD, frame, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text: str | None) -> frozenset:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def edited(text: str, count: int, seed: int) -> str:
    draw, own = random.Random(seed), text.split()
    for _ in range(count):
        own[draw.randrange(len(own))] = f"edit{draw.randrange(10**6)}"
    return " ".join(own)


def smallest(links: list[tuple[int, int]], nodes: range) -> dict[int, int]:
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_similar_texts_equals_brute_force(spark):
    base = words(200, 3)
    texts = [*ODD, *(edited(base, k % 9, k) for k in range(60)), base.upper(), *(words(90, 50 + k) + " " + words(40, 4) for k in range(12)), "A b", "a B"]
    sets = [grams(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = smallest(links, range(len(sets)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_texts(frame(spark, texts)).collect()}
    assert got == {k: (len(s), group[k]) for k, s in enumerate(sets)}
    assert len({group[k] for k in range(len(ODD), len(ODD) + 60)}) > 1


def test_groups_of_a_common_ngram_are_compared_in_blocks(monkeypatch):
    draw = np.random.default_rng(2)
    n, component = draw.integers(80, 120, 300), draw.integers(0, 40, 300)
    component[:150] = 7
    left = n - draw.integers(0, 25, 300)
    runs = np.column_stack([np.arange(300), n, left, component])
    one = np.ones(300, np.int64)
    table = pa.Table.from_batches([jaccard.packets(0 * one, runs, one, np.full(300, 5, np.uint64), left)])
    want = {(a, b) for b in range(300) for a in range(b) if component[a] != component[b] and 175 * min(left[a], left[b]) >= 75 * (n[a] + n[b])}
    for most in (2048, 32):
        monkeypatch.setattr(jaccard, "GROUP_TEXTS", most)
        dealt = jaccard.deal_groups(75)(table)
        assert (dealt.num_rows > 1) == (most == 32)
        found = [jaccard.reached_partners(dealt.slice(k, 1)).to_pylist() for k in range(dealt.num_rows)]
        assert {(r["id"], p) for rows in found for r in rows for p in r["partners"]} == want


def test_pages_of_one_template_name_no_pairs():
    # Each page's own fifth comes first; the template's n-grams are common to all.
    count = 3000
    runs = np.column_stack([np.arange(count), np.full(count, 100), np.full(count, 100), np.arange(count)])
    one = np.ones(count, np.int64)
    table = pa.Table.from_batches([jaccard.packets(0 * one, runs, one, np.full(count, 5, np.uint64), np.full(count, 80))])
    assert jaccard.deal_groups(75)(table).num_rows == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(5, 5), (7, 6)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 130)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize(("length", "anchor_bytes"), [(40, 1 << 22), (200, 1 << 22), (40, 0), (200, 900)])
def test_repeated_passages_equal_brute_force(spark, length, anchor_bytes):
    shared, long = words(45, 8), words(300, 9)
    texts = [*ODD, long, edited(long, 4, 1), long[:500], *(words(20, k) + shared + words(15, 90 + k) for k in range(5)), "é" * 300]
    data = [(t or "").encode() for t in texts]
    places: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            places[d[i : i + length]] = places.get(d[i : i + length], 0) + 1
    want = {}
    for k, d in enumerate(data):
        gone = set()
        for i in range(len(d) - length + 1):
            if places[d[i : i + length]] > 1:
                gone.update(range(i, i + length))
        want[k] = (len(d), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(d) if i not in gone))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.remove_repeats(frame(spark, texts), length=length, anchor_bytes=anchor_bytes).collect()}
    assert got == want


def test_segments_around_a_common_line_are_spread():
    line = words(30, 8)[:150]
    texts = pa.table({"id": np.arange(400), "text": [words(60, k)[:180] + line + words(60, 900 + k)[:180] for k in range(400)]})
    cut = pa.Table.from_batches(passages.cut_segments(200, 1)(iter(texts.to_batches())))
    told = passages.gather(passages.repeated_segments(200, 1, 20_000)(cut))
    rows = pa.table({"text": texts["text"].take(told["id"]), "id": told["id"], "segments": told["segments"]})
    sent = pa.Table.from_batches(passages.send_texts(200, 16)(iter(rows.to_batches())))
    held = {}
    for part, grams in zip(sent["part"].to_pylist(), sent["grams"].to_pylist()):
        held[part] = held.get(part, 0) + len(grams)
    assert len(held) >= 16 and max(held.values()) < 0.15 * sum(held.values())


def test_suffix_index_levels_shrink_and_find_all():
    index, seen, found = passages.SuffixIndex(), [], set()
    draw = np.random.default_rng(1)
    for _ in range(40):
        keys = draw.integers(0, 3000, draw.integers(1, 60)).astype(np.uint64)
        found |= set(index.add(keys, len(seen) + np.arange(len(keys))).tolist())
        seen += keys.tolist()
        sizes = [len(k) for k, _ in index.levels]
        assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))
    assert found == {k for k, v in enumerate(seen) if seen.count(v) > 1}


def test_leaks_found_and_clean_texts_kept(spark):
    items = [words(n, 300 + n) for n in (6, 20, 21, 40, 60)]
    table = spark.createDataFrame([*enumerate(items), (9, None), (10, ""), (11, "too short")], "item_id long, text string")
    long = items[3].split()
    long[0] = "changed"
    texts = [words(50, 1) + " " + items[1].upper() + " " + words(50, 2), items[4], " ".join(long), " ".join(items[3].split()[:15]), words(200, 5), *ODD, "too short"]
    want = {(0, 1), (1, 4), (2, 3), (len(texts) - 1, 11)}
    got = leaks.find_leaks(frame(spark, texts), table)
    rows = got.collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want
    assert next(r for r in rows if r.doc_id == 0)[2:] == (1.0, 50, 20)
    in_parts = leaks.find_leaks(frame(spark, texts), table, at_once=3)
    assert {(r.doc_id, r.item_id) for r in in_parts.collect()} == want
    kept = leaks.without_leaks(frame(spark, texts), table)
    assert {r.doc_id for r in kept.collect()} == set(range(3, len(texts)))
    assert leaks.find_leaks(frame(spark, texts), table.limit(0)).count() == 0


def test_leaks_equal_comparing_every_window():
    """Of all windows that are similar enough to an item, nearly all are found, and nothing else is."""
    items = [words(n, 900 + n) for n in (12, 20, 20, 35, 60, 90)] + ["one", "two words", "here are four words"]
    plain = lambda text: [" ".join(w) for w in zip(*(text.lower().split()[k:] for k in range(leaks.WORDS)))]
    texts = [words(30, k) + " " + edited(items[k % 6], k % 5, k) + " " + words(30, 70 + k) for k in range(120)]
    texts += ["ONE or two  words", "here are\tfour words", "four words here are", "someone"]

    def similar(text: str, item: str) -> bool:
        have, own = plain(text), collections.Counter(plain(item))
        if not own:
            return f" {item} " in f" {' '.join(text.lower().split())} "
        size = own.total()
        counts = (collections.Counter(have[a : a + size]) for a in range(max(1, len(have) - size + 1)))
        return any(100 * (c & own).total() >= leaks.PERCENT * (c | own).total() for c in counts)

    want = {(t, k) for t, text in enumerate(texts) for k, item in enumerate(items) if similar(text, item)}
    index = leaks.build_index(list(enumerate(items)))
    got = {(t, k) for t, own in enumerate(leaks.search(index, pa.array(texts))) for k in own}
    assert got <= want and len(got) >= 0.98 * len(want) and len(want) >= 60


def test_fingerprint_blocks_rule_most_windows_out():
    draw = np.random.default_rng(1)
    prints = draw.integers(0, 1 << 16, (2000, leaks.BLOCKS), np.uint16)
    near = (np.bitwise_count(prints[:1000] ^ prints[1000:]) <= leaks.RADIUS // leaks.BLOCKS).any(axis=1)
    assert near.mean() < 0.2


def test_archives_round_trip(spark, tmp_path):
    htmls = ["<p>" + words(200, k) for k in range(30)] + [None, "", "é", "é", "same", "same", "same"]
    rows = [(k, f"http://example.com/{k} é\r\nx" if k % 2 else None, h) for k, h in enumerate(htmls)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = str(tmp_path / "archive")
    files = warc.write_archives(table, folder)
    got = {r.page_id: r for r in warc.read_archives(files, folder, payloads=True).collect()}
    assert set(got) == set(range(len(htmls)))
    last = {h or "": k for k, h in enumerate(htmls)}
    for k, h in enumerate(htmls):
        first = last[h or ""]
        assert (got[k].record_type, got[k].refers_to) == (("response", None) if first == k else ("revisit", first))
        assert got[k].payload_bytes == len((h or "").encode()) and got[k].payload_digest == warc.payload_digest((h or "").encode())
        assert first != k or bytes(got[k].payload) == (h or "").encode()
    small = warc.write_archives(table, folder, min_bytes=3)
    kinds = {r.page_id: r.record_type for r in warc.read_archives(small, folder).collect()}
    assert kinds[30] == kinds[31] == kinds[32] == "response" and kinds[34] == "revisit"
    empty = warc.write_archives(table.limit(0), work_dir(spark, "none"))
    assert warc.read_archives(empty, folder).count() == 0
