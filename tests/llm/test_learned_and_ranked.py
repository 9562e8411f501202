"""Vector codes, ranked search and source mixes, against plain definitions."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from fourfold.llm import codes, jobs, mixing, ranking
from texts import ODD, frame, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Every part compared with every entry, on Python's own integers."""
    whole = {k: [math.floor(256 * x) for x in v] for k, v in vectors.items()}
    width = len(next(iter(whole.values())))
    cut = [slice(k * width // parts, (k + 1) * width // parts) for k in range(parts)]
    books = [[whole[k][c] for k in sorted(whole)[:entries]] for c in cut]
    for step in range(rounds + 1):
        out, members = {}, collections.defaultdict(list)
        for k, v in whole.items():
            apart = [[sum((x - y) ** 2 for x, y in zip(v[c], e)) for e in book] for c, book in zip(cut, books)]
            code = [d.index(min(d)) for d in apart]
            out[k] = (bytes(code), sum(map(min, apart)))
            for p, e in enumerate(code):
                members[p, e].append(v[cut[p]])
        if step < rounds:
            for (p, e), own in members.items():
                books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    return out, books


@pytest.mark.parametrize(("width", "parts", "entries", "rounds"), [(12, 3, 8, 4), (7, 3, 5, 2), (2, 4, 3, 1), (6, 2, 4, 0)])
def test_codes_equal_full_comparison(spark, width, parts, entries, rounds):
    draw = random.Random(width)
    # Few distinct values, so that entries meet and distances tie.
    vectors = {k: [draw.randint(-3, 3) / 64 + (k % 5) / 8 for _ in range(width)] for k in range(300)}
    vectors |= {k: vectors[k - 300] for k in range(300, 320)}
    odd = [(900, None), (901, []), (902, [1.0] * (width + 1)), (903, [float("nan")] * width), (904, [float("-inf")] * width), (905, [None] * width)]
    rows = [(k, v, "x", 1) for k, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string, row int").repartition(5)
    coded, books = codes.compress(table, parts=parts, entries=entries, rounds=rounds)
    expected, plain = plain_codes(vectors, parts, entries, rounds)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected
    assert [b.tolist() for b in books] == plain
    assert np.abs(codes.restore(expected[0][0], books) - vectors[0]).max() < 1


def test_codes_of_unusual_tables(spark):
    kind = "vec_id long, embedding array<float>, label int"
    coded, books = codes.compress(spark.createDataFrame([], kind), keep=("label",))
    assert coded.columns == ["vec_id", "label", "code", "error"] and coded.count() == 0 and books == []
    coded, _ = codes.compress(spark.createDataFrame([(None, [1.0, 3e38], 1)], kind), parts=2, keep=("label",))
    assert [(r.vec_id, bytes(r.code), r.error) for r in coded.collect()] == [(None, b"\0\0", 0)]


def test_vector_code_job(spark, odd):
    rows = pq.read_table(os.path.join(odd, "embeddings.parquet")).to_pylist()
    kept = {r["vec_id"]: r for r in rows if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])}
    expected, books = plain_codes({k: r["embedding"] for k, r in kept.items()}, 16, 64, 2)
    by_label = collections.Counter()
    for k, (_, error) in expected.items():
        by_label[kept[k]["label"]] += error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    got = {tuple(r) for r in jobs.vector_codes(spark, odd).collect()}
    assert got == {(k, code.hex(), error, by_label[kept[k]["label"]], digest) for k, (code, error) in expected.items()}


def plain_ranking(texts: dict[int, str | None], queries: dict[int, str | None], many: int = 10) -> set[tuple]:
    """Every text scored for every query."""
    held = {k: collections.Counter(TERM.findall((t or "").translate(FOLD))) for k, t in texts.items()}
    size = {k: sum(c.values()) for k, c in held.items()}
    n, total = sum(s > 0 for s in size.values()), sum(size.values())
    df = collections.Counter(t for c in held.values() for t in c)
    out = set()
    for query, text in queries.items():
        scores = collections.Counter()
        for term in set(TERM.findall((text or "").translate(FOLD))):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
            for k, c in held.items():
                if c[term]:
                    scores[k] += weight * (1000000000 * c[term] // (1000 * c[term] + 8 * (10 + 90 * size[k] * n // total)))
        best = sorted((-s, k) for k, s in scores.items() if s > 0)[:many]
        out |= {(query, rank + 1, k, -s) for rank, (s, k) in enumerate(best)}
    return out


def test_ranking_equals_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(ranking, "HELD", 500)
    monkeypatch.setattr(ranking, "STEP", 2)
    draw = random.Random(4)
    known = words(60, 7).split()
    texts = [" ".join(draw.choices(known, [1 / (k + 1) for k in range(60)], k=draw.randint(1, 40))) for _ in range(300)]
    texts += texts[:30] + [*ODD, "Ünï-Çode x1_y2"]
    queries = {k: " ".join(draw.sample(known, 6)) for k in range(20)} | {20: None, 21: "", 22: "nowhere", 23: "ÜNï çode y2 WORD"}
    asked = spark.createDataFrame([(k, t, 1) for k, t in queries.items()], "item_id int, text string, rank int")
    got = ranking.best_texts(frame(spark, texts).repartition(3), asked)
    assert {tuple(r) for r in got.collect()} == plain_ranking(dict(enumerate(texts)), queries)
    assert dict(got.dtypes) == {"item_id": "int", "rank": "int", "doc_id": "bigint", "score": "bigint"}
    monkeypatch.setattr(ranking, "QUERY_BYTES", 200)
    again = ranking.best_texts(frame(spark, texts), asked.union(asked))
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in got.collect()}
    assert ranking.best_texts(frame(spark, []), asked).count() == 0
    assert ranking.best_texts(frame(spark, texts), asked.limit(0)).count() == 0


def test_ranking_job(spark, odd):
    read = lambda name, key: {r[key]: r["text"] for r in pq.read_table(os.path.join(odd, f"{name}.parquet"), columns=[key, "text"]).to_pylist()}
    got = {tuple(r) for r in jobs.benchmark_matches(spark, odd).collect()}
    assert got == plain_ranking(read("documents", "doc_id"), read("benchmark", "item_id"))


def plain_targets(size: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    """Share by weight, set what is too much aside, and share again."""
    weight = {s: weights[k % len(weights)] for k, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    full: dict = {}
    while True:
        left = share * sum(size.values()) - sum(full.values())
        part = {s: left * weight[s] / sum(weight[x] for x in size if x not in full) for s in size if s not in full}
        over = {s: most * size[s] for s, t in part.items() if t > most * size[s]}
        if not over:
            return full | part
        full |= over


def test_mix_of_odd_sources(spark):
    draw = random.Random(9)
    rows = [(k, words(draw.choice([1, 5, 40, 300]), k % 70), f"s{min(k % 11, 4)}") for k in range(900)]
    rows += [(1000 + k, t, None) for k, t in enumerate(ODD)] + [(2000, None, "empty"), (2001, " ", "S"), (2002, "one text only", "Z")]
    table = spark.createDataFrame([(*r, 1, 1) for r in rows], "doc_id long, text string, source string, size int, rate int")
    got = {r.doc_id: r for r in mixing.mix(table.repartition(7)).collect()}
    size = {k: len(WORD.findall(t or "")) for k, t, _ in rows}
    total, taken = collections.Counter(), collections.Counter()
    for k, _, source in rows:
        total[source] += size[k]
        taken[source] += got[k].copies * size[k]
    wanted = plain_targets(total)
    for k, _, source in rows:
        assert (got[k]["size"], got[k].source_size, got[k].source) == (size[k], total[source], source)
        assert got[k].target == pytest.approx(wanted[source]) and 0 <= got[k].copies <= 2
    for source in ("s0", "s1", "s2", "s3", "s4"):
        assert taken[source] == pytest.approx(wanted[source], rel=0.01)
    assert {k: r.copies for k, r in got.items()} == {r.doc_id: r.copies for r in mixing.mix(table.coalesce(1)).collect()}


def test_mix_rates_are_tilted_by_size(spark):
    """Of all rates that give the wanted words, those of a source are an exponential of size, held at the most."""
    rows = [(k, "w " * (1 + k % 90), "ab"[k % 5 == 0]) for k in range(1000)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 3)).collect()
    for source in "ab":
        own = [r for r in got if r.source == source]
        assert sum(r.rate * r["size"] for r in own) == pytest.approx(own[0].target, rel=1e-5)
        tilt = {round(math.log(r.rate) / r["size"], 9) for r in own if r.rate < 2}
        assert len(tilt) <= 1


def test_mix_of_nothing(spark):
    kind = "doc_id long, text string, source string"
    assert mixing.mix(spark.createDataFrame([], kind)).count() == 0
    blank = mixing.mix(spark.createDataFrame([(1, None, None), (2, " ", "a")], kind)).collect()
    assert {(r.doc_id, r["size"], r.target) for r in blank} == {(1, 0, 0.0), (2, 0, 0.0)}


def test_mix_job(spark, odd):
    rows = jobs.source_mix(spark, odd).collect()
    source = {r["doc_id"]: r["source"] for r in pq.read_table(os.path.join(odd, "documents.parquet"), columns=["doc_id", "source"]).to_pylist()}
    taken, target = collections.Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert len(rows) == len(source)
    assert all(taken[s] == pytest.approx(t, rel=0.02) for s, t in target.items())
