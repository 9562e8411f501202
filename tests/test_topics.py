"""Topic inference: settled shares, whole counts, and work that grows slower than the texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from fourfold.operators import topics


def packed(texts: list[list[str] | None], vocabulary: list[str]) -> list[pa.RecordBatch]:
    batch = pa.RecordBatch.from_pydict({"words": pa.array(texts, pa.list_(pa.string()))})
    return list(topics.pack_texts(vocabulary)(iter([batch])))


def made_up_texts(n: int) -> tuple[list[list[str]], list[str]]:
    # words drawn at random for the test
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(60)]
    return [rng.choice(vocabulary, rng.integers(1, 30)).tolist() for _ in range(n)], vocabulary


def test_polygamma_functions():
    assert topics.digamma(np.array([1.0, 0.5])) == pytest.approx([-0.5772156649, -1.9635100260], abs=1e-8)
    assert topics.trigamma(np.array([1.0, 0.5])) == pytest.approx([np.pi**2 / 6, np.pi**2 / 2], abs=1e-6)


def test_blocks_hold_every_known_word_of_every_text():
    texts = [["a", "b", "a"], None, [], ["x"], ["c"], [f"n{i}" for i in range(500)] * 2]
    vocabulary = ["a", "b", "c"] + [f"n{i}" for i in range(500)]
    found = []
    for block in packed(texts, vocabulary):
        shape = (-1, block["texts"][0].as_py())
        words, counts = (np.frombuffer(block[c][0].as_py(), np.int32).reshape(shape) for c in ("words", "counts"))
        found += [sorted((vocabulary[w], int(n)) for w, n in zip(*text) if n) for text in zip(words.T, counts.T)]
    assert sorted(found) == sorted([[("a", 2), ("b", 1)], [("c", 1)], sorted((f"n{i}", 2) for i in range(500))])


def test_carried_on_steps_arrive_where_plain_steps_do():
    rng = np.random.default_rng(2)
    likely = rng.dirichlet(np.full(40, 0.1), 4)[:, :, None].repeat(200, axis=2).astype(np.float32)
    counts = rng.poisson(0.5, (40, 200)).astype(np.float32)
    prior = np.full(4, 0.25)
    plain = np.ones((4, 200))
    for _ in range(3000):
        share = np.exp(topics.digamma(plain))
        plain = prior[:, None] + share * np.einsum("wt,kwt->kt", counts / np.einsum("kt,kwt->wt", share, likely), likely)
    found = topics.infer(likely, counts, prior)
    assert (found.argmax(axis=0) == plain.argmax(axis=0)).all()
    assert np.quantile(np.abs(found - plain).max(axis=0), 0.98) < 0.01


def test_ten_times_the_texts_take_hardly_more_array_operations(monkeypatch):
    texts, vocabulary = made_up_texts(20_000)
    likely = np.random.default_rng(3).dirichlet(np.full(60, 0.3), 5).astype(np.float32)
    calls, real = [], topics.digamma
    monkeypatch.setattr(topics, "digamma", lambda x: calls.append(1) or real(x))
    taken = []
    for n in (2_000, 20_000):
        calls.clear()
        told = list(topics.add_up(likely, np.full(5, 0.2))(iter(packed(texts[:n], vocabulary))))[0]
        assert sum(told[f"t{k}"][-1].as_py() for k in range(5)) == n
        taken.append(len(calls))
    assert taken[1] < 3 * taken[0]


def test_sums_do_not_depend_on_how_texts_are_spread():
    texts, vocabulary = made_up_texts(3_000)
    likely = np.random.default_rng(3).dirichlet(np.full(60, 0.3), 5).astype(np.float32)

    def sums(parts: list[list[list[str]]]) -> np.ndarray:
        total = np.zeros((5, 62), np.int64)
        for part in parts:
            for told in topics.add_up(likely, np.full(5, 0.2))(iter(packed(part, vocabulary))):
                total[:, told["at"].to_numpy()] += np.array([told[f"t{k}"].to_numpy() for k in range(5)])
        return total

    assert (sums([texts]) == sums([texts[1000:], texts[:700], texts[700:1000]])).all()
