"""Topics of short texts by latent Dirichlet allocation (variational Bayes).

Texts are packed into blocks once: texts with about as many different words
stand side by side, so each step of the inference is a few array operations for
a whole block. Every pass infers the topics of all texts anew, and Spark sums
what they say about each word. The amounts are added as whole numbers, so the
sums don't depend on how the texts are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "texts int, words binary, counts binary"
#: Words that a block holds, about.
HELD = 1 << 16
#: Texts, or else words, that are packed at a time.
TEXTS, WORDS = 100_000, 2_000_000
#: Amounts are added in multiples of 1 / UNIT.
UNIT = 1 << 20
#: A text's topics are settled when a step moves them by less than this on average,
#: or by less than a hundredth of it for each of the text's words.
SETTLED = 1e-3
#: Keeps divisors above 0.
TINY = np.float32(1e-36)
#: Rounds in which steps are carried on.
CARRIED = 50


class Topics(NamedTuple):
    """``weights`` (topic, word) and ``texts``, the number of texts that each topic fits best."""

    weights: np.ndarray
    texts: np.ndarray


def digamma(x: np.ndarray) -> np.ndarray:
    u = x * (x + 5)
    shift = (2 * x + 5) * (1 / u + 1 / (u + 4) + 1 / (u + 6))  # 1 / x + 1 / (x + 1) + ... + 1 / (x + 5)
    y = x + 6
    z = 1 / (y * y)
    return np.log(y) - 0.5 / y - z * (1 / 12 - z * (1 / 120 - z / 252)) - shift


def trigamma(x: np.ndarray) -> np.ndarray:
    shift = sum(1 / (x + i) ** 2 for i in range(6))
    y = x + 6
    z = 1 / (y * y)
    return 1 / y + z / 2 + z / y * (1 / 6 - z * (1 / 30 - z / 42)) + shift


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """The column ``words`` in larger pieces."""
    held, texts, words = [], 0, 0
    for batch in batches:
        held.append(batch.column("words"))
        texts, words = texts + len(held[-1]), words + len(held[-1].flatten())
        if texts >= TEXTS or words >= WORDS:
            yield pa.concat_arrays(held)
            held, texts, words = [], 0, 0
    if held:
        yield pa.concat_arrays(held)


def pack_texts(vocabulary: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of the texts in the column ``words``: the numbers of each text's
    different words from top to bottom, and how often it has them.

    Shorter texts are filled up with counts of 0, by at most a quarter and one word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(vocabulary)
        for lists in gathered(batches):
            word = pc.index_in(lists.flatten(), value_set=names)
            known = word.is_valid()
            text = pc.list_parent_indices(lists).filter(known).to_numpy().astype(np.int64)
            pairs, counts = np.unique(text * len(names) + word.filter(known).to_numpy(), return_counts=True)
            text, word = np.divmod(pairs, len(names))
            by_size = np.argsort(np.bincount(text)[text], kind="stable")
            word, counts = word[by_size], counts[by_size]
            sizes = np.sort(np.bincount(text))
            sizes = sizes[sizes > 0]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            a = 0
            while a < len(sizes):
                most = sizes[a] + sizes[a] // 4 + 1
                b = min(np.searchsorted(sizes, most, "right"), a + max(1, HELD // most))
                column = np.repeat(np.arange(b - a), sizes[a:b])
                row = np.arange(ends[a], ends[b]) - ends[a:b][column]
                block = np.zeros((2, sizes[b - 1], b - a), np.int32)
                block[0, row, column], block[1, row, column] = word[ends[a] : ends[b]], counts[ends[a] : ends[b]]
                yield pa.RecordBatch.from_pydict({
                    "texts": pa.array([b - a], pa.int32()), "words": [block[0].tobytes()], "counts": [block[1].tobytes()]
                })
                a = b

    return run


def infer(likely: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """The weight of each topic in each text of a block, (topic, text).

    ``likely`` (topic, word, text) is how likely each topic has each word. Plain
    steps creep towards the end, so each two of them are carried on as far as
    they point (Varadhan and Roland, Simple and globally convergent methods for
    accelerating the convergence of any EM algorithm, 2008). Texts leave the
    calculation once they are settled, so none depends on another.
    """
    found = np.ones((len(prior), counts.shape[1]), np.float32)
    unsettled, now, prior = np.arange(counts.shape[1]), found, prior[:, None].astype(np.float32)
    moving, rounds = unsettled, 0

    def step(weights: np.ndarray) -> np.ndarray:
        share = np.exp(digamma(weights))
        expected = sum(s * p for s, p in zip(share, likely)) + TINY
        ratio = counts / expected
        return prior + share * np.stack([(ratio * p).sum(axis=0) for p in likely])

    while len(moving):
        if len(moving) < max(2, len(unsettled)):
            # numpy adds up a single column in another order, so a last text stands there twice
            moving = np.resize(moving, max(2, len(moving)))
            unsettled, now, counts, likely = (a.take(moving, axis=-1) for a in (unsettled, now, counts, likely))
        once = step(now)
        twice = step(once)
        way, bend = once - now, twice - 2 * once + now
        far = np.maximum(1, np.sqrt(np.square(way).sum(axis=0) / (np.square(bend).sum(axis=0) + TINY)))
        ahead = now + 2 * far * way + far * far * bend
        # plain steps always arrive: they take over where the way leads too far or in circles
        ahead = np.where((ahead > prior).all(axis=0) & (rounds < CARRIED), ahead, twice)
        now = step(ahead)
        found[:, unsettled] = now
        moving = np.flatnonzero(np.abs(now - ahead).mean(axis=0) > SETTLED * np.maximum(1, now.sum(axis=0) / 100))
        rounds += 1
    return found


def add_up(likely: np.ndarray, prior: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task's texts say: for each word, how often each topic has it; then a
    row with the logarithms of the topics' shares and one with the texts that each fits best."""
    topics, size = likely.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((topics, size + 2), np.int64)
        for batch in batches:
            for texts, words, counts in zip(*(batch.column(c).to_pylist() for c in ("texts", "words", "counts"))):
                words = np.frombuffer(words, np.int32).reshape(-1, texts)
                counts = np.frombuffer(counts, np.int32).reshape(-1, texts).astype(np.float32)
                here = likely.take(words, axis=1)
                found = infer(here, counts, prior)
                logs = digamma(found)
                share = np.exp(logs)
                here *= share[:, None]
                here *= counts / (here.sum(axis=0) + TINY)
                for k in range(topics):
                    amounts = np.rint(here[k] * np.float32(UNIT))
                    total[k, :size] += np.bincount(words.ravel(), amounts.ravel(), size).astype(np.int64)
                total[:, size] += np.rint((logs - digamma(found.sum(axis=0))) * UNIT).astype(np.int64).sum(axis=1)
                total[:, size + 1] += np.bincount(found.argmax(axis=0), minlength=topics)
        at = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_pydict({"at": at} | {f"t{k}": total[k, at] for k in range(topics)})

    return run


def learn_topics(blocks: DataFrame, weights: np.ndarray, passes: int = 30) -> Topics:
    """Learn topics from all texts of ``blocks``, beginning with ``weights`` (topic, word).

    Each pass moves the topics, and how common each is, towards what all texts
    say, by ever smaller steps (Hoffman et al., Online learning for latent
    Dirichlet allocation, 2010).
    """
    topics, size = weights.shape
    columns = [f"t{k}" for k in range(topics)]
    prior = np.full(topics, 1 / topics)

    def read_all() -> np.ndarray:
        likely = np.exp(digamma(weights) - digamma(weights.sum(axis=1, keepdims=True))).astype(np.float32)
        told = blocks.mapInArrow(add_up(likely, prior), "at long, " + ", ".join(f"{c} long" for c in columns))
        sums = told.groupBy("at").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
        total = np.zeros((topics, size + 2))
        total[:, sums["at"].to_numpy()] = [sums[c].to_numpy() for c in columns]
        return total

    for n in range(1, passes + 1):
        total = read_all()
        step = (1 + n) ** -0.51
        weights = (1 - step) * weights + step * (total[:, :size] / UNIT + 1 / topics)
        # one Newton step for the prior, as its Hessian is diagonal but for a constant
        slope = total[:, size] / UNIT / total[:, size + 1].sum() - digamma(prior) + digamma(prior.sum())
        bend = -trigamma(prior)
        shared = (slope / bend).sum() / (1 / trigamma(prior.sum()) + (1 / bend).sum())
        moved = prior - step * (slope - shared) / bend
        prior = moved if (moved > 0).all() else prior
    return Topics(weights, read_all()[:, size + 1].astype(int))
