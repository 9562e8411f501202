"""The best texts for each of many queries, by the Best Position Algorithm.

Each task reads its texts into impact lists: for every query term, the texts
that hold it, those to which it adds most first. A query reads its lists from
the top. Each text met is looked up in all lists, which marks its positions
as seen. The best position of a list is the last one before the first unseen
one, so it runs ahead of what was read. No unseen text can score more than
the impacts just below the best positions add up to; once this is less than
the worst score in the result, the search stops. Texts that tie with the
worst are still read, so equal scores are ordered by id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fourfold.llm import blocks

BEST = 10
#: Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII.
TERM_BYTE = ~blocks.byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
#: Bytes of query text answered in one pass over the texts; more take further passes.
QUERY_BYTES = 32 << 20
#: Occurrences of query terms that a task holds in its lists at a time.
HELD = 1 << 22
#: Positions that each list gives at first; the number doubles each time.
STEP = 16


class Queries(NamedTuple):
    """Ids of queries, the terms of all, and the numbers of each query's terms."""

    ids: list
    terms: pa.Array
    own: list[np.ndarray]


class Corpus(NamedTuple):
    """Texts with a term, terms with repeats, and the weight of each query term."""

    texts: int
    words: int
    weights: np.ndarray


class Hits(NamedTuple):
    """Occurrences of query terms in a block: text, term, times; and each text's number of terms."""

    text: np.ndarray
    term: np.ndarray
    times: np.ndarray
    sizes: np.ndarray


class Impacts(NamedTuple):
    """One term's texts from the highest impact on; and the same by text, with their positions."""

    texts: np.ndarray
    impacts: np.ndarray
    by_text: np.ndarray
    places: np.ndarray


def terms_of(block: blocks.Block) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts, A-Z taken as a-z, and each text's bounds in them."""
    found = blocks.find_words(block, TERM_BYTE)
    letters = FOLDED[block.data[TERM_BYTE[block.data]]]
    at = np.concatenate([[0], np.cumsum(found.end - found.start)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(letters)]), found.bounds


def read_queries(rows: list[tuple]) -> Queries:
    """Number the terms of (id, text) queries; texts with one id make one query."""
    own: dict = {}
    for query, text in rows:
        for block in blocks.text_blocks(pa.array([text], pa.large_string())):
            own.setdefault(query, set()).update(terms_of(block)[0].to_pylist())
    terms = sorted(set().union(*own.values()))
    number = {t: k for k, t in enumerate(terms)}
    return Queries(list(own), pa.array(terms, pa.large_binary()), [np.array(sorted(number[t] for t in mine), np.int64) for mine in own.values()])


def find_terms(column: pa.Array, terms: pa.Array) -> Iterator[Hits]:
    """How often each query term occurs in each text of a column, block by block."""
    for block in blocks.text_blocks(column):
        words, bounds = terms_of(block)
        term = pc.fill_null(pc.index_in(words, value_set=terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        pairs, times = np.unique((text * len(terms) + term)[term >= 0], return_counts=True)
        yield Hits(block.first + pairs // max(len(terms), 1), pairs % max(len(terms), 1), times, np.diff(bounds))


def count_terms(terms: pa.Array) -> Callable:
    """In each task, the texts that hold each query term; term -1 stands for any term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, words, holders = 0, 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            for hits in find_terms(batch.column(0), terms):
                texts += int(np.count_nonzero(hits.sizes))
                words += int(hits.sizes.sum())
                holders += np.bincount(hits.term, minlength=len(terms))
        held = np.flatnonzero(holders)
        columns = np.append(held, -1), np.append(holders[held], texts), np.append(np.zeros(len(held), np.int64), words)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["term", "texts", "words"])

    return run


def measure(texts: DataFrame, terms: pa.Array) -> Corpus:
    """Count all texts; a term's weight falls with the number of texts that hold it."""
    counts = texts.select("text").mapInArrow(count_terms(terms), "term long, texts long, words long")
    total = {r["term"]: r for r in counts.groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("words").alias("words")).collect()}
    n = total[-1]["texts"] if -1 in total else 0
    held = (total[k]["texts"] if k in total else 0 for k in range(len(terms)))
    return Corpus(n, total[-1]["words"] if n else 0, np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held], np.int64))


def impact(corpus: Corpus, term: np.ndarray, times: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What a term adds to the score of a text: more for rare terms, many times and short texts."""
    if len(size) and 90 * int(size.max()) * corpus.texts >= 1 << 63:
        size = size.astype(object)
    length = (10 + 90 * size * corpus.texts // max(corpus.words, 1)).astype(np.int64)
    return corpus.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length))


def impact_lists(text: np.ndarray, term: np.ndarray, impacts: np.ndarray) -> dict[int, Impacts]:
    by_text = np.lexsort((text, term))
    text, term, impacts = text[by_text], term[by_text], impacts[by_text]
    best_first = np.lexsort((text, -impacts, term))
    places = np.empty(len(text), np.int64)
    places[best_first] = np.arange(len(text))
    start = np.flatnonzero(np.diff(term, prepend=-1))
    ranked, sums = text[best_first], impacts[best_first]
    return {int(term[a]): Impacts(ranked[a:b], sums[a:b], text[a:b], places[a:b] - a) for a, b in zip(start.tolist(), np.append(start[1:], len(term)).tolist())}


def best_of(ids: np.ndarray, scores: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:many]
    return ids[order], scores[order]


def search(lists: list[Impacts], ids: np.ndarray, found: tuple[np.ndarray, np.ndarray], many: int) -> tuple[np.ndarray, np.ndarray]:
    """Better the ids and scores ``found`` so far with the texts in a query's lists."""
    seen = [np.zeros(len(own.texts) + 1, bool) for own in lists]
    best = [0] * len(lists)
    step = STEP
    while True:
        most = sum(int(own.impacts[at]) for own, at in zip(lists, best) if at < len(own.impacts))
        if not most or len(found[0]) == many and most < found[1][-1]:
            return found
        texts = np.unique(np.concatenate([own.texts[at : at + step][~marks[at : at + step][: len(own.texts) - at]] for own, marks, at in zip(lists, seen, best)]))
        scores = np.zeros(len(texts), np.int64)
        for k, own in enumerate(lists):
            at = np.minimum(np.searchsorted(own.by_text, texts), len(own.by_text) - 1)
            held = own.by_text[at] == texts
            places = own.places[at[held]]
            scores[held] += own.impacts[places]
            seen[k][places] = True
            best[k] += int(np.argmin(seen[k][best[k] :]))
        found = best_of(np.concatenate([found[0], ids[texts]]), np.concatenate([found[1], scores]), many)
        step *= 2


def answer(queries: Queries, corpus: Corpus, many: int) -> Callable:
    """In each task, the best texts for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        ids, hits, rows, held = [], [], 0, 0

        def read_lists() -> None:
            nonlocal rows, held
            if held:
                lists = impact_lists(*(np.concatenate(c) for c in zip(*hits)))
                every = np.concatenate(ids)
                for k, terms in enumerate(queries.own):
                    own = [lists[t] for t in terms.tolist() if t in lists]
                    found[k] = search(own, every, found[k], many)
            ids.clear(), hits.clear()
            rows = held = 0

        for batch in batches:
            ids.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64))
            sizes = np.zeros(0, np.int64)
            for own in find_terms(batch.column(1), queries.terms):
                sizes = np.append(sizes, own.sizes)
                adds = impact(corpus, own.term, own.times, sizes[own.text])
                some = adds > 0
                hits.append((rows + own.text[some], own.term[some], adds[some]))
                held += int(some.sum())
            rows += batch.num_rows
            if held > HELD:
                read_lists()
        read_lists()
        size = [len(own) for own, _ in found]
        names = [query for query, n in zip(queries.ids, size) for _ in range(n)]
        if names:
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array(np.concatenate(c)) for c in zip(*found))], names=["query", "id", "score"])

    return run


def best_texts(texts: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text: str = "text", many: int = BEST) -> DataFrame:
    """Rank all texts for each query and return the ``many`` best with a score above 0.

    Columns: ``query_col``, ``rank`` (from 1), ``id_col`` (long) and
    ``score`` (long). A text scores for every query term that it holds, once
    each: more for terms in few texts, for more occurrences and for shorter
    texts. Equal scores are ordered by id. Null, empty and very long texts
    are ranked like all others; those without a term are in no result. Texts
    need an integer id: rows without one are left out. Repeated rows are
    ranked each. Queries with the same id are one query with the terms of
    all; those without a term have no result. Other columns are ignored.

    Two passes over the texts answer up to ``QUERY_BYTES`` of queries; more
    take two further passes for each part. Of the texts, only counts reach
    the driver, one for each query term.
    """
    spark = texts.sparkSession
    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    asked = queries.select(F.col(query_col).cast("string").alias("query"), F.col(query_text).alias("text")).where("text is not null")
    found = spark.createDataFrame([], "query string, id long, score long")
    passes = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES)
    for k in range(passes):
        own = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == k).collect()
        read = read_queries([(r["query"], r["text"]) for r in own])
        if len(read.terms):
            task = answer(read, measure(rows, read.terms), many)
            found = found.union(rows.mapInArrow(task, found.schema))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= many)
    return ranked.select(F.col("query").cast(queries.schema[query_col].dataType).alias(query_col), "rank", F.col("id").alias(id_col), "score")
