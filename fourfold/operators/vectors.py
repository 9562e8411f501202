"""Nearest neighbours among stored vectors, through cells of similar ones.

A bounded sample of the vectors gives the centres of cells, and every vector
belongs to the cell with the nearest centre. A vector is compared with those
of the few cells nearest to it. How many these are is measured: for some
vectors the true neighbours are found by comparing them with all others, and
enough cells are visited to hold nearly all of these neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fourfold.sources.sinks import materialize, work_dir

NEAREST = 10
#: Share of the true neighbours that the visited cells must hold for the tested vectors.
RECALL = 0.97
TESTED = 256
#: Vectors in a cell on average, and those sampled for each cell to place its centre.
CELL_VECTORS = 1000
SAMPLED_PER_CELL = 64
#: Numbers in the sample, which the driver holds; they limit how many cells there are.
SAMPLED_NUMBERS = 1 << 23
#: Most stored vectors and searching vectors that one task compares, and most numbers in either.
PART_STORED = 1 << 17
PART_SEARCHING = 1 << 17
PART_NUMBERS = 1 << 23
#: Smaller collections are cut into as many parts on either side.
PARTS = 8
#: Stored vectors that are compared at a time.
COMPARED = 4096
#: Components of unit vectors are told apart in steps of 1 / GRID when looking for copies.
GRID = 1 << 21
ROUNDS = 8


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``size`` and ``unit`` (the vector scaled to length 1, as bytes) of all usable vectors."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    some = F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(finite & some)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for vector in batch.column(1):
                v = vector.values.to_numpy(zero_copy_only=False)
                v = v / np.abs(v).max()
                units.append((v / np.linalg.norm(v)).tobytes())
            size = pa.array([len(u) // 8 for u in units], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(units, pa.binary())], names=["id", "size", "unit"])

    return rows.mapInArrow(scale, f"id {rows.schema['id'].dataType.simpleString()}, size long, unit binary")


def matrix(units: list[bytes], size: int) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float64).reshape(-1, size)


def centres(sample: np.ndarray, cells: int, least: int) -> np.ndarray:
    """Unit centres of up to ``cells`` groups of similar unit vectors, each with ``least`` or more."""
    found = sample[np.linspace(0, len(sample) - 1, min(cells, len(sample))).astype(int)]
    for _ in range(ROUNDS if len(found) > 1 else 0):
        own = nearest_cells(sample, found, 1)[:, 0]
        sums = np.zeros_like(found)
        np.add.at(sums, own, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 0, sums / np.where(length > 0, length, 1), found)
    members = np.bincount(nearest_cells(sample, found, 1)[:, 0], minlength=len(found))
    return found[members >= min(least, members.max())]


def nearest_cells(units: np.ndarray, found: np.ndarray, visits: int) -> np.ndarray:
    """For each vector the cells whose centres are most similar, nearest first."""
    out = np.empty((len(units), visits), np.int64)
    for a in range(0, len(units), 1024):
        out[a : a + 1024] = np.argsort(-(units[a : a + 1024] @ found.T), axis=1, kind="stable")[:, :visits]
    return out


def best_in(queries: np.ndarray, query_ids: np.ndarray, stored: np.ndarray, stored_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the places and similarities of the up to ``k`` best stored vectors; itself counts as -inf."""
    alike = queries @ stored.T
    alike[query_ids[:, None] == stored_ids[None]] = -np.inf
    many = min(k, len(stored))
    best = np.argpartition(-alike, many - 1, axis=1)[:, :many]
    return best, np.take_along_axis(alike, best, axis=1)


def neighbours_of(tested: np.ndarray, ids: np.ndarray, size: int, k: int) -> Callable:
    """Compare some vectors with all: in each task, the best neighbours found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column("unit").to_pylist()
            if units:
                best, alike = best_in(tested, ids, matrix(units, size), batch.column("row").to_numpy(), k)
                query, rank = np.nonzero(alike > -np.inf)
                found = pa.array([units[p] for p in best[query, rank].tolist()], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(alike[query, rank]), found], names=["query", "similarity", "unit"])

    return run


def visits_needed(rows: DataFrame, sample: list, found: np.ndarray, size: int, k: int, recall: float) -> int:
    """How many cells a vector must visit to meet the share ``recall`` of its true neighbours."""
    tested = sample[:: max(1, len(sample) // TESTED)][:TESTED]
    units = matrix([r["unit"] for r in tested], size)
    best = rows.mapInArrow(neighbours_of(units, np.array([r["row"] for r in tested]), size, k), "query long, similarity double, unit binary")
    order = Window.partitionBy("query").orderBy(F.desc("similarity"))
    true = best.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).collect()
    if not true:
        return 1
    home = nearest_cells(matrix([r["unit"] for r in true], size), found, 1)
    order = nearest_cells(units[[r["query"] for r in true]], found, len(found))
    return int(np.quantile(np.nonzero(order == home)[1], recall, method="higher")) + 1


class Layout(NamedTuple):
    """Where the vectors of each cell are stored: in ``parts`` parts from ``first`` on.

    Small cells share a part with similar ones; large cells have several.
    """

    first: np.ndarray
    parts: np.ndarray


def lay_out(found: np.ndarray, members: np.ndarray, most: int) -> Layout:
    """Fill parts of up to ``most`` vectors with whole cells, similar ones side by side."""
    first, parts = np.zeros(len(found), np.int64), np.maximum(1, -(-members // most))
    part, held = 0, 0
    for cell in np.argsort(found @ np.linalg.svd(found, full_matrices=False)[2][0], kind="stable").tolist():
        if held and held + members[cell] > most:
            part, held = part + 1, 0
        first[cell] = part
        held += members[cell]
        if parts[cell] > 1:
            part, held = part + int(parts[cell]), 0
    return Layout(first, parts)


def home_cells(found: np.ndarray, size: int) -> Callable:
    """The number of vectors in each cell, for each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell, members = np.unique(nearest_cells(matrix(batch.column("unit").to_pylist(), size), found, 1), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(members)], names=["cell", "members"])

    return run


def visit_parts(found: np.ndarray, size: int, visits: int, layout: Layout) -> Callable:
    """Store each vector in a part of its own cell, and name the parts of the cells nearest to it.

    ``reach`` is the similarity to the centre of the last cell to visit.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = matrix(batch.column("unit").to_pylist(), size)
                cells = nearest_cells(units, found, visits)
                home = cells[:, 0]
                own = layout.first[home] + batch.column("row").to_numpy() % layout.parts[home]
                reach = np.einsum("ij,ij->i", units, found[cells[:, -1]])
                several = np.flatnonzero(layout.parts > 1)
                visited = []
                for row in cells:
                    more = [np.arange(layout.first[c], layout.first[c] + layout.parts[c]) for c in np.intersect1d(row, several)]
                    visited.append(np.unique(np.concatenate([layout.first[row], *more])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("unit"), pa.array(home), pa.array(reach), pa.array(own), pa.array(visited, pa.list_(pa.int64()))],
                    names=["row", "unit", "cell", "reach", "own", "visited"],
                )

    return run


def compare(found: np.ndarray, size: int, k: int) -> Callable:
    """In one part, the best stored vectors for each searching one among the cells it reaches."""

    def run(table: pa.Table) -> pa.Table:
        stored = table.filter(pc.is_valid(table.column("cell")))
        queries = table.filter(pc.is_null(table.column("cell")))
        ids, others, cell = queries.column("row").to_numpy(), stored.column("row").to_numpy(), stored.column("cell").to_numpy()
        units, targets, reach = matrix(queries.column("unit").to_pylist(), size), matrix(stored.column("unit").to_pylist(), size), queries.column("reach").to_numpy()
        # the k best so far of each searching vector, in any order
        best, alike = np.zeros((len(ids), k), np.int64), np.full((len(ids), k), -np.inf)
        for c in np.unique(cell).tolist():
            here = np.flatnonzero(cell == c)
            for held in (here[a : a + COMPARED] for a in range(0, len(here), COMPARED)):
                near = np.flatnonzero(units @ found[c] >= reach - 1e-9)
                for some in (near[a : a + 512] for a in range(0, len(near), 512)):
                    place, value = best_in(units[some], ids[some], targets[held], others[held], k)
                    value = np.concatenate([alike[some], value], axis=1)
                    top = np.argpartition(-value, k - 1, axis=1)[:, :k]
                    best[some] = np.take_along_axis(np.concatenate([best[some], others[held][place]], axis=1), top, axis=1)
                    alike[some] = np.take_along_axis(value, top, axis=1)
        query, rank = np.nonzero(alike > -np.inf)
        return pa.table({"row": ids[query], "other": best[query, rank], "similarity": alike[query, rank]})

    return run


def search_cells(rows: DataFrame, size: int, k: int, recall: float) -> DataFrame:
    """(row, other, similarity) of vectors with one length, at least ``k`` for each where there are as many."""
    count = rows.count()
    cells = max(1, min(SAMPLED_NUMBERS // (size * SAMPLED_PER_CELL), count // CELL_VECTORS))
    share = min(1.0, 1.2 * SAMPLED_PER_CELL * cells / max(count, 1))
    drawn = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = rows.where(drawn).limit(2 * SAMPLED_PER_CELL * cells).collect() if cells > 1 else []
    found = centres(matrix([r["unit"] for r in sample], size), cells, k + 1) if sample else np.ones((1, size))
    visits = visits_needed(rows, sample, found, size, k, recall) if len(found) > 1 else 1
    # A vector is sent once to each part that holds cells it visits, however many these are.
    spark = rows.sparkSession
    most = lambda limit: max(1, min(limit, PART_NUMBERS // size, -(-count // PARTS)))
    members = np.zeros(len(found), np.int64)
    for r in rows.mapInArrow(home_cells(found, size), "cell long, members long").groupBy("cell").agg(F.sum("members").alias("members")).collect():
        members[r["cell"]] = r["members"]
    layout = lay_out(found, members, most(PART_STORED))
    schema = "row long, unit binary, cell long, reach double, own long, visited array<long>"
    placed = materialize(rows.mapInArrow(visit_parts(found, size, visits, layout), schema), work_dir(spark, "cells"))
    seen = placed.select(F.explode("visited").alias("part")).groupBy("part").agg(F.ceil(F.count("*") / most(PART_SEARCHING)).alias("searches"))
    seen = materialize(seen, work_dir(spark, "cells"))
    stored = placed.withColumnRenamed("own", "part").join(seen, "part").select(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("searches") - 1)).alias("share"), "row", "unit", "cell", F.lit(None).cast("double").alias("reach")
    )
    searching = placed.select("row", "unit", "reach", F.explode("visited").alias("part")).join(seen, "part").select(
        "part", F.pmod(F.xxhash64("row"), "searches").alias("share"), "row", "unit", F.lit(None).cast("long").alias("cell"), "reach"
    )
    return stored.unionByName(searching).groupBy("part", "share").applyInArrow(compare(found, size, k), "row long, other long, similarity double")


def nearest_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """The ``k`` most similar others of every vector: ``id_col``, ``neighbour_id`` and ``similarity``.

    Similarity is the cosine, exact for every returned pair; about ``recall``
    of the pairs are true nearest neighbours. Ids are distinct integers.
    Vectors that are null, empty, all zeros or hold a null, NaN or infinite
    number are left out, and only vectors of equal length are compared.

    Of equal vectors only the first ``k`` + 1 are searched for; all further
    ones have these as neighbours, so no cell fills up with copies. There is
    one search for each length that occurs.
    """
    spark = vectors.sparkSession
    rows = unit_vectors(vectors.where(F.col(id_col).isNotNull()), id_col, vector_col)
    rows = materialize(rows.withColumn("row", F.col("id").cast("long")), work_dir(spark, "vectors"))

    def on_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.rint(np.frombuffer(u, np.float64) * GRID).astype(np.int32).tobytes() for u in batch.column("unit").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("size"), pa.array(keys, pa.binary())], names=["row", "size", "key"])

    copies = rows.mapInArrow(on_grid, "row long, size long, key binary").select("row", F.concat(F.sha2("key", 256), "size").alias("key"))
    first = copies.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy("row"))).where(F.col("n") <= k + 1)
    first = materialize(first, work_dir(spark, "vectors"))
    searched = materialize(rows.join(first.select("row"), "row"), work_dir(spark, "vectors"))
    found = spark.createDataFrame([], "row long, other long, similarity double")
    for size in sorted(r["size"] for r in searched.select("size").distinct().collect()):
        found = found.union(search_cells(searched.where(F.col("size") == size).select("row", "unit"), size, k, recall))
    order = Window.partitionBy("row").orderBy(F.desc("similarity"), "other")
    best = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("n")
    full = first.where(F.col("n") <= k).groupBy("key").agg(F.collect_list("row").alias("others")).where(F.size("others") == k)
    more = copies.join(first.select("row"), "row", "left_anti").join(full, "key").select("row", F.explode("others").alias("other"), F.lit(1.0).alias("similarity"))
    pairs = best.unionByName(more)
    return pairs.select(F.col("row").alias(id_col), F.col("other").alias("neighbour_id"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "similarity")).alias("similarity"))
