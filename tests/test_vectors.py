"""Nearest neighbours against comparing all vectors."""

from __future__ import annotations

import collections

import numpy as np
import pyarrow as pa

from fourfold.operators import vectors as ops
from fourfold.plans import vectors as plans
from fourfold.sources.tables import read_table


def check(found: list, vectors: dict[int, np.ndarray], k: int) -> float:
    """Every row is well formed and exact; returns the share that is among the true nearest."""
    ids = np.array(sorted(vectors))
    units = np.stack([vectors[i] / np.linalg.norm(vectors[i]) for i in ids.tolist()])
    at = {i: n for n, i in enumerate(ids.tolist())}
    alike = units @ units.T
    np.fill_diagonal(alike, -9)
    last = np.sort(alike, axis=1)[:, -min(k, len(ids) - 1)]
    own = collections.defaultdict(set)
    for r in found:
        assert abs(r.similarity - alike[at[r.vec_id], at[r.neighbour_id]]) < 1e-9
        own[r.vec_id].add(r.neighbour_id)
    assert len(found) == len(ids) * min(k, len(ids) - 1)
    assert all(len(own[i]) == min(k, len(ids) - 1) for i in ids.tolist())
    return float(np.mean([r.similarity >= last[at[r.vec_id]] - 1e-6 for r in found]))


def test_cells_hold_the_neighbours_among_many_copies(spark, monkeypatch):
    monkeypatch.setattr(ops, "CELL_VECTORS", 100)
    monkeypatch.setattr(ops, "PART_STORED", 64)
    monkeypatch.setattr(ops, "PART_SEARCHING", 200)
    draw = np.random.default_rng(5)
    middles = draw.normal(size=(12, 8))
    vectors = {k: middles[k % 12] + 0.3 * draw.normal(size=8) for k in range(1200)}
    # A third of all rows is one vector at different lengths.
    vectors |= {k: vectors[7] * (1 + k % 3) for k in range(1200, 1800)}
    table = spark.createDataFrame([(k, v.tolist(), "x") for k, v in vectors.items()], "vec_id long, embedding array<double>, similarity string")
    assert check(ops.nearest_vectors(table.repartition(6)).collect(), vectors, 10) >= 0.9


def test_unusable_vectors_and_other_lengths(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [-1.0, 0.0]), (4, [1.0]), (5, [3.0]), (6, None), (7, []), (8, [0.0, 0.0]), (9, [nan, 1.0]), (10, [inf, 1.0]), (11, [None, 1.0]), (12, [1e-300, 1e-300]), (13, [1.0, 2.0, 3.0])]
    got = ops.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.neighbour_id) for r in got} == {(a, b) for a in (1, 2, 3, 12) for b in (1, 2, 3, 12) if a != b} | {(4, 5), (5, 4)}
    assert {r.similarity for r in got if {r.vec_id, r.neighbour_id} in ({1, 3}, {4, 5})} == {-1.0, 1.0}
    assert ops.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_job_on_stored_vectors(spark, odd):
    rows = read_table(spark, odd, "embeddings").collect()
    usable = {r.vec_id: np.array(r.embedding, float) for r in rows if r.embedding and None not in r.embedding}
    usable = {k: v for k, v in usable.items() if np.isfinite(v).all() and v.any()}
    assert check(plans.nearest_vectors(spark, odd).collect(), usable, 10) >= 0.9


def test_a_vector_goes_to_few_parts_however_many_cells_it_visits():
    units = np.random.default_rng(2).normal(size=(8000, 16))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found = ops.centres(units, 200, 1)
    home = ops.nearest_cells(units, found, 1)[:, 0]
    layout = ops.lay_out(found, np.bincount(home, minlength=len(found)), 1000)
    batch = pa.RecordBatch.from_pydict({"row": np.arange(8000), "unit": [u.tobytes() for u in units]})
    (placed,) = ops.visit_parts(found, 16, 150, layout)(iter([batch]))
    assert max(map(len, placed["visited"].to_pylist())) <= 10
    assert np.bincount(placed["own"].to_numpy()).max() <= 1000
    cells = ops.nearest_cells(units, found, 150)
    assert all(set(layout.first[c].tolist()) == set(v) for c, v in zip(cells, placed["visited"].to_pylist()))
