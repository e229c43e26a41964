"""Neighbours along space-filling curves against comparing all vectors."""

import numpy as np
from pyspark.sql import functions as F

from cartlift.llm import curves
from cartlift.llm.curves import hilbert_keys, nearest_vectors

SCHEMA = "vec_id long, vector array<double>, score string"


def test_the_curve_passes_every_cell_by_single_steps():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def brute_force(rows, asks, k):
    rows = {i: np.array(v) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    for q in filter(asks, rows):
        near = sorted((float(np.sqrt(((v - rows[q]) ** 2).sum())), i) for i, v in rows.items() if i != q)[:k]
        yield from ((q, rank, i, d) for rank, (d, i) in enumerate(near, 1))


def found(spark, rows, k):
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k).collect()
    return sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got)


def test_few_vectors_are_all_compared(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.integers(-2, 3, 3).astype(float).tolist(), "x") for i in range(300)]
    rows += [(300, None, ""), (310, [0.0, 0.0, 0.0], ""), (320, [1.0, None, 0.0], ""), (330, [1.0, float("nan"), 0.0], ""), (340, [float("inf")] * 3, "")]
    got, want = found(spark, rows, 7), list(brute_force(rows, lambda i: i % 10 == 0, 7))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-12)


def test_most_neighbours_are_found_in_small_windows(spark, monkeypatch):
    monkeypatch.setattr(curves, "CHUNK", 64)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(60, 24))
    points = centres[draw.integers(0, 60, 4000)] + draw.normal(size=(4000, 24)) * 0.2
    rows = [(i, p.tolist(), "") for i, p in enumerate(points)]
    got, want = found(spark, rows, 5), list(brute_force(rows, lambda i: i % 10 == 0, 5))
    assert len(got) == len(want)
    assert len({g[::2] for g in got} & {w[::2] for w in want}) >= 0.9 * len(want)


def test_no_vectors_have_no_neighbours(spark):
    assert found(spark, [], 3) == [] and found(spark, [(10, [1.0], "")], 3) == []
