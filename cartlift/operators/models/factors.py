"""Collaborative filtering: the directions in product space that explain most of the receipts.

With a 0/1 row per receipt, these are the leading eigenvectors of the table of pair counts.  They are
found by subspace iteration: a block of vectors, one row per product, is multiplied by the pair counts
until its leading part no longer turns.  Receipts are read once; the vectors stay in tables, and only
small matrices between the block's columns reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlift.session import ship_package

# A wider block costs more a step and needs fewer steps.
WIDTH = 96
STEPS = 200
PRECISION = 1e-12
# Directions weaker than this share of the strongest are rounding errors.
NOTHING = 1e-11


def _stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def _overlaps(frames):
    """Sums over the products of a task: q'q, q'z and how far the last block was from its goal."""
    total = None
    for frame in frames:
        if len(frame):
            q, z = _stacked(frame["q"]), _stacked(frame["z"])
            sums = np.concatenate([(q.T @ q).ravel(), (q.T @ z).ravel(), [frame["turn"].sum()]])
            total = sums if total is None else total + sums
    if total is not None:
        yield pd.DataFrame({"cell": np.arange(len(total)), "value": total})


def _next_block(ritz: np.ndarray, values: np.ndarray, rank: int):
    """The block's eigenvectors, multiplied once; ``turn`` is what that changed in the leading ones."""

    def step(frames):
        for frame in frames:
            if len(frame):
                old, new = _stacked(frame["q"]) @ ritz, _stacked(frame["z"]) @ ritz / values
                turn = ((new - old)[:, :rank] * values[:rank] / values[0]) ** 2
                yield pd.DataFrame({"product": frame["product"], "q": list(new), "turn": turn.sum(axis=1)})

    return step


def _weights(matrix: np.ndarray):
    def times(frames):
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"product": frame["product"], "weights": list(_stacked(frame["q"]) @ matrix)})

    return times


def projection_weights(pairs: DataFrame, targets: Sequence[str], rank: int, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(product, weights): for each of ``targets``, what a product adds to its score in the projection
    of a receipt onto the ``rank`` leading directions (all of them, if there are fewer).

    ``pairs`` comes from ``pair_counts`` and ``save`` writes a table and reads it back.  A target that
    no receipt holds has weights of 0.
    """
    ship_package(pairs.sparkSession)
    pairs = save(pairs, "product-pairs")
    width = WIDTH
    # Any start will do; one drawn from the names does not depend on the order of rows.
    start = [F.xxhash64("product", F.lit(k)) / F.lit(2.0**63) for k in range(width)]
    block = pairs.where(F.col("product") == F.col("other")).select("product", F.array(*start).alias("q"), F.lit(1.0).alias("turn"))
    for _ in range(STEPS):
        sums = [F.sum(F.col("receipts") * F.col("q")[k]) for k in range(width)]
        other = block.select(F.col("product").alias("other"), "q")
        times = pairs.join(other, "other").groupBy("product").agg(F.array(*sums).alias("z"))
        table = save(block.join(times, "product"), "product-factors")
        cells = table.mapInPandas(_overlaps, "cell int, value double").groupBy("cell").agg(F.sum("value")).orderBy("cell").collect()
        if not cells:
            return table.select("product", F.col("q").alias("weights"))
        cells = np.array([value for _, value in cells])
        own, moved = (m.reshape(width, width) for m in np.split(cells[:-1], 2))
        sizes, axes = np.linalg.eigh(own)
        kept = sizes > NOTHING * sizes[-1]
        basis = axes[:, kept] / np.sqrt(sizes[kept])
        inner = basis.T @ moved @ basis
        values, vectors = np.linalg.eigh((inner + inner.T) / 2)
        kept = np.flatnonzero(values > NOTHING * values[-1])[::-1]
        values, ritz = values[kept], basis @ vectors[:, kept]
        if np.sqrt(cells[-1]) <= PRECISION:
            break
        width = len(values)
        block = table.mapInPandas(_next_block(ritz, values, rank), "product string, q array<double>, turn double")
    leading = ritz[:, :rank]
    held = {r["product"]: r["q"] for r in table.where(F.col("product").isin(list(targets))).collect()}  # one row a target
    rows = np.array([held.get(name, np.zeros(len(leading))) for name in targets])
    return table.mapInPandas(_weights(leading @ (rows @ leading).T), "product string, weights array<double>")
