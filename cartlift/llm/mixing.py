"""Mixing sources to target weights by balanced sampling.

A source whose target is r times its size takes every document floor(r) times, and once more
with probability r - floor(r).  The cube method draws these extra copies: it moves the
probabilities along directions that change neither the expected number of documents nor the
expected number of words until each is 0 or 1, so the words taken meet the target almost
exactly.  Blocks of documents are balanced in parallel; the up to two undecided documents of
each block go on to the next, much smaller, level.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlift.llm.tables import plain_names, saved
from cartlift.session import ship_package

BLOCK_ROWS = 2000
_EPS = 1e-9


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sizes: dict, weights: dict, total: float, cap: float = 2.0) -> dict:
    """Shares ``total`` by weight; no source gets over ``cap`` times its size, and what it
    leaves is shared again by weight among the others."""
    targets, free, rest = {}, set(sizes), float(total)
    while free:
        unit = rest / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * unit >= cap * sizes[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in free}
        targets |= {s: cap * sizes[s] for s in full}
        rest -= sum(cap * sizes[s] for s in full)
        free -= full
    return targets


def _move(p: np.ndarray, at: list[int], direction: list[float], draw: float) -> list[int]:
    """Moves the probabilities ``at`` along ``direction`` or against it, whichever ``draw``
    says with odds that keep each expectation, to the first bound; returns those still open."""
    moves = [(i, u) for i, u in zip(at, direction) if u]
    up = min((1 - p[i]) / u if u > 0 else -p[i] / u for i, u in moves)
    down = min(p[i] / u if u > 0 else (p[i] - 1) / u for i, u in moves)
    step = up if draw * (up + down) < down else -down
    for i, u in moves:
        p[i] += step * u
        if p[i] < _EPS or p[i] > 1 - _EPS:
            p[i] = round(p[i])
    return [i for i in at if 0 < p[i] < 1]


def balance(size: np.ndarray, p: np.ndarray, draws: np.random.Generator, land: bool) -> np.ndarray:
    """Cube method over one block: returns 0, 1 or, for up to two rows, an open probability.

    With ``land`` the last two are decided as well, keeping the words in balance as long as
    two are open.
    """
    p = p.copy()
    still: list[int] = []
    for i in np.flatnonzero((p > 0) & (p < 1)).tolist():
        still.append(i)
        if len(still) == 3:
            a, b, c = (float(size[j]) for j in still)
            direction = [b - c, c - a, a - b] if not a == b == c else [1.0, -1.0, 0.0]
            still = _move(p, still, direction, draws.random())
    while land and still:
        if len(still) == 2 and size[still].any():
            still = _move(p, still, [float(size[still[1]]), -float(size[still[0]])], draws.random())
        else:
            still = _move(p, still, [1.0] + [0.0] * (len(still) - 1), draws.random())
    return p


def _flight(columns: list[str], key: str, size: str, level: int, land: bool) -> Callable:
    """Balances one block; its rows' order and its draws depend on the rows and block only."""

    def fly(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_order", key, size], kind="stable").reset_index(drop=True)
        draws = np.random.default_rng([zlib.crc32(repr(group[0]).encode()), int(group[1]), level])
        rows["_p"] = balance(rows[size].to_numpy(), rows["_p"].to_numpy(), draws, land)
        return rows[columns]

    return fly


def take_copies(sized: DataFrame, rates: dict, key: str = "doc_id", source: str = "source", size: str = "size") -> DataFrame:
    """Adds ``copies``: how often each row is taken, so that every source takes about
    ``rates[source]`` times its total ``size``.

    The result depends on the rows only, not on their layout.  Sources are configuration: one
    rate each travels with the plan.  A null source is a source of its own; one without a
    rate takes nothing.
    """
    spark = sized.sparkSession
    ship_package(spark)
    table = spark.createDataFrame([(s, float(r)) for s, r in rates.items()], "_source string, _rate double")
    rows = saved(
        sized.drop("copies")
        .join(F.broadcast(table), F.col(source).eqNullSafe(F.col("_source")), "left")
        .withColumn("_rate", F.coalesce("_rate", F.lit(0.0)))
        .withColumn("_whole", F.floor(F.col("_rate") + _EPS))
        .withColumn("_p", F.greatest(F.col("_rate") - F.col("_whole"), F.lit(0.0)))
        .withColumn("_p", F.when(F.col("_p") < _EPS, 0.0).otherwise(F.col("_p"))),
        "mix-rows",
    )
    counts = {r["_source"]: r["count"] for r in rows.groupBy("_source").count().collect()}
    blocks = {s: max(1, math.ceil(n / BLOCK_ROWS)) for s, n in counts.items()}
    schema, done, level = rows.schema, [], 0
    while True:
        land = all(n == 1 for n in blocks.values())
        split = spark.createDataFrame(list(blocks.items()), "_from string, _blocks long")
        grouped = rows.join(F.broadcast(split), F.col("_source").eqNullSafe(F.col("_from"))).withColumn(
            "_block", F.pmod(F.xxhash64(F.col(key), F.lit(level)), F.col("_blocks"))
        )

        flown = grouped.withColumn("_order", F.xxhash64(key)).drop("_from", "_blocks").groupBy("_source", "_block").applyInPandas(
            _flight(schema.names, key, size, level, land), schema
        )
        if land:
            done.append(flown)
            break
        flown = saved(flown, f"mix-level{level}")
        is_open = (F.col("_p") > 0) & (F.col("_p") < 1)
        done.append(flown.where(~is_open))
        rows = flown.where(is_open)
        blocks = {s: max(1, math.ceil(2 * n / BLOCK_ROWS)) if n > 1 else 1 for s, n in blocks.items()}
        level += 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.withColumn("copies", (F.col("_whole") + F.col("_p")).cast("int")).drop("_source", "_rate", "_whole", "_p")


def source_sizes(sized: DataFrame, source: str = "source", size: str = "size") -> dict:
    """Total size of each source (few: sources are configuration)."""
    return {r[0]: int(r[1] or 0) for r in sized.groupBy(source).agg(F.sum(size)).collect()}


def mix_documents(docs: DataFrame, power: float = 0.7, cap: float = 2.0) -> DataFrame:
    """Repeats documents of small sources, so that a source's share of the words follows its
    size to the power ``power``.  The largest source is read once and none more than ``cap``
    times, so every document stays in the mix at least once."""
    plain, names = plain_names(docs)
    key, source = names["doc_id"], names["source"]
    sized = saved(plain.select(key, source, word_count(names["text"]).alias("_size")), "mix-sizes")
    sizes = source_sizes(sized, source, "_size")
    largest = max(sizes.values(), default=0)
    rates = {s: min(cap, (largest / n) ** (1 - power)) if n else 1.0 for s, n in sizes.items()}
    copies = take_copies(sized, rates, key, source, "_size")
    again = copies.groupBy(F.col(key).alias("_id")).agg(F.max("copies").alias("_copies"))
    return (
        plain.join(again, F.col(key).eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*plain.columns)
        .toDF(*docs.columns)
    )


def weighted_word_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixes all documents to one and a half times their words, with source weights 5, 2, 1
    repeating in name order and no source read more than twice."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = saved(docs.select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    sizes = source_sizes(sized)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = water_fill(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(sizes.values()))
    rates = {s: targets[s] / sizes[s] if sizes[s] else 0.0 for s in names}
    totals = spark.createDataFrame([(s, sizes[s], float(targets[s])) for s in names], "_name string, source_size long, target double")
    return (
        take_copies(sized, rates)
        .join(F.broadcast(totals), F.col("source").eqNullSafe(F.col("_name")))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
    )
