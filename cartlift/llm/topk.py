"""Exact nearest neighbours by inner product, with no-random-access aggregation.

Each block of vectors keeps one sorted list per dimension.  A query reads the lists from the
end that helps it most, a step deeper each time.  What it has read bounds every vector's score
from below and above; once no vector outside the best can still qualify, reading stops and the
few remaining ones are scored in full.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlift.session import ship_package

BLOCK_ROWS = 4096
QUERY_ROWS = 4096
DEPTHS = (0.25, 0.5)  # shares of each list read before the bounds are looked at


class SortedLists:
    """A block of integer vectors with every dimension's values in sorted order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        rows = np.argsort(vectors, axis=0, kind="stable").T
        values = np.take_along_axis(vectors.T, rows, axis=1).astype(np.float64)
        # First from the smallest value up, then from the largest down.
        self.rows = np.stack((rows, rows[:, ::-1]))
        self.values = np.stack((values, values[:, ::-1]))

    def best(self, query: np.ndarray, k: int, skip: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors (ties: smaller ids), without the id ``skip``."""
        n, dims = self.vectors.shape
        side, every = (query > 0).astype(np.int64), np.arange(dims)
        weight = query.astype(np.float64)
        worst = (weight * self.values[side, every, -1]).sum()
        left = np.flatnonzero(self.ids != skip) if skip is not None else np.arange(n)
        for depth in DEPTHS:
            m = math.ceil(depth * n)
            if len(left) <= 4 * k or m >= n:
                break
            read = self.rows[side, every, :m].ravel()
            gains = self.values[side, every, :m] * weight[:, None]
            frontier = gains[:, -1]
            lower = worst + np.bincount(read, (gains - (weight * self.values[side, every, -1])[:, None]).ravel(), n)
            upper = frontier.sum() + np.bincount(read, (gains - frontier[:, None]).ravel(), n)
            least = np.partition(lower[left], len(left) - k)[len(left) - k]
            left = left[upper[left] >= least - 0.5]
        totals = self.vectors[left] @ query
        order = np.lexsort((self.ids[left], -totals))[:k]
        return self.ids[left][order], totals[order]


def top_matches(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query: ``query_id``, ``rank``,
    ``vec_id``, ``score``; ties go to the smaller id and a query never finds its own id.

    Components are integers; results are exact while scores stay below 2^53.  Rows without a
    vector or with a null component take no part, and missing trailing components count as 0.
    Vectors and queries meet in blocks, so no task holds more than one block of each.
    """
    ship_package(vectors.sparkSession)
    whole = F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull())
    vectors = vectors.where(whole).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    queries = queries.where(whole).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    query_blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))

    def placed(df: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        df = df.withColumn(names[0], F.pmod(F.xxhash64("id"), F.lit(own)).cast("int"))
        return df.withColumn(names[1], F.explode(F.sequence(F.lit(0), F.lit(other - 1))))

    def matrix(column: pd.Series, dims: int) -> np.ndarray:
        out = np.zeros((len(column), dims), np.int64)
        for row, values in zip(out, column):
            row[: len(values)] = values
        return out

    def search(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(ours) and len(theirs):
            dims = max(1, ours["vector"].map(len).max(), theirs["vector"].map(len).max())
            lists = SortedLists(ours["id"].to_numpy(np.int64), matrix(ours["vector"], dims))
            for query, values in zip(theirs["id"].tolist(), matrix(theirs["vector"], dims)):
                ids, totals = lists.best(values, k, query)
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids, "score": totals}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    pairs = (
        placed(vectors, blocks, query_blocks, ("_block", "_query_block"))
        .groupBy("_block", "_query_block")
        .cogroup(placed(queries, query_blocks, blocks, ("_query_block", "_block")).groupBy("_block", "_query_block"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best matches of every fiftieth embedding, on components in steps of 1/256."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    vectors = rows.select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("vector")
    )
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0))
