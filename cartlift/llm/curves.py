"""Approximate nearest neighbours by Euclidean distance, along space-filling curves.

1. Equal vectors become one entry with its smallest ids, so copies cost nothing.
2. Several times, entries are projected to a few random directions, shifted, and put in the order
   in which a Hilbert curve passes them.  What is near tends to be near on some of the curves.
3. For a few queries the nearest entries are also found by comparing all.  Their distance along
   the curves tells how wide a window has to be to hold the wanted share of all neighbours.
4. Every query is compared with the windows around it on all curves, with the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlift.llm.tables import saved
from cartlift.session import ship_package

CURVES = 8
DIRECTIONS = 8  # that the vectors are projected to for each curve
BITS = 7  # of a coordinate on the curve
PROBES = 128  # queries that are compared with all entries to measure the windows
SAMPLE = 4096  # entries from which the spread of the projections is taken
CHUNK = 4096  # neighbours on a curve that one task compares at a time
MARGIN = 0.03  # by which the share looked for exceeds the wanted one


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with whole coordinates below ``2 ** bits``, a row each.

    From the highest bit down, each cell's own curve is the whole one turned and mirrored:
    the steps undo that, and a Gray code then numbers the cells.
    """
    axes = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(axes)):
            high = (axes[axis] >> bit) & 1 == 1
            swapped = np.where(high, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] ^= np.where(high, below, swapped)
            axes[axis] ^= swapped if axis else 0
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | (((axis ^ flips) >> bit) & 1)
    return keys


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows in double precision, with zeros for missing trailing components."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _entries(vectors: DataFrame, copies: int) -> DataFrame:
    """Distinct vectors with their smallest ids: of more copies, none can be among the nearest."""
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    kept = vectors.select("id", "vector").withColumn("rank", first).where(F.col("rank") <= copies)
    grouped = kept.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    return saved(grouped.withColumn("entry", F.monotonically_increasing_id()), "curves-entries")


def _places(entries: DataFrame, width: int) -> DataFrame:
    """``entry``, ``curve`` and ``place``: all curves one after the other in one numbering."""
    sample = entries.orderBy(F.xxhash64("entry")).limit(SAMPLE).select("vector").toArrow()
    draw = np.random.default_rng(7)
    turns = draw.normal(size=(CURVES, width, DIRECTIONS)) / math.sqrt(width)
    shifts = draw.uniform(0, 1, (CURVES, DIRECTIONS))
    known = matrix(sample["vector"], width) @ turns
    middle, spread = known.mean(axis=1, keepdims=True), 3 * known.std(axis=1, keepdims=True) + 1e-300

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside = np.clip((matrix(batch.column(1), width) @ turns - middle) / spread, -1, 1)
            # The shift moves the points by up to half the cube that the curve fills.
            cells = ((inside + 1 + 2 * shifts[:, None]) / 4 * ((1 << BITS) - 1)).astype(np.int64)
            for curve in range(CURVES):
                columns = [batch.column(0), pa.array(np.full(batch.num_rows, curve), pa.int32()), pa.array(hilbert_keys(cells[curve], BITS))]
                yield pa.RecordBatch.from_arrays(columns, names=["entry", "curve", "key"])

    keys = entries.select("entry", "vector").mapInArrow(run, "entry long, curve int, key long")
    ordered = keys.repartitionByRange("curve", "key", "entry").sortWithinPartitions("curve", "key", "entry")
    # The ids count from 0 in every partition, whose number stands in the upper bits.
    row = F.monotonically_increasing_id()
    rows = saved(ordered.select("entry", "curve", F.shiftright(row, 33).alias("part"), row.bitwiseAND((1 << 33) - 1).alias("row")), "curves-rows")
    sizes = rows.groupBy("part").agg(F.count(F.lit(1)).alias("size"))  # one row a partition
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    starts = F.broadcast(sizes.select("part", before.alias("before")))
    return rows.join(starts, "part").select("entry", "curve", (F.col("before") + F.col("row")).alias("place"))


def _nearest(ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and distance of the ``k`` nearest rows of every query, ties by ``ids``."""
    product = (rows**2).sum(axis=1) - 2 * queries @ rows.T
    limit = np.partition(product, min(k, len(rows)) - 1, axis=1)[:, min(k, len(rows)) - 1]
    # Rounding can make the sum of squares differ from the distance by this much.
    slack = 1e-12 * (1 + (rows**2).sum(axis=1).max() + (queries**2).sum(axis=1))
    query, row = np.nonzero(product <= (limit + slack)[:, None])
    distance = np.sqrt(((queries[query] - rows[row]) ** 2).sum(axis=1))
    order = np.lexsort((ids[row], distance, query))
    query, row, distance = query[order], row[order], distance[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], row[best], distance[best]


def _window(entries: DataFrame, asked: DataFrame, places: DataFrame, width: int, k: int, share: float) -> int:
    """Places to either side of a query within which some curve has the wanted share of neighbours."""
    probes = asked.orderBy(F.xxhash64("entry")).limit(PROBES).join(entries, "entry").select("entry", "vector").toArrow()
    names, queries = probes["entry"].to_numpy(), matrix(probes["vector"], width)
    if not len(names):
        return 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = batch.column(0).to_numpy()
                query, row, distance = _nearest(own, matrix(batch.column(1), width), queries, k + 1)
                yield pa.RecordBatch.from_arrays([pa.array(names[query]), pa.array(own[row]), pa.array(distance)], names=["probe", "entry", "distance"])

    found = entries.select("entry", "vector").mapInArrow(run, "probe long, entry long, distance double").where("probe <> entry")
    best = F.row_number().over(Window.partitionBy("probe").orderBy("distance", "entry"))
    near = found.withColumn("rank", best).where(F.col("rank") <= k)
    own = places.select(F.col("entry").alias("probe"), "curve", F.col("place").alias("from"))
    apart = near.join(places, "entry").join(own, ["probe", "curve"]).groupBy("probe", "entry").agg(F.min(F.abs(F.col("place") - F.col("from"))).alias("apart"))
    return apart.agg(F.percentile("apart", min(1.0, share + MARGIN))).first()[0] or 0


def nearest_vectors(
    vectors: DataFrame, asks: Column, k: int = 10, key: str = "vec_id", vector: str = "vector", share: float = 0.9
) -> DataFrame:
    """``query_id``, ``rank``, the key and ``score`` (Euclidean distance) of the ``k`` nearest rows
    found for every row for which ``asks`` holds, among all rows but itself.

    On average at least about ``share`` of the true neighbours are found; distances are exact and
    ties go to the smaller key.  Vectors that are null, zero, or hold a null or a non-finite
    component take no part, and missing trailing components count as 0.  The more the vectors
    resemble noise, the wider the windows grow: no order along a line keeps those near that are
    near in many independent directions.
    """
    ship_package(vectors.sparkSession)
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(sound).select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    entries = _entries(rows, k + 1)
    n, width = entries.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    queries = saved(rows.where("asks").join(entries, "vector").select(F.col("id").alias("query_id"), "entry"), "curves-queries")
    asked = queries.select("entry").distinct()
    places = saved(_places(entries, width), "curves-places") if n else entries.selectExpr("entry", "0 as curve", "entry as place")
    reach = math.ceil(_window(entries, asked, places, width, k, share))
    # Queries whose windows meet a chunk, a few thousand at a time.
    lots = max(1, math.ceil(asked.count() / max(n, 1) * (2 * reach + CHUNK) / CHUNK))

    def once(table: pa.Table, name: str) -> pa.Table:
        # A chunk can hold an entry twice, where one curve ends and the next one starts.
        return table.take(pa.array(np.unique(table[name].to_numpy(), return_index=True)[1]))

    def compare(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if ours.num_rows and theirs.num_rows:
            ours, theirs = once(ours, "entry"), once(theirs, "query")
            query, row, distance = _nearest(ours["first"].to_numpy(), matrix(ours["vector"], width), matrix(theirs["asked"], width), k + 1)
            found = [theirs["query"].to_numpy()[query], ours["entry"].to_numpy()[row], distance]
        return pa.table(dict(zip(("query", "entry", "score"), found)))

    placed = places.join(entries.select("entry", "vector", F.col("ids")[0].alias("first")), "entry")
    chunk = lambda place: F.floor(place / CHUNK)
    ours = placed.select("entry", "first", "vector", chunk(F.col("place")).alias("chunk"), F.explode(F.sequence(F.lit(0), F.lit(lots - 1))).alias("lot"))
    around = F.explode(F.sequence(chunk(F.greatest(F.col("place") - reach, F.lit(0))), chunk(F.col("place") + reach)))
    theirs = placed.join(asked, "entry", "left_semi").select(
        F.col("entry").alias("query"), F.col("vector").alias("asked"), around.alias("chunk"), F.pmod(F.xxhash64("entry"), F.lit(lots)).cast("int").alias("lot")
    )
    found = (
        ours.groupBy("chunk", "lot")
        .cogroup(theirs.groupBy("chunk", "lot"))
        .applyInArrow(compare, "query long, entry long, score double")
        .distinct()
        .join(entries.select("entry", "ids"), "entry")
    )
    best = F.row_number().over(Window.partitionBy("query").orderBy("score", F.col("ids")[0]))
    merged = found.withColumn("place", best).where(F.col("place") <= k + 1).select(F.col("query").alias("entry"), "ids", "score")
    matches = queries.join(merged, "entry").select("query_id", F.explode("ids").alias(key), "score").where(F.col(key) != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", key))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def embedding_vicinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest neighbours found for every hundredth embedding."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(embeddings, F.col("vec_id") % 100 == 0, vector="embedding")
