"""Per-receipt ranking of candidates, leave-one-out ranks and the fixed baseline lists.

Ranking is per receipt over at most one row per candidate, so each receipt's scores are
gathered into one small array (bounded by the candidate list) and ranked with higher-order
functions inside the JVM.  Scores equal within a relative tolerance tie, and ties go to
the smaller ``candidate_pos``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartlift.operators.selection import Candidates, candidate_array, names

TOLERANCE = 1e-12


Near = Callable[[Column, Column], Column]


def nearly_equal(a: Column, b: Column) -> Column:
    return F.abs(a - b) <= F.lit(TOLERANCE) * F.greatest(F.abs(a), F.abs(b))


def within(distance: float) -> Near:
    """Scores tie up to this distance, whatever their size."""
    return lambda a, b: F.abs(a - b) <= F.lit(distance)


def _beats(o: Column, x: Column, same: Near) -> Column:
    """o ranks ahead of x: a clearly higher score, or a tied score and a smaller position."""
    near = same(o["score"], x["score"])
    return (~near & (o["score"] > x["score"])) | (near & (o["candidate_pos"] < x["candidate_pos"]))


def top_k(scored: DataFrame, k: int, by: Sequence[str] = ("receipt_id",), near: Near = nearly_equal, extra: Sequence[str] = ("probability",)) -> DataFrame:
    """Top ``k`` rows per group by ``score`` descending, ties by ``candidate_pos``.

    ``scored`` has the group columns, candidate, candidate_pos, score and ``extra`` columns.
    Returns the group columns, rank (1..k), candidate, ``extra`` and score.
    """
    by = list(by)
    fields = ["candidate", "candidate_pos", "score", *extra]
    grouped = scored.groupBy(*by).agg(F.collect_list(F.struct(*fields)).alias("cs"))
    counted = F.transform(
        "cs", lambda x: F.struct(*[x[f].alias(f) for f in fields], (F.size(F.filter("cs", lambda o: _beats(o, x, near))) + 1).alias("r"))
    )
    ordered = F.array_sort(
        counted,
        lambda a, b: F.when(a["r"] != b["r"], F.when(a["r"] < b["r"], -1).otherwise(1)).otherwise(
            F.when(a["candidate_pos"] < b["candidate_pos"], -1).when(a["candidate_pos"] > b["candidate_pos"], 1).otherwise(0)
        ),
    )
    return (
        grouped.select(*by, F.posexplode(ordered).alias("i", "x"))
        .where(F.col("i") < k)
        .select(*by, (F.col("i") + 1).cast("int").alias("rank"), "x.candidate", *[F.col(f"x.{f}") for f in extra], "x.score")
    )


def leave_one_out_ranks(scored: DataFrame, by: Sequence[str] = ("receipt_id",), near: Near = nearly_equal) -> DataFrame:
    """Rank of each held candidate when it is hidden and the receipt is ranked again.

    ``scored`` has one row per scored (receipt, candidate) with ``label`` = the receipt holds
    it.  Eligible in a trial are the held-out candidate and the candidates the receipt does
    not hold; rank = 1 + eligible candidates ranking ahead of it.  Scores come from the full
    receipt, so one pass ranks every trial.
    """
    by = list(by)
    grouped = scored.groupBy(*by).agg(
        F.collect_list(F.struct("candidate", "candidate_pos", "score", (F.col("label") == 1).alias("held"))).alias("cs")
    )
    trials = F.transform(
        F.filter("cs", lambda x: x["held"]),
        lambda x: F.struct(
            x["candidate"].alias("held_out"),
            (F.size(F.filter("cs", lambda o: ~o["held"] & _beats(o, x, near))) + 1).alias("rank"),
            x["score"].alias("score"),
        ),
    )
    return grouped.select(*by, F.explode(trials).alias("t")).select(*by, "t.held_out", F.col("t.rank").cast("int").alias("rank"), "t.score")


def hit_rates(ranks: DataFrame, ks: Sequence[int] = (1, 3, 5), by: Sequence[str] = ()) -> DataFrame:
    """(by..., k, hits, trials, hit_rate): share of trials ranked within k; 0 without trials."""
    by = list(by)
    aggs = [F.count(F.lit(1)).alias("trials")] + [F.count_if(F.col("rank") <= k).alias(f"h{k}") for k in ks]
    agg = ranks.groupBy(*by).agg(*aggs)
    stack = ", ".join(f"{k}, h{k}" for k in ks)
    return agg.select(*by, F.expr(f"stack({len(ks)}, {stack}) as (k, hits)"), "trials").select(
        *by,
        F.col("k").cast("int").alias("k"),
        F.col("hits").cast("bigint").alias("hits"),
        F.col("trials").cast("bigint").alias("trials"),
        F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("trials").cast("double")), F.lit(0.0)).alias("hit_rate"),
    )


def popularity_list(train_lines: DataFrame, candidates: Candidates) -> DataFrame:
    """Candidates by train units sold (lines, not receipts); unsold stay with 0; ties by position."""
    counts = train_lines.where(F.col("product_name").isin(names(candidates))).groupBy("product_name").agg(
        F.count(F.lit(1)).alias("lines")
    )
    spark = train_lines.sparkSession
    frame = spark.range(1).select(F.explode(candidate_array(candidates)).alias("c")).select("c.candidate", "c.candidate_pos")
    # At most one row per candidate: a single-partition window is bounded by the list size.
    w = Window.orderBy(F.desc("lines"), "candidate_pos")
    return (
        frame.join(F.broadcast(counts), frame.candidate == counts.product_name, "left")
        .select("candidate", "candidate_pos", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
        .withColumn("rank", F.row_number().over(w).cast("int"))
    )


def revenue_list(train_lines: DataFrame, candidates: Candidates) -> DataFrame:
    """Candidates with train lines by summed price; ties by name in binary order."""
    rev = (
        train_lines.where(F.col("product_name").isin(names(candidates)))
        .groupBy("product_name")
        .agg(F.coalesce(F.sum("line_price"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
        .withColumnRenamed("product_name", "candidate")
    )
    w = Window.orderBy(F.desc("revenue"), "candidate")
    return rev.withColumn("rank", F.row_number().over(w).cast("int"))


def baseline_hit_rates(held_pairs: DataFrame, ranking: DataFrame, ks: Sequence[int] = (1, 3, 5), by: Sequence[str] = ()) -> DataFrame:
    """Hit rates of a fixed list over (receipt, held candidate) pairs; absent from the list never hits."""
    ranks = held_pairs.join(F.broadcast(ranking.select("candidate", F.col("rank").alias("_r"))), "candidate", "left")
    return hit_rates(ranks.withColumn("rank", F.coalesce("_r", F.lit(1 << 30))), ks, by)
