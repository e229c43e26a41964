"""Weekly retraining of the Naive Bayes upsell models.

Every week's models know all earlier receipts and are judged on that week's.  A model consists of
counts, so nothing is trained twice: the lines are counted once by week, and running totals over
the weeks give every version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlift.operators import ranking as R
from cartlift.operators import selection as S
from cartlift.operators.baskets import basket_profiles
from cartlift.operators.models.naive_bayes import naive_bayes_counts, naive_bayes_model, naive_bayes_scores
from cartlift.operators.selection import Candidates
from cartlift.plans.storage import read_table, saved, write_table
from cartlift.plans.upsell import DEFAULT_LIST, KS
from cartlift.session import job_dir
from cartlift.sources import Tables


def earlier_totals(counts: DataFrame, keys: Sequence[str], sums: Sequence[str], weeks: Sequence[dt.date]) -> DataFrame:
    """For every one of ``weeks`` the ``sums`` of each key over all rows of earlier weeks.

    A running total holds from the week after it to the next one in which the key occurs.
    """
    by_key = Window.partitionBy(*keys).orderBy("week")
    running = counts.select(
        "week",
        *keys,
        *[F.sum(c).over(by_key.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in sums],
        F.lead("week").over(by_key).alias("_next"),
    )
    holds = F.filter(F.array(*map(F.lit, weeks)), lambda w: (w > F.col("week")) & (F.col("_next").isNull() | (w <= F.col("_next"))))
    return running.withColumn("week", F.explode(holds)).drop("_next")


def _held_lines(lines: DataFrame, profiles: DataFrame, candidates: Candidates) -> DataFrame:
    """Per week, receipt and candidate it holds: lines, and sum and number of their prices."""
    sold = S.only_items(lines.where(F.col("receipt_id").isNotNull()), S.names(candidates))
    per = sold.groupBy("receipt_id", F.col("product_name").alias("candidate")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_price").alias("value"), F.count("line_price").alias("priced")
    )
    return per.join(profiles.select("receipt_id", "week"), "receipt_id")


def retrain_weekly(lines: DataFrame, candidates: Candidates) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Models (as ``naive_bayes_fit`` gives them), candidate prices and hit rates of every week with
    receipts but the first; None if there is no such week.

    A receipt belongs to the Monday of the week of its first line; those without a time are left
    out.  Later weeks never change the rows of a week.
    """
    spark = lines.sparkSession
    profiles = basket_profiles(lines).where(F.col("ts").isNotNull())
    profiles = saved(profiles.withColumn("week", F.to_date(F.date_trunc("week", "ts"))), "weekly-profiles")
    sizes = {r["week"]: r["count"] for r in profiles.groupBy("week").count().collect()}  # one row a week
    first, *weeks = sorted(sizes) or [None]
    if not weeks:
        return None
    tested = [(w, sum(n for v, n in sizes.items() if v < w)) for w in weeks]
    tested = spark.createDataFrame(tested, "week date, train_receipts long")
    grid = tested.select("*", F.explode(S.candidate_array(candidates)).alias("c")).select("week", "c.candidate", "c.candidate_pos")

    counts = naive_bayes_counts(profiles, candidates, by=["week"])
    models = saved(naive_bayes_model(earlier_totals(counts, ["candidate", "kind", "feature"], ["c1", "c0"], weeks), by=["week"]), "weekly-models")
    held = saved(_held_lines(lines, profiles, candidates), "weekly-held")
    sums = ["lines", "value", "priced"]
    by_week = held.groupBy("week", "candidate").agg(*[F.sum(c).alias(c) for c in sums])
    known = grid.join(earlier_totals(by_week, ["candidate"], sums, weeks), ["week", "candidate"], "left")
    mean = F.try_divide(F.col("value").cast("double"), F.col("priced").cast("double"))
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.coalesce("lines", F.lit(0)).desc(), "candidate_pos"))
    known = saved(known.select("week", "candidate", F.coalesce(mean, F.lit(1.0)).alias("price"), place.alias("rank")), "weekly-prices")

    scores = naive_bayes_scores(models, profiles.where(F.col("week") > F.lit(first)), candidates, by=["week"])
    scored = scores.join(F.broadcast(known), ["week", "candidate"]).withColumn("score", F.col("probability") * F.col("price"))
    hits = {
        "naive_bayes": R.leave_one_out_ranks(scored, by=["week", "receipt_id"]),
        "popularity": held.select("week", "candidate").join(F.broadcast(known), ["week", "candidate"]),
    }
    rates = [R.hit_rates(ranks, KS, by=["week"]).withColumn("method", F.lit(method)) for method, ranks in hits.items()]
    every = tested.select("*", F.explode(F.array(*map(F.lit, hits))).alias("method")).select("*", F.explode(F.array(*map(F.lit, KS))).alias("k"))
    none = {c: F.coalesce(c, F.lit(0).cast(kind)).alias(c) for c, kind in (("hits", "long"), ("trials", "long"), ("hit_rate", "double"))}
    metrics = every.join(rates[0].unionByName(rates[1]), ["week", "method", "k"], "left")
    return models, known.select("week", "candidate", "price"), metrics.select("week", "method", "k", "train_receipts", *none.values())


METRICS = "week date, method string, k int, train_receipts long, hits long, trials long, hit_rate double"


def weekly_upsell_retraining(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Writes every week's models and prices, and writes and returns how well they and the
    popularity list did in that week."""
    tables = Tables(spark, tables_dir)
    found = retrain_weekly(tables.receipt_lines, tables.candidates(list_name))
    if found is None:
        return spark.createDataFrame([], METRICS)
    out = job_dir(spark, "weekly_upsell", tables_dir)
    for name, table in zip(("models", "prices", "metrics"), found):
        write_table(table, f"{out}/{name}")
    return read_table(spark, f"{out}/metrics")
