"""Calibrated upsell ranking: Naive Bayes probabilities, corrected on held-back receipts.

Naive Bayes counts related products as independent evidence, so its probabilities are too extreme.
Ranking by expected revenue multiplies them by prices and therefore needs true ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlift.functions import split_bucket
from cartlift.operators import ranking as R
from cartlift.operators.models.calibration import DIGITS, calibrated, calibration_curves
from cartlift.operators.models.naive_bayes import naive_bayes_fit, naive_bayes_scores
from cartlift.plans.storage import read_table, saved, write_table
from cartlift.plans.upsell import DEFAULT_LIST, KS, UpsellData
from cartlift.session import job_dir

METHODS = ("raw", "calibrated")


def calibrated_scores(data: UpsellData) -> tuple[DataFrame, DataFrame]:
    """The curves, and the test rows with ``probability`` and ``calibrated``.

    A fifth of the receipts tests, a fifth calibrates and the models are fitted on the rest.
    """
    bucket = split_bucket("receipt_id")
    model = naive_bayes_fit(data.profiles.where(bucket >= 4000), data.candidates)
    scores = naive_bayes_scores(model, data.profiles.where(bucket < 4000), data.candidates)
    scores = saved(scores.withColumn("x", F.round("probability", DIGITS)), "calibration-scores")
    curves = saved(calibration_curves(scores.where(bucket >= 2000)), "calibration-curves")
    return curves, saved(calibrated(scores.where(bucket < 2000), curves), "calibrated-scores")


def ranking_quality(scored: DataFrame) -> DataFrame:
    """(method, brier, trials, hit_at_k...): squared error and leave-one-out hit rates of both
    probabilities, each times ``price``."""
    each = F.array(*[F.struct(F.lit(m).alias("method"), F.col(c).alias("p")) for m, c in zip(METHODS, ("probability", "calibrated"))])
    rows = scored.select("receipt_id", "candidate", "candidate_pos", "label", "price", F.inline(each))
    rows = rows.withColumn("score", F.col("p") * F.col("price"))
    brier = rows.groupBy("method").agg(F.avg((F.col("p") - F.col("label")) ** 2).alias("brier"))
    rates = R.hit_rates(R.leave_one_out_ranks(rows, by=["method", "receipt_id"]), KS, by=["method"])
    hits = [F.max(F.when(F.col("k") == k, F.col("hit_rate"))).alias(f"hit_at_{k}") for k in KS]
    rates = rates.groupBy("method").agg(F.max("trials").alias("trials"), *hits)
    both = scored.sparkSession.createDataFrame([(m,) for m in METHODS], "method string")
    filled = [F.coalesce(f"hit_at_{k}", F.lit(0.0)).alias(f"hit_at_{k}") for k in KS]
    return both.join(brier, "method", "left").join(rates, "method", "left").select(
        "method", "brier", F.coalesce("trials", F.lit(0).cast("long")).alias("trials"), *filled
    )


def calibrated_upsell_ranking(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Writes the calibration curves and the three add-ons to offer each test receipt by calibrated
    expected revenue; writes and returns how both probabilities do."""
    d = UpsellData(spark, tables_dir, list_name)
    curves, scored = calibrated_scores(d)
    scored = scored.join(F.broadcast(d.candidate_prices), "candidate")  # one row per candidate
    out = job_dir(spark, "calibrated_upsell", tables_dir)
    write_table(curves, f"{out}/curves")
    offers = scored.where(F.col("label") == 0).withColumn("score", F.col("calibrated") * F.col("price"))
    write_table(R.top_k(offers, 3, extra=("calibrated",)), f"{out}/top3")
    write_table(ranking_quality(scored), f"{out}/quality")
    return read_table(spark, f"{out}/quality")
