"""Collaborative filtering job: add-ons that receipts of the same kind hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlift.functions import split_side
from cartlift.operators import ranking as R
from cartlift.operators.cooccurrence import pair_counts
from cartlift.operators.models.factors import projection_weights
from cartlift.operators.selection import Candidates, names
from cartlift.plans.storage import read_table, saved, write_table
from cartlift.plans.upsell import DEFAULT_LIST, KS
from cartlift.session import job_dir
from cartlift.sources import Tables

RANK = 14
SAME_SCORE = R.within(1e-9)


def factor_scores(train: DataFrame, test: DataFrame, candidates: Candidates, rank: int = RANK) -> tuple[DataFrame, DataFrame]:
    """Scores of the candidates from the lines of train and test receipts.

    The first table has every candidate that a test receipt lacks.  The second has, for every
    candidate it holds (``hidden``), that one (label 1) and those it lacks, all scored as if the
    receipt did not hold it.  Receipts need a product that train receipts hold, and in the second
    table one besides the hidden candidate.  Candidates without a train receipt are left out.
    """
    weights = saved(projection_weights(pair_counts(train), names(candidates), rank, saved), "projection-weights")
    own = {r["product"]: r["weights"] for r in weights.where(F.col("product").isin(names(candidates))).collect()}  # one row a candidate
    each = [
        F.struct(F.lit(name).alias("candidate"), F.lit(pos).alias("candidate_pos"), F.sum(F.col("weights")[i]).alias("score"),
                 F.coalesce(F.bool_or(F.col("product") == name), F.lit(False)).alias("held"),
                 F.array(*[F.lit(float(w)) for w in own[name]]).alias("own"), F.lit(i).alias("i"))
        for i, (name, pos) in enumerate(candidates)
        if name in own
    ]
    lines = test.where(F.col("receipt_id").isNotNull()).select("receipt_id", F.col("product_name").alias("product")).distinct()
    known = lines.join(weights, "product").groupBy("receipt_id")
    if not each:
        none = known.agg(F.lit("").alias("candidate"), F.lit(0).alias("candidate_pos"), F.lit(0.0).alias("score")).where(F.lit(False))
        return none, none.withColumns({"hidden": F.lit(""), "label": F.lit(0)})
    receipts = saved(known.agg(F.count(F.lit(1)).alias("products"), F.array(*each).alias("cs")), "factor-scores")
    offers = receipts.select("receipt_id", F.inline("cs")).where(~F.col("held")).select("receipt_id", "candidate", "candidate_pos", "score")
    trials = receipts.where(F.col("products") > 1).select("receipt_id", "cs", F.explode(F.filter("cs", lambda c: c["held"])).alias("h"))
    trials = trials.select("receipt_id", "h", F.inline("cs")).where(~F.col("held") | (F.col("candidate") == F.col("h.candidate")))
    return offers, trials.select(
        "receipt_id",
        F.col("h.candidate").alias("hidden"),
        "candidate",
        "candidate_pos",
        F.col("held").cast("int").alias("label"),
        (F.col("score") - F.element_at("h.own", F.col("i") + 1)).alias("score"),
    )


def basket_factor_recommendations(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Writes and returns the three add-ons to offer each test receipt by its factors; writes their
    leave-one-out hit rates beside those of the popularity list on the same trials."""
    tables = Tables(spark, tables_dir)
    candidates, lines = tables.candidates(list_name), tables.receipt_lines
    train, test = (lines.where(F.col("receipt_id").isNotNull() & (split_side("receipt_id") == side)) for side in ("train", "test"))
    offers, trials = factor_scores(train, test, candidates)
    out = job_dir(spark, "factor_recommendations", tables_dir)
    write_table(R.top_k(offers, 3, near=SAME_SCORE, extra=()), f"{out}/top3")
    ranks = saved(R.leave_one_out_ranks(trials, by=["receipt_id", "hidden"], near=SAME_SCORE), "factor-ranks")
    popular = R.baseline_hit_rates(ranks.select(F.col("held_out").alias("candidate")), R.popularity_list(train, candidates), KS)
    rates = R.hit_rates(ranks, KS).withColumn("method", F.lit("factors")).unionByName(popular.withColumn("method", F.lit("popularity")))
    write_table(rates, f"{out}/hit_rates")
    return read_table(spark, f"{out}/top3")
