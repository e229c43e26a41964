"""Bernoulli Naive Bayes for many candidates at once, as aggregations.

For candidate c with n_y train rows of class y, c_yj of them having feature j positive:
p_yj = (c_yj + 1) / (n_y + 2) and the prior is n_1 / n (not smoothed).  The posterior is a
sparse linear model in log-odds form,

    P = sigmoid(bias + sum over positive features j of w_j)
    w_j  = logit(p_1j) - logit(p_0j)
    bias = ln(n_1 / n_0) + sum over all vocabulary features ln((1 - p_1j) / (1 - p_0j)),

so scoring only touches the features present in a row.  Both passes read each receipt's products
once for all candidates: counts and weights have a column for each candidate.  Nothing is
collected.

Models can be fitted side by side for several groups of receipts, named by columns ``by``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlift.operators.datasets import candidate_datasets
from cartlift.operators.selection import Candidates, names

NB_CONTEXT = ("cart_size", "distinct_products", "total_value", "day_of_week", "is_weekend")


def _positive(col: str):
    return F.coalesce(F.col(col) > 0, F.lit(False))


def naive_bayes_counts(
    profiles: DataFrame, candidates: Candidates, context: Sequence[str] = NB_CONTEXT, totals: str = "full", by: Sequence[str] = ()
) -> DataFrame:
    """(by..., candidate, kind, feature, c1, c0): rows of each class in which a feature is positive.

    Of kind 'rows' there is one line per candidate with all rows of each class.
    """
    label1 = F.col("label") == 1
    rows = candidate_datasets(profiles, candidates, totals, keep=by)
    aggs = [F.count_if(label1).alias("rows__1"), F.count_if(~label1).alias("rows__0")]
    for f in context:
        aggs += [F.count_if(_positive(f) & label1).alias(f"{f}__1"), F.count_if(_positive(f) & ~label1).alias(f"{f}__0")]
    stack = ", ".join(f"'{'context' if f in context else 'rows'}', '{f}', `{f}__1`, `{f}__0`" for f in ("rows", *context))
    whole = rows.groupBy(*by, "candidate").agg(*aggs)
    whole = whole.select(*by, "candidate", F.expr(f"stack({1 + len(context)}, {stack}) as (kind, feature, c1, c0)"))

    held = [F.map_contains_key("items", F.lit(name)).alias(f"_{i}") for i, name in enumerate(names(candidates))]
    products = profiles.select(*by, *held, F.explode(F.map_keys("items")).alias("feature"))
    counted = products.groupBy(*by, "feature").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(f"_{i}").alias(f"_{i}") for i in range(len(held))])
    each = F.array(
        *[F.struct(F.lit(name).alias("candidate"), F.col(f"_{i}").alias("c1"), (F.col("n") - F.col(f"_{i}")).alias("c0")) for i, name in enumerate(names(candidates))]
    )
    items = counted.select(*by, "feature", F.explode(each).alias("x")).where(F.col("x.candidate") != F.col("feature"))
    return whole.unionByName(items.select(*by, "x.candidate", F.lit("item").alias("kind"), "feature", "x.c1", "x.c0"))


def naive_bayes_model(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., candidate, kind, feature, p1, p0, prior) from the counts of the train rows."""
    rows = counts.where(F.col("kind") == "rows").select(*by, "candidate", F.col("c1").alias("n1"), F.col("c0").alias("n0"))
    # One row per candidate and group.
    features = counts.where(F.col("kind") != "rows").join(F.broadcast(rows), [*by, "candidate"])
    return features.select(
        *by,
        "candidate",
        "kind",
        "feature",
        ((F.col("c1") + 1) / (F.col("n1") + 2)).alias("p1"),
        ((F.col("c0") + 1) / (F.col("n0") + 2)).alias("p0"),
        (F.col("n1") / (F.col("n1") + F.col("n0"))).alias("prior"),
    )


def naive_bayes_fit(
    profiles: DataFrame, candidates: Candidates, context: Sequence[str] = NB_CONTEXT, totals: str = "full"
) -> DataFrame:
    """(candidate, kind, feature, p1, p0, prior) from the profiles of the train receipts."""
    return naive_bayes_model(naive_bayes_counts(profiles, candidates, context, totals))


def naive_bayes_weights(model: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Log-odds form: (per-candidate bias and prior, per-feature weights)."""
    w = model.withColumns(
        {
            "weight": F.ln(F.col("p1") / (1 - F.col("p1"))) - F.ln(F.col("p0") / (1 - F.col("p0"))),
            "absent": F.ln((1 - F.col("p1")) / (1 - F.col("p0"))),
        }
    )
    prior = F.first("prior")
    bias = F.ln(prior / (1 - prior)) + F.sum("absent")
    per_candidate = w.groupBy(*by, "candidate").agg(
        prior.alias("prior"),
        F.when((prior > 0) & (prior < 1), bias).alias("bias"),
    )
    return per_candidate, w.select(*by, "candidate", "kind", "feature", "weight")


def naive_bayes_scores(
    model: DataFrame,
    profiles: DataFrame,
    candidates: Candidates,
    context: Sequence[str] = NB_CONTEXT,
    totals: str = "full",
    by: Sequence[str] = (),
) -> DataFrame:
    """(by..., candidate, candidate_pos, receipt_id, label, probability) of every receipt for each
    candidate with a model.

    Features are binarised as value > 0 (NULL counts 0).  Products outside the candidate's
    vocabulary are ignored.  A candidate with no positive train row scores 0 and one with
    no negative train row scores 1.
    """
    per_candidate, weights = naive_bayes_weights(model, by)
    ctx_w = weights.where(F.col("kind") == "context").groupBy(*by, "candidate").agg(
        *[F.coalesce(F.max(F.when(F.col("feature") == f, F.col("weight"))), F.lit(0.0)).alias(f"w_{f}") for f in context]
    )
    # One row per candidate and group: bounded by the candidate list, so it is broadcast.
    per_candidate = F.broadcast(per_candidate.join(ctx_w, [*by, "candidate"]))
    own = [F.sum(F.when(F.col("candidate") == name, F.col("weight"))).alias(f"_{i}") for i, name in enumerate(names(candidates))]
    by_product = weights.where(F.col("kind") == "item").groupBy(*by, "feature").agg(*own)
    sums = F.array(*[F.coalesce(F.sum(f"_{i}"), F.lit(0.0)) for i in range(len(own))])
    per_receipt = (
        profiles.select(*by, "receipt_id", F.explode(F.map_keys("items")).alias("feature"))
        .join(by_product, [*by, "feature"])
        .groupBy("receipt_id")
        .agg(F.map_from_arrays(F.array(*map(F.lit, names(candidates))), sums).alias("_sums"))
    )
    rows = candidate_datasets(profiles.join(per_receipt, "receipt_id", "left"), candidates, totals, keep=[*by, "_sums"])
    z = F.col("bias") + F.coalesce(F.try_element_at("_sums", F.col("candidate")), F.lit(0.0))
    for f in context:
        z = z + F.when(_positive(f), F.col(f"w_{f}")).otherwise(0.0)
    prob = F.when(F.col("prior") <= 0, F.lit(0.0)).when(F.col("prior") >= 1, F.lit(1.0)).otherwise(1.0 / (1.0 + F.exp(-z)))
    return rows.join(per_candidate, [*by, "candidate"]).select(
        *by, "candidate", "candidate_pos", "receipt_id", "label", prob.alias("probability")
    )
