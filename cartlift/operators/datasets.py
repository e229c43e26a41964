"""Labelled per-candidate and attach datasets built from the basket profiles.

One row per (candidate, receipt): the receipt's item counts without the candidate's own
entry, the basket totals and calendar features, and ``label`` = the receipt holds the
candidate.  With ``totals="full"`` the totals include the candidate's lines (so they reveal
the label, as the original scripts do); ``totals="without_target"`` recomputes them from the
other lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlift.functions import split_side
from cartlift.operators.selection import Candidates, candidate_array

DATASET_COLUMNS = [
    "candidate",
    "candidate_pos",
    "receipt_id",
    "split",
    "label",
    "item_counts",
    "cart_size",
    "distinct_products",
    "total_value",
    "day_of_week",
    "hour",
    "is_weekend",
]


def _target_rows(profiles: DataFrame, target: str | None, totals: str) -> dict:
    held = F.try_element_at("items", F.col("candidate")) if target is None else F.try_element_at("items", F.lit(target))
    name = F.col("candidate") if target is None else F.lit(target)
    n_target = F.coalesce(held, F.lit(0))
    cols = {
        "label": (n_target > 0).cast("int"),
        "item_counts": F.map_filter("items", lambda k, v: k != name),
    }
    if totals == "full":
        cols.update(cart_size=F.col("cart_size"), distinct_products=F.col("distinct_products"), total_value=F.col("total_value"))
    elif totals == "without_target":
        value = F.coalesce(F.try_element_at("item_values", name), F.lit(0))
        cols.update(
            cart_size=(F.col("cart_size") - n_target).cast("bigint"),
            distinct_products=(F.col("distinct_products") - (n_target > 0).cast("bigint")).cast("bigint"),
            total_value=(F.col("total_value") - value).cast("decimal(20,2)"),
        )
    else:
        raise ValueError("totals must be 'full' or 'without_target'")
    return cols


def candidate_datasets(
    profiles: DataFrame,
    candidates: Candidates,
    totals: str = "full",
    test_fraction: float = 0.2,
    seed: int = 42,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Per-candidate labelled rows over all receipts, tagged with the seeded split.

    A receipt appears for a candidate when it holds at least one non-null product other
    than the candidate.  ``profiles`` comes from ``basket_profiles`` (with values when
    ``totals="without_target"``).  Its columns named in ``keep`` come first in every row.
    """
    rows = profiles.select("*", F.explode(candidate_array(candidates)).alias("_c")).withColumns(
        {"candidate": F.col("_c.candidate"), "candidate_pos": F.col("_c.candidate_pos")}
    )
    cols = _target_rows(rows, None, totals)
    # Another product than the candidate; jobs that need no counts then never build their map.
    rows = rows.withColumns(cols).where(F.size("items") > F.col("label"))
    return rows.withColumn("split", split_side("receipt_id", test_fraction, seed)).select(*keep, *DATASET_COLUMNS)


def attach_dataset(profiles: DataFrame, anchor: str, target: str, totals: str = "full") -> DataFrame:
    """Receipts holding ``anchor`` with another non-null product than ``target``; label = holds target."""
    rows = profiles.where(F.try_element_at("items", F.lit(anchor)).isNotNull())
    rows = rows.withColumns(_target_rows(rows, target, totals)).where(F.size("item_counts") > 0)
    return rows.select(
        "receipt_id",
        "label",
        "item_counts",
        "cart_size",
        "distinct_products",
        "total_value",
        "day_of_week",
        "hour",
        "is_weekend",
    )


def label_balance(datasets: DataFrame, candidates: Candidates) -> DataFrame:
    """n, positives and rate per candidate and side ('train', 'test', 'all')."""
    sides = F.array(F.col("split"), F.lit("all"))
    agg = (
        datasets.select("candidate", F.explode(sides).alias("split"), "label")
        .groupBy("candidate", "split")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("positives"))
    )
    grid = F.explode(F.array(F.lit("train"), F.lit("test"), F.lit("all")))
    spark = datasets.sparkSession
    frame = spark.range(1).select(F.explode(candidate_array(candidates)).alias("c")).select(
        F.col("c.candidate").alias("candidate"), grid.alias("split")
    )
    return (
        frame.join(agg, ["candidate", "split"], "left")
        .select(
            "candidate",
            "split",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        )
        .withColumn("rate", F.try_divide(F.col("positives").cast("double"), F.col("n").cast("double")))
    )


def train_vocabulary(datasets: DataFrame) -> DataFrame:
    """(candidate, feature): products present in each candidate's train item counts."""
    return (
        datasets.where(F.col("split") == "train")
        .select("candidate", F.explode(F.map_keys("item_counts")).alias("feature"))
        .distinct()
    )


def align_item_counts(rows: DataFrame, vocabulary: DataFrame, keys: Sequence[str] = ("candidate",)) -> DataFrame:
    """Projects item counts onto a vocabulary: unseen products are dropped and counted.

    Returns the rows with ``item_counts`` restricted to the vocabulary and
    ``dropped_products`` = distinct products outside it.  Works as an exploded join, so the
    vocabulary never has to fit in memory.
    """
    keys = list(keys)
    exploded = rows.select(*keys, "receipt_id", F.explode("item_counts").alias("feature", "n"))
    vocab = vocabulary.select(*keys, "feature", F.lit(True).alias("_in"))
    tagged = exploded.join(vocab, keys + ["feature"], "left")
    agg = tagged.groupBy(*keys, "receipt_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("_in"), F.struct("feature", "n")))).alias("_kept"),
        F.count_if(F.col("_in").isNull()).cast("bigint").alias("dropped_products"),
    )
    return (
        rows.join(agg, keys + ["receipt_id"], "left")
        .withColumn("item_counts", F.coalesce(F.col("_kept"), F.create_map().cast("map<string,bigint>")))
        .withColumn("dropped_products", F.coalesce("dropped_products", F.lit(0)).cast("bigint"))
        .drop("_kept")
    )
