"""Product co-occurrence: how many receipts hold two products together.

Each receipt's products are gathered once and paired within the row, every pair from one side only;
pairs are counted on the map side, so only totals per pair are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(lines: DataFrame) -> DataFrame:
    """(product, other, receipts) for every ordered pair bought together, and for every product with
    itself: the receipts that hold it."""
    named = lines.where(F.col("receipt_id").isNotNull() & F.col("product_name").isNotNull())
    held = named.groupBy("receipt_id").agg(F.collect_set("product_name").alias("items"))
    one = held.select("items", F.explode("items").alias("a"))
    pairs = one.select("a", F.explode(F.filter("items", lambda b: b >= F.col("a"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("receipts"))
    sides = [F.struct(F.col(x).alias("product"), F.col(y).alias("other")) for x, y in ("ab", "ba")]
    return counted.select(F.inline(F.array_distinct(F.array(*sides))), "receipts")


def item_pair_attach_rates(lines: DataFrame) -> DataFrame:
    """(anchor, target, anchor_receipts, both_receipts, attach_rate) for co-bought pairs."""
    pairs = pair_counts(lines)
    same = F.col("product") == F.col("other")
    anchors = pairs.where(same).select(F.col("product").alias("anchor"), F.col("receipts").alias("anchor_receipts"))
    both = pairs.where(~same).select(F.col("product").alias("anchor"), F.col("other").alias("target"), F.col("receipts").alias("both_receipts"))
    return both.join(anchors, "anchor").select(
        "anchor", "target", "anchor_receipts", "both_receipts", (F.col("both_receipts") / F.col("anchor_receipts")).alias("attach_rate")
    )
