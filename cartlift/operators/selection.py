"""Membership filters: lines of some products, baskets holding or lacking candidates.

Names always compare exactly (case, spaces and Unicode form matter).  Candidate lists are
small configuration tables, so they are inlined as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Candidates = Sequence[tuple[str, int]]


def candidate_array(candidates: Candidates) -> Column:
    """Literal array<struct<candidate, candidate_pos>> of an ordered candidate list."""
    return F.array(
        *[F.struct(F.lit(name).alias("candidate"), F.lit(int(pos)).alias("candidate_pos")) for name, pos in candidates]
    )


def candidates_frame(spark: SparkSession, candidates: Candidates) -> DataFrame:
    return spark.createDataFrame([(n, int(p)) for n, p in candidates], "candidate string, candidate_pos int")


def names(candidates: Candidates) -> list[str]:
    return [n for n, _ in candidates]


def without_items(lines: DataFrame, items: Sequence[str]) -> DataFrame:
    """Lines whose product is not listed; NULL-product lines are kept."""
    return lines.where(F.col("product_name").isNull() | ~F.col("product_name").isin(list(items)))


def only_items(lines: DataFrame, items: Sequence[str]) -> DataFrame:
    return lines.where(F.col("product_name").isin(list(items)))


def receipts_holding(lines: DataFrame, items: Sequence[str]) -> DataFrame:
    """Distinct non-null receipt ids with at least one line of a listed product."""
    return (
        lines.where(F.col("receipt_id").isNotNull() & F.col("product_name").isin(list(items)))
        .select("receipt_id")
        .distinct()
    )


def baskets_containing(lines: DataFrame, item: str) -> DataFrame:
    """All lines (repeats kept) of the receipts holding ``item``."""
    return lines.join(receipts_holding(lines, [item]), "receipt_id", "left_semi")


def baskets_without(lines: DataFrame, items: Sequence[str]) -> DataFrame:
    """All lines of the non-null receipts holding none of ``items``."""
    return lines.where(F.col("receipt_id").isNotNull()).join(receipts_holding(lines, items), "receipt_id", "left_anti")


def held_candidates(lines: DataFrame, candidates: Candidates) -> DataFrame:
    """(receipt_id, held): the candidates each non-null receipt holds, at most one per candidate."""
    hit = F.when(F.col("product_name").isin(names(candidates)), F.col("product_name"))
    return lines.where(F.col("receipt_id").isNotNull()).groupBy("receipt_id").agg(F.collect_set(hit).alias("held"))


def candidate_labels(lines: DataFrame, candidates: Candidates) -> DataFrame:
    """(receipt_id, candidate, label) for every receipt and candidate."""
    return held_candidates(lines, candidates).select(
        "receipt_id", F.explode(candidate_array(candidates)).alias("c"), "held"
    ).select(
        "receipt_id",
        F.col("c.candidate").alias("candidate"),
        F.array_contains("held", F.col("c.candidate")).cast("int").alias("label"),
    )


def eligible_candidates(lines: DataFrame, candidates: Candidates) -> DataFrame:
    """(receipt_id, candidate, candidate_pos) for each candidate the receipt lacks."""
    return (
        held_candidates(lines, candidates)
        .select("receipt_id", F.explode(candidate_array(candidates)).alias("c"), "held")
        .where(~F.array_contains("held", F.col("c.candidate")))
        .select("receipt_id", "c.candidate", "c.candidate_pos")
    )
