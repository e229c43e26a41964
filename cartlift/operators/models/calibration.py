"""Isotonic calibration of probabilities, for many models at once.

The calibrated probability is the non-decreasing function of the predicted one with the least
squared error.  Neighbouring values in the wrong order share their mean; the order in which they
are pooled does not matter, so ranges of values are pooled side by side before the whole.
Predictions are rounded to ``DIGITS``, so a model has at most a million and one distinct ones,
however many rows it is calibrated on.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlift.session import ship_package

DIGITS = 6
RANGES = 100
BLOCKS = "candidate string, low double, high double, receipts long, positives long"


def _pooled(blocks: pd.DataFrame) -> pd.DataFrame:
    """Pools neighbours until the share of positives rises from block to block."""
    blocks = blocks.sort_values("low")
    done: list[tuple] = []
    for low, high, n, positives in zip(*(blocks[c].tolist() for c in ("low", "high", "receipts", "positives"))):
        # Whole numbers, so equal shares are told apart from rising ones without rounding.
        while done and done[-1][3] * n >= positives * done[-1][2]:
            low, _, more, also = done.pop()
            n, positives = n + more, positives + also
        done.append((low, high, n, positives))
    out = pd.DataFrame(done, columns=["low", "high", "receipts", "positives"])
    out.insert(0, "candidate", blocks["candidate"].iloc[0])
    return out


def calibration_curves(scored: DataFrame) -> DataFrame:
    """(candidate, low, high, receipts, positives, calibrated): the steps of each candidate's curve,
    from rows with ``candidate``, ``x`` (the rounded prediction) and ``label``."""
    ship_package(scored.sparkSession)
    points = scored.groupBy("candidate", "x").agg(F.count(F.lit(1)).alias("receipts"), F.sum("label").cast("long").alias("positives"))
    points = points.select("candidate", F.col("x").alias("low"), F.col("x").alias("high"), "receipts", "positives")
    ranges = points.groupBy("candidate", F.floor(F.col("low") * RANGES)).applyInPandas(_pooled, BLOCKS)
    return ranges.groupBy("candidate").applyInPandas(_pooled, BLOCKS).withColumn("calibrated", F.col("positives") / F.col("receipts"))


def calibrated(scored: DataFrame, curves: DataFrame) -> DataFrame:
    """``scored`` with the column ``calibrated``: its candidate's curve at ``x``, linear between two
    steps and constant beyond the outer ones.  Without a curve it is ``x``."""
    ends = curves.select("candidate", F.explode(F.array_distinct(F.array("low", "high"))).alias("x"), F.col("calibrated").alias("y"))
    asked = scored.select("candidate", "x").distinct().withColumn("y", F.lit(None).cast("double"))
    # Both windows look back: Spark would read the rest of a window that looks ahead anew for each row.
    up, down = (Window.partitionBy("candidate").orderBy(order) for order in (F.asc("x"), F.desc("x")))
    end = F.when(F.col("y").isNotNull(), F.struct("x", "y"))
    near = asked.unionByName(ends).select(
        "candidate",
        "x",
        F.col("y").isNull().alias("asked"),
        F.last(end, ignorenulls=True).over(up).alias("a"),
        F.last(end, ignorenulls=True).over(down).alias("b"),
    )
    share = F.try_divide(F.col("x") - F.col("a.x"), F.col("b.x") - F.col("a.x"))
    between = F.col("a.y") + F.coalesce(share, F.lit(0.0)) * (F.col("b.y") - F.col("a.y"))
    values = near.where("asked").select("candidate", "x", F.coalesce(between, "a.y", "b.y", "x").alias("calibrated"))
    return scored.join(values, ["candidate", "x"])
