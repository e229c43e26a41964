"""From receipt lines to baskets.

A receipt is a basket and each line is one unit sold: identical rows are real units and are
never merged.  Basket tables deal the lines by ``receipt_id`` once and group them where they
are; a receipt with very many lines streams through one task, which keeps a row per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlift.functions import day_of_week, hour_of_day, is_weekend

CONTEXT_FEATURES = ("cart_size", "distinct_products", "total_value", "day_of_week", "hour", "is_weekend")


def item_totals(lines: DataFrame) -> DataFrame:
    """Per receipt and product (a NULL product too): lines, summed price and earliest time.

    This is the pre-aggregated form every basket table is built from.  It is dealt by receipt, so
    grouping it by receipt needs no second shuffle.
    """
    return (
        lines.where(F.col("receipt_id").isNotNull())
        .repartition("receipt_id")
        .groupBy("receipt_id", "product_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("line_price").alias("value"),
            F.min("receipt_ts").alias("ts"),
        )
    )


def _summary_from_item_totals(totals: DataFrame, extra: list | None = None) -> DataFrame:
    aggs = [
        F.coalesce(F.sum(F.when(F.col("product_name").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("cart_size"),
        F.count("product_name").cast("bigint").alias("distinct_products"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(20,2)").alias("total_value"),
        F.min("ts").alias("ts"),
    ]
    return totals.groupBy("receipt_id").agg(*(aggs + (extra or [])))


def basket_summary(lines: DataFrame) -> DataFrame:
    """One row per non-null receipt: cart_size, distinct_products, total_value, ts.

    cart_size counts lines with a product; distinct_products compares names exactly;
    total_value sums every non-null price (NULL-product lines too) and is 0.00 when all are
    NULL; ts is the earliest non-null time.
    """
    return _summary_from_item_totals(item_totals(lines))


def with_time_features(baskets: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds day_of_week (Monday = 1), hour and is_weekend from a naive timestamp."""
    return baskets.withColumns(
        {"day_of_week": day_of_week(ts), "hour": hour_of_day(ts), "is_weekend": is_weekend(ts)}
    )


def basket_time_features(lines: DataFrame) -> DataFrame:
    """Per receipt: earliest time and its calendar features."""
    baskets = lines.where(F.col("receipt_id").isNotNull()).groupBy("receipt_id").agg(F.min("receipt_ts").alias("ts"))
    return with_time_features(baskets)


def basket_table(lines: DataFrame) -> DataFrame:
    """The basket table: summary columns plus calendar features."""
    return with_time_features(basket_summary(lines)).select(
        "receipt_id", "cart_size", "distinct_products", "total_value", "ts", "day_of_week", "hour", "is_weekend"
    )


def basket_item_counts(lines: DataFrame) -> DataFrame:
    """Count encoding: (receipt_id, product_name, n) for every pair with both non-null."""
    return (
        lines.where(F.col("receipt_id").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("receipt_id", "product_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def basket_profiles(lines: DataFrame, with_values: bool = False) -> DataFrame:
    """One row per receipt with its item-count map, summary and calendar features.

    ``items`` maps each non-null product to its line count.  With ``with_values`` an
    ``item_values`` map holds each product's summed price (NULL when all its prices are NULL),
    which lets totals be recomputed without one product's lines.  Both maps hold at most one
    entry per distinct product of the receipt.
    """
    entry = F.when(F.col("product_name").isNotNull(), F.struct(F.col("product_name"), F.col("n")))
    extra = [F.map_from_entries(F.collect_list(entry)).alias("items")]
    if with_values:
        ventry = F.when(F.col("product_name").isNotNull(), F.struct(F.col("product_name"), F.col("value")))
        extra.append(F.map_from_entries(F.collect_list(ventry)).alias("item_values"))
    return with_time_features(_summary_from_item_totals(item_totals(lines), extra))


def item_count_matrix(lines: DataFrame, items: list[str]) -> DataFrame:
    """Wide receipt-by-product count table: a column for each of ``items``, sorted by name and
    zero-filled, and ``other_items``, a map with the counts of all other names.

    ``items`` is a catalogue, so the width does not grow with the lines.  Column names do not
    tell cases apart: of names that differ only in case, the first has a column.
    """
    columns: dict[str, str] = {}
    for name in sorted(set(items)):
        columns.setdefault(name.lower(), name)
    own = F.col("product_name").isin(list(columns.values()))
    other = F.collect_list(F.when(~own, F.struct("product_name", "n")))
    counts = [F.sum(F.when(F.col("product_name") == name, F.col("n")).otherwise(0)).alias(name) for name in columns.values()]
    return basket_item_counts(lines).groupBy("receipt_id").agg(*counts, F.map_from_entries(other).alias("other_items"))


def basket_feature_table(lines: DataFrame) -> DataFrame:
    """Long feature table (receipt_id, kind, feature, value).

    kind 'item': one row per product of the receipt with its count.  kind 'context': the six
    basket features, for receipts with at least one item row.  ``kind`` keeps a product named
    like a context feature apart from it.
    """
    profiles = basket_profiles(lines).where(F.size("items") > 0)
    items = profiles.select(
        "receipt_id",
        F.lit("item").alias("kind"),
        F.explode("items").alias("feature", "n"),
    ).select("receipt_id", "kind", "feature", F.col("n").cast("double").alias("value"))
    stack = ", ".join(f"'{c}', cast({c} as double)" for c in CONTEXT_FEATURES)
    context = profiles.select(
        "receipt_id", F.lit("context").alias("kind"), F.expr(f"stack({len(CONTEXT_FEATURES)}, {stack}) as (feature, value)")
    )
    return items.unionByName(context)


def binarize_features(features: DataFrame) -> DataFrame:
    """Presence encoding: 1 when the value is positive, else 0 (NULL gives 0)."""
    return features.withColumn("value", F.coalesce((F.col("value") > 0).cast("int"), F.lit(0)))


def item_mean_prices(lines: DataFrame) -> DataFrame:
    """Mean non-null line price of every product over all lines (exact decimal sum)."""
    return (
        lines.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.sum("line_price").alias("s"), F.count("line_price").alias("c"))
        .select("product_name", F.try_divide(F.col("s").cast("double"), F.col("c").cast("double")).alias("mean_price"))
    )


def receipt_profile(lines: DataFrame) -> DataFrame:
    """One-row profile: rows, columns, distinct receipts and products, first and last time."""
    return lines.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.lit(len(lines.columns)).cast("int").alias("n_columns"),
        F.count_distinct("receipt_id").cast("bigint").alias("n_receipts"),
        F.count_distinct("product_name").cast("bigint").alias("n_products"),
        F.min("receipt_ts").alias("first_ts"),
        F.max("receipt_ts").alias("last_ts"),
    )
