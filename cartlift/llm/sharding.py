"""Contiguous shards of near-equal byte size.

The table is laid out in key order; prefix sums over the partitions' totals give every row
its global byte offset, and equal cuts of the total give its shard.  Only keys and sizes are
shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlift.llm.tables import saved


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text plus one for its separator; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def assign_shards(sized: DataFrame, shards: int, key: str = "doc_id", size: str = "size") -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (position in the shard, from 0, without gaps).

    Rows are ordered by ``key`` (nulls first; rows of one key by size).  A row belongs to the
    shard that holds its middle byte, so a shard misses the equal share by less than its two
    border rows.  A row larger than a share leaves the shards it spans empty.  ``size`` must
    be positive; an empty table gives an empty result.
    """
    order = [F.col(key).asc_nulls_first(), F.col(size)]
    laid = saved(
        sized.drop("shard", "slot").repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "shard-rows"
    )
    # One row per partition, so the window below and the broadcast stay small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        laid.groupBy("_part")
        .agg(F.sum(size).alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
        .select(
            "_part",
            F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_byte0"),
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row0"),
            F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
        )
    )
    upto = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        laid.withColumn("_end", F.sum(size).over(upto))
        .withColumn("_row", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
        .join(F.broadcast(parts), "_part")
        .withColumn("_middle", (F.col("_byte0") + F.col("_end") - F.col(size) / 2) / F.col("_total"))
        .withColumn("shard", F.least(F.floor(F.col("_middle") * shards), F.lit(shards - 1)).cast("int"))
        .withColumn("_row", F.col("_row0") + F.col("_row"))
    )
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (
        placed.join(F.broadcast(first), "shard")
        .withColumn("slot", F.col("_row") - F.col("_first"))
        .select(*[c for c in laid.columns if c != "_part"], "shard", "slot")
    )


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds ``shard`` to whole documents without moving them; it replaces a column of that name.

    The shards are contiguous in ``key``, so their first keys (one per shard) decide every
    row's shard; rows that repeat a key stay together.
    """
    plan = assign_shards(docs.select(key, text_bytes(text).alias("size")), shards, key)
    starts = plan.groupBy("shard").agg(F.min(key).alias("start")).orderBy("shard").collect()
    shard = F.lit(0)
    for row in starts:
        if row["start"] is not None:
            shard = F.when(F.col(key) >= F.lit(row["start"]), F.lit(row["shard"])).otherwise(shard)
    return docs.withColumn("shard", shard.cast("int"))


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, with a checksum of each text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = docs.select(
        "doc_id",
        text_bytes().alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(rows, 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
