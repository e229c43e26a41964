"""Landed till export files: every field kept as text, as the till wrote it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of landed export files, with the landing metadata (file name, line, arrival time).
POS_EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("id_bon", T.StringType()),
        T.StructField("data_bon", T.StringType()),
        T.StructField("retail_product_name", T.StringType()),
        T.StructField("sale_price_with_vat", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# The till's CSV header, all text.
LANDED_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("id_bon", T.StringType()),
        T.StructField("data_bon", T.StringType()),
        T.StructField("retail_product_name", T.StringType()),
        T.StructField("sale_price_with_vat", T.StringType()),
    ]
)


def read_pos_exports(spark: SparkSession, path: str) -> DataFrame:
    """Already-landed export rows (parquet), all text fields kept as text."""
    return spark.read.schema(POS_EXPORTS_SCHEMA).parquet(path)


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw landed CSV files with an explicit all-text schema.

    ``source_file`` is the file's base name; ``line_no`` numbers the data lines of each file
    from 1 (header excluded); ``received_at`` is the file's modification time.  Line numbers
    come from a per-file ordinal, so each file must be read by one task: the reader is
    told not to split files.
    """
    df = (
        spark.read.schema(LANDED_TEXT_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("maxPartitionBytes", str(1 << 40))
        .csv(path)
        .withColumn("_path", F.col("_metadata.file_path"))
        .withColumn("_mtime", F.col("_metadata.file_modification_time"))
        .withColumn("_ord", F.monotonically_increasing_id())
    )
    from pyspark.sql.window import Window

    w = Window.partitionBy("_path").orderBy("_ord")
    return df.select(
        F.regexp_extract("_path", r"([^/]+)$", 1).alias("source_file"),
        F.row_number().over(w).cast("int").alias("line_no"),
        "id_bon",
        "data_bon",
        "retail_product_name",
        "sale_price_with_vat",
        F.col("_mtime").cast("timestamp_ntz").alias("received_at"),
    )
