"""Receipt line tables, the menu catalogue and candidate lists."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECEIPT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("receipt_id", T.LongType()),
        T.StructField("receipt_ts", T.TimestampNTZType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("line_price", T.DecimalType(10, 2)),
        T.StructField("terminal", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

MENU_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_code", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DecimalType(10, 2)),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("added_on", T.DateType()),
    ]
)

CANDIDATE_LISTS_SCHEMA = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("candidate_pos", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
    ]
)

# Stands for a field without text while CSV is read: a code point that no text may hold.
NOT_TEXT = "\uffff"


def read_receipt_lines(spark: SparkSession, path: str) -> DataFrame:
    """Receipt lines with the declared schema; one row per unit sold."""
    return spark.read.schema(RECEIPT_LINES_SCHEMA).parquet(path)


def read_menu_products(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MENU_PRODUCTS_SCHEMA).parquet(path)


def read_candidate_lists(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CANDIDATE_LISTS_SCHEMA).parquet(path)


def read_receipt_csv(spark: SparkSession, path: str) -> DataFrame:
    """Receipt lines from the till's headed CSV, one row per record, found by column name.

    Fields are quoted by ``"``, doubled inside a field, and may hold commas and line breaks.
    An empty field is null, a quoted empty one is empty text.  Times have no zone.  A time
    text that is no date-time ends the job with an error; an id or price that is no number
    becomes null.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", NOT_TEXT)
        .csv(path)
    )
    ts = F.col("data_bon").try_cast("timestamp_ntz")
    wrong = F.raise_error(F.concat(F.lit("no valid receipt time: "), F.col("data_bon"))).cast("timestamp_ntz")
    return raw.select(
        F.col("id_bon").try_cast("bigint").alias("receipt_id"),
        F.when(ts.isNull() & F.col("data_bon").isNotNull(), wrong).otherwise(ts).alias("receipt_ts"),
        F.col("retail_product_name").alias("product_name"),
        F.col("SalePriceWithVAT").try_cast("decimal(10,2)").alias("line_price"),
    )


def candidate_list(candidate_lists: DataFrame, list_name: str) -> list[tuple[str, int]]:
    """The ordered (product, position) pairs of one candidate list.

    The list is configuration, a handful of products, and becomes part of the plans.
    """
    rows = (
        candidate_lists.where(F.col("list_name") == list_name)
        .select("product_name", "candidate_pos")
        .distinct()
        .orderBy("candidate_pos")
        .collect()
    )
    return [(r["product_name"], int(r["candidate_pos"])) for r in rows]


@dataclass
class Tables:
    """The tables of one folder, read lazily with declared schemas."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def _get(self, name, reader):
        if name not in self._cache:
            self._cache[name] = reader(self.spark, self.path(name))
        return self._cache[name]

    @property
    def receipt_lines(self) -> DataFrame:
        return self._get("receipt_lines", read_receipt_lines)

    @property
    def menu_products(self) -> DataFrame:
        return self._get("menu_products", read_menu_products)

    @property
    def candidate_lists(self) -> DataFrame:
        return self._get("candidate_lists", read_candidate_lists)

    @property
    def pos_exports(self) -> DataFrame:
        from cartlift.sources.exports import read_pos_exports

        return self._get("pos_exports", read_pos_exports)

    def candidates(self, list_name: str) -> list[tuple[str, int]]:
        key = ("candidates", list_name)
        if key not in self._cache:
            self._cache[key] = candidate_list(self.candidate_lists, list_name)
        return self._cache[key]
