"""Basket-level jobs over the receipt line table.

Each job takes ``(spark, tables_dir)``; the folder holds ``receipt_lines.parquet`` and, where
named, ``candidate_lists.parquet`` and ``menu_products.parquet``.  The ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables; the tests compare
the jobs with them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlift.operators import baskets as B
from cartlift.operators import selection as S
from cartlift.operators.splits import basket_split
from cartlift.plans.storage import read_table, saved, write_table
from cartlift.session import job_dir
from cartlift.sources import Tables, read_receipt_csv

log = logging.getLogger(__name__)

ANCHOR = "Golden Cutlet"
DEFAULT_LIST = "dips_a"


def receipt_data_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the line table read with its declared schema."""
    return B.receipt_profile(Tables(spark, tables_dir).receipt_lines)


def load_receipt_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Typed lines of the till's CSV, written to the shared folder; logs their size and span.

    A time text that is no date-time ends the load before anything can read its result.
    """
    lines = saved(read_receipt_csv(spark, csv_path), "receipt-csv")
    p = B.receipt_profile(lines).first()
    log.info("%d lines, %d receipts, %d products, %s to %s", p.n_rows, p.n_receipts, p.n_products, p.first_ts, p.last_ts)
    return lines


RECEIPT_CSV_LOAD_SQL = "select receipt_id, receipt_ts, product_name, line_price from receipt_lines"

RECEIPT_DATA_PROFILE_SQL = """
select count(*) as n_rows, 6 as n_columns, count(distinct receipt_id) as n_receipts,
       count(distinct product_name) as n_products, min(receipt_ts) as first_ts, max(receipt_ts) as last_ts
from receipt_lines
"""


def basket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per receipt: units, distinct products, total value and earliest time."""
    return B.basket_summary(Tables(spark, tables_dir).receipt_lines)


BASKET_SUMMARY_SQL = """
select receipt_id, count(product_name) as cart_size, count(distinct product_name) as distinct_products,
       coalesce(sum(line_price), 0)::decimal(20,2) as total_value, min(receipt_ts) as ts
from receipt_lines where receipt_id is not null group by receipt_id
"""


def basket_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday (Monday = 1), hour and weekend flag of each receipt's earliest time."""
    return B.basket_time_features(Tables(spark, tables_dir).receipt_lines)


BASKET_TIME_FEATURES_SQL = """
select receipt_id, ts, isodow(ts)::int as day_of_week, hour(ts)::int as hour,
       coalesce(isodow(ts) in (6, 7), false)::int as is_weekend
from (select receipt_id, min(receipt_ts) as ts from receipt_lines where receipt_id is not null group by receipt_id)
"""


def basket_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and writes the basket table (replacing any earlier version) and returns it."""
    out = job_dir(spark, "basket_table", tables_dir)
    write_table(B.basket_table(Tables(spark, tables_dir).receipt_lines), out)
    return read_table(spark, out)


BASKET_TABLE_BUILD_SQL = """
select receipt_id, count(product_name) as cart_size, count(distinct product_name) as distinct_products,
       coalesce(sum(line_price), 0)::decimal(20,2) as total_value, min(receipt_ts) as ts,
       isodow(min(receipt_ts))::int as day_of_week, hour(min(receipt_ts))::int as hour,
       coalesce(isodow(min(receipt_ts)) in (6, 7), false)::int as is_weekend
from receipt_lines where receipt_id is not null group by receipt_id
"""


def basket_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each product on each receipt."""
    return B.basket_item_counts(Tables(spark, tables_dir).receipt_lines)


BASKET_ITEM_COUNTS_SQL = """
select receipt_id, product_name, count(*) as n from receipt_lines
where receipt_id is not null and product_name is not null group by receipt_id, product_name
"""


def basket_item_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide receipt-by-product count table with a column for each product of the catalogue."""
    menu = spark.read.parquet(f"{tables_dir}/menu_products.parquet").select("product_name")
    return B.item_count_matrix(Tables(spark, tables_dir).receipt_lines, [r[0] for r in menu.collect()])


def basket_feature_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the long feature table (item counts plus six context features) and returns it."""
    out = job_dir(spark, "basket_features", tables_dir)
    write_table(B.basket_feature_table(Tables(spark, tables_dir).receipt_lines), out)
    return read_table(spark, out)


_FEATURES_SQL = """
with b as (
  select receipt_id, count(product_name) as cart_size, count(distinct product_name) as distinct_products,
         coalesce(sum(line_price), 0) as total_value, min(receipt_ts) as ts
  from receipt_lines where receipt_id is not null group by receipt_id having count(product_name) > 0
), items as (
  select receipt_id, 'item' as kind, product_name as feature, count(*)::double as value from receipt_lines
  where receipt_id is not null and product_name is not null group by receipt_id, product_name
)
select * from items
union all select receipt_id, 'context', 'cart_size', cart_size::double from b
union all select receipt_id, 'context', 'distinct_products', distinct_products::double from b
union all select receipt_id, 'context', 'total_value', total_value::double from b
union all select receipt_id, 'context', 'day_of_week', isodow(ts)::double from b
union all select receipt_id, 'context', 'hour', hour(ts)::double from b
union all select receipt_id, 'context', 'is_weekend', coalesce(isodow(ts) in (6, 7), false)::int::double from b
"""
BASKET_FEATURE_BUILD_SQL = _FEATURES_SQL


def binary_basket_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence encoding of the long feature table."""
    return B.binarize_features(B.basket_feature_table(Tables(spark, tables_dir).receipt_lines))


BINARY_BASKET_FEATURES_SQL = f"""
select receipt_id, kind, feature, coalesce(value > 0, false)::int as value from ({_FEATURES_SQL})
"""


def item_mean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean line price of every product over all lines."""
    return B.item_mean_prices(Tables(spark, tables_dir).receipt_lines)


ITEM_MEAN_PRICES_SQL = """
select product_name, (sum(line_price)::double / nullif(count(line_price), 0)) as mean_price
from receipt_lines where product_name is not null group by product_name
"""


def basket_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of receipts by id hash."""
    return basket_split(Tables(spark, tables_dir).receipt_lines)


SPLIT_BUCKET_SQL = "(('0x' || substr(md5('42:' || {col}::varchar), 1, 8))::bigint % 10000)"

BASKET_TRAIN_TEST_SPLIT_SQL = f"""
select receipt_id, case when {SPLIT_BUCKET_SQL.format(col='receipt_id')} < 2000 then 'test' else 'train' end as split
from (select distinct receipt_id from receipt_lines where receipt_id is not null)
"""


def lines_without_candidates(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Every line except those of the candidate products (NULL products kept)."""
    t = Tables(spark, tables_dir)
    return S.without_items(t.receipt_lines, S.names(t.candidates(list_name)))


LINES_WITHOUT_CANDIDATES_SQL = """
select * from receipt_lines where product_name is null
   or product_name not in (select product_name from candidate_lists where list_name = 'dips_a')
"""


def anchor_basket_lines(spark: SparkSession, tables_dir: str, anchor: str = ANCHOR) -> DataFrame:
    """All lines of the receipts holding the anchor product."""
    return S.baskets_containing(Tables(spark, tables_dir).receipt_lines, anchor)


ANCHOR_BASKET_LINES_SQL = """
select * from receipt_lines where receipt_id in
  (select receipt_id from receipt_lines where product_name = 'Golden Cutlet' and receipt_id is not null)
"""


def baskets_without_candidates(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """All lines of the receipts holding no candidate: the open baskets."""
    t = Tables(spark, tables_dir)
    return S.baskets_without(t.receipt_lines, S.names(t.candidates(list_name)))


BASKETS_WITHOUT_CANDIDATES_SQL = """
select * from receipt_lines where receipt_id is not null and receipt_id not in
  (select receipt_id from receipt_lines where receipt_id is not null and product_name in
     (select product_name from candidate_lists where list_name = 'dips_a'))
"""


def candidate_basket_labels(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """For every receipt and candidate: 1 when the receipt holds it."""
    t = Tables(spark, tables_dir)
    return S.candidate_labels(t.receipt_lines, t.candidates(list_name))


CANDIDATE_BASKET_LABELS_SQL = """
select r.receipt_id, c.product_name as candidate,
       (exists (select 1 from receipt_lines l where l.receipt_id = r.receipt_id and l.product_name = c.product_name))::int as label
from (select distinct receipt_id from receipt_lines where receipt_id is not null) r,
     (select product_name from candidate_lists where list_name = 'dips_a') c
"""


def eligible_candidates(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Candidates each receipt lacks, with their list position."""
    t = Tables(spark, tables_dir)
    return S.eligible_candidates(t.receipt_lines, t.candidates(list_name))


ELIGIBLE_CANDIDATES_SQL = """
select r.receipt_id, c.product_name as candidate, c.candidate_pos
from (select distinct receipt_id from receipt_lines where receipt_id is not null) r,
     (select product_name, candidate_pos from candidate_lists where list_name = 'dips_a') c
where not exists (select 1 from receipt_lines l where l.receipt_id = r.receipt_id and l.product_name = c.product_name)
"""


def unlisted_product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold product names the catalogue does not list, with lines, receipts and time span."""
    t = Tables(spark, tables_dir)
    lines = t.receipt_lines.where(F.col("product_name").isNotNull())
    unlisted = lines.join(t.menu_products.select("product_name"), "product_name", "left_anti")
    return unlisted.groupBy("product_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("receipt_id").cast("bigint").alias("receipts"),
        F.min("receipt_ts").alias("first_ts"),
        F.max("receipt_ts").alias("last_ts"),
    )


UNLISTED_PRODUCT_REPORT_SQL = """
select product_name, count(*) as lines, count(distinct receipt_id) as receipts,
       min(receipt_ts) as first_ts, max(receipt_ts) as last_ts
from receipt_lines where product_name is not null
  and product_name not in (select product_name from menu_products)
group by product_name
"""
