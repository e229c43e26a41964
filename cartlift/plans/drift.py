"""How far the receipts of a week have moved from those that earlier models were trained on.

Each feature is judged by the largest distance between two cumulative distributions: that of the
week and that of all earlier weeks.  Receipts are read once and counted by week, feature and value;
everything after that works on those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlift.operators.baskets import CONTEXT_FEATURES, basket_profiles
from cartlift.plans.retraining import earlier_totals
from cartlift.plans.storage import read_table, saved, write_table
from cartlift.session import job_dir
from cartlift.sources import Tables

DRIFT = (
    "week date, kind string, feature string, week_receipts long, earlier_receipts long, "
    "week_mean double, earlier_mean double, distance double"
)
# Values are cumulated in ranges this wide, then over the ranges, so that no task has to hold all
# the values of a feature.
RANGE = 16


def weekly_values(lines: DataFrame) -> DataFrame:
    """(week, kind, feature, value, n): receipts of each week by the value of each feature.

    Receipts without a product or a time are left out, and so are products a receipt lacks.
    """
    profiles = basket_profiles(lines).where(F.col("ts").isNotNull() & (F.size("items") > 0))

    def feature(kind, name, value):
        return F.struct(F.lit(kind).alias("kind"), name.alias("feature"), value.cast("decimal(20,2)").alias("value"))

    items = F.transform(F.map_entries("items"), lambda e: feature("item", e["key"], e["value"]))
    context = F.array(*[feature("context", F.lit(c), F.col(c)) for c in CONTEXT_FEATURES])
    week = F.to_date(F.date_trunc("week", "ts")).alias("week")
    rows = profiles.select(week, F.explode(F.concat(items, context)).alias("f")).select("week", "f.*")
    return rows.groupBy("week", "kind", "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def feature_drift(lines: DataFrame) -> DataFrame:
    """For every week with receipts but the first, and every feature known by then: receipts and mean
    value in that week and in all earlier ones, and the ``distance`` of the two distributions (0 to 1).

    A product that a receipt lacks counts as 0.  Later weeks never change the rows of a week.
    """
    spark = lines.sparkSession
    counts = saved(weekly_values(lines), "weekly-values")
    # Every receipt has one cart size.  One row a week is collected.
    sized = counts.where((F.col("kind") == "context") & (F.col("feature") == "cart_size"))
    sizes = {r["week"]: r["n"] for r in sized.groupBy("week").agg(F.sum("n").alias("n")).collect()}
    weeks = sorted(sizes)[1:]
    if not weeks:
        return spark.createDataFrame([], DRIFT)
    known = [(w, sizes[w], sum(n for v, n in sizes.items() if v < w)) for w in weeks]
    known = spark.createDataFrame(known, "week date, week_receipts long, earlier_receipts long")

    earlier = earlier_totals(counts, ["kind", "feature", "value"], ["n"], weeks)
    none = F.lit(0).cast("long")
    both = counts.withColumns({"now": F.col("n"), "before": none}).unionByName(earlier.withColumns({"now": none, "before": F.col("n")}))
    # Differences of shares, times both numbers of receipts: whole numbers, so equal distributions
    # have a distance of exactly 0.
    size = {c: F.col(c).cast("decimal(18,0)") for c in ("now", "before", "week_receipts", "earlier_receipts")}
    lead = size["now"] * size["earlier_receipts"] - size["before"] * size["week_receipts"]
    both = both.join(F.broadcast(known), "week").withColumns({"lead": lead, "part": F.floor(F.col("value") / RANGE).cast("long")})

    # Cumulated from the highest value down, the zeros of absent products are never needed.
    group = ["week", "kind", "feature"]
    within = F.sum("lead").over(Window.partitionBy(*group, "part").orderBy(F.desc("value")))
    parts = both.withColumn("sum", within).groupBy(*group, "week_receipts", "earlier_receipts", "part").agg(
        F.sum("lead").alias("lead"),
        F.min("sum").alias("low"),
        F.max("sum").alias("high"),
        *[F.sum(F.col(c) * F.col("value")).alias(c) for c in ("now", "before")],
    )
    over = F.sum("lead").over(Window.partitionBy(*group).orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1))
    above = F.coalesce(over, F.lit(0))
    parts = parts.withColumn("most", F.greatest(F.abs(above + F.col("low")), F.abs(above + F.col("high"))))
    receipts = [F.col(c).cast("double") for c in ("week_receipts", "earlier_receipts")]
    return parts.groupBy(*group, "week_receipts", "earlier_receipts").agg(
        (F.sum("now").cast("double") / receipts[0]).alias("week_mean"),
        (F.sum("before").cast("double") / receipts[1]).alias("earlier_mean"),
        (F.max("most").cast("double") / (receipts[0] * receipts[1])).alias("distance"),
    )


def weekly_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the drift of every feature in every week."""
    out = job_dir(spark, "feature_drift", tables_dir)
    write_table(feature_drift(Tables(spark, tables_dir).receipt_lines), out)
    return read_table(spark, out)


WEEKLY_FEATURE_DRIFT_SQL = """
with ic as (select receipt_id, product_name, count(*) as n from receipt_lines
            where receipt_id is not null and product_name is not null group by all),
b as (select receipt_id, count(product_name) as cart_size, count(distinct product_name) as distinct_products,
             coalesce(sum(line_price), 0) as total_value, min(receipt_ts) as ts
      from receipt_lines where receipt_id is not null group by receipt_id),
r as (select *, date_trunc('week', ts)::date as week from b where ts is not null and cart_size > 0),
f as (select week, 'item' as kind, product_name as feature, n::double as value from ic join r using (receipt_id)
      union all
      select week, 'context', unnest(['cart_size', 'distinct_products', 'total_value', 'day_of_week', 'hour', 'is_weekend']),
             unnest([cart_size::double, distinct_products, total_value, isodow(ts), hour(ts), (isodow(ts) > 5)::int]) from r),
s as (select week, count(*) as n from r group by week),
w as (select a.week, a.n as week_receipts, sum(e.n)::bigint as earlier_receipts from s a join s e on e.week < a.week group by all),
h as (select w.*, f.kind, f.feature, f.value, count(*) filter (where f.week = w.week) as now, count(*) filter (where f.week < w.week) as before
      from w join f on f.week <= w.week
      group by w.week, w.week_receipts, w.earlier_receipts, f.kind, f.feature, f.value),
c as (select *, sum(now::double / week_receipts - before::double / earlier_receipts)
                  over (partition by week, kind, feature order by value desc) as gap from h)
select week, kind, feature, week_receipts, earlier_receipts, sum(now * value) / week_receipts as week_mean,
       sum(before * value) / earlier_receipts as earlier_mean, max(abs(gap)) as distance
from c group by week, kind, feature, week_receipts, earlier_receipts"""
