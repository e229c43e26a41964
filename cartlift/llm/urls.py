"""URL filter learnt from a short rule list.

Rules judge the addresses they fit.  The others are judged by their path template: per host,
segments that vary from page to page become wildcards, branches whose blocked shares do not
differ measurably are merged, and a template is blocked when the smoothed share of blocked
addresses among its judged ones is high.  All of it is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
FREQUENT = 0.02  # a segment seen on this share of a host's pages at its depth is a branch of its own
PRIOR = 10.0  # judged pages that the host's (or all hosts') blocked share counts for
BLOCKED = 0.75  # smoothed blocked share from which a template is blocked
SIMILAR = 1.96  # standard errors within which branches count as alike


def url_host(url: str = "url") -> Column:
    """Lower-cased text between ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str = "url") -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """Longest rule whose host is the url's or a parent domain and whose path begins the
    url's; null if none.  The list is a plan constant, so keep it to a few hundred rules."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        own = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(own & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``template`` and ``verdict`` (``allow`` or ``block``).

    A url without a judged neighbour gets the verdict of its host, then of all hosts, then
    ``allow``.  A null url has an empty host and path.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "template", "verdict")]
    source = pages.select(*kept, url_host(url).alias("host"), url_path(url).alias("path"))
    source = source.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.create_map(*[F.lit(x) for r, v in rules.items() for x in (r, v == "block")])[F.col("rule")]
    # Numbers vary by nature: they are wildcards before anything is counted.
    source = source.withColumn("_shape", F.regexp_replace("path", r"[0-9]+", "#"))

    shapes = source.groupBy("host", "_shape").agg(
        F.count(F.lit(1)).alias("pages"), F.count(blocked).alias("judged"), F.sum(blocked.cast("long")).alias("blocked")
    )
    shapes = shapes.fillna(0, ["blocked"])
    parts = shapes.select("host", "pages", F.posexplode(F.split("_shape", "/")).alias("depth", "part"))
    at = parts.groupBy("host", "depth", "part").agg(F.sum("pages").alias("n"))
    whole = parts.groupBy("host", "depth").agg(F.sum("pages").alias("of"))
    # At most 1 / FREQUENT branches for each depth of a host.
    branches = (
        at.join(whole, ["host", "depth"])
        .where(F.col("n") >= FREQUENT * F.col("of"))
        .groupBy("host")
        .agg(F.collect_set(F.concat_ws("/", F.col("depth").cast("string"), "part")).alias("branches"))
    )
    template = F.array_join(
        F.transform(
            F.split("_shape", "/"),
            lambda part, i: F.when(
                F.array_contains("branches", F.concat_ws("/", i.cast("string"), part)), part
            ).otherwise(F.lit("*")),
        ),
        "/",
    )
    known = shapes.join(branches, "host").select("host", "_shape", template.alias("template"), "judged", "blocked")

    sums = [F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked")]
    leaves = known.groupBy("host", "template").agg(*sums)
    # Siblings share everything but their first segment that is no wildcard.
    parent = F.regexp_replace("template", r"^((?:/|\*|#)*)[^/]*[^/*#][^/]*", "$1*")
    leaves = leaves.withColumn("parent", parent)
    pools = leaves.groupBy("host", "parent").agg(F.sum("judged").alias("pool_judged"), F.sum("blocked").alias("pool_blocked"))
    hosts = leaves.groupBy("host").agg(F.sum("judged").alias("host_judged"), F.sum("blocked").alias("host_blocked"))
    overall = leaves.agg(((F.sum("blocked") + 1) / (F.sum("judged") + 2)).alias("base"))
    rate = F.try_divide("pool_blocked", "pool_judged")
    error = F.sqrt(F.try_divide(rate * (1 - rate), F.col("judged")))
    alike = (F.col("judged") == 0) | (F.abs(F.try_divide("blocked", "judged") - rate) <= SIMILAR * error)
    n = F.when(alike, F.col("pool_judged")).otherwise(F.col("judged"))
    bad = F.when(alike, F.col("pool_blocked")).otherwise(F.col("blocked"))
    host_rate = (F.col("host_blocked") + PRIOR * F.coalesce("base", F.lit(0.0))) / (F.col("host_judged") + PRIOR)
    verdicts = (
        leaves.join(pools, ["host", "parent"])
        .join(hosts, "host")
        .join(F.broadcast(overall))
        .select("host", "template", ((bad + PRIOR * host_rate) / (n + PRIOR) >= BLOCKED).alias("_reject"))
    )
    by_shape = known.select("host", "_shape", "template").join(verdicts, ["host", "template"])
    learnt = F.coalesce(F.col("_reject"), F.lit(False))
    return (
        source.join(by_shape, ["host", "_shape"], "left")
        .withColumn("verdict", F.when(F.coalesce(blocked, learnt), "block").otherwise("allow"))
        .select(*kept, "host", "path", "rule", "template", "verdict")
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges the address of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template")
