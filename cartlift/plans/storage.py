"""Writing job outputs to the shared folder.

Plain tables are written with overwrite semantics (a rerun replaces them).  Tables that jobs
correct are lists of commits, each with all rows of the keys it changes; readers take the
newest rows of every key, so nothing else is rewritten and a stopped job changes nothing.
(A table format with atomic commits would do this natively.)
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from cartlift.session import shared_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a fresh folder of the shared folder and reads it back.

    A job that needs the rows several times reads the result instead of repeating the work,
    also after executors are lost, and never sees the rows of an earlier job.
    """
    path = f"{shared_dir(df.sparkSession)}/cartlift/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def content_key(df: DataFrame) -> str:
    """Row count and order-free checksum of ``df``: what was computed from equal rows can be
    used again, and a changed table has another key."""
    fields = df.schema.fields
    values = [F.array_sort(F.map_entries(f.name)) if isinstance(f.dataType, MapType) else F.col(f.name) for f in fields]
    total = F.sum(F.xxhash64(*values).cast("decimal(38,0)"))
    n, checksum = df.agg(F.count(F.lit(1)), total).first()
    return f"{n}-{checksum or 0}"


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def commit_rows(rows: DataFrame, root: str) -> None:
    """Adds ``rows`` to the table at ``root``, in one step: they count once a line in its list of
    commits names their folder.  What a stopped job wrote before that is never read.

    Rows equal to those of the last commit are not added again, so a job may be rerun.
    """
    spark, folder = rows.sparkSession, f"c{uuid.uuid4().hex}"
    rows.write.parquet(f"{root}/data/commit={folder}")
    content = content_key(spark.read.schema(rows.schema).parquet(f"{root}/data/commit={folder}"))
    done = read_if_any(spark, f"{root}/commits")
    last = None if done is None else done.orderBy(F.desc("version")).first()
    if last is None or last["content"] != content:
        line = spark.createDataFrame([(folder, last["version"] + 1 if last else 0, content)], "commit string, version long, content string")
        line.coalesce(1).write.mode("append").parquet(f"{root}/commits")


def newest_rows(spark: SparkSession, root: str, key: str) -> DataFrame | None:
    """Of every ``key``, the rows of the last commit that has it; None without a commit."""
    done = read_if_any(spark, f"{root}/commits")
    if done is None:
        return None
    folders = [f"{root}/data/commit={r['commit']}" for r in done.select("commit").collect()]
    rows = spark.read.option("basePath", f"{root}/data").parquet(*folders)
    names = [c for c in rows.columns if c != "commit"]
    rows = rows.join(F.broadcast(done.select("commit", "version")), "commit")
    if len(folders) > 1:
        rows = rows.join(rows.groupBy(key).agg(F.max("version").alias("version")), [key, "version"])
    return rows.select(*names)
