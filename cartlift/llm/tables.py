"""Helpers shared by the text operators: column-wise Python over Arrow batches, written tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlift.session import shared_dir, ship_package


def saved(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Writes ``df`` once to the cluster's shared folder and reads it back.

    Later passes read the result instead of repeating the work, and a lost executor costs
    nothing.  Every call has a folder of its own.  Of very large rows, a reader can be given only
    some at once.
    """
    path = f"{shared_dir(df.sparkSession)}/cartlift-llm/{name}-{uuid.uuid4().hex}"
    options = {"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def plain_names(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with columns named by their place, which clash with no helper column, and the new
    name of each."""
    names = {name: f"c{i}" for i, name in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Has a task hand unused Arrow memory back at its end: its Python process lives on and would
    keep it while later stages need theirs."""

    def whole(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return whole


def text_verdict(make: Callable[[], Callable[[list], list[bool]]], text: str = "text") -> Column:
    """A condition on whole texts, judged in Python.  Only the text leaves the row for it.

    ``make()`` runs once per task and returns a function from a list of UTF-8 texts (bytes, or
    None) to one truth value each.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        judge = make()
        for batch in batches:
            yield pa.array(judge(batch.to_pylist()), pa.bool_())
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(run, "boolean")(F.col(text).cast("binary"))


def map_texts(
    df: DataFrame,
    make: Callable[[], Callable[[list], list[list]]],
    fields: str,
    keep: list[str],
    text: str = "text",
) -> DataFrame:
    """Adds columns computed in Python from whole texts.

    ``make()`` runs once per task and returns a function from a list of UTF-8 texts (bytes,
    or None) to one list of values per field.  The result has the ``keep`` columns, then
    ``fields``; a kept column of the same name as a new one is replaced by it.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(fields)
    kept = [c for c in keep if c not in new.names]
    source = df.select(*kept, F.col(text).cast("binary").alias("_text"))
    schema = StructType(source.schema.fields[:-1] + new.fields)
    types = [f.type for f in to_arrow_schema(new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            columns = compute(batch.column(batch.num_columns - 1).to_pylist())
            added = [pa.array(values, kind) for values, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + added, names=schema.names)

    return source.mapInArrow(releasing(run), schema)
