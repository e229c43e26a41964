"""Calendar features of a naive local timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(ts: Column | str) -> Column:
    """Monday = 1 through Sunday = 7 (Spark's ``dayofweek`` starts on Sunday, so it is not used)."""
    return (F.weekday(F.col(ts) if isinstance(ts, str) else ts) + 1).cast("int")


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(F.col(ts) if isinstance(ts, str) else ts).cast("int")


def is_weekend(ts: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0; 0 when the time is unknown."""
    return F.coalesce(day_of_week(ts).isin(6, 7), F.lit(False)).cast("int")
