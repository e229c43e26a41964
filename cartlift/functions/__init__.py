"""Column expressions used across the operators; all built-in Spark functions."""

from cartlift.functions.calendar import day_of_week, hour_of_day, is_weekend
from cartlift.functions.hashing import split_bucket, split_side

__all__ = [
    "day_of_week",
    "hour_of_day",
    "is_weekend",
    "split_bucket",
    "split_side",
]
