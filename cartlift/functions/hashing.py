"""Seeded, order-independent train/test assignment by receipt id.

The bucket of a receipt is the first 8 hex digits of MD5('<seed>:<receipt_id>') read as an
unsigned integer, modulo 10000.  It depends only on the id, so the split is the same
whatever the partitioning or row order, and both sides of every receipt agree without a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def split_bucket(receipt_id: Column | str, seed: int = 42) -> Column:
    rid = F.col(receipt_id) if isinstance(receipt_id, str) else receipt_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), rid.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast("int")


def split_side(receipt_id: Column | str, test_fraction: float = 0.2, seed: int = 42) -> Column:
    """'test' for buckets below ``test_fraction * 10000``, else 'train'."""
    cut = int(round(test_fraction * BUCKETS))
    return F.when(split_bucket(receipt_id, seed) < cut, F.lit("test")).otherwise(F.lit("train"))
