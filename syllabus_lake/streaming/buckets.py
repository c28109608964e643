"""Landing by hash bucket, so that a stream reads only the files that may hold a batch's keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "bucket"


def bucket_of(*keys: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def touched(batch: DataFrame) -> DataFrame:
    """The buckets present in a batch: at most the bucket count, so safe to broadcast."""
    return F.broadcast(batch.select(BUCKET).distinct())


def landed_in(landed: DataFrame, buckets: DataFrame) -> DataFrame:
    """Landed rows of the touched buckets; the semi join on the partition column prunes files."""
    return landed.join(buckets, BUCKET, "left_semi")
