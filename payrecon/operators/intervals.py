"""Join days with the intervals that contain them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_DAYS = 32


def _bucket(day: Column) -> Column:
    return F.floor(F.unix_date(day) / BUCKET_DAYS)


def join_containing(requests: DataFrame, intervals: DataFrame, keys: list[str], day: str,
                    start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Each request with the intervals of its ``keys`` that contain its ``day``; both ends count.

    Requests and intervals meet in buckets of days: an interval goes to every bucket that it
    touches, a request to one. So a key with a long history is neither scanned whole for each
    request nor left to one task. Null keys and days meet nothing.
    """
    dealt = intervals.withColumn("_bucket", F.explode(F.sequence(_bucket(F.col(start)), _bucket(F.col(end)))))
    return (requests.withColumn("_bucket", _bucket(F.col(day))).join(dealt, [*keys, "_bucket"])
            .where(F.col(day).between(F.col(start), F.col(end))).drop("_bucket"))
