"""As-of join: for each left row, the latest right-side event of the same key not after the left time.

Spark has no native as-of join, and a window over the key alone would put a very
large key (such as a corporate payer) in one task. The lookup is split in two:

* within a time bucket (an hour by default), a window partitioned by (key, bucket)
  over the bucket's events and lookup times picks the latest event so far;
* the carry-in from earlier buckets comes from a per-(key, bucket) aggregate, whose
  window per key holds at most one row per bucket in the time span.

Left rows are first reduced to their distinct (key, time) pairs and joined back on
(key, time), a key without a hot value. Events at the same time are first reduced to
one by a caller-chosen struct order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts.cast(T.TimestampType())) / F.lit(seconds * 1_000_000)).cast("bigint")


def latest_event_per_lookup(lookups: DataFrame, events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """``lookups(k, t)`` distinct, ``events(k, t, v)`` one per (k, t) → ``(k, t, m)``.

    ``m`` is ``struct(t, v)`` of the latest event with event time <= lookup time, or null.
    """
    ev = events.select("k", "t", F.struct(F.col("t").alias("at"), F.col("v").alias("v")).alias("e"),
                       _bucket(F.col("t"), bucket_seconds).alias("b"))
    lk = lookups.select("k", "t", _bucket(F.col("t"), bucket_seconds).alias("b"))

    # Carry-in: the latest event of every earlier bucket of the key.
    per_bucket = ev.groupBy("k", "b").agg(F.max("e").alias("last"))
    marks = lk.select("k", "b").distinct().select("k", "b", F.lit(None).cast(per_bucket.schema["last"].dataType)
                                                  .alias("last"), F.lit(1).alias("q"))
    carry_w = Window.partitionBy("k").orderBy("b").rangeBetween(Window.unboundedPreceding, -1)
    carry = (per_bucket.select("k", "b", "last", F.lit(0).alias("q")).unionByName(marks)
             .select("k", "b", "q", F.max("last").over(carry_w).alias("carry"))
             .where(F.col("q") == 1).drop("q"))

    # Within the bucket: events at or before the lookup time, events sorting before lookups at equal times.
    inner_w = (Window.partitionBy("k", "b").orderBy("t", "q")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (ev.select("k", "b", "t", "e", F.lit(0).alias("q"))
              .unionByName(lk.select("k", "b", "t", F.lit(None).cast(ev.schema["e"].dataType).alias("e"),
                                     F.lit(1).alias("q")))
              .select("k", "b", "t", "q", F.max("e").over(inner_w).alias("inside"))
              .where(F.col("q") == 1).drop("q"))

    return within.join(carry, ["k", "b"], "left").select("k", "t", F.greatest("inside", "carry").alias("m"))


def asof_join(left: DataFrame, left_key: str, left_time: str, right: DataFrame, right_key: str,
              right_time: str, tie_order: list[str], prefix: str = "asof_", bucket_seconds: int = 3600) -> DataFrame:
    """Left join every ``left`` row with the latest ``right`` row of the same key not after ``left_time``.

    Among right rows at the same time, the greatest by ``tie_order`` (nulls lowest) wins.
    Adds ``{prefix}time`` and ``{prefix}<column>`` for each column of ``tie_order``;
    all null when the key or time is null or no event qualifies.
    """
    events = (right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull())
              .groupBy(F.col(right_key).alias("k"), F.col(right_time).alias("t"))
              .agg(F.max(F.struct(*tie_order)).alias("v")))
    lookups = (left.where(F.col(left_key).isNotNull() & F.col(left_time).isNotNull())
               .select(F.col(left_key).alias("k"), F.col(left_time).alias("t")).distinct())
    found = latest_event_per_lookup(lookups, events, bucket_seconds)
    found = found.select(F.col("k").alias("_ak"), F.col("t").alias("_at"),
                         F.col("m.at").alias(f"{prefix}time"),
                         *[F.col(f"m.v.{c}").alias(f"{prefix}{c}") for c in tie_order])
    joined = left.join(found, (left[left_key] == found["_ak"]) & (left[left_time] == found["_at"]), "left")
    return joined.drop("_ak", "_at")
