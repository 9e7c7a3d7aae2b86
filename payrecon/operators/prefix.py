"""Running maximum over a global order, computed in parallel blocks.

"Greatest value among all rows with a smaller order key" is a prefix scan over the
whole table. A window without ``partitionBy`` would run it in one task. Instead the
order key is cut into ranges at approximate quantiles (a bounded list of boundaries),
each range is scanned in its own window partition, and the maximum of all earlier
ranges is added from a per-range aggregate, which has one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def range_blocks(df: DataFrame, order_col: str, blocks: int) -> list:
    """Up to ``blocks - 1`` ascending boundaries of ``order_col`` at approximate quantiles."""
    probs = [i / blocks for i in range(1, blocks)]
    row = df.agg(F.percentile_approx(order_col, probs, 1000).alias("q")).first()
    values = row["q"] if row and row["q"] else []
    return sorted(set(v for v in values if v is not None))


def block_index(order: F.Column, bounds: list) -> F.Column:
    """Number of boundaries not above the value: a monotone block number in [0, len(bounds)]."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b <= order))


def prior_maximum(df: DataFrame, order_col: str, value_col: str, out_col: str,
                  blocks: int | None = None) -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over rows whose ``order_col`` is strictly smaller.

    The number of blocks follows the session's shuffle partitions unless given.
    """
    blocks = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = range_blocks(df, order_col, blocks)
    tagged = df.withColumn("_block", block_index(F.col(order_col), bounds))
    per_block = tagged.groupBy("_block").agg(F.max(value_col).alias("_block_max"))
    before = per_block.select(
        "_block",
        F.max("_block_max").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    inside = F.max(value_col).over(
        Window.partitionBy("_block").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1))
    scanned = tagged.withColumn("_inside", inside)
    joined = scanned.join(F.broadcast(before), "_block", "left")
    return joined.withColumn(out_col, F.greatest("_inside", "_carry")).drop("_block", "_inside", "_carry")
