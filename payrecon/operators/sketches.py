"""Frequent items found in one pass with Spark's mergeable top-k sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions.params import field_type


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Items holding at least ``share`` of the non-null rows, with estimated counts.

    The sketch tracks enough items to keep each count within ``error`` of all rows. Items are kept
    when the estimate reaches ``0.75 * share`` of them; with ``error <= share / 4`` every item with a
    true share of at least ``share`` is kept and none below half of it.
    """
    tracked = math.ceil(3.5 / error)
    kept = math.ceil(2 / share)
    sketch = (df.where(F.col(column).isNotNull())
              .agg(F.expr(f"approx_top_k(`{column}`, {kept}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")))
    return (sketch.select(F.explode("top").alias("x"), "n").where(F.col("x.count") >= F.lit(0.75 * share) * F.col("n"))
            .select(F.col("x.item").cast(field_type(df, column)).alias(column), F.col("x.count").alias("rows_estimate")))
