"""``NOT IN`` with SQL's three-valued semantics, planned as a shuffle-capable anti join.

``key NOT IN (subquery)`` keeps a row only if the subquery is empty, or if the key is
not null, matches no value and the subquery holds no null. Spark's own ``NOT IN``
rewrite becomes a null-aware broadcast anti join that cannot fall back to a shuffle,
so a large excluded set would not fit. Here the exclusion is a plain ``left_anti``
join on the non-null keys. Spark may broadcast them when its size statistics allow, and
otherwise shuffles both sides; the keys are not made distinct first, because an aggregation
below the join would keep Spark from splitting a hot key's partition. The null rule is
applied through two scalar subqueries over the excluded set: its size and the number
of non-null values. No cross join is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, left_key: str, excluded: DataFrame, excluded_key: str) -> DataFrame:
    """Rows of ``left`` whose ``left_key`` is ``NOT IN`` the ``excluded_key`` values."""
    values = excluded.select(F.col(excluded_key).alias("_excluded_key"))
    stats: Column = values.agg(F.struct(F.count(F.lit(1)).alias("n"),
                                        F.count("_excluded_key").alias("nn")).alias("s")).scalar()
    total, non_null = stats.getField("n"), stats.getField("nn")
    keys = values.where(F.col("_excluded_key").isNotNull())
    kept = left.join(keys, left[left_key] == keys["_excluded_key"], "left_anti")
    return kept.where((total == 0) | ((total == non_null) & F.col(left_key).isNotNull()))
