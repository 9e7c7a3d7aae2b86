"""Compare two loads of a table as multisets of whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 256  # ranges of row hashes within a day


def _digests(rows: DataFrame, side: str) -> DataFrame:
    """Number of rows and the sum of their hashes for every range. The sum is a decimal, so repeats count and nothing overflows."""
    return rows.groupBy("_day", "_part").agg(F.count("*").alias(f"{side}_rows"), F.sum(F.col("_hash").cast("decimal(20,0)")).alias(f"{side}_digest"))


def differing_rows(first: DataFrame, second: DataFrame, time_col: str) -> DataFrame:
    """Each distinct row whose number of copies differs, with ``first_copies`` and ``second_copies``.

    Both loads are cut into ranges by day of ``time_col`` and row hash. First only a digest of each range
    is exchanged; then the rows of ranges whose digests differ are counted. So two loads that
    agree but for a few days cost two scans and hardly any shuffle. Nulls are equal to nulls.
    Both loads need the same columns. Two different ranges with equal row counts and equal
    sums of 64-bit hashes would be missed.
    """
    columns = first.columns

    def ranged(rows: DataFrame) -> DataFrame:
        # A hash skips nulls, so where they are is hashed too.
        nulls = F.concat(*[F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in columns])
        return (rows.select(*columns, F.to_date(time_col).alias("_day"), F.xxhash64(nulls, *[F.col(f"`{c}`") for c in columns]).alias("_hash"))
                .withColumn("_part", F.pmod("_hash", F.lit(PARTS))))

    first, second = ranged(first), ranged(second.select(columns))
    a, b = _digests(first, "first"), _digests(second, "second").withColumnsRenamed({"_day": "_day2", "_part": "_part2"})
    differing = (a.join(b, F.col("_day").eqNullSafe(F.col("_day2")) & (F.col("_part") == F.col("_part2")), "full")
                 .where(~(F.col("first_rows").eqNullSafe(F.col("second_rows")) & F.col("first_digest").eqNullSafe(F.col("second_digest"))))
                 .select(F.coalesce("_day", "_day2").alias("_in_day"), F.coalesce("_part", "_part2").alias("_in_part")))

    def copies(rows: DataFrame, mine: str, other: str) -> DataFrame:
        inside = F.col("_day").eqNullSafe(F.col("_in_day")) & (F.col("_part") == F.col("_in_part"))
        return (rows.join(differing, inside, "left_semi").groupBy(*columns).agg(F.count("*").alias(mine)).withColumn(other, F.lit(0).cast("long")))

    both = copies(first, "first_copies", "second_copies").unionByName(copies(second, "second_copies", "first_copies"))
    return (both.groupBy(*columns).agg(F.sum("first_copies").alias("first_copies"), F.sum("second_copies").alias("second_copies"))
            .where("first_copies != second_copies"))
