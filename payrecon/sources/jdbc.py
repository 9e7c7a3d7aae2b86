"""Reading the reconciliation tables from a relational database over JDBC.

The source reports send fixed SQL to a database; here the database is only a
source. Filters and column selections applied to the returned DataFrame are pushed
into the generated SQL by Spark, so the cutoff and wave filters still run remotely.
Large tables are read in parallel slices of a numeric column (``partitionColumn``);
credentials come from the caller and are never written to any report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, user: str | None = None, password: str | None = None,
              driver: str | None = None, partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, fetch_size: int = 10_000, extra: dict | None = None) -> DataFrame:
    """A lazily read database table; zone-less timestamps stay ``timestamp_ntz``.

    With ``partition_column`` (numeric, date or timestamp) and its bounds the read is
    split into ``num_partitions`` range queries that run in parallel tasks.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)).option("preferTimestampNTZ", "true"))
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    if driver:
        reader = reader.option("driver", driver)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    for key, value in (extra or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, user: str | None = None, password: str | None = None,
               driver: str | None = None, mode: str = "append", batch_size: int = 10_000) -> None:
    """Write a report table to a database table (one connection per task, batched inserts)."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).mode(mode))
    if user is not None:
        writer = writer.option("user", user)
    if password is not None:
        writer = writer.option("password", password)
    if driver:
        writer = writer.option("driver", driver)
    writer.save()
