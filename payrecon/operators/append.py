"""Append the rows that a day-partitioned table does not hold yet.

Rows already stored are found by an anti join on (report day, row fingerprint) against the
days that the new rows touch. The fingerprint is stored with the rows, so the lookup reads
two narrow columns of those days. Appending the same rows again, or going on after a stop in
the middle of a write, adds only what is missing, and rows loaded late join their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.functions.rowkey import row_fingerprint

DAY = "report_day"
ROW_KEY = "_row_key"


def visible_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder that are data: not those of markers or unfinished writes. Empty if there is no folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [n for n in names if not n.startswith(("_", "."))]


def append_new_rows(batch: DataFrame, target: str) -> None:
    """Append the distinct rows of ``batch`` that ``target`` lacks, partitioned by the day of ``REPORT_DATE``."""
    spark = batch.sparkSession
    rows = (batch.withColumn(DAY, F.to_date("REPORT_DATE")).repartitionByRange(DAY, "REPORT_ID").dropDuplicates()
            .withColumn(ROW_KEY, row_fingerprint(batch.columns)))
    if visible_names(spark, target):
        days = [r[0] for r in rows.select(DAY).distinct().collect()]  # bounded by calendar days in the batch
        known_days = [d for d in days if d is not None]
        touched = F.col(DAY).isin(known_days) if known_days else F.lit(False)
        if len(known_days) < len(days):
            touched = touched | F.col(DAY).isNull()
        existing = spark.read.parquet(target).where(touched).select(DAY, ROW_KEY)
        cond = [rows[DAY].eqNullSafe(existing[DAY]), rows[ROW_KEY] == existing[ROW_KEY]]
        rows = rows.join(existing, cond, "left_anti")
    rows.write.mode("append").partitionBy(DAY).parquet(target)


def appended_table(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    """The stored rows and their report day, without the fingerprint.

    With the rows' ``schema``, a table that nothing was ever stored in has no rows; without it, reading one fails.
    """
    if schema is None:
        return spark.read.parquet(target).drop(ROW_KEY)
    stored = T.StructType([*schema, T.StructField(DAY, T.DateType())])
    return spark.read.schema(stored).parquet(target) if visible_names(spark, target) else spark.createDataFrame([], stored)
