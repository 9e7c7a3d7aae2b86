"""Batch ingest of service rows into a day-partitioned lake table, with a quarantine.

Rows are read with the declared schema. A row is quarantined, with every reason it
fails, when its report date is missing or later than the as-of day, its payer or wave
is missing, or its wave is not in the catalogue. Both tables are partitioned by report day
and hold each distinct row once. A run adds only the rows that they lack, so late rows join
their day, and running again or going on after a failure neither loses nor doubles any.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.config import DEFAULT_AS_OF, new_work_dir
from payrecon.functions.params import as_date, midnight
from payrecon.operators.append import append_new_rows, appended_table
from payrecon.sources import tables


def quarantine_reasons(rows: DataFrame, waves: DataFrame, as_of) -> DataFrame:
    """Add ``reasons``: the names of the rules a row fails (empty when accepted)."""
    day = as_date(as_of, DEFAULT_AS_OF)
    known = waves.where(F.col("ID").isNotNull()).select(F.col("ID").alias("_wave"), F.lit(True).alias("_known")) \
        .distinct()
    flagged = rows.join(known, rows["WAVE_ID"] == known["_wave"], "left")
    checks = [
        ("null_date", F.col("REPORT_DATE").isNull()),
        ("future_date", F.col("REPORT_DATE") >= midnight(day + dt.timedelta(days=1))),
        ("null_payer", F.col("PLATCE_ID").isNull()),
        ("null_wave", F.col("WAVE_ID").isNull()),
        ("unknown_wave", F.col("WAVE_ID").isNotNull() & F.col("_known").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return flagged.withColumn("reasons", reasons).drop("_wave", "_known")


def ingest_rows(rows: DataFrame, waves: DataFrame, target: str, quarantine: str, as_of=None) -> DataFrame:
    """Add accepted rows to ``target`` and rejected ones, with their reasons, to ``quarantine``.

    Returns the accepted rows dated up to the as-of day.
    """
    day = as_date(as_of, DEFAULT_AS_OF)
    checked = quarantine_reasons(rows, waves, as_of)
    append_new_rows(checked.where(F.size("reasons") == 0).drop("reasons"), target)
    append_new_rows(checked.where(F.size("reasons") > 0), quarantine)
    return appended_table(rows.sparkSession, target, rows.schema).where(F.col("REPORT_DATE") < midnight(day + dt.timedelta(days=1)))


def service_rows_ingest(spark: SparkSession, folder: str, as_of=None, target: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    work = new_work_dir(spark, "service_rows_ingest")
    rows = tables.read_table(spark, folder, "service_rows", declared=True)
    return ingest_rows(rows, tables.migration_waves(spark, folder), target or f"{work}/table",
                       quarantine or f"{work}/quarantine", as_of)


SERVICE_ROWS_INGEST_SQL = """
SELECT DISTINCT s.*, CAST(s.REPORT_DATE AS DATE) AS report_day FROM service_rows s
WHERE s.REPORT_DATE IS NOT NULL AND s.REPORT_DATE < TIMESTAMP '2025-10-11 00:00:00'
  AND s.PLATCE_ID IS NOT NULL AND s.WAVE_ID IS NOT NULL
  AND s.WAVE_ID IN (SELECT ID FROM migration_waves WHERE ID IS NOT NULL)
"""
