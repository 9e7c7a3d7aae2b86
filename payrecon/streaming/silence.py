"""Alerts for payers who are missing from the daily reports, kept up to date from the stream.

The stream keeps each payer's reported days as state in its checkpoint. A micro-batch hands
on the days of the payers that it touched, and they replace the payer's row in a keyed table.
Days are only ever added, so a replayed batch, another order or another split of the rows
leads to the same table. Silence is judged from that table, for all payers, as of a day: an alert
needs no further row of its payer, and a late row takes back the alert that it disproves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.config import new_work_dir
from payrecon.functions.params import as_date
from payrecon.operators.merge import merge_into, read_merged, write_version
from payrecon.sources.tables import SERVICE_ROWS_SCHEMA
from payrecon.streaming.common import file_stream, run_to_end, start, table_source

SILENT_DAYS = 3
DEFAULT_LAST_DAY = dt.date(2025, 10, 9)


def reported_days_query(spark: SparkSession, source_folder: str, target: str, checkpoint: str,
                        name_glob: str = "service_rows.parquet", max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep ``target`` at one row per payer with all its reported ``days``. A payer's state grows with days, not with rows."""
    stream = file_stream(spark, source_folder, SERVICE_ROWS_SCHEMA, name_glob, max_files_per_trigger)
    days = (stream.dropna(subset=["PLATCE_ID", "REPORT_DATE"]).groupBy("PLATCE_ID")
            .agg(F.sort_array(F.collect_set(F.to_date("REPORT_DATE"))).alias("days")))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_into(batch.withColumn("n_days", F.size("days")), target, ["PLATCE_ID"], ["n_days", "days"])

    return start(days, merge, checkpoint, "update", available_now)


def silent_payers(reported: DataFrame, last_day: dt.date) -> DataFrame:
    """One row per payer and reported day that ``SILENT_DAYS`` days without a report follow, none later than ``last_day``.

    ``returned_on`` is the payer's next reported day up to ``last_day``, null without one.
    """
    up_to = F.filter("days", lambda d: d <= F.lit(last_day))
    spans = F.explode(F.arrays_zip(F.col("known").alias("last_reported"), F.slice("known", 2, F.greatest(F.size("known") - 1, F.lit(0))).alias("returned_on")))
    return (reported.select("PLATCE_ID", up_to.alias("known")).select("PLATCE_ID", spans.alias("span"))
            .select("PLATCE_ID", "span.last_reported", "span.returned_on")
            .where(F.date_diff(F.coalesce("returned_on", F.lit(last_day + dt.timedelta(days=1))), "last_reported") > SILENT_DAYS))


def write_alerts(spark: SparkSession, days_table: str, alerts_table: str, last_day: dt.date) -> DataFrame:
    """Write the alerts as of ``last_day`` as the newest version of ``alerts_table``; run it each day, with or without new rows."""
    write_version(silent_payers(read_merged(spark, days_table), last_day), alerts_table)
    return read_merged(spark, alerts_table)


def silent_payer_alerts_stream(spark: SparkSession, folder: str, last_day=None, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Take in all waiting service rows, then write and return the alerts as of ``last_day``."""
    work = new_work_dir(spark, "silent_payers")
    target, checkpoint = target or f"{work}/table", checkpoint or f"{work}/checkpoint"
    source, name_glob = table_source(spark, folder, "service_rows")
    run_to_end(reported_days_query(spark, source, f"{target}/days", checkpoint, name_glob))
    return write_alerts(spark, f"{target}/days", f"{target}/alerts", as_date(last_day, DEFAULT_LAST_DAY))


SILENT_PAYER_ALERTS_STREAM_SQL = """
WITH d AS (SELECT DISTINCT PLATCE_ID, CAST(REPORT_DATE AS DATE) AS day FROM service_rows
           WHERE PLATCE_ID IS NOT NULL AND CAST(REPORT_DATE AS DATE) <= DATE '2025-10-09'),
n AS (SELECT PLATCE_ID, day AS last_reported, lead(day) OVER (PARTITION BY PLATCE_ID ORDER BY day) AS returned_on FROM d)
SELECT * FROM n WHERE last_reported + 3 <= DATE '2025-10-09' AND (returned_on IS NULL OR returned_on > last_reported + 3)
"""
