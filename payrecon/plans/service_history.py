"""History of every service as validity intervals, kept up to date from the daily reports."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.config import new_work_dir
from payrecon.functions.params import as_date
from payrecon.operators.intervals import join_containing
from payrecon.operators.merge import merge_into, read_merged, versions
from payrecon.plans.cancellations import is_cancelled
from payrecon.plans.service_analytics import CHANGE_KEYS, report_day
from payrecon.sources import tables

STATE_COLUMNS = ["WAVE_ID", "SERVICE_STATE", "STATUS_REASON", "FEE", "ZAVAZNOST"]


def validity_intervals(days: DataFrame) -> DataFrame:
    """Runs of successive days with an unchanged state, from one row per service and ``day``.

    Within the days of one service and state, a day less its position is the same for all days of a run.
    """
    position = F.row_number().over(Window.partitionBy(*CHANGE_KEYS, *STATE_COLUMNS).orderBy("day"))
    return (days.withColumn("_run", F.date_sub("day", position)).groupBy(*CHANGE_KEYS, *STATE_COLUMNS, "_run")
            .agg(F.min("day").alias("valid_from"), F.max("day").alias("valid_to"))
            .select(*CHANGE_KEYS, "valid_from", "valid_to", *STATE_COLUMNS))


def load_history(services: DataFrame, target: str) -> DataFrame:
    """Merge ``services`` into the history at ``target`` and return the written intervals.

    The state of each service and day is merged first (the row loaded last wins), so late rows,
    repeated loads and any split of the rows lead to the same history. Each load writes the
    intervals as a new table ``intervals/<load>`` beside the days, named in load order.
    """
    spark = services.sparkSession
    rows = (services.dropna(subset=[*CHANGE_KEYS, "REPORT_DATE"])
            .select(*CHANGE_KEYS, report_day().alias("day"), "REPORT_ID", *STATE_COLUMNS))
    merge_into(rows, f"{target}/days", [*CHANGE_KEYS, "day"], ["REPORT_ID", *STATE_COLUMNS])
    version, _ = versions(spark, f"{target}/days")
    path = f"{target}/intervals/{version:09d}-{uuid.uuid4().hex}"
    validity_intervals(read_merged(spark, f"{target}/days")).write.parquet(path)
    return spark.read.parquet(path)


def service_history_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return load_history(tables.service_rows(spark, folder), target or new_work_dir(spark, "service_days"))


def states_on_day(history: DataFrame, day: dt.date) -> DataFrame:
    """The interval of every service that contains ``day``. The bounds are pushed down to the stored table."""
    return (history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to") >= F.lit(day)))
            .select(*CHANGE_KEYS, *STATE_COLUMNS, "valid_from", "valid_to"))


def service_state_on_day(spark: SparkSession, folder: str, day=None, target: str | None = None) -> DataFrame:
    """State of every service reported on ``day``, from the stored history; without ``target`` that is built first."""
    return states_on_day(service_history_table(spark, folder, target), as_date(day, dt.date(2025, 10, 1)))


def states_at_cancellation(payer_states: DataFrame, history: DataFrame) -> DataFrame:
    """The services of each payer as they stood on the day of its first cancellation, in any wave.

    Payers whose services were not reported on that day are left out.
    """
    days = (payer_states.where(is_cancelled()).groupBy(F.col("ID_PLATCE").alias("PLATCE_ID"))
            .agg(F.to_date(F.min("REPORT_DATE")).alias("cancelled_on")))
    return join_containing(days, history, ["PLATCE_ID"], "cancelled_on").select(*CHANGE_KEYS, "cancelled_on", *STATE_COLUMNS)


def service_state_at_cancellation(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return states_at_cancellation(tables.payer_states(spark, folder), service_history_table(spark, folder, target))


SERVICE_HISTORY_TABLE_SQL = """
WITH p AS (SELECT *, CAST(REPORT_DATE AS DATE) AS day, row_number() OVER (
             PARTITION BY PLATCE_ID, CA_REF_NO, SERVICE_CODE, CAST(REPORT_DATE AS DATE)
             ORDER BY REPORT_ID DESC NULLS LAST, WAVE_ID DESC NULLS LAST, SERVICE_STATE DESC NULLS LAST,
                      STATUS_REASON DESC NULLS LAST, FEE DESC NULLS LAST, ZAVAZNOST DESC NULLS LAST) AS rn
           FROM service_rows WHERE PLATCE_ID IS NOT NULL AND CA_REF_NO IS NOT NULL AND SERVICE_CODE IS NOT NULL
             AND REPORT_DATE IS NOT NULL),
s AS (SELECT *, {'w': WAVE_ID, 's': SERVICE_STATE, 'r': STATUS_REASON, 'f': FEE, 'z': ZAVAZNOST} AS st FROM p WHERE rn = 1),
l AS (SELECT *, CASE WHEN lag(day) OVER w = day - 1 AND lag(st) OVER w IS NOT DISTINCT FROM st THEN 0 ELSE 1 END AS fresh
      FROM s WINDOW w AS (PARTITION BY PLATCE_ID, CA_REF_NO, SERVICE_CODE ORDER BY day)),
g AS (SELECT *, sum(fresh) OVER (PARTITION BY PLATCE_ID, CA_REF_NO, SERVICE_CODE ORDER BY day) AS run FROM l)
SELECT PLATCE_ID, CA_REF_NO, SERVICE_CODE, min(day) AS valid_from, max(day) AS valid_to, WAVE_ID, SERVICE_STATE,
       STATUS_REASON, FEE, ZAVAZNOST
FROM g GROUP BY PLATCE_ID, CA_REF_NO, SERVICE_CODE, run, WAVE_ID, SERVICE_STATE, STATUS_REASON, FEE, ZAVAZNOST
"""

SERVICE_STATE_ON_DAY_SQL = f"""
WITH history AS ({SERVICE_HISTORY_TABLE_SQL})
SELECT PLATCE_ID, CA_REF_NO, SERVICE_CODE, WAVE_ID, SERVICE_STATE, STATUS_REASON, FEE, ZAVAZNOST, valid_from, valid_to
FROM history WHERE DATE '2025-10-01' BETWEEN valid_from AND valid_to
"""

SERVICE_STATE_AT_CANCELLATION_SQL = f"""
WITH history AS ({SERVICE_HISTORY_TABLE_SQL}),
c AS (SELECT ID_PLATCE, CAST(min(REPORT_DATE) AS DATE) AS cancelled_on FROM payer_states WHERE STAV = 'storno' GROUP BY ID_PLATCE)
SELECT PLATCE_ID, CA_REF_NO, SERVICE_CODE, cancelled_on, WAVE_ID, SERVICE_STATE, STATUS_REASON, FEE, ZAVAZNOST
FROM history JOIN c ON PLATCE_ID = ID_PLATCE AND cancelled_on BETWEEN valid_from AND valid_to
"""
