"""Serious discrepancies of services: how long they stayed open, and which waves are free of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.functions.params import as_date, as_timestamp, midnight, ntz
from payrecon.plans.quality import DEFAULT_HORIZON
from payrecon.plans.service_analytics import CHANGE_KEYS, SEVERE, report_day
from payrecon.sources import tables

ACTIVE = "ACTIVE"


def resolution_times(services: DataFrame, horizon=None) -> DataFrame:
    """One row per discrepancy: a run of serious days of a service, up to its next reported day without one.

    Rows are reduced to one per service and day first, so the window holds a service's days only.
    """
    limit = as_timestamp(horizon, DEFAULT_HORIZON)
    days = (services.dropna(subset=CHANGE_KEYS).where(F.col("REPORT_DATE") < ntz(limit))
            .groupBy(*CHANGE_KEYS, report_day().alias("day"))
            .agg(F.max(F.coalesce(F.col("ZAVAZNOST").isin(*SEVERE), F.lit(False))).alias("serious")))
    in_order = Window.partitionBy(*CHANGE_KEYS).orderBy("day")
    # Serious days with the same number of calm days before them belong to one discrepancy.
    runs = (days.withColumn("calm_before", F.count(F.when(~F.col("serious"), 1)).over(in_order))
            .withColumn("next_day", F.lead("day").over(in_order)).where("serious"))
    return (runs.groupBy(*CHANGE_KEYS, "calm_before")
            .agg(F.min("day").alias("opened_on"), F.max("day").alias("last_open_day"),
                 F.max_by("next_day", "day").alias("resolved_on"))
            .select(*CHANGE_KEYS, "opened_on", "last_open_day", "resolved_on",
                    F.date_diff("resolved_on", "opened_on").alias("days_open")))


def discrepancy_resolution_times(spark: SparkSession, folder: str, horizon=None) -> DataFrame:
    return resolution_times(tables.service_rows(spark, folder), horizon)


def cutover_readiness(services: DataFrame, as_of=None) -> DataFrame:
    """Per wave, how many of the day's payers have only active services and no serious discrepancy.

    A payer is judged over all its waves. Rows are reduced to one per payer and wave before
    they are looked at by payer.
    """
    day = as_date(as_of, dt.date(2025, 10, 9))
    fine = F.coalesce(F.col("SERVICE_STATE") == ACTIVE, F.lit(False)) \
        & ~F.coalesce(F.col("ZAVAZNOST").isin(*SEVERE), F.lit(False))
    per_wave = (services.where((F.col("REPORT_DATE") >= midnight(day))
                               & (F.col("REPORT_DATE") < midnight(day + dt.timedelta(days=1)))
                               & F.col("PLATCE_ID").isNotNull())
                .groupBy("PLATCE_ID", "WAVE_ID").agg(F.min(fine).alias("fine")))
    judged = per_wave.withColumn("ready", F.min("fine").over(Window.partitionBy("PLATCE_ID")))
    return (judged.where(F.col("WAVE_ID").isNotNull()).groupBy("WAVE_ID")
            .agg(F.count(F.lit(1)).alias("payers"), F.count(F.when(F.col("ready"), 1)).alias("ready_payers"))
            .withColumn("ready_share", F.col("ready_payers") / F.col("payers")))


def wave_cutover_readiness(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return cutover_readiness(tables.service_rows(spark, folder), as_of)


DISCREPANCY_RESOLUTION_TIMES_SQL = """
WITH d AS (SELECT PLATCE_ID, CA_REF_NO, SERVICE_CODE, CAST(REPORT_DATE AS DATE) AS day,
                  coalesce(bool_or(ZAVAZNOST IN ('HIGH', 'CRITICAL')), false) AS serious
           FROM service_rows WHERE PLATCE_ID IS NOT NULL AND CA_REF_NO IS NOT NULL AND SERVICE_CODE IS NOT NULL
             AND REPORT_DATE < TIMESTAMP '2025-10-11 00:00:00' GROUP BY ALL),
l AS (SELECT *, lag(serious, 1, false) OVER (PARTITION BY PLATCE_ID, CA_REF_NO, SERVICE_CODE ORDER BY day) AS was FROM d),
o AS (SELECT * FROM l WHERE serious AND NOT was),
r AS (SELECT o.PLATCE_ID, o.CA_REF_NO, o.SERVICE_CODE, o.day AS opened_on, min(c.day) AS resolved_on
      FROM o LEFT JOIN d c ON c.PLATCE_ID = o.PLATCE_ID AND c.CA_REF_NO = o.CA_REF_NO
                          AND c.SERVICE_CODE = o.SERVICE_CODE AND NOT c.serious AND c.day > o.day GROUP BY ALL)
SELECT r.PLATCE_ID, r.CA_REF_NO, r.SERVICE_CODE, opened_on, max(d.day) AS last_open_day, resolved_on,
       resolved_on - opened_on AS days_open
FROM r JOIN d ON d.PLATCE_ID = r.PLATCE_ID AND d.CA_REF_NO = r.CA_REF_NO AND d.SERVICE_CODE = r.SERVICE_CODE
             AND d.serious AND d.day >= opened_on AND (resolved_on IS NULL OR d.day < resolved_on)
GROUP BY ALL
"""

WAVE_CUTOVER_READINESS_SQL = """
WITH r AS (SELECT * FROM service_rows WHERE CAST(REPORT_DATE AS DATE) = DATE '2025-10-09' AND PLATCE_ID IS NOT NULL),
blocked AS (SELECT DISTINCT PLATCE_ID FROM r
            WHERE SERVICE_STATE IS DISTINCT FROM 'ACTIVE' OR ZAVAZNOST IN ('HIGH', 'CRITICAL'))
SELECT WAVE_ID, count(DISTINCT r.PLATCE_ID) AS payers,
       count(DISTINCT r.PLATCE_ID) FILTER (WHERE b.PLATCE_ID IS NULL) AS ready_payers,
       count(DISTINCT r.PLATCE_ID) FILTER (WHERE b.PLATCE_ID IS NULL) / count(DISTINCT r.PLATCE_ID) AS ready_share
FROM r LEFT JOIN blocked b ON r.PLATCE_ID = b.PLATCE_ID WHERE WAVE_ID IS NOT NULL GROUP BY WAVE_ID
"""
