"""Cancellation history: first cancellations, reversals, late billing and status spellings.

A payer is cancelled by a status row whose STAV is exactly ``'storno'``; spelling
variants such as ``'STORNO'`` or ``'storno '`` do not count, as in the source reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.config import DEFAULT_WAVES, new_work_dir
from payrecon.functions.params import parse_waves
from payrecon.functions.text import strip_whitespace
from payrecon.plans.service_report import wave_filter
from payrecon.sources import tables
from payrecon.sources.bundles import bundle_path, write_table
from payrecon.sources.workbooks import write_workbook

CANCELLED = "storno"
ACTIVE = "active"
FIRST_CANCELLATION_KEYS = ["ID_PLATCE", "CU_REF_NO", "CA_REF_NO"]


def is_cancelled(column: str = "STAV"):
    return F.col(column) == F.lit(CANCELLED)


def first_cancellations(payer_states: DataFrame, waves) -> DataFrame:
    """Earliest cancellation per (payer, CU, CA) in ``waves``, over all history, unordered.

    Null keys form their own groups. The minimum is computed partially before the
    shuffle, so a payer holding many rows costs one partial row per task.
    """
    parse_waves(waves)
    return (payer_states.where(is_cancelled() & wave_filter(payer_states, waves))
            .groupBy(*FIRST_CANCELLATION_KEYS)
            .agg(F.min("REPORT_DATE").alias("START_STORNO_DATE")))


def order_first_cancellations(df: DataFrame) -> DataFrame:
    """Oldest first, nulls last; keys break ties so the order is reproducible."""
    return df.orderBy(F.col("START_STORNO_DATE").asc_nulls_last(),
                      *[F.col(k).asc_nulls_last() for k in FIRST_CANCELLATION_KEYS])


def write_first_cancellation_report(payer_states: DataFrame, waves, output_dir: str,
                                    now: dt.datetime | None = None, fmt: str = "parquet") -> tuple[str, DataFrame]:
    """Write the ordered report under ``first_cancellation_<yyyyMMdd_HHmmss>``; return its path and rows.

    With ``fmt="xlsx"`` the report is one workbook, rows in report order.
    """
    report = order_first_cancellations(first_cancellations(payer_states, waves))
    if fmt == "xlsx":
        path = bundle_path(output_dir, "first_cancellation", now) + ".xlsx"
        folder, name = path.rsplit("/", 1)
        order = {"Storna": ["START_STORNO_DATE", *FIRST_CANCELLATION_KEYS]}
        write_workbook({"Storna": report}, folder, name[:-len(".xlsx")], order_by=order).collect()
        return path, report
    path = bundle_path(output_dir, "first_cancellation", now)
    write_table(report, path, fmt)
    spark = payer_states.sparkSession
    written = spark.read.format(fmt).load(path) if fmt == "parquet" else report
    return path, order_first_cancellations(written)


def first_cancellation_report(spark: SparkSession, folder: str, waves=DEFAULT_WAVES,
                              output_dir: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    out = output_dir or new_work_dir(spark, "first_cancellation")
    _, rows = write_first_cancellation_report(tables.payer_states(spark, folder), waves, out, now)
    return rows


def first_cancellation_workbook(spark: SparkSession, folder: str, waves=DEFAULT_WAVES,
                                output_dir: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """The first-cancellation report as a one-sheet workbook; returns the rows in report order."""
    out = output_dir or new_work_dir(spark, "first_cancellation")
    _, rows = write_first_cancellation_report(tables.payer_states(spark, folder), waves, out, now, fmt="xlsx")
    return rows


def payer_first_storno(payer_states: DataFrame) -> DataFrame:
    """Per non-null payer, the earliest exactly-cancelled status time in any wave."""
    return (payer_states.where(is_cancelled() & F.col("ID_PLATCE").isNotNull() & F.col("REPORT_DATE").isNotNull())
            .groupBy("ID_PLATCE").agg(F.min("REPORT_DATE").alias("first_storno")))


def reversals(payer_states: DataFrame) -> DataFrame:
    """Payers reactivated after their first cancellation: first cancellation and first reactivation after it.

    Active rows are first reduced to distinct (payer, time) pairs, then joined to the
    one-row-per-payer cancellation table, so a payer brings as many rows as it has times.
    """
    first = payer_first_storno(payer_states)
    active = (payer_states.where((F.col("STAV") == F.lit(ACTIVE)) & F.col("ID_PLATCE").isNotNull()
                                 & F.col("REPORT_DATE").isNotNull())
              .select("ID_PLATCE", F.col("REPORT_DATE").alias("active_at")).distinct())
    return (active.join(first, "ID_PLATCE")
            .where(F.col("active_at") > F.col("first_storno"))
            .groupBy("ID_PLATCE", "first_storno").agg(F.min("active_at").alias("reactivated_at")))


def cancellation_reversals(spark: SparkSession, folder: str) -> DataFrame:
    return reversals(tables.payer_states(spark, folder))


def billed_after_first_storno(services: DataFrame, payer_states: DataFrame) -> DataFrame:
    """Payers still reported with ACTIVE, charged services after their first cancellation."""
    first = payer_first_storno(payer_states)
    billed = services.where((F.col("SERVICE_STATE") == F.lit("ACTIVE")) & (F.col("FEE") > 0)
                            & F.col("PLATCE_ID").isNotNull())
    # One row per payer and time before the join, however many accounts a payer has.
    billed = billed.groupBy("PLATCE_ID", "REPORT_DATE").agg(F.count(F.lit(1)).alias("n"), F.sum("FEE").alias("fees"))
    joined = billed.join(first, billed["PLATCE_ID"] == first["ID_PLATCE"]) \
        .where(F.col("REPORT_DATE") > F.col("first_storno"))
    return joined.groupBy("PLATCE_ID", "first_storno").agg(
        F.sum("n").alias("billed_rows"), F.max("REPORT_DATE").alias("last_billed"),
        F.sum("fees").cast("decimal(22,2)").alias("fee_sum"))


def billed_after_storno(spark: SparkSession, folder: str) -> DataFrame:
    return billed_after_first_storno(tables.service_rows(spark, folder), tables.payer_states(spark, folder))


def status_profile(payer_states: DataFrame) -> DataFrame:
    """Every distinct STAV spelling with row and payer counts, and whether it is the exact cancel status."""
    return (payer_states.groupBy("STAV")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("ID_PLATCE").alias("payers"))
            .select("STAV", "row_count", "payers",
                    F.lower(strip_whitespace(F.col("STAV"))).alias("normalized"),
                    F.coalesce(is_cancelled(), F.lit(False)).alias("exact_storno")))


def status_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return status_profile(tables.payer_states(spark, folder))


def new_cancellations(payer_states: DataFrame) -> DataFrame:
    """Payers cancelled for the first time, per wave and day of that first cancellation.

    The first cancellation is the earliest exact-storno row of the payer; among rows at
    the same time the smallest non-null wave wins. Picked with a struct minimum, which
    aggregates partially before the shuffle.
    """
    firsts = (payer_states.where(is_cancelled() & F.col("ID_PLATCE").isNotNull())
              .groupBy("ID_PLATCE")
              .agg(F.min(F.struct(F.col("REPORT_DATE").isNull().alias("no_date"), F.col("REPORT_DATE").alias("at"),
                                  F.col("WAVE_ID").isNull().alias("no_wave"), F.col("WAVE_ID").alias("wave")))
                   .alias("f")))
    return (firsts.select(F.col("f.wave").alias("WAVE_ID"), F.to_date("f.at").alias("storno_day"))
            .groupBy("WAVE_ID", "storno_day").agg(F.count(F.lit(1)).alias("new_cancelled")))


def new_cancellations_by_wave_day(spark: SparkSession, folder: str) -> DataFrame:
    return new_cancellations(tables.payer_states(spark, folder))


def storno_delay_after_start(payer_states: DataFrame, waves: DataFrame) -> DataFrame:
    """Days from a wave's planned start to each payer's first cancellation in it: count, min, median, max.

    The exact median is read from a per-wave histogram of day offsets (a handful of
    distinct values) with a running count, so no wave's payers are ever sorted in one task.
    """
    starts = (waves.where(F.col("ID").isNotNull() & F.col("PLANNED_START").isNotNull())
              .groupBy("ID").agg(F.min("PLANNED_START").alias("start")))
    firsts = (payer_states.where(is_cancelled() & F.col("ID_PLATCE").isNotNull() & F.col("REPORT_DATE").isNotNull())
              .groupBy("WAVE_ID", "ID_PLATCE").agg(F.min("REPORT_DATE").alias("first_at")))
    offsets = firsts.join(starts, firsts["WAVE_ID"] == starts["ID"]) \
        .select("WAVE_ID", F.datediff(F.to_date("first_at"), F.col("start")).alias("days"))
    hist = offsets.groupBy("WAVE_ID", "days").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("WAVE_ID")
    running = hist.select("WAVE_ID", "days", "n",
                          F.sum("n").over(w.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
                          F.sum("n").over(w).alias("total"))
    median_rank = F.ceil(F.col("total") / 2)
    return (running.groupBy("WAVE_ID").agg(
        F.first("total").alias("cancelled_payers"), F.min("days").alias("min_days"),
        F.min(F.when(F.col("upto") >= median_rank, F.col("days"))).alias("median_days"),
        F.max("days").alias("max_days"))
        .select("WAVE_ID", F.col("cancelled_payers").cast("bigint"), F.col("min_days").cast("int"),
                F.col("median_days").cast("int"), F.col("max_days").cast("int")))


def storno_after_wave_start(spark: SparkSession, folder: str) -> DataFrame:
    return storno_delay_after_start(tables.payer_states(spark, folder), tables.migration_waves(spark, folder))


FIRST_CANCELLATION_REPORT_SQL = """
SELECT ID_PLATCE, CU_REF_NO, CA_REF_NO, min(REPORT_DATE) AS START_STORNO_DATE
FROM payer_states WHERE STAV = 'storno' AND WAVE_ID IN (202508050001, 202508120001)
GROUP BY ID_PLATCE, CU_REF_NO, CA_REF_NO ORDER BY START_STORNO_DATE NULLS LAST
"""

CANCELLATION_REVERSALS_SQL = """
WITH f AS (SELECT ID_PLATCE, min(REPORT_DATE) AS first_storno FROM payer_states
           WHERE STAV = 'storno' AND ID_PLATCE IS NOT NULL AND REPORT_DATE IS NOT NULL GROUP BY ID_PLATCE)
SELECT f.ID_PLATCE, f.first_storno, min(p.REPORT_DATE) AS reactivated_at
FROM f JOIN payer_states p ON p.ID_PLATCE = f.ID_PLATCE AND p.STAV = 'active' AND p.REPORT_DATE > f.first_storno
GROUP BY f.ID_PLATCE, f.first_storno
"""

BILLED_AFTER_STORNO_SQL = """
WITH f AS (SELECT ID_PLATCE, min(REPORT_DATE) AS first_storno FROM payer_states
           WHERE STAV = 'storno' AND ID_PLATCE IS NOT NULL AND REPORT_DATE IS NOT NULL GROUP BY ID_PLATCE)
SELECT s.PLATCE_ID, f.first_storno, count(*) AS billed_rows, max(s.REPORT_DATE) AS last_billed, sum(s.FEE) AS fee_sum
FROM service_rows s JOIN f ON s.PLATCE_ID = f.ID_PLATCE
WHERE s.SERVICE_STATE = 'ACTIVE' AND s.FEE > 0 AND s.REPORT_DATE > f.first_storno
GROUP BY s.PLATCE_ID, f.first_storno
"""

STATUS_VALUE_PROFILE_SQL = r"""
SELECT STAV, count(*) AS row_count, count(DISTINCT ID_PLATCE) AS payers,
       lower(regexp_replace(STAV, '^\s+|\s+$', '', 'g')) AS normalized,
       coalesce(STAV = 'storno', false) AS exact_storno
FROM payer_states GROUP BY STAV
"""

NEW_CANCELLATIONS_BY_WAVE_DAY_SQL = """
WITH s AS (SELECT ID_PLATCE, REPORT_DATE, WAVE_ID,
                  row_number() OVER (PARTITION BY ID_PLATCE
                                     ORDER BY REPORT_DATE NULLS LAST, WAVE_ID NULLS LAST) AS rn
           FROM payer_states WHERE STAV = 'storno' AND ID_PLATCE IS NOT NULL)
SELECT WAVE_ID, CAST(REPORT_DATE AS DATE) AS storno_day, count(*) AS new_cancelled
FROM s WHERE rn = 1 GROUP BY WAVE_ID, CAST(REPORT_DATE AS DATE)
"""

STORNO_AFTER_WAVE_START_SQL = """
WITH st AS (SELECT ID, min(PLANNED_START) AS start FROM migration_waves
            WHERE ID IS NOT NULL AND PLANNED_START IS NOT NULL GROUP BY ID),
f AS (SELECT WAVE_ID, ID_PLATCE, min(REPORT_DATE) AS first_at FROM payer_states
      WHERE STAV = 'storno' AND ID_PLATCE IS NOT NULL AND REPORT_DATE IS NOT NULL GROUP BY WAVE_ID, ID_PLATCE),
d AS (SELECT f.WAVE_ID, CAST(f.first_at AS DATE) - st.start AS days FROM f JOIN st ON f.WAVE_ID = st.ID),
r AS (SELECT WAVE_ID, days, row_number() OVER (PARTITION BY WAVE_ID ORDER BY days) AS rn,
             count(*) OVER (PARTITION BY WAVE_ID) AS n FROM d)
SELECT WAVE_ID, max(n) AS cancelled_payers, min(days) AS min_days,
       min(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN days END) AS median_days, max(days) AS max_days
FROM r GROUP BY WAVE_ID
"""
