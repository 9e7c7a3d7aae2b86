"""The daily service report: current service rows of chosen waves, with and without cancelled payers.

The report day is resolved by a freshness probe: the as-of day D if any service row,
in any wave, is dated on or after D at midnight, else the day before. The same cutoff
bounds both the service rows and the cancellations, with no upper bound, so rows
dated in the future stay in. Cancelled payers are removed with SQL ``NOT IN``
semantics (see ``payrecon.operators.anti_join``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.config import DEFAULT_AS_OF, DEFAULT_WAVES, new_work_dir, run_stamp
from payrecon.functions.params import as_date, field_type, midnight, parse_waves, typed_values
from payrecon.functions.text import flatten_whitespace
from payrecon.operators.anti_join import not_in
from payrecon.sources import tables
from payrecon.sources.bundles import bundle_path, write_table
from payrecon.sources.workbooks import sheet_row_counts, write_workbook

CANCELLED = "storno"


def wave_filter(df: DataFrame, waves, column: str = "WAVE_ID"):
    """``column IN (waves)`` with the wave ids converted to the column's type."""
    values = typed_values(parse_waves(waves), field_type(df, column))
    return F.col(column).isin(values)


def fresh_rows(services: DataFrame, as_of) -> DataFrame:
    """One row: the as-of day and the number of service rows dated on or after its midnight."""
    day = as_date(as_of, DEFAULT_AS_OF)
    return (services.where(F.col("REPORT_DATE") >= midnight(day))
            .agg(F.count(F.lit(1)).alias("fresh_rows"))
            .select(F.lit(day).alias("as_of"), "fresh_rows"))


def resolve_cutoff(services: DataFrame, as_of) -> dt.date:
    """The report day: ``as_of`` if it has any fresh row (any wave), else the day before.

    A cheap probe: the date bound is pushed to the scan and the job stops at the first row.
    """
    day = as_date(as_of, DEFAULT_AS_OF)
    has_fresh = not services.where(F.col("REPORT_DATE") >= midnight(day)).select("REPORT_DATE").isEmpty()
    return day if has_fresh else day - dt.timedelta(days=1)


def cutoff_table(services: DataFrame, as_of) -> DataFrame:
    """One row with the as-of day, its cutoff at midnight and whether the fallback was taken."""
    day = as_date(as_of, DEFAULT_AS_OF)
    probe = (services.where(F.col("REPORT_DATE") >= midnight(day))
             .agg((F.count(F.lit(1)) > 0).alias("fresh")))
    cutoff_day = F.when(F.col("fresh"), F.lit(day)).otherwise(F.date_sub(F.lit(day), 1))
    return probe.select(F.lit(day).alias("as_of"),
                        cutoff_day.cast(T.TimestampNTZType()).alias("cutoff"),
                        (~F.col("fresh")).alias("fallback"))


def select_all_services(services: DataFrame, waves, cutoff: dt.date) -> DataFrame:
    """Service rows of ``waves`` dated on or after ``cutoff`` midnight; all columns, repeats kept."""
    return services.where((F.col("REPORT_DATE") >= midnight(cutoff)) & wave_filter(services, waves))


def select_cancellations(payer_states: DataFrame, waves, cutoff: dt.date, status: str = CANCELLED) -> DataFrame:
    """Status rows with exactly ``status`` in ``waves`` on or after ``cutoff`` midnight."""
    return payer_states.where((F.col("REPORT_DATE") >= midnight(cutoff))
                              & wave_filter(payer_states, waves)
                              & (F.col("STAV") == F.lit(status)))


def select_cancelled_payers(payer_states: DataFrame, waves, cutoff: dt.date) -> DataFrame:
    """Distinct cancelled payer ids (a null payer is one row)."""
    return select_cancellations(payer_states, waves, cutoff).select("ID_PLATCE").distinct()


def select_active_services(services: DataFrame, payer_states: DataFrame, waves, cutoff: dt.date,
                           all_rows: DataFrame | None = None) -> DataFrame:
    """All-services rows minus payers cancelled in any chosen wave since the cutoff (``NOT IN``)."""
    base = all_rows if all_rows is not None else select_all_services(services, waves, cutoff)
    return not_in(base, "PLATCE_ID", select_cancellations(payer_states, waves, cutoff), "ID_PLATCE")


# ---- named jobs over a folder of tables -------------------------------------------------

def fresh_row_count(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return fresh_rows(tables.service_rows(spark, folder), as_of)


def report_cutoff(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return cutoff_table(tables.service_rows(spark, folder), as_of)


def all_services(spark: SparkSession, folder: str, waves=DEFAULT_WAVES, as_of=None) -> DataFrame:
    services = tables.service_rows(spark, folder)
    parse_waves(waves)
    return select_all_services(services, waves, resolve_cutoff(services, as_of))


def cancelled_payers(spark: SparkSession, folder: str, waves=DEFAULT_WAVES, as_of=None) -> DataFrame:
    parse_waves(waves)
    cutoff = resolve_cutoff(tables.service_rows(spark, folder), as_of)
    return select_cancelled_payers(tables.payer_states(spark, folder), waves, cutoff)


def active_services(spark: SparkSession, folder: str, waves=DEFAULT_WAVES, as_of=None) -> DataFrame:
    parse_waves(waves)
    services = tables.service_rows(spark, folder)
    cutoff = resolve_cutoff(services, as_of)
    return select_active_services(services, tables.payer_states(spark, folder), waves, cutoff)


def describe_selection(waves: list, cutoff: dt.date, cancelled_excluded: bool) -> str:
    """The SQL of one sheet's selection with its values bound, laid out over several lines."""
    wave_list = ", ".join(waves)
    bound = f"TIMESTAMP '{cutoff.isoformat()} 00:00:00'"
    text = f"""
    SELECT * FROM service_rows
    WHERE REPORT_DATE >= {bound}
    AND WAVE_ID IN ({wave_list})"""
    if cancelled_excluded:
        text += f"""
    AND PLATCE_ID NOT IN (
        SELECT DISTINCT ID_PLATCE FROM payer_states
        WHERE WAVE_ID IN ({wave_list})
        AND REPORT_DATE >= {bound}
        AND STAV = '{CANCELLED}'
    )"""
    return text + "\n"


def write_service_report(services: DataFrame, payer_states: DataFrame, waves, as_of, output_dir: str,
                         now: dt.datetime | None = None, fmt: str = "parquet") -> tuple[str, DataFrame]:
    """Resolve the cutoff once, write Detail (active), Souhrn (all) and the query overview.

    The all-services selection is the common input of both sheets; Detail is derived from it.
    ``fmt`` is a Spark file format (one folder per sheet) or ``xlsx`` (one workbook with
    three sheets). Returns the written path and the overview DataFrame (one row per data sheet).
    """
    wave_list = parse_waves(waves)
    cutoff = resolve_cutoff(services, as_of)
    all_rows = select_all_services(services, wave_list, cutoff)
    active = select_active_services(services, payer_states, wave_list, cutoff, all_rows=all_rows)
    spark = services.sparkSession
    cutoff_ts = dt.datetime(cutoff.year, cutoff.month, cutoff.day)
    texts = {"Detail": describe_selection(wave_list, cutoff, True),
             "Souhrn": describe_selection(wave_list, cutoff, False)}
    overview_schema = T.StructType([
        T.StructField("sheet", T.StringType()), T.StructField("query_text", T.StringType()),
        T.StructField("cutoff", T.TimestampNTZType()), T.StructField("waves", T.StringType())])
    manifest = spark.createDataFrame([(k, v, cutoff_ts, ",".join(wave_list)) for k, v in texts.items()],
                                     overview_schema).withColumn("query_text", flatten_whitespace(F.col("query_text")))
    if fmt == "xlsx":
        sheets = {"Detail": active, "Souhrn": all_rows, "SQL_dotazy": manifest}
        name = f"service_report_{run_stamp(now)}"
        counts = sheet_row_counts(write_workbook(sheets, output_dir, name))
        folder = f"{output_dir.rstrip('/')}/{name}.xlsx"
    else:
        # Souhrn is written first and Detail is derived from the written rows, so the
        # large service table is scanned once for both sheets.
        folder = bundle_path(output_dir, "service_report", now)
        counts = {"Souhrn": write_table(all_rows, f"{folder}/Souhrn", fmt)}
        written = spark.read.format(fmt).load(f"{folder}/Souhrn") if fmt == "parquet" else all_rows
        detail = select_active_services(services, payer_states, wave_list, cutoff, all_rows=written)
        counts["Detail"] = write_table(detail, f"{folder}/Detail", fmt)
        counts["SQL_dotazy"] = write_table(manifest, f"{folder}/SQL_dotazy", fmt)
    result_schema = T.StructType([
        T.StructField("sheet", T.StringType()), T.StructField("row_count", T.LongType()),
        T.StructField("cutoff", T.TimestampNTZType()), T.StructField("waves", T.StringType()),
        T.StructField("query_text", T.StringType())])
    overview = spark.createDataFrame(
        [(k, counts[k], cutoff_ts, ",".join(wave_list), texts[k]) for k in ("Detail", "Souhrn")], result_schema) \
        .withColumn("query_text", flatten_whitespace(F.col("query_text")))
    return folder, overview


def service_report_workbook(spark: SparkSession, folder: str, waves=DEFAULT_WAVES, as_of=None,
                            output_dir: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """The daily service report as one workbook with sheets Detail, Souhrn and SQL_dotazy."""
    out = output_dir or new_work_dir(spark, "service_report")
    _, overview = write_service_report(tables.service_rows(spark, folder), tables.payer_states(spark, folder),
                                       waves, as_of, out, now, fmt="xlsx")
    return overview


def service_report_bundle(spark: SparkSession, folder: str, waves=DEFAULT_WAVES, as_of=None,
                          output_dir: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    out = output_dir or new_work_dir(spark, "service_report")
    _, overview = write_service_report(tables.service_rows(spark, folder), tables.payer_states(spark, folder),
                                       waves, as_of, out, now)
    return overview


# ---- the report re-run for every day of a period ----------------------------------------

def backfill_counts(services: DataFrame, payer_states: DataFrame, waves, first_day: dt.date,
                    last_day: dt.date) -> DataFrame:
    """All-services and active-services row counts of the daily report for each as-of day.

    Every day is answered from day-level aggregates built in one pass over each table,
    instead of re-running the report per day:

    * the cutoff of day D needs only the latest REPORT_DATE of all service rows;
    * all_rows(D) is the number of wave rows dated on or after the cutoff day;
    * per payer, the latest cancellation ``ls`` decides membership of the cancelled set:
      the payer is cancelled for cutoff c exactly when ``ls >= c``. A service row of a
      non-null payer survives ``NOT IN`` for the cutoffs c with ``ls < c <= REPORT_DATE``,
      an interval of days, so rows are counted per (first day, last day) interval;
    * a null cancelled payer empties the report, an empty cancelled set keeps every row.

    Each small day-level table is spread over the cutoff days it contributes to with
    ``sequence``/``explode`` and summed; no row-level data reaches the driver.
    """
    lo_c = first_day - dt.timedelta(days=1)
    hi_c = last_day
    lo_lit, hi_lit = F.lit(lo_c), F.lit(hi_c)

    def spread(df: DataFrame, start, end, weight: str, name: str) -> DataFrame:
        """Sum ``weight`` over every cutoff day c in [start, end] ∩ [lo_c, hi_c]."""
        s, e = F.greatest(start, lo_lit), F.least(end, hi_lit)
        return (df.where(s <= e)
                .select(F.explode(F.sequence(s, e)).alias("c"), F.col(weight))
                .groupBy("c").agg(F.sum(weight).alias(name)))

    rows = (select_wave_rows(services, waves)
            .select("PLATCE_ID", F.to_date("REPORT_DATE").alias("day")))
    cancellations = (payer_states
                     .where(wave_filter(payer_states, waves) & (F.col("STAV") == F.lit(CANCELLED))
                            & F.col("REPORT_DATE").isNotNull())
                     .groupBy("ID_PLATCE").agg(F.to_date(F.max("REPORT_DATE")).alias("ls_day")))

    per_day = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    all_by_c = spread(per_day, F.lit(lo_c), F.col("day"), "n", "all_rows")

    cancelled_by_c = spread(cancellations.groupBy("ls_day").agg(F.count(F.lit(1)).alias("k")),
                            F.lit(lo_c), F.col("ls_day"), "k", "cancelled")
    null_by_c = spread(cancellations.where(F.col("ID_PLATCE").isNull()).select("ls_day", F.lit(1).alias("one")),
                       F.lit(lo_c), F.col("ls_day"), "one", "null_cancelled")

    payer_rows = (rows.where(F.col("PLATCE_ID").isNotNull())
                  .groupBy("PLATCE_ID", "day").agg(F.count(F.lit(1)).alias("rows")))
    named = cancellations.where(F.col("ID_PLATCE").isNotNull())
    intervals = (payer_rows.join(named, payer_rows["PLATCE_ID"] == named["ID_PLATCE"], "left")
                 .select(F.date_add("ls_day", 1).alias("lo"), F.col("day").alias("hi"), "rows")
                 .groupBy("lo", "hi").agg(F.sum("rows").alias("n")))
    survivors_by_c = spread(intervals, F.coalesce(F.col("lo"), F.lit(lo_c)), F.col("hi"), "n", "survivors")

    latest = services.agg(F.max("REPORT_DATE").alias("latest"))
    days = latest.select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("as_of"), "latest")
    days = days.select("as_of", F.when(F.col("latest") >= F.col("as_of").cast(T.TimestampNTZType()), F.col("as_of"))
                       .otherwise(F.date_sub("as_of", 1)).alias("c"))

    out = (days.join(all_by_c, "c", "left").join(cancelled_by_c, "c", "left")
           .join(null_by_c, "c", "left").join(survivors_by_c, "c", "left"))
    all_count = F.coalesce("all_rows", F.lit(0)).cast(T.LongType())
    active = (F.when(F.coalesce("null_cancelled", F.lit(0)) > 0, F.lit(0))
              .when(F.coalesce("cancelled", F.lit(0)) == 0, all_count)
              .otherwise(F.coalesce("survivors", F.lit(0))).cast(T.LongType()))
    return out.select("as_of", F.col("c").cast(T.TimestampNTZType()).alias("cutoff"),
                      all_count.alias("all_rows"), active.alias("active_rows"))


def select_wave_rows(services: DataFrame, waves) -> DataFrame:
    return services.where(wave_filter(services, waves) & F.col("REPORT_DATE").isNotNull())


def daily_reconciliation_backfill(spark: SparkSession, folder: str, waves=DEFAULT_WAVES,
                                  first_day=dt.date(2025, 9, 2), last_day=dt.date(2025, 10, 10)) -> DataFrame:
    return backfill_counts(tables.service_rows(spark, folder), tables.payer_states(spark, folder), waves,
                           as_date(first_day, first_day), as_date(last_day, last_day))


# ---- DuckDB-dialect SQL of the same reports, with the default parameters bound ----------

_CUTOFF_SQL = """(SELECT CASE WHEN EXISTS (SELECT 1 FROM service_rows WHERE REPORT_DATE >= TIMESTAMP '2025-10-10 00:00:00')
             THEN TIMESTAMP '2025-10-10 00:00:00' ELSE TIMESTAMP '2025-10-09 00:00:00' END)"""

FRESH_ROW_COUNT_SQL = """
SELECT DATE '2025-10-10' AS as_of, count(*) AS fresh_rows
FROM service_rows WHERE REPORT_DATE >= TIMESTAMP '2025-10-10 00:00:00'
"""

REPORT_CUTOFF_SQL = f"""
SELECT DATE '2025-10-10' AS as_of, {_CUTOFF_SQL} AS cutoff,
       {_CUTOFF_SQL} <> TIMESTAMP '2025-10-10 00:00:00' AS fallback
"""

ALL_SERVICES_SQL = f"""
SELECT * FROM service_rows
WHERE REPORT_DATE >= {_CUTOFF_SQL} AND WAVE_ID IN (202508050001, 202508120001)
"""

CANCELLED_PAYERS_SQL = f"""
SELECT DISTINCT ID_PLATCE FROM payer_states
WHERE WAVE_ID IN (202508050001, 202508120001) AND REPORT_DATE >= {_CUTOFF_SQL} AND STAV = 'storno'
"""

ACTIVE_SERVICES_SQL = f"""
SELECT * FROM service_rows
WHERE REPORT_DATE >= {_CUTOFF_SQL} AND WAVE_ID IN (202508050001, 202508120001)
  AND PLATCE_ID NOT IN (
    SELECT DISTINCT ID_PLATCE FROM payer_states
    WHERE WAVE_ID IN (202508050001, 202508120001) AND REPORT_DATE >= {_CUTOFF_SQL} AND STAV = 'storno')
"""

DAILY_RECONCILIATION_BACKFILL_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS as_of
  FROM generate_series(TIMESTAMP '2025-09-02', TIMESTAMP '2025-10-10', INTERVAL 1 DAY) t(d)),
cut AS (
  SELECT as_of,
         CASE WHEN EXISTS (SELECT 1 FROM service_rows WHERE REPORT_DATE >= CAST(as_of AS TIMESTAMP))
              THEN CAST(as_of AS TIMESTAMP) ELSE CAST(as_of - INTERVAL 1 DAY AS TIMESTAMP) END AS cutoff
  FROM days)
SELECT as_of, cutoff,
  (SELECT count(*) FROM service_rows s
   WHERE s.REPORT_DATE >= cut.cutoff AND s.WAVE_ID IN (202508050001, 202508120001)) AS all_rows,
  (SELECT count(*) FROM service_rows s
   WHERE s.REPORT_DATE >= cut.cutoff AND s.WAVE_ID IN (202508050001, 202508120001)
     AND s.PLATCE_ID NOT IN (SELECT p.ID_PLATCE FROM payer_states p
                             WHERE p.WAVE_ID IN (202508050001, 202508120001)
                               AND p.REPORT_DATE >= cut.cutoff AND p.STAV = 'storno')) AS active_rows
FROM cut
"""
