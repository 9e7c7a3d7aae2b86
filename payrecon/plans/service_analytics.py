"""Analytics over the dated service rows: per-wave summaries, service mix, fee rollups,
payer activity, day-to-day churn, severity escalations, volume anomalies and change logs.

Day-level questions are answered from aggregates first; windows only ever run over
those aggregates or over keys that include the account and service, never over a
bare payer or wave, so one very large payer or wave never lands in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.functions.compare import differs, render
from payrecon.functions.params import as_date, midnight
from payrecon.sources import tables

SEVERE = ("HIGH", "CRITICAL")
# Discrepancy severities in rising order; other spellings carry no rank.
SEVERITY_RANKS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
# Service codes reported with a column of their own in the service mix; others count as OTHER.
KNOWN_SERVICE_CODES = ("INET_FIBER_1G", "INET_FIBER_300", "INET_DSL_50", "INET_DSL_20", "IPTV_BASIC",
                       "IPTV_PREMIUM", "VOICE_FIX", "VOICE_FIX_INTL", "STB_RENT", "WIFI_MESH", "SEC_BOX",
                       "STATIC_IP", "INET_LTE_BACKUP", "IPTV_SPORT_ADDON")
CHANGE_KEYS = ["PLATCE_ID", "CA_REF_NO", "SERVICE_CODE"]
TRACKED_COLUMNS = ["SERVICE_STATE", "STATUS_REASON", "FEE", "ZAVAZNOST", "WAVE_ID"]


def report_day(column: str = "REPORT_DATE"):
    return F.to_date(F.col(column))


def wave_day_summary(services: DataFrame) -> DataFrame:
    """Per wave and report day: rows, distinct payers, fee total and rows of high severity."""
    return (services.where(F.col("REPORT_DATE").isNotNull())
            .groupBy("WAVE_ID", report_day().alias("report_day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("PLATCE_ID").alias("payers"),
                 F.sum("FEE").alias("fee_sum"),
                 F.count(F.when(F.col("ZAVAZNOST").isin(*SEVERE), 1)).alias("severe_rows")))


def wave_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return wave_day_summary(tables.service_rows(spark, folder))


def service_mix(services: DataFrame, codes=KNOWN_SERVICE_CODES) -> DataFrame:
    """Rows per wave spread into one count column per known service code plus OTHER.

    A single aggregate with one conditional count per code: the column set is fixed
    up front, so no extra pass is needed to discover pivot values.
    """
    code = F.col("SERVICE_CODE")
    counts = [F.count(F.when(code == F.lit(c), 1)).alias(c) for c in codes]
    other = F.count(F.when(code.isNull() | ~code.isin(*codes), 1)).alias("OTHER")
    return services.groupBy("WAVE_ID").agg(*counts, other)


def service_mix_by_wave(spark: SparkSession, folder: str) -> DataFrame:
    return service_mix(tables.service_rows(spark, folder))


def fee_rollup(services: DataFrame, day) -> DataFrame:
    """Fee totals of one report day per (wave, service), per wave and overall (ROLLUP)."""
    d = as_date(day, dt.date(2025, 10, 9))
    rows = services.where((F.col("REPORT_DATE") >= midnight(d))
                          & (F.col("REPORT_DATE") < midnight(d + dt.timedelta(days=1))))
    rolled = rows.rollup("WAVE_ID", "SERVICE_CODE").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("rows"), F.sum("FEE").alias("fee_sum"))
    level = F.when(F.col("gid") == 0, "wave_service").when(F.col("gid") == 1, "wave").otherwise("total")
    return rolled.select(level.alias("level"), "WAVE_ID", "SERVICE_CODE", "rows", "fee_sum")


def fee_rollup_wave_service(spark: SparkSession, folder: str, day=dt.date(2025, 10, 9)) -> DataFrame:
    return fee_rollup(tables.service_rows(spark, folder), day)


def top_payers(services: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` payers with most rows (ties by id). Counts aggregate partially; the top-n is a
    bounded per-task heap merged on the driver side of the plan (TakeOrderedAndProject)."""
    counted = (services.where(F.col("PLATCE_ID").isNotNull())
               .groupBy("PLATCE_ID").agg(F.count(F.lit(1)).alias("rows")))
    best = counted.orderBy(F.col("rows").desc(), F.col("PLATCE_ID").asc()).limit(n)
    ranked = best.select(F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("PLATCE_ID").asc()))
                         .alias("rank"), "PLATCE_ID", "rows")
    return ranked


def top_payers_by_service_rows(spark: SparkSession, folder: str) -> DataFrame:
    return top_payers(tables.service_rows(spark, folder))


def activity_span(services: DataFrame) -> DataFrame:
    """Per payer: first and last report time, report days, distinct services, waves and accounts.

    Days, services and waves of a payer are few and are collected as sets, from their distinct
    combinations. Accounts can be many, so each is one row that is only counted.
    """
    day, none = report_day().alias("day"), F.lit(None)
    parts = F.array(F.struct(day, F.col("SERVICE_CODE").alias("service"), F.col("WAVE_ID").alias("wave"), none.cast("string").alias("account")),
                    F.struct(none.cast("date").alias("day"), none.cast("string").alias("service"), none.cast("long").alias("wave"), F.col("CA_REF_NO").alias("account")))
    distinct = (services.where(F.col("PLATCE_ID").isNotNull()).select("PLATCE_ID", "REPORT_DATE", F.inline(parts))
                .groupBy("PLATCE_ID", "day", "service", "wave", "account")
                .agg(F.min("REPORT_DATE").alias("first"), F.max("REPORT_DATE").alias("last")))
    sizes = {"report_days": "day", "services": "service", "waves": "wave"}
    return distinct.groupBy("PLATCE_ID").agg(
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        *[F.size(F.collect_set(column)).cast("long").alias(name) for name, column in sizes.items()], F.count("account").alias("accounts"))


def payer_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return activity_span(tables.service_rows(spark, folder))


def payer_churn(services: DataFrame, last_day=dt.date(2025, 10, 10)) -> DataFrame:
    """Per calendar day up to ``last_day``: payers reported, new since the day before, dropped since it.

    The distinct (day, payer) set is joined with itself shifted by one day on
    (payer, day), a key with no hot value; gaps in the calendar are filled from a
    generated day sequence.
    """
    end = as_date(last_day, last_day)
    present = (services.where(F.col("PLATCE_ID").isNotNull() & F.col("REPORT_DATE").isNotNull())
               .select(report_day().alias("day"), "PLATCE_ID")
               .where(F.col("day") <= F.lit(end)).distinct())
    today = present.select("PLATCE_ID", "day", F.lit(True).alias("now"))
    yesterday = present.select("PLATCE_ID", F.date_add("day", 1).alias("day"), F.lit(True).alias("before"))
    both = today.join(yesterday, ["PLATCE_ID", "day"], "full").where(F.col("day") <= F.lit(end))
    per_day = both.groupBy("day").agg(
        F.count(F.col("now")).alias("payers"),
        F.count(F.when(F.col("now") & F.col("before").isNull(), 1)).alias("new_payers"),
        F.count(F.when(F.col("before") & F.col("now").isNull(), 1)).alias("dropped_payers"))
    calendar = (present.agg(F.min("day").alias("first"))
                .where(F.col("first").isNotNull())
                .select(F.explode(F.sequence(F.col("first"), F.lit(end))).alias("day")))
    return (calendar.join(per_day, "day", "left")
            .select(F.col("day").alias("report_day"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("payers", "new_payers", "dropped_payers")]))


def daily_payer_churn(spark: SparkSession, folder: str) -> DataFrame:
    return payer_churn(tables.service_rows(spark, folder))


def _non_null(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def escalations(services: DataFrame) -> DataFrame:
    """Service-days whose highest severity exceeds that of the service's previous ranked day."""
    rank = F.when(F.col("ZAVAZNOST") == "LOW", 1).when(F.col("ZAVAZNOST") == "MEDIUM", 2) \
        .when(F.col("ZAVAZNOST") == "HIGH", 3).when(F.col("ZAVAZNOST") == "CRITICAL", 4)
    daily = (services.where(_non_null(CHANGE_KEYS) & F.col("REPORT_DATE").isNotNull())
             .select(*CHANGE_KEYS, report_day().alias("report_day"), rank.alias("r"))
             .where(F.col("r").isNotNull())
             .groupBy(*CHANGE_KEYS, "report_day").agg(F.max("r").alias("r")))
    prev = F.lag("r").over(Window.partitionBy(*CHANGE_KEYS).orderBy("report_day"))
    names = F.array(*[F.lit(n) for n in SEVERITY_RANKS])
    return (daily.withColumn("p", prev).where(F.col("r") > F.col("p"))
            .select(*CHANGE_KEYS, "report_day",
                    F.element_at(names, F.col("p")).alias("from_severity"),
                    F.element_at(names, F.col("r")).alias("to_severity")))


def severity_escalations(spark: SparkSession, folder: str) -> DataFrame:
    return escalations(tables.service_rows(spark, folder))


def volume_anomalies(services: DataFrame, first_day=dt.date(2025, 9, 8), last_day=dt.date(2025, 10, 10),
                     days: int = 7) -> DataFrame:
    """Wave-days whose row count is below half or above twice the wave's mean of the previous ``days`` days.

    Each daily count is spread to the ``days`` following days it is a predecessor of
    (``sequence``/``explode``) and summed, which gives the trailing sums without a window.
    """
    counts = (services.where(F.col("WAVE_ID").isNotNull() & F.col("REPORT_DATE").isNotNull())
              .groupBy("WAVE_ID", report_day().alias("day")).agg(F.count(F.lit(1)).alias("n")))
    lo, hi = F.lit(first_day), F.lit(last_day)
    start = F.greatest(F.date_add("day", 1), lo)
    end = F.least(F.date_add("day", days), hi)
    trailing = (counts.where(start <= end)
                .select("WAVE_ID", F.explode(F.sequence(start, end)).alias("day"), "n")
                .groupBy("WAVE_ID", "day").agg((F.sum("n") / F.lit(float(days))).alias("trailing_mean")))
    joined = trailing.join(counts, ["WAVE_ID", "day"], "left") \
        .select("WAVE_ID", F.col("day").alias("report_day"), F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"),
                "trailing_mean")
    direction = F.when(F.col("rows") < F.col("trailing_mean") / 2, "low") \
        .when(F.col("rows") > F.col("trailing_mean") * 2, "high")
    return joined.where(F.col("trailing_mean") > 0).select("*", direction.alias("direction")) \
        .where(F.col("direction").isNotNull())


def report_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return volume_anomalies(tables.service_rows(spark, folder))


def change_log(services: DataFrame, keys=CHANGE_KEYS, columns=TRACKED_COLUMNS) -> DataFrame:
    """Per service and reported day, the columns that changed since the service's previous reported day.

    The day's row is the one with the highest REPORT_ID (a struct maximum, aggregated
    partially); consecutive days are paired with ``lag`` over the per-day rows only.
    """
    types = {f.name: f.dataType for f in services.schema.fields}
    daily = (services.where(_non_null(keys) & F.col("REPORT_DATE").isNotNull())
             .groupBy(*keys, report_day().alias("report_day"))
             .agg(F.max(F.struct("REPORT_ID", *columns)).alias("cur")))
    w = Window.partitionBy(*keys).orderBy("report_day")
    paired = daily.withColumn("prev", F.lag("cur").over(w)).where(F.col("prev").isNotNull())
    cells = [F.struct(F.lit(c).alias("c"), render(F.col(f"prev.{c}"), types[c]).alias("a"),
                      render(F.col(f"cur.{c}"), types[c]).alias("b"),
                      differs(F.col(f"prev.{c}"), types[c], F.col(f"cur.{c}"), types[c]).alias("d"))
             for c in columns]
    out = paired.select(*keys, "report_day", F.explode(F.filter(F.array(*cells), lambda s: s["d"])).alias("x"))
    return out.select(*keys, "report_day", F.col("x.c").alias("column_name"),
                      F.col("x.a").alias("old_value"), F.col("x.b").alias("new_value"))


def service_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return change_log(tables.service_rows(spark, folder))


WAVE_DAILY_SUMMARY_SQL = """
SELECT WAVE_ID, CAST(REPORT_DATE AS DATE) AS report_day, count(*) AS rows, count(DISTINCT PLATCE_ID) AS payers,
       sum(FEE) AS fee_sum, count(*) FILTER (WHERE ZAVAZNOST IN ('HIGH', 'CRITICAL')) AS severe_rows
FROM service_rows WHERE REPORT_DATE IS NOT NULL GROUP BY 1, 2
"""

SERVICE_MIX_BY_WAVE_SQL = "SELECT WAVE_ID, " + ", ".join(
    f"count(*) FILTER (WHERE SERVICE_CODE = '{c}') AS {c}" for c in KNOWN_SERVICE_CODES) + \
    ", count(*) FILTER (WHERE SERVICE_CODE IS NULL OR SERVICE_CODE NOT IN (" + \
    ", ".join(f"'{c}'" for c in KNOWN_SERVICE_CODES) + ")) AS OTHER FROM service_rows GROUP BY WAVE_ID"

FEE_ROLLUP_WAVE_SERVICE_SQL = """
SELECT CASE grouping(WAVE_ID, SERVICE_CODE) WHEN 0 THEN 'wave_service' WHEN 1 THEN 'wave' ELSE 'total' END AS level,
       WAVE_ID, SERVICE_CODE, count(*) AS rows, sum(FEE) AS fee_sum
FROM service_rows
WHERE REPORT_DATE >= TIMESTAMP '2025-10-09 00:00:00' AND REPORT_DATE < TIMESTAMP '2025-10-10 00:00:00'
GROUP BY ROLLUP (WAVE_ID, SERVICE_CODE)
"""

TOP_PAYERS_BY_SERVICE_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, PLATCE_ID) AS INTEGER) AS rank, PLATCE_ID, count(*) AS rows
FROM service_rows WHERE PLATCE_ID IS NOT NULL GROUP BY PLATCE_ID ORDER BY rank LIMIT 20
"""

PAYER_ACTIVITY_SPAN_SQL = """
SELECT PLATCE_ID, min(REPORT_DATE) AS first_seen, max(REPORT_DATE) AS last_seen,
       count(DISTINCT CAST(REPORT_DATE AS DATE)) AS report_days, count(DISTINCT SERVICE_CODE) AS services,
       count(DISTINCT WAVE_ID) AS waves, count(DISTINCT CA_REF_NO) AS accounts
FROM service_rows WHERE PLATCE_ID IS NOT NULL GROUP BY PLATCE_ID
"""

DAILY_PAYER_CHURN_SQL = """
WITH p AS (SELECT DISTINCT CAST(REPORT_DATE AS DATE) AS d, PLATCE_ID FROM service_rows
           WHERE PLATCE_ID IS NOT NULL AND REPORT_DATE IS NOT NULL AND CAST(REPORT_DATE AS DATE) <= DATE '2025-10-10'),
days AS (SELECT CAST(x AS DATE) AS d FROM generate_series(
           (SELECT CAST(min(d) AS TIMESTAMP) FROM p), TIMESTAMP '2025-10-10', INTERVAL 1 DAY) t(x))
SELECT days.d AS report_day,
  (SELECT count(*) FROM p WHERE p.d = days.d) AS payers,
  (SELECT count(*) FROM p WHERE p.d = days.d AND p.PLATCE_ID NOT IN (SELECT q.PLATCE_ID FROM p q WHERE q.d = days.d - 1)) AS new_payers,
  (SELECT count(*) FROM p WHERE p.d = days.d - 1 AND p.PLATCE_ID NOT IN (SELECT q.PLATCE_ID FROM p q WHERE q.d = days.d)) AS dropped_payers
FROM days
"""

SEVERITY_ESCALATIONS_SQL = """
WITH r AS (SELECT PLATCE_ID, CA_REF_NO, SERVICE_CODE, CAST(REPORT_DATE AS DATE) AS report_day,
                  max(CASE ZAVAZNOST WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 WHEN 'CRITICAL' THEN 4 END) AS r
           FROM service_rows WHERE PLATCE_ID IS NOT NULL AND CA_REF_NO IS NOT NULL AND SERVICE_CODE IS NOT NULL
             AND REPORT_DATE IS NOT NULL AND ZAVAZNOST IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
           GROUP BY 1, 2, 3, 4),
l AS (SELECT *, lag(r) OVER (PARTITION BY PLATCE_ID, CA_REF_NO, SERVICE_CODE ORDER BY report_day) AS p FROM r)
SELECT PLATCE_ID, CA_REF_NO, SERVICE_CODE, report_day,
       ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][p] AS from_severity, ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][r] AS to_severity
FROM l WHERE r > p
"""

REPORT_VOLUME_ANOMALIES_SQL = """
WITH n AS (SELECT WAVE_ID, CAST(REPORT_DATE AS DATE) AS d, count(*) AS n FROM service_rows
           WHERE WAVE_ID IS NOT NULL AND REPORT_DATE IS NOT NULL GROUP BY 1, 2),
w AS (SELECT DISTINCT WAVE_ID FROM n),
days AS (SELECT CAST(x AS DATE) AS d FROM generate_series(TIMESTAMP '2025-09-08', TIMESTAMP '2025-10-10', INTERVAL 1 DAY) t(x)),
g AS (SELECT w.WAVE_ID, days.d,
             coalesce((SELECT n.n FROM n WHERE n.WAVE_ID = w.WAVE_ID AND n.d = days.d), 0) AS rows,
             coalesce((SELECT sum(n.n) FROM n WHERE n.WAVE_ID = w.WAVE_ID AND n.d BETWEEN days.d - 7 AND days.d - 1), 0) / 7.0 AS trailing_mean
      FROM w, days)
SELECT WAVE_ID, d AS report_day, rows, trailing_mean,
       CASE WHEN rows < trailing_mean / 2 THEN 'low' ELSE 'high' END AS direction
FROM g WHERE trailing_mean > 0 AND (rows < trailing_mean / 2 OR rows > trailing_mean * 2)
"""

SERVICE_CHANGE_LOG_SQL = """
WITH d AS (SELECT PLATCE_ID, CA_REF_NO, SERVICE_CODE, CAST(REPORT_DATE AS DATE) AS report_day,
                  arg_max({'s': SERVICE_STATE, 'r': STATUS_REASON, 'f': FEE, 'z': ZAVAZNOST, 'w': WAVE_ID},
                          {'id': REPORT_ID, 's': SERVICE_STATE, 'r': STATUS_REASON, 'f': FEE, 'z': ZAVAZNOST, 'w': WAVE_ID}) AS cur
           FROM service_rows WHERE PLATCE_ID IS NOT NULL AND CA_REF_NO IS NOT NULL AND SERVICE_CODE IS NOT NULL
             AND REPORT_DATE IS NOT NULL GROUP BY 1, 2, 3, 4),
l AS (SELECT *, lag(cur) OVER (PARTITION BY PLATCE_ID, CA_REF_NO, SERVICE_CODE ORDER BY report_day) AS prev FROM d),
u AS (SELECT PLATCE_ID, CA_REF_NO, SERVICE_CODE, report_day, unnest([
        {'c': 'SERVICE_STATE', 'd': prev.s IS DISTINCT FROM cur.s, 'a': prev.s, 'b': cur.s},
        {'c': 'STATUS_REASON', 'd': prev.r IS DISTINCT FROM cur.r, 'a': prev.r, 'b': cur.r},
        {'c': 'FEE', 'd': prev.f IS DISTINCT FROM cur.f, 'a': CAST(prev.f AS VARCHAR), 'b': CAST(cur.f AS VARCHAR)},
        {'c': 'ZAVAZNOST', 'd': prev.z IS DISTINCT FROM cur.z, 'a': prev.z, 'b': cur.z},
        {'c': 'WAVE_ID', 'd': prev.w IS DISTINCT FROM cur.w, 'a': CAST(prev.w AS VARCHAR), 'b': CAST(cur.w AS VARCHAR)}
      ]) AS x FROM l WHERE prev IS NOT NULL)
SELECT PLATCE_ID, CA_REF_NO, SERVICE_CODE, report_day, x.c AS column_name, x.a AS old_value, x.b AS new_value
FROM u WHERE x.d
"""
