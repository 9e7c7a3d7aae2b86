"""Payer status history: the current status table, status spells, status at a moment,
and each service row's status as known at its report time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.config import new_work_dir
from payrecon.functions.params import as_timestamp, ntz
from payrecon.operators.asof import asof_join
from payrecon.operators.merge import merge_into, read_merged
from payrecon.sources import tables

# Winner among status rows of one payer: latest time, then the greatest status,
# account, customer reference and wave, in that order (byte order, nulls lowest).
STATUS_ORDER = ["REPORT_DATE", "STAV", "CA_REF_NO", "CU_REF_NO", "WAVE_ID"]
TIE_ORDER = STATUS_ORDER[1:]
CURRENT_COLUMNS = ["ID_PLATCE", "CU_REF_NO", "CA_REF_NO", "STAV", "WAVE_ID", "updated_at"]


def mergeable(payer_states: DataFrame) -> DataFrame:
    return (payer_states.where(F.col("ID_PLATCE").isNotNull() & F.col("REPORT_DATE").isNotNull())
            .select("ID_PLATCE", *STATUS_ORDER))


def merge_status_batch(batch: DataFrame, target: str) -> None:
    """Merge status rows into the current-status table: new payers inserted, newer rows win."""
    merge_into(mergeable(batch), target, ["ID_PLATCE"], STATUS_ORDER)


def current_status_table(spark: SparkSession, target: str) -> DataFrame:
    return read_merged(spark, target).select(*[F.col(c) for c in CURRENT_COLUMNS[:-1]],
                                             F.col("REPORT_DATE").alias("updated_at"))


def payer_status_current_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the status rows into the current-status table and return it."""
    path = target or new_work_dir(spark, "current_status") + "/table"
    merge_status_batch(tables.payer_states(spark, folder), path)
    return current_status_table(spark, path)


def spells(payer_states: DataFrame, bucket: str = "day") -> DataFrame:
    """Runs of unchanged status per (payer, account) in time order (gaps and islands).

    Whole-row repeats count once. Runs are found in two levels so that no account's
    whole history is sorted in one task: first within each (payer, account, time
    bucket), then stitched across buckets from a per-bucket summary (first status, last
    status, number of runs), whose window holds one row per bucket.
    """
    keys = ["ID_PLATCE", "CA_REF_NO"]
    rows = (payer_states.where(F.col("ID_PLATCE").isNotNull() & F.col("CA_REF_NO").isNotNull()
                               & F.col("REPORT_DATE").isNotNull()).distinct()
            .withColumn("_b", F.date_trunc(bucket, "REPORT_DATE")))
    inner = Window.partitionBy(*keys, "_b").orderBy(F.col("REPORT_DATE"), F.col("STAV").asc_nulls_first())
    starts = (F.when(F.lag(F.struct("STAV")).over(inner).isNull(), 1)
              .when(F.lag("STAV").over(inner).eqNullSafe(F.col("STAV")), 0).otherwise(1))
    local = rows.withColumn("_start", starts) \
        .withColumn("_run", F.sum("_start").over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    order_key = F.struct("REPORT_DATE", F.col("STAV").isNotNull().alias("has"), "STAV")
    summary = local.groupBy(*keys, "_b").agg(F.min(order_key).alias("first"), F.max(order_key).alias("last"),
                                             F.max("_run").alias("runs"))
    outer = Window.partitionBy(*keys).orderBy("_b")
    prev_last = F.lag("last").over(outer)
    continues = (prev_last.isNotNull() & F.col("first.STAV").eqNullSafe(prev_last["STAV"])).cast("int")
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    offsets = (summary.withColumn("_cont", continues)
               .select(*keys, "_b", (F.coalesce(F.sum("runs").over(before), F.lit(0))
                                     - F.sum("_cont").over(upto) + 1).alias("_first_run")))
    numbered = local.join(offsets, keys + ["_b"]) \
        .withColumn("spell_no", (F.col("_first_run") + F.col("_run") - 1).cast("int"))
    return (numbered.groupBy(*keys, "spell_no")
            .agg(F.first("STAV").alias("STAV"), F.min("REPORT_DATE").alias("started_at"),
                 F.max("REPORT_DATE").alias("last_seen"), F.count(F.lit(1)).alias("observations"))
            .select(*keys, "spell_no", "STAV", "started_at", "last_seen", "observations"))


def payer_status_spells(spark: SparkSession, folder: str) -> DataFrame:
    return spells(tables.payer_states(spark, folder))


def transitions(payer_states: DataFrame) -> DataFrame:
    """Status changes per day and (from, to) pair: how many accounts and payers moved.

    A change is the start of a spell that follows another spell of the same payer
    account; it is dated on the day the new spell starts. Consecutive spells are paired
    with an equi-join on the spell number, so no account's history is sorted in one task.
    """
    runs = spells(payer_states)
    prev = runs.select("ID_PLATCE", "CA_REF_NO", (F.col("spell_no") + 1).alias("spell_no"),
                       F.col("STAV").alias("from_status"))
    moved = runs.join(prev, ["ID_PLATCE", "CA_REF_NO", "spell_no"])
    return (moved.groupBy(F.to_date("started_at").alias("change_day"), "from_status",
                          F.col("STAV").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("ID_PLATCE").alias("payers")))


def payer_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return transitions(tables.payer_states(spark, folder))


def status_at(payer_states: DataFrame, moment) -> DataFrame:
    """Each payer's status at ``moment``: its latest observation not after it (struct maximum)."""
    t = ntz(as_timestamp(moment, dt.datetime(2025, 10, 1)))
    latest = (payer_states.where(F.col("ID_PLATCE").isNotNull() & (F.col("REPORT_DATE") <= t))
              .groupBy("ID_PLATCE").agg(F.max(F.struct(*STATUS_ORDER)).alias("s")))
    return latest.select("ID_PLATCE", F.col("s.STAV").alias("STAV"), F.col("s.REPORT_DATE").alias("status_time"))


def payer_status_as_of(spark: SparkSession, folder: str, moment=dt.datetime(2025, 10, 1)) -> DataFrame:
    return status_at(tables.payer_states(spark, folder), moment)


def rows_with_status(services: DataFrame, payer_states: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Every service row with the payer's status as known at the row's report time (as-of join)."""
    joined = asof_join(services.select("REPORT_ID", "PLATCE_ID", "WAVE_ID", "REPORT_DATE"), "PLATCE_ID",
                       "REPORT_DATE", payer_states, "ID_PLATCE", "REPORT_DATE", TIE_ORDER,
                       bucket_seconds=bucket_seconds)
    return joined.select("REPORT_ID", "PLATCE_ID", "WAVE_ID", "REPORT_DATE", F.col("asof_STAV").alias("STAV"),
                         F.col("asof_time").alias("status_time"))


def service_rows_with_status(spark: SparkSession, folder: str) -> DataFrame:
    return rows_with_status(tables.service_rows(spark, folder), tables.payer_states(spark, folder))


_RANKED_STATUS = """
ranked AS (SELECT *, row_number() OVER (PARTITION BY ID_PLATCE, REPORT_DATE
                     ORDER BY STAV DESC NULLS LAST, CA_REF_NO DESC NULLS LAST, CU_REF_NO DESC NULLS LAST,
                              WAVE_ID DESC NULLS LAST) AS rn
           FROM payer_states WHERE ID_PLATCE IS NOT NULL AND REPORT_DATE IS NOT NULL)"""

PAYER_STATUS_CURRENT_UPSERT_SQL = f"""
WITH {_RANKED_STATUS},
latest AS (SELECT *, row_number() OVER (PARTITION BY ID_PLATCE ORDER BY REPORT_DATE DESC) AS k FROM ranked WHERE rn = 1)
SELECT ID_PLATCE, CU_REF_NO, CA_REF_NO, STAV, WAVE_ID, REPORT_DATE AS updated_at FROM latest WHERE k = 1
"""

PAYER_STATUS_AS_OF_SQL = f"""
WITH {_RANKED_STATUS},
latest AS (SELECT *, row_number() OVER (PARTITION BY ID_PLATCE ORDER BY REPORT_DATE DESC) AS k
           FROM ranked WHERE rn = 1 AND REPORT_DATE <= TIMESTAMP '2025-10-01 00:00:00')
SELECT ID_PLATCE, STAV, REPORT_DATE AS status_time FROM latest WHERE k = 1
"""

SERVICE_ROWS_WITH_STATUS_SQL = f"""
WITH {_RANKED_STATUS},
ev AS (SELECT ID_PLATCE, REPORT_DATE, STAV FROM ranked WHERE rn = 1)
SELECT s.REPORT_ID, s.PLATCE_ID, s.WAVE_ID, s.REPORT_DATE, ev.STAV, ev.REPORT_DATE AS status_time
FROM service_rows s ASOF LEFT JOIN ev ON s.PLATCE_ID = ev.ID_PLATCE AND s.REPORT_DATE >= ev.REPORT_DATE
"""

PAYER_STATUS_SPELLS_SQL = """
WITH d AS (SELECT DISTINCT * FROM payer_states
           WHERE ID_PLATCE IS NOT NULL AND CA_REF_NO IS NOT NULL AND REPORT_DATE IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY ID_PLATCE, CA_REF_NO ORDER BY REPORT_DATE, STAV NULLS FIRST, CU_REF_NO, WAVE_ID) AS i FROM d),
f AS (SELECT *, CASE WHEN lag(STAV) OVER w IS NOT DISTINCT FROM STAV AND i > 1 THEN 0 ELSE 1 END AS nw
      FROM o WINDOW w AS (PARTITION BY ID_PLATCE, CA_REF_NO ORDER BY i)),
g AS (SELECT *, CAST(sum(nw) OVER (PARTITION BY ID_PLATCE, CA_REF_NO ORDER BY i ROWS UNBOUNDED PRECEDING) AS INTEGER) AS spell_no FROM f)
SELECT ID_PLATCE, CA_REF_NO, spell_no, any_value(STAV) AS STAV, min(REPORT_DATE) AS started_at,
       max(REPORT_DATE) AS last_seen, count(*) AS observations
FROM g GROUP BY ID_PLATCE, CA_REF_NO, spell_no
"""

PAYER_STATUS_TRANSITIONS_SQL = f"""
WITH spells AS ({PAYER_STATUS_SPELLS_SQL})
SELECT CAST(n.started_at AS DATE) AS change_day, p.STAV AS from_status, n.STAV AS to_status,
       count(*) AS changes, count(DISTINCT n.ID_PLATCE) AS payers
FROM spells n JOIN spells p
  ON p.ID_PLATCE = n.ID_PLATCE AND p.CA_REF_NO = n.CA_REF_NO AND p.spell_no + 1 = n.spell_no
GROUP BY 1, 2, 3
"""
