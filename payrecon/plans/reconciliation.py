"""Reconciliation of the service report with the payer register, terminations that follow from it,
and the fees that moved between two saved reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.config import DEFAULT_AS_OF, DEFAULT_WAVES, new_work_dir
from payrecon.functions.params import as_date, field_type, midnight
from payrecon.plans.service_report import ACTIVE_SERVICES_SQL, CANCELLED, active_services
from payrecon.sources import tables
from payrecon.sources.bundles import bundle_path

ACCOUNT = ["PLATCE_ID", "CA_REF_NO"]
SERVICE = [*ACCOUNT, "SERVICE_CODE"]


def reconcile_accounts(services: DataFrame, payer_states: DataFrame, day=None) -> DataFrame:
    """Every account reported on ``day`` or registered by its end, classified by whether both sides agree.

    Both tables are reduced to one row per account before they are joined.
    """
    start = as_date(day, dt.date(2025, 10, 9))
    end = midnight(start + dt.timedelta(days=1))
    is_active = F.coalesce(F.col("SERVICE_STATE") == "ACTIVE", F.lit(False))
    reported = (services.where((F.col("REPORT_DATE") >= midnight(start)) & (F.col("REPORT_DATE") < end))
                .dropna(subset=ACCOUNT).groupBy(*ACCOUNT).agg(F.max(is_active).alias("active")))
    registered = (payer_states.withColumnRenamed("ID_PLATCE", "PLATCE_ID").where(F.col("REPORT_DATE") < end)
                  .dropna(subset=ACCOUNT).groupBy(*ACCOUNT)
                  .agg(F.max(F.struct("REPORT_DATE", "STAV")).alias("latest")))
    accounts = reported.join(registered, ACCOUNT, "full").select(
        *ACCOUNT, F.col("latest.STAV").alias("STAV"), F.col("latest.REPORT_DATE").alias("status_time"),
        F.coalesce("active", F.lit(False)).alias("has_active_service"))
    outcome = (F.when(F.col("status_time").isNull(), "no_status")
               .when((F.col("STAV") == CANCELLED) & F.col("has_active_service"), "cancelled_with_service")
               .when((F.col("STAV") == "active") & ~F.col("has_active_service"), "active_without_service")
               .otherwise("agrees"))
    return accounts.withColumn("outcome", outcome)


def register_reconciliation(spark: SparkSession, folder: str, day=None, output_dir: str | None = None,
                            now: dt.datetime | None = None) -> DataFrame:
    """Write the classified accounts as ``register_reconciliation_<yyyyMMdd_HHmmss>`` and return them."""
    path = bundle_path(output_dir or new_work_dir(spark, "register_reconciliation"), "register_reconciliation", now)
    reconcile_accounts(tables.service_rows(spark, folder), tables.payer_states(spark, folder), day).write.parquet(path)
    return spark.read.parquet(path)


def plan_terminations(active_rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Deactivated services among ``active_rows`` with the day each may end: television at once, internet
    at the end of the month. Other services have no rule and no day."""
    code, day = F.col("SERVICE_CODE"), F.lit(as_of)
    return (active_rows.where(F.col("SERVICE_STATE") == "DEACTIVATED").groupBy(*SERVICE)
            .agg(F.max("REPORT_DATE").alias("last_reported"))
            .withColumn("terminate_on", F.when(code.startswith("IPTV_"), day)
                        .when(code.startswith("INET_"), F.last_day(day))))


def service_termination_plan(spark: SparkSession, folder: str, waves=DEFAULT_WAVES, as_of=None) -> DataFrame:
    return plan_terminations(active_services(spark, folder, waves, as_of), as_date(as_of, DEFAULT_AS_OF))


def _cents(df: DataFrame) -> Column:
    """The fee to the nearest cent; a missing, NaN or infinite one is 0."""
    fee = F.col("FEE")
    if isinstance(field_type(df, "FEE"), (T.DoubleType, T.FloatType)):
        fee = F.when(F.abs(fee) < float("inf"), fee)
    return F.coalesce(fee.cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))


def fee_bridge(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per wave, the fees of both reports and what lies between them: payers gone, payers new, and changes.

    Each report is summed per wave and payer first, so a payer with many rows costs one.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    rows = (before.select("WAVE_ID", "PLATCE_ID", _cents(before).alias("b"), zero.alias("a"), F.lit(True).alias("old"))
            .unionByName(after.select("WAVE_ID", "PLATCE_ID", zero.alias("b"), _cents(after).alias("a"),
                                      F.lit(False).alias("old"))))
    payers = rows.groupBy("WAVE_ID", "PLATCE_ID").agg(
        F.sum("b").alias("b"), F.sum("a").alias("a"),
        (F.col("PLATCE_ID").isNotNull() & (F.max("old") != F.min("old"))).alias("both"))
    parts = {"fee_before": F.col("b"), "fee_missing": F.when(~F.col("both"), F.col("b")),
             "fee_new": F.when(~F.col("both"), F.col("a")),
             "fee_changed": F.when(F.col("both"), F.col("a") - F.col("b")), "fee_after": F.col("a")}
    return payers.groupBy("WAVE_ID").agg(*[F.coalesce(F.sum(part), F.lit(0)).cast("decimal(22,2)").alias(name)
                                           for name, part in parts.items()])


def fee_bridge_by_wave(spark: SparkSession, folder: str) -> DataFrame:
    return fee_bridge(tables.detail_before(spark, folder), tables.detail_after(spark, folder))


REGISTER_RECONCILIATION_SQL = """
WITH s AS (SELECT PLATCE_ID, CA_REF_NO, coalesce(bool_or(SERVICE_STATE = 'ACTIVE'), false) AS active FROM service_rows
           WHERE CAST(REPORT_DATE AS DATE) = DATE '2025-10-09' AND PLATCE_ID IS NOT NULL AND CA_REF_NO IS NOT NULL
           GROUP BY ALL),
p AS (SELECT ID_PLATCE, CA_REF_NO, STAV, REPORT_DATE, row_number() OVER (
        PARTITION BY ID_PLATCE, CA_REF_NO ORDER BY REPORT_DATE DESC, STAV DESC NULLS LAST) AS rn
      FROM payer_states WHERE REPORT_DATE < TIMESTAMP '2025-10-10 00:00:00' AND ID_PLATCE IS NOT NULL
        AND CA_REF_NO IS NOT NULL),
j AS (SELECT coalesce(s.PLATCE_ID, p.ID_PLATCE) AS PLATCE_ID, coalesce(s.CA_REF_NO, p.CA_REF_NO) AS CA_REF_NO, STAV,
             REPORT_DATE AS status_time, coalesce(active, false) AS has_active_service
      FROM s FULL JOIN (SELECT * FROM p WHERE rn = 1) p ON s.PLATCE_ID = p.ID_PLATCE AND s.CA_REF_NO = p.CA_REF_NO)
SELECT *, CASE WHEN status_time IS NULL THEN 'no_status'
               WHEN STAV = 'storno' AND has_active_service THEN 'cancelled_with_service'
               WHEN STAV = 'active' AND NOT has_active_service THEN 'active_without_service'
               ELSE 'agrees' END AS outcome
FROM j
"""

SERVICE_TERMINATION_PLAN_SQL = f"""
SELECT PLATCE_ID, CA_REF_NO, SERVICE_CODE, max(REPORT_DATE) AS last_reported,
       CASE WHEN starts_with(SERVICE_CODE, 'IPTV_') THEN DATE '2025-10-10'
            WHEN starts_with(SERVICE_CODE, 'INET_') THEN DATE '2025-10-31' END AS terminate_on
FROM ({ACTIVE_SERVICES_SQL}) a WHERE SERVICE_STATE = 'DEACTIVATED' GROUP BY PLATCE_ID, CA_REF_NO, SERVICE_CODE
"""

FEE_BRIDGE_BY_WAVE_SQL = """
WITH b AS (SELECT WAVE_ID, PLATCE_ID, coalesce(CAST(FEE AS DECIMAL(18, 2)), 0) AS fee FROM detail_before),
a AS (SELECT WAVE_ID, PLATCE_ID, CASE WHEN isfinite(FEE) THEN CAST(FEE AS DECIMAL(18, 2)) ELSE 0 END AS fee
      FROM detail_after),
both_sides AS (SELECT DISTINCT b.WAVE_ID, b.PLATCE_ID FROM b JOIN a
               ON b.PLATCE_ID = a.PLATCE_ID AND b.WAVE_ID IS NOT DISTINCT FROM a.WAVE_ID),
u AS (SELECT 'b' AS side, * FROM b UNION ALL SELECT 'a', * FROM a),
m AS (SELECT u.*, s.PLATCE_ID IS NOT NULL AS paired FROM u LEFT JOIN both_sides s
      ON u.PLATCE_ID = s.PLATCE_ID AND u.WAVE_ID IS NOT DISTINCT FROM s.WAVE_ID)
SELECT WAVE_ID, coalesce(sum(fee) FILTER (WHERE side = 'b'), 0) AS fee_before,
       coalesce(sum(fee) FILTER (WHERE side = 'b' AND NOT paired), 0) AS fee_missing,
       coalesce(sum(fee) FILTER (WHERE side = 'a' AND NOT paired), 0) AS fee_new,
       coalesce(sum(CASE side WHEN 'a' THEN fee ELSE -fee END) FILTER (WHERE paired), 0) AS fee_changed,
       coalesce(sum(fee) FILTER (WHERE side = 'a'), 0) AS fee_after
FROM m GROUP BY WAVE_ID
"""
