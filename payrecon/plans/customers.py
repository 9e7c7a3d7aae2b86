"""One record per customer, and payers that go on under a new id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.config import new_work_dir
from payrecon.functions.params import as_date, midnight
from payrecon.functions.text import tidy_reference
from payrecon.operators.components import connected_components, star_edges
from payrecon.operators.matching import match_best_first
from payrecon.plans.identity import reference_memberships
from payrecon.plans.service_analytics import report_day
from payrecon.sources import tables

DEFAULT_DAY = dt.date(2025, 10, 9)
SERVICE = ["CA_REF_NO", "SERVICE_CODE"]


def day_after(day: dt.date):
    return midnight(day + dt.timedelta(days=1))


def customer_records(services: DataFrame, payer_states: DataFrame, day: dt.date) -> DataFrame:
    """One row per customer: its payer ids, latest status up to ``day``, and active services and fees of ``day``.

    Payer ids that share a customer or account reference belong to one customer, whose id is the
    smallest of them. Statuses and services are reduced per payer first, so the rows of a
    large payer are not shuffled by customer. A service reported by several ids counts once.
    """
    links = connected_components(star_edges(reference_memberships(services, payer_states), "ref", "payer"))
    payers = (services.select(F.col("PLATCE_ID").alias("payer")).unionByName(payer_states.select(F.col("ID_PLATCE").alias("payer")))
              .dropna().distinct())
    owners = (payers.join(links, payers["payer"] == links["node"], "left")
              .select("payer", F.coalesce("component", "payer").alias("customer_id")).checkpoint())

    status = (payer_states.where(F.col("REPORT_DATE") < day_after(day)).groupBy(F.col("ID_PLATCE").alias("payer"))
              .agg(F.max(F.struct("REPORT_DATE", "STAV")).alias("latest"))
              .join(owners, "payer").groupBy("customer_id").agg(F.max("latest").alias("latest")))

    newest = F.struct("REPORT_ID", "SERVICE_STATE", "FEE")
    current = (services.where((F.col("REPORT_DATE") >= midnight(day)) & (F.col("REPORT_DATE") < day_after(day))).dropna(subset=SERVICE)
               .groupBy(F.col("PLATCE_ID").alias("payer"), *SERVICE).agg(F.max(newest).alias("state"))
               .join(owners, "payer").groupBy("customer_id", *SERVICE).agg(F.max("state").alias("state")))
    active = (current.where("state.SERVICE_STATE = 'ACTIVE'").groupBy("customer_id")
              .agg(F.count("*").alias("active_services"), F.sum("state.FEE").alias("monthly_fee")))

    return (owners.groupBy("customer_id").agg(F.sort_array(F.collect_set("payer")).alias("payer_ids"))
            .join(status, "customer_id", "left").join(active, "customer_id", "left")
            .select("customer_id", "payer_ids", F.col("latest.STAV").alias("STAV"), F.col("latest.REPORT_DATE").alias("status_time"),
                    F.coalesce("active_services", F.lit(0)).cast("long").alias("active_services"),
                    F.coalesce("monthly_fee", F.lit(0)).cast("decimal(22,2)").alias("monthly_fee")))


def customer_master_table(spark: SparkSession, folder: str, day=None, target: str | None = None) -> DataFrame:
    """Write the customer records to ``target`` and return the written table."""
    target = target or f"{new_work_dir(spark, 'customers')}/table"
    records = customer_records(tables.service_rows(spark, folder), tables.payer_states(spark, folder), as_date(day, DEFAULT_DAY))
    records.write.parquet(target)
    return spark.read.parquet(target)


def payer_changes(rows: DataFrame, last_day: dt.date) -> DataFrame:
    """``report_day``, ``payer``, ``seen_on`` and ``is_new``: payers who appear on a day or are gone from it.

    ``seen_on`` is the day whose rows describe the payer: the day itself, or the one before.
    """
    days = Window.partitionBy("payer").orderBy("day")
    near = (rows.select("payer", "day").distinct()
            .withColumn("before", F.lag("day").over(days)).withColumn("after", F.lead("day").over(days)))
    new = near.where("before is null or before < date_sub(day, 1)").select(F.col("day").alias("report_day"), "payer", F.col("day").alias("seen_on"), F.lit(True).alias("is_new"))
    gone = (near.where("after is null or after > date_add(day, 1)").where(F.col("day") < F.lit(last_day))
            .select(F.date_add("day", 1).alias("report_day"), "payer", F.col("day").alias("seen_on"), F.lit(False).alias("is_new")))
    return new.unionByName(gone)


def matched_payers(services: DataFrame, last_day: dt.date) -> DataFrame:
    """Payers gone from a day's report with those new in it who share a reference, one to one.

    On each day, pairs with the most services in common go first, then those with the smallest ids.
    """
    rows = (services.where(F.col("REPORT_DATE") < day_after(last_day)).where("PLATCE_ID is not null")
            .select(F.col("PLATCE_ID").alias("payer"), report_day().alias("day"), "CU_REF_NO", *SERVICE))
    changes = payer_changes(rows, last_day)
    seen = (rows.join(changes.withColumnRenamed("seen_on", "day"), ["payer", "day"]).drop("day")
            .dropDuplicates().checkpoint())

    def sides(of: DataFrame, keys: list[str]) -> DataFrame:
        """Old and new payers that have the same ``keys`` on a day; each such pair once for each."""
        of = of.dropna(subset=keys).select("report_day", "payer", "is_new", *keys).distinct()
        old, new = (of.where(F.col("is_new") == side).withColumnRenamed("payer", name).drop("is_new")
                    for side, name in ((False, "old_payer"), (True, "new_payer")))
        return old.join(new, ["report_day", *keys])

    pair = ["report_day", "old_payer", "new_payer"]
    customer = sides(seen.withColumn("CU_REF_NO", tidy_reference(F.col("CU_REF_NO"))), ["CU_REF_NO"])
    account = sides(seen, ["CA_REF_NO"])
    shared = sides(seen, SERVICE).groupBy(*pair).agg(F.count("*").alias("shared_services"))
    pairs = (customer.select(pair).unionByName(account.select(pair)).distinct().join(shared, pair, "left")
             .withColumn("shared_services", F.coalesce("shared_services", F.lit(0).cast("long")))
             .withColumn("order", -F.col("shared_services")))
    return match_best_first(pairs, "report_day", "old_payer", "new_payer", ["order", "old_payer", "new_payer"]).drop("order")


def rekeyed_payers_matched(spark: SparkSession, folder: str, last_day=None) -> DataFrame:
    return matched_payers(tables.service_rows(spark, folder), as_date(last_day, DEFAULT_DAY))


CUSTOMER_MASTER_TABLE_SQL = r"""
WITH RECURSIVE pairs AS (
  SELECT DISTINCT ref, payer FROM (
    SELECT 'CU:' || upper(regexp_replace(CU_REF_NO, '^\s+|\s+$', '', 'g')) AS ref, PLATCE_ID AS payer FROM service_rows
    UNION ALL SELECT 'CA:' || CA_REF_NO, PLATCE_ID FROM service_rows
    UNION ALL SELECT 'CU:' || upper(regexp_replace(CU_REF_NO, '^\s+|\s+$', '', 'g')), ID_PLATCE FROM payer_states
    UNION ALL SELECT 'CA:' || CA_REF_NO, ID_PLATCE FROM payer_states) t
  WHERE ref IS NOT NULL AND payer IS NOT NULL),
edges AS (SELECT DISTINCT a.payer AS x, b.payer AS y FROM pairs a JOIN pairs b ON a.ref = b.ref),
reach(x, y) AS (SELECT payer, payer FROM (SELECT PLATCE_ID AS payer FROM service_rows UNION SELECT ID_PLATCE FROM payer_states) p
                WHERE payer IS NOT NULL
                UNION SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x),
owner AS (SELECT x AS payer, min(y) AS customer_id FROM reach GROUP BY x),
latest AS (SELECT customer_id, STAV, REPORT_DATE, row_number() OVER (
             PARTITION BY customer_id ORDER BY REPORT_DATE DESC, STAV DESC NULLS LAST) AS rn
           FROM payer_states JOIN owner ON payer = ID_PLATCE WHERE REPORT_DATE < TIMESTAMP '2025-10-10 00:00:00'),
service AS (SELECT customer_id, SERVICE_STATE, FEE, row_number() OVER (
              PARTITION BY customer_id, CA_REF_NO, SERVICE_CODE
              ORDER BY REPORT_ID DESC NULLS LAST, SERVICE_STATE DESC NULLS LAST, FEE DESC NULLS LAST) AS rn
            FROM service_rows JOIN owner ON payer = PLATCE_ID
            WHERE CAST(REPORT_DATE AS DATE) = DATE '2025-10-09' AND CA_REF_NO IS NOT NULL AND SERVICE_CODE IS NOT NULL),
active AS (SELECT customer_id, count(*) AS active_services, sum(FEE) AS monthly_fee FROM service
           WHERE rn = 1 AND SERVICE_STATE = 'ACTIVE' GROUP BY customer_id),
customer AS (SELECT customer_id, list(payer ORDER BY payer) AS payer_ids FROM owner GROUP BY customer_id)
SELECT c.customer_id, payer_ids, STAV, REPORT_DATE AS status_time, coalesce(active_services, 0) AS active_services,
       coalesce(monthly_fee, 0) AS monthly_fee
FROM customer c LEFT JOIN latest l ON l.customer_id = c.customer_id AND rn = 1 LEFT JOIN active a ON a.customer_id = c.customer_id
"""
