"""Data-quality jobs over the service and status rows: repeats, re-loads, late loads,
rule violations, and disagreements between the two tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.functions.params import as_timestamp, ntz
from payrecon.functions.rowkey import row_fingerprint
from payrecon.functions.text import tidy_reference
from payrecon.operators.prefix import prior_maximum
from payrecon.sources import tables

VALID_STATES = ("ACTIVE", "DEACTIVATED", "PENDING", "SUSPENDED")
QUALITY_RULES = ("null_payer", "null_cu", "null_ca", "null_date", "future_date", "unknown_wave",
                 "bad_state", "negative_fee", "untidy_cu", "repeated_row")
DEFAULT_HORIZON = dt.datetime(2025, 10, 11)


def dedup_rows(services: DataFrame) -> DataFrame:
    """One row per distinct whole row (null equals null) with the number of copies."""
    return services.groupBy(*[F.col(f"`{c}`") for c in services.columns]).agg(F.count(F.lit(1)).alias("copies"))


def service_rows_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_rows(tables.service_rows(spark, folder))


def latest_reload(services: DataFrame) -> DataFrame:
    """Per (payer, account, service, report day) the row loaded last (highest REPORT_ID, null lowest).

    A struct maximum with REPORT_ID first: aggregated partially, so a payer with many
    re-loads costs one partial row per task before the shuffle.
    """
    keys = ["PLATCE_ID", "CA_REF_NO", "SERVICE_CODE"]
    rest = [c for c in services.columns if c not in keys and c != "REPORT_ID"]
    picked = (services.where(F.col("PLATCE_ID").isNotNull() & F.col("CA_REF_NO").isNotNull()
                             & F.col("SERVICE_CODE").isNotNull() & F.col("REPORT_DATE").isNotNull())
              .groupBy(*keys, F.to_date("REPORT_DATE").alias("report_day"))
              .agg(F.max(F.struct("REPORT_ID", *rest)).alias("r")))
    return picked.select(*[F.col(f"r.{c}").alias(c) if c not in keys else F.col(c) for c in services.columns],
                         "report_day")


def service_rerun_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return latest_reload(tables.service_rows(spark, folder))


def late_loads(services: DataFrame, horizon=None) -> DataFrame:
    """Distinct (REPORT_ID, REPORT_DATE) loaded more than a day after a later-dated row of a smaller REPORT_ID."""
    limit = as_timestamp(horizon, DEFAULT_HORIZON)
    # One row per load: its distinct report times, and the latest of them for the running maximum.
    loads = (services.where(F.col("REPORT_ID").isNotNull() & (F.col("REPORT_DATE") < ntz(limit)))
             .groupBy("REPORT_ID").agg(F.collect_set("REPORT_DATE").alias("times"), F.max("REPORT_DATE").alias("latest")))
    with_prior = prior_maximum(loads, order_col="REPORT_ID", value_col="latest", out_col="prior_max")
    late = (with_prior.select("REPORT_ID", F.explode("times").alias("REPORT_DATE"), "prior_max")
            .where(F.col("prior_max") > F.col("REPORT_DATE") + F.expr("INTERVAL 24 HOURS")))
    seconds = (F.unix_micros(F.col("prior_max").cast(T.TimestampType()))
               - F.unix_micros(F.col("REPORT_DATE").cast(T.TimestampType()))) / 1_000_000
    return late.select("REPORT_ID", "REPORT_DATE", "prior_max", F.floor(seconds).cast("bigint").alias("late_seconds"))


def late_arriving_rows(spark: SparkSession, folder: str) -> DataFrame:
    return late_loads(tables.service_rows(spark, folder))


def quality_counts(services: DataFrame, waves: DataFrame, horizon=None) -> DataFrame:
    """Rows failing each validation rule, one row per rule, zeros included.

    The table is read once. What a row fails is a bit mask, and repeats are found by a digest of the
    whole row, so no notes are shuffled. The wave lookup joins rows counted per wave and mask.
    """
    limit = as_timestamp(horizon, DEFAULT_HORIZON)
    cu = F.col("CU_REF_NO")
    rules = {
        "null_payer": F.col("PLATCE_ID").isNull(),
        "null_cu": cu.isNull(),
        "null_ca": F.col("CA_REF_NO").isNull(),
        "null_date": F.col("REPORT_DATE").isNull(),
        "future_date": F.col("REPORT_DATE") >= ntz(limit),
        "bad_state": F.col("SERVICE_STATE").isNull() | ~F.col("SERVICE_STATE").isin(*VALID_STATES),
        "negative_fee": F.col("FEE") < 0,
        "untidy_cu": cu != tidy_reference(cu),
    }
    mask = sum((F.when(cond, 1 << i).otherwise(0) for i, cond in enumerate(rules.values())), F.lit(0))
    per_wave = (services.groupBy(F.unhex(row_fingerprint(services.columns)).alias("_row"), "WAVE_ID", mask.alias("mask")).agg(F.count("*").alias("n"))
                .groupBy("WAVE_ID", "mask").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeats")))
    known = waves.where(F.col("ID").isNotNull()).select(F.col("ID").alias("WAVE_ID"), F.lit(True).alias("known")).distinct()
    sums = {name: F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.col("n")) for i, name in enumerate(rules)}
    sums |= {"unknown_wave": F.when(F.col("known").isNull(), F.col("n")), "repeated_row": F.col("repeats")}
    totals = per_wave.join(known, "WAVE_ID", "left").agg(*[F.coalesce(F.sum(sums[n]), F.lit(0)).cast("bigint").alias(n) for n in QUALITY_RULES])
    return totals.select(F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("rows"))
                                             for n in QUALITY_RULES])).alias("x")).select("x.*")


def service_rows_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality_counts(tables.service_rows(spark, folder), tables.migration_waves(spark, folder))


def reference_conflicts(services: DataFrame, payer_states: DataFrame) -> DataFrame:
    """Normalised customer references held by two or more payer ids across both tables."""
    pairs = (services.select(tidy_reference(F.col("CU_REF_NO")).alias("cu_ref"), F.col("PLATCE_ID").alias("p"))
             .unionByName(payer_states.select(tidy_reference(F.col("CU_REF_NO")).alias("cu_ref"),
                                              F.col("ID_PLATCE").alias("p")))
             .where(F.col("cu_ref").isNotNull() & F.col("p").isNotNull()).distinct())
    grouped = pairs.groupBy("cu_ref").agg(F.sort_array(F.collect_list("p")).alias("payer_ids"))
    return grouped.select("cu_ref", "payer_ids", F.size("payer_ids").alias("payers")).where(F.col("payers") >= 2)


def reference_number_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reference_conflicts(tables.service_rows(spark, folder), tables.payer_states(spark, folder))


def missing_status(services: DataFrame, payer_states: DataFrame) -> DataFrame:
    """Service payers with no status row at all; payers are aggregated before the anti join."""
    per_payer = (services.where(F.col("PLATCE_ID").isNotNull()).groupBy("PLATCE_ID")
                 .agg(F.count(F.lit(1)).alias("service_rows"), F.min("REPORT_DATE").alias("first_seen"),
                      F.max("REPORT_DATE").alias("last_seen")))
    known = payer_states.where(F.col("ID_PLATCE").isNotNull()).select("ID_PLATCE").distinct()
    return per_payer.join(known, per_payer["PLATCE_ID"] == known["ID_PLATCE"], "left_anti")


def payers_missing_status(spark: SparkSession, folder: str) -> DataFrame:
    return missing_status(tables.service_rows(spark, folder), tables.payer_states(spark, folder))


def status_only(services: DataFrame, payer_states: DataFrame) -> DataFrame:
    """Status payers never seen in the service rows, with their row count and whether ever cancelled."""
    per_payer = (payer_states.where(F.col("ID_PLATCE").isNotNull()).groupBy("ID_PLATCE")
                 .agg(F.count(F.lit(1)).alias("status_rows"),
                      F.coalesce(F.max(F.col("STAV") == F.lit("storno")), F.lit(False)).alias("ever_storno")))
    seen = services.where(F.col("PLATCE_ID").isNotNull()).select("PLATCE_ID").distinct()
    return per_payer.join(seen, per_payer["ID_PLATCE"] == seen["PLATCE_ID"], "left_anti")


def status_without_services(spark: SparkSession, folder: str) -> DataFrame:
    return status_only(tables.service_rows(spark, folder), tables.payer_states(spark, folder))


def wave_mismatches(services: DataFrame, payer_states: DataFrame) -> DataFrame:
    """Payers in both tables whose sets of non-null waves differ (arrays sorted, no repeats)."""
    def wave_sets(df: DataFrame, payer: str) -> DataFrame:
        pairs = df.where(F.col(payer).isNotNull()).select(F.col(payer).alias("payer_id"), "WAVE_ID").distinct()
        return pairs.groupBy("payer_id").agg(F.sort_array(F.collect_list("WAVE_ID")).alias("w"))

    s = wave_sets(services, "PLATCE_ID").withColumnRenamed("w", "service_waves")
    p = wave_sets(payer_states, "ID_PLATCE").withColumnRenamed("w", "status_waves")
    return s.join(p, "payer_id").where(F.col("service_waves") != F.col("status_waves"))


def wave_mismatch_payers(spark: SparkSession, folder: str) -> DataFrame:
    return wave_mismatches(tables.service_rows(spark, folder), tables.payer_states(spark, folder))


def further_services_mismatch(services: DataFrame) -> DataFrame:
    """Payer-days whose reported number of further services disagrees with the services reported that day.

    Two aggregates at (payer, day) grain — the distinct services, and the rows per
    reported number — are joined; no row-level data is joined back.
    """
    rows = (services.where(F.col("PLATCE_ID").isNotNull() & F.col("REPORT_DATE").isNotNull())
            .withColumn("report_day", F.to_date("REPORT_DATE")))
    services_per_day = rows.groupBy("PLATCE_ID", "report_day").agg(
        F.count_distinct(F.struct("CA_REF_NO", "SERVICE_CODE")).alias("services"))
    reported = (rows.where(F.col("POCET_DALSICH_SLUZEB").isNotNull())
                .groupBy("PLATCE_ID", "report_day", "POCET_DALSICH_SLUZEB").agg(F.count(F.lit(1)).alias("n")))
    joined = reported.join(services_per_day, ["PLATCE_ID", "report_day"])
    return (joined.where(F.col("POCET_DALSICH_SLUZEB") != F.col("services") - 1)
            .groupBy("PLATCE_ID", "report_day", "services").agg(F.sum("n").alias("mismatched_rows")))


def further_services_count_check(spark: SparkSession, folder: str) -> DataFrame:
    return further_services_mismatch(tables.service_rows(spark, folder))


def transfers(services: DataFrame) -> DataFrame:
    """Accounts seen under two or more payers, with when and how often each payer held them."""
    held = (services.where(F.col("CA_REF_NO").isNotNull() & F.col("PLATCE_ID").isNotNull())
            .groupBy("CA_REF_NO", "PLATCE_ID")
            .agg(F.min("REPORT_DATE").alias("first_seen"), F.max("REPORT_DATE").alias("last_seen"),
                 F.count(F.lit(1)).alias("rows")))
    holders = F.count(F.lit(1)).over(Window.partitionBy("CA_REF_NO"))
    return held.withColumn("_holders", holders).where(F.col("_holders") >= 2).drop("_holders")


def account_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return transfers(tables.service_rows(spark, folder))


_ALL_COLS = ("REPORT_ID, REPORT_DATE, WAVE_ID, PLATCE_ID, CU_REF_NO, CA_REF_NO, SERVICE_CODE, SERVICE_STATE, "
             "STATUS_REASON, FEE, ZAVAZNOST, POCET_DALSICH_SLUZEB, POZNAMKA")

SERVICE_ROWS_DEDUP_SQL = f"SELECT {_ALL_COLS}, count(*) AS copies FROM service_rows GROUP BY ALL"

SERVICE_RERUN_DEDUP_SQL = f"""
WITH r AS (SELECT *, CAST(REPORT_DATE AS DATE) AS report_day,
                  row_number() OVER (PARTITION BY PLATCE_ID, CA_REF_NO, SERVICE_CODE, CAST(REPORT_DATE AS DATE)
                                     ORDER BY REPORT_ID DESC NULLS LAST, REPORT_DATE DESC, WAVE_ID DESC NULLS LAST,
                                     CU_REF_NO DESC NULLS LAST, SERVICE_STATE DESC NULLS LAST,
                                     STATUS_REASON DESC NULLS LAST, FEE DESC NULLS LAST, ZAVAZNOST DESC NULLS LAST,
                                     POCET_DALSICH_SLUZEB DESC NULLS LAST, POZNAMKA DESC NULLS LAST) AS rn
           FROM service_rows WHERE PLATCE_ID IS NOT NULL AND CA_REF_NO IS NOT NULL AND SERVICE_CODE IS NOT NULL
             AND REPORT_DATE IS NOT NULL)
SELECT {_ALL_COLS}, report_day FROM r WHERE rn = 1
"""

LATE_ARRIVING_ROWS_SQL = """
WITH p AS (SELECT DISTINCT REPORT_ID, REPORT_DATE FROM service_rows
           WHERE REPORT_ID IS NOT NULL AND REPORT_DATE IS NOT NULL AND REPORT_DATE < TIMESTAMP '2025-10-11 00:00:00'),
m AS (SELECT REPORT_ID, max(REPORT_DATE) AS mx FROM p GROUP BY REPORT_ID),
c AS (SELECT REPORT_ID, max(mx) OVER (ORDER BY REPORT_ID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM m)
SELECT p.REPORT_ID, p.REPORT_DATE, c.prior_max,
       CAST(floor(epoch_us(c.prior_max) / 1000000.0 - epoch_us(p.REPORT_DATE) / 1000000.0) AS BIGINT) AS late_seconds
FROM p JOIN c USING (REPORT_ID) WHERE c.prior_max > p.REPORT_DATE + INTERVAL 24 HOURS
"""

SERVICE_ROWS_QUALITY_REPORT_SQL = f"""
WITH k AS (SELECT DISTINCT ID FROM migration_waves WHERE ID IS NOT NULL),
f AS (SELECT s.*, k.ID IS NOT NULL AS known FROM service_rows s LEFT JOIN k ON s.WAVE_ID = k.ID)
SELECT 'null_payer' AS rule, count(*) FILTER (WHERE PLATCE_ID IS NULL) AS rows FROM f
UNION ALL SELECT 'null_cu', count(*) FILTER (WHERE CU_REF_NO IS NULL) FROM f
UNION ALL SELECT 'null_ca', count(*) FILTER (WHERE CA_REF_NO IS NULL) FROM f
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE REPORT_DATE IS NULL) FROM f
UNION ALL SELECT 'future_date', count(*) FILTER (WHERE REPORT_DATE >= TIMESTAMP '2025-10-11 00:00:00') FROM f
UNION ALL SELECT 'unknown_wave', count(*) FILTER (WHERE NOT known) FROM f
UNION ALL SELECT 'bad_state', count(*) FILTER (WHERE SERVICE_STATE IS NULL OR SERVICE_STATE NOT IN ('ACTIVE', 'DEACTIVATED', 'PENDING', 'SUSPENDED')) FROM f
UNION ALL SELECT 'negative_fee', count(*) FILTER (WHERE FEE < 0) FROM f
UNION ALL SELECT 'untidy_cu', count(*) FILTER (WHERE CU_REF_NO IS NOT NULL AND CU_REF_NO <> upper(trim(CU_REF_NO))) FROM f
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM service_rows) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL_COLS} FROM service_rows))
"""

REFERENCE_NUMBER_CONFLICTS_SQL = r"""
WITH p AS (SELECT DISTINCT upper(regexp_replace(CU_REF_NO, '^\s+|\s+$', '', 'g')) AS cu_ref, PLATCE_ID AS p FROM service_rows
           WHERE CU_REF_NO IS NOT NULL AND PLATCE_ID IS NOT NULL
           UNION
           SELECT DISTINCT upper(regexp_replace(CU_REF_NO, '^\s+|\s+$', '', 'g')), ID_PLATCE FROM payer_states
           WHERE CU_REF_NO IS NOT NULL AND ID_PLATCE IS NOT NULL)
SELECT cu_ref, list_sort(list(p)) AS payer_ids, CAST(count(*) AS INTEGER) AS payers FROM p GROUP BY cu_ref HAVING count(*) >= 2
"""

PAYERS_MISSING_STATUS_SQL = """
SELECT PLATCE_ID, count(*) AS service_rows, min(REPORT_DATE) AS first_seen, max(REPORT_DATE) AS last_seen
FROM service_rows WHERE PLATCE_ID IS NOT NULL
  AND PLATCE_ID NOT IN (SELECT ID_PLATCE FROM payer_states WHERE ID_PLATCE IS NOT NULL)
GROUP BY PLATCE_ID
"""

STATUS_WITHOUT_SERVICES_SQL = """
SELECT ID_PLATCE, count(*) AS status_rows, coalesce(bool_or(STAV = 'storno'), false) AS ever_storno
FROM payer_states WHERE ID_PLATCE IS NOT NULL
  AND ID_PLATCE NOT IN (SELECT PLATCE_ID FROM service_rows WHERE PLATCE_ID IS NOT NULL)
GROUP BY ID_PLATCE
"""

WAVE_MISMATCH_PAYERS_SQL = """
WITH s AS (SELECT PLATCE_ID AS payer_id, list_sort(list(DISTINCT WAVE_ID) FILTER (WHERE WAVE_ID IS NOT NULL)) AS w
           FROM service_rows WHERE PLATCE_ID IS NOT NULL GROUP BY 1),
p AS (SELECT ID_PLATCE AS payer_id, list_sort(list(DISTINCT WAVE_ID) FILTER (WHERE WAVE_ID IS NOT NULL)) AS w
      FROM payer_states WHERE ID_PLATCE IS NOT NULL GROUP BY 1)
SELECT s.payer_id, coalesce(s.w, []) AS service_waves, coalesce(p.w, []) AS status_waves
FROM s JOIN p USING (payer_id) WHERE coalesce(s.w, []) <> coalesce(p.w, [])
"""

FURTHER_SERVICES_COUNT_CHECK_SQL = """
WITH r AS (SELECT *, CAST(REPORT_DATE AS DATE) AS report_day FROM service_rows
           WHERE PLATCE_ID IS NOT NULL AND REPORT_DATE IS NOT NULL),
s AS (SELECT PLATCE_ID, report_day, count(DISTINCT {'a': CA_REF_NO, 'b': SERVICE_CODE}) AS services FROM r GROUP BY 1, 2)
SELECT r.PLATCE_ID, r.report_day, s.services, count(*) AS mismatched_rows
FROM r JOIN s USING (PLATCE_ID, report_day)
WHERE r.POCET_DALSICH_SLUZEB IS NOT NULL AND r.POCET_DALSICH_SLUZEB <> s.services - 1
GROUP BY 1, 2, 3
"""

ACCOUNT_TRANSFERS_SQL = """
WITH h AS (SELECT CA_REF_NO, PLATCE_ID, min(REPORT_DATE) AS first_seen, max(REPORT_DATE) AS last_seen, count(*) AS rows
           FROM service_rows WHERE CA_REF_NO IS NOT NULL AND PLATCE_ID IS NOT NULL GROUP BY 1, 2)
SELECT * FROM h WHERE CA_REF_NO IN (SELECT CA_REF_NO FROM h GROUP BY 1 HAVING count(*) >= 2)
"""
