"""How long payers stay before they are cancelled, per wave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.plans.cancellations import is_cancelled
from payrecon.sources import tables


def survival_by_wave(payer_states: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of payers not yet cancelled after each number of days.

    A payer is followed from its first row in the wave to its first cancellation there, or to its
    last row; in the second case it left the study uncancelled and counts as at risk until then.
    Rows without wave, payer or time are left out. The windows run over the distinct durations of a wave.
    """
    day = F.to_date("REPORT_DATE")
    payers = (payer_states.dropna(subset=["WAVE_ID", "ID_PLATCE", "REPORT_DATE"]).groupBy("WAVE_ID", "ID_PLATCE")
              .agg(F.min(day).alias("first"), F.min(F.when(is_cancelled(), day)).alias("cancelled_on"), F.max(day).alias("last")))
    durations = (payers.groupBy("WAVE_ID", F.date_diff(F.coalesce("cancelled_on", "last"), "first").alias("days"))
                 .agg(F.count("cancelled_on").alias("cancelled"), F.count("*").alias("ended")))
    from_here = Window.partitionBy("WAVE_ID").orderBy(F.desc("days"))
    so_far = Window.partitionBy("WAVE_ID").orderBy("days")
    return (durations.withColumn("at_risk", F.sum("ended").over(from_here))
            .withColumn("survival", F.product(1 - F.col("cancelled") / F.col("at_risk")).over(so_far))
            .select("WAVE_ID", "days", "at_risk", "cancelled", (F.col("ended") - F.col("cancelled")).alias("censored"), "survival"))


def cancellation_survival_by_wave(spark: SparkSession, folder: str) -> DataFrame:
    return survival_by_wave(tables.payer_states(spark, folder))


CANCELLATION_SURVIVAL_BY_WAVE_SQL = """
WITH p AS (SELECT WAVE_ID, ID_PLATCE, min(CAST(REPORT_DATE AS DATE)) AS f, max(CAST(REPORT_DATE AS DATE)) AS l,
                  min(CAST(REPORT_DATE AS DATE)) FILTER (WHERE STAV = 'storno') AS c
           FROM payer_states WHERE WAVE_ID IS NOT NULL AND ID_PLATCE IS NOT NULL AND REPORT_DATE IS NOT NULL GROUP BY ALL),
d AS (SELECT WAVE_ID, coalesce(c, l) - f AS days, count(c) AS cancelled, count(*) - count(c) AS censored FROM p GROUP BY ALL),
r AS (SELECT a.WAVE_ID, a.days, a.cancelled, a.censored, sum(b.cancelled + b.censored) AS at_risk
      FROM d a JOIN d b ON a.WAVE_ID = b.WAVE_ID AND b.days >= a.days GROUP BY ALL)
SELECT a.WAVE_ID, a.days, a.at_risk, a.cancelled, a.censored, product(1 - b.cancelled / b.at_risk) AS survival
FROM r a JOIN r b ON a.WAVE_ID = b.WAVE_ID AND b.days <= a.days GROUP BY ALL
"""
