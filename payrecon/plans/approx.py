"""Approximate dashboards: distinct payers, fee quantiles and heavy-hitter payers.

All three use mergeable summaries (HyperLogLog++, quantile and top-k sketches)
that aggregate partially inside each task, so a hot wave or payer never needs its
rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.functions.params import field_type
from payrecon.operators.sketches import heavy_hitters
from payrecon.sources import tables


def distinct_payers_estimate(services: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null payers per (wave, report day) with HyperLogLog++."""
    return (services.where(F.col("REPORT_DATE").isNotNull())
            .groupBy("WAVE_ID", F.to_date("REPORT_DATE").alias("report_day"))
            .agg(F.approx_count_distinct("PLATCE_ID", rsd).alias("payers_estimate")))


def approx_distinct_payers_by_wave_day(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_payers_estimate(tables.service_rows(spark, folder))


def fee_quantiles(services: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of the fee per service code (rank error at most n/accuracy)."""
    q = F.percentile_approx("FEE", [0.5, 0.9, 0.99], accuracy)
    fee_type = field_type(services, "FEE")
    return (services.where(F.col("SERVICE_CODE").isNotNull() & F.col("FEE").isNotNull())
            .groupBy("SERVICE_CODE").agg(q.alias("q"))
            .select("SERVICE_CODE", *[F.col("q")[i].cast(fee_type).alias(n)
                                      for i, n in enumerate(("p50", "p90", "p99"))]))


def approx_fee_quantiles_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return fee_quantiles(tables.service_rows(spark, folder))


def heavy_hitter_payers(services: DataFrame, share: float = 0.01) -> DataFrame:
    """Payers holding at least ``share`` of all service rows with a non-null payer."""
    return heavy_hitters(services, "PLATCE_ID", share)


def heavy_hitter_payers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitter_payers(tables.service_rows(spark, folder))


APPROX_DISTINCT_PAYERS_BY_WAVE_DAY_SQL = """
SELECT WAVE_ID, CAST(REPORT_DATE AS DATE) AS report_day, count(DISTINCT PLATCE_ID) AS payers_estimate
FROM service_rows WHERE REPORT_DATE IS NOT NULL GROUP BY 1, 2
"""
