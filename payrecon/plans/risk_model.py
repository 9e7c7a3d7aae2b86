"""Cancellation risk: learn which payers get cancelled within seven days, score later payer-days.

A payer-day (p, d) exists when payer p has a service row on day d and no exact
cancellation dated on or before d. Its label is 1 when the payer's first
cancellation falls within the next seven days. Features use only rows dated on or
before d: the day's service mix and states, running totals of held services, and
the payer's status observations so far. Everything is aggregated to (payer, day)
before any window, so a payer's window holds one row per day however many rows the
payer has. The model is a ``pyspark.ml`` random forest, whose trees train in one pass
per level over the distributed payer-days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.config import checkpoint_root
from payrecon.functions.params import midnight
from payrecon.sources import tables

HORIZON_DAYS = 7
DAY_FEATURES = ["rows", "services", "suspended", "deactivated", "pending", "stop_reason",
                "stop_customer", "stop_nonpayment", "migration_hold", "high_rows", "fee_sum", "fee_max",
                "severity_max", "negative_fee"]
RUNNING_FEATURES = ["days_seen", "days_since_first", "suspended_to_date", "stop_reason_to_date",
                    "stop_customer_to_date", "high_rows_to_date", "severity_max_to_date", "deactivated_to_date",
                    "services_change"]
STATUS_FEATURES = ["status_rows_to_date", "suspended_status_to_date", "pending_status_to_date",
                   "active_status_to_date", "storno_variant_to_date", "last_status_suspended",
                   "last_status_pending", "last_status_active", "days_since_status"]
FEATURES = DAY_FEATURES + RUNNING_FEATURES + STATUS_FEATURES


def service_day_features(services: DataFrame) -> DataFrame:
    state = F.upper(F.trim(F.col("SERVICE_STATE")))
    rank = (F.when(F.col("ZAVAZNOST") == "LOW", 1).when(F.col("ZAVAZNOST") == "MEDIUM", 2)
            .when(F.col("ZAVAZNOST") == "HIGH", 3).when(F.col("ZAVAZNOST") == "CRITICAL", 4).otherwise(0))
    daily = (services.where(F.col("PLATCE_ID").isNotNull() & F.col("REPORT_DATE").isNotNull())
             .groupBy("PLATCE_ID", F.to_date("REPORT_DATE").alias("day"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(F.struct("CA_REF_NO", "SERVICE_CODE")).alias("services"),
                  F.count(F.when(state == "SUSPENDED", 1)).alias("suspended"),
                  F.count(F.when(state == "DEACTIVATED", 1)).alias("deactivated"),
                  F.count(F.when(state == "PENDING", 1)).alias("pending"),
                  F.count(F.when(F.upper(F.col("STATUS_REASON")).startswith("STOP"), 1)).alias("stop_reason"),
                  F.count(F.when(F.col("STATUS_REASON").startswith("STOP_CUSTOMER"), 1)).alias("stop_customer"),
                  F.count(F.when(F.col("STATUS_REASON") == "STOP_NONPAYMENT", 1)).alias("stop_nonpayment"),
                  F.count(F.when(F.col("STATUS_REASON") == "MIGRATION_HOLD", 1)).alias("migration_hold"),
                  F.count(F.when(F.col("ZAVAZNOST").isin("HIGH", "CRITICAL"), 1)).alias("high_rows"),
                  F.coalesce(F.sum("FEE"), F.lit(0)).cast("double").alias("fee_sum"),
                  F.coalesce(F.max("FEE"), F.lit(0)).cast("double").alias("fee_max"),
                  F.max(rank).alias("severity_max"),
                  F.count(F.when(F.col("FEE") < 0, 1)).alias("negative_fee")))
    w = Window.partitionBy("PLATCE_ID").orderBy("day")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "*",
        F.count(F.lit(1)).over(upto).alias("days_seen"),
        F.datediff("day", F.min("day").over(upto)).alias("days_since_first"),
        F.sum("suspended").over(upto).alias("suspended_to_date"),
        F.sum("stop_reason").over(upto).alias("stop_reason_to_date"),
        F.sum("stop_customer").over(upto).alias("stop_customer_to_date"),
        F.sum("high_rows").over(upto).alias("high_rows_to_date"),
        F.max("severity_max").over(upto).alias("severity_max_to_date"),
        F.sum("deactivated").over(upto).alias("deactivated_to_date"),
        (F.col("services") - F.coalesce(F.lag("services").over(w), F.col("services"))).alias("services_change"))


def status_features(payer_days: DataFrame, payer_states: DataFrame) -> DataFrame:
    """Running status counts and the latest status, from observations dated on or before each payer-day."""
    stav = F.col("STAV")
    counts = ("s_rows", "s_susp", "s_pend", "s_act", "s_var")
    per_day = (payer_states.where(F.col("ID_PLATCE").isNotNull() & F.col("REPORT_DATE").isNotNull())
               .groupBy(F.col("ID_PLATCE").alias("PLATCE_ID"), F.to_date("REPORT_DATE").alias("day"))
               .agg(F.count(F.lit(1)).alias("s_rows"),
                    F.count(F.when(stav == "suspended", 1)).alias("s_susp"),
                    F.count(F.when(stav == "pending", 1)).alias("s_pend"),
                    F.count(F.when(stav == "active", 1)).alias("s_act"),
                    F.count(F.when((F.lower(F.trim(stav)) == "storno") & (stav != "storno"), 1)).alias("s_var"),
                    F.max(F.struct("REPORT_DATE", "STAV")).alias("s_last")))
    marks = payer_days.select("PLATCE_ID", "day", *[F.lit(None).cast("bigint").alias(c) for c in counts],
                              F.lit(None).cast(per_day.schema["s_last"].dataType).alias("s_last"),
                              F.lit(1).alias("is_day"))
    both = per_day.withColumn("is_day", F.lit(0)).unionByName(marks)
    upto = Window.partitionBy("PLATCE_ID").orderBy("day", "is_day").rowsBetween(Window.unboundedPreceding, 0)
    names = dict(zip(counts, STATUS_FEATURES))
    last = F.max("s_last").over(upto)
    running = both.select("PLATCE_ID", "day", "is_day",
                          *[F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(n) for c, n in names.items()],
                          last.alias("last"))
    latest = F.col("last.STAV")
    return (running.where(F.col("is_day") == 1)
            .select("PLATCE_ID", "day", *names.values(),
                    (latest == "suspended").cast("int").alias("last_status_suspended"),
                    (latest == "pending").cast("int").alias("last_status_pending"),
                    (latest == "active").cast("int").alias("last_status_active"),
                    F.coalesce(F.datediff("day", F.to_date("last.REPORT_DATE")), F.lit(-1)).alias("days_since_status")))


def labelled_payer_days(services: DataFrame, payer_states: DataFrame, last_day: dt.date) -> DataFrame:
    """Payer-days up to ``last_day`` not yet cancelled, with features and the seven-day cancellation label.

    Only the label looks at later rows.
    """
    known = F.col("REPORT_DATE") < midnight(last_day + dt.timedelta(days=1))
    first = (payer_states.where((F.col("STAV") == "storno") & F.col("ID_PLATCE").isNotNull()
                                & F.col("REPORT_DATE").isNotNull())
             .groupBy(F.col("ID_PLATCE").alias("PLATCE_ID")).agg(F.to_date(F.min("REPORT_DATE")).alias("fs_day")))
    days = service_day_features(services.where(known))
    days = days.join(first, "PLATCE_ID", "left").where(F.col("fs_day").isNull() | (F.col("fs_day") > F.col("day")))
    days = days.withColumn("label", F.when(F.col("fs_day") <= F.date_add("day", HORIZON_DAYS), 1.0).otherwise(0.0))
    status = status_features(days.select("PLATCE_ID", "day"), payer_states.where(known))
    return days.join(status, ["PLATCE_ID", "day"], "left").fillna(0, subset=STATUS_FEATURES)


def train_and_score(services: DataFrame, payer_states: DataFrame, train_before=dt.date(2025, 9, 25),
                    score_from=dt.date(2025, 9, 25), score_to=dt.date(2025, 10, 2), seed: int = 7) -> DataFrame:
    """Fit on payer-days before ``train_before``; score payer-days from ``score_from`` to ``score_to``.

    There are no scores if the days to learn from hold no cancellation, or nothing else.
    """
    # Fitting reads the payer-days many times and scoring once more, so they are written once.
    checkpoint_root(services.sparkSession)
    last_day = max(train_before - dt.timedelta(days=1), score_to)
    data = labelled_payer_days(services, payer_states, last_day).fillna(0, subset=FEATURES).checkpoint()
    train = data.where(F.col("day") < F.lit(train_before))
    score = data.where((F.col("day") >= F.lit(score_from)) & (F.col("day") <= F.lit(score_to)))
    if train.select("label").distinct().count() < 2:
        return score.select("PLATCE_ID", F.col("day").alias("score_day"), F.lit(0.0).alias("score")).limit(0)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=60, maxDepth=6, seed=seed)
    model = Pipeline(stages=[assembler, forest]).fit(train)
    scored = model.transform(score)
    return scored.select("PLATCE_ID", F.col("day").alias("score_day"),
                         vector_to_array("probability")[1].alias("score"))


def storno_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return train_and_score(tables.service_rows(spark, folder), tables.payer_states(spark, folder))
