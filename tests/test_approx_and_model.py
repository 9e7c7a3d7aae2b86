"""Approximate answers within their error bounds, checked against exact brute-force counts."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from payrecon.oracle import duckdb_rows
from payrecon.plans import approx, risk_model


def test_distinct_payer_estimates_are_close(spark, small, odd):
    for folder in (small, odd):
        _, exact = duckdb_rows(approx.APPROX_DISTINCT_PAYERS_BY_WAVE_DAY_SQL, folder)
        truth = {(w, d): n for w, d, n in exact}
        got = {(r["WAVE_ID"], r["report_day"]): r["payers_estimate"]
               for r in approx.approx_distinct_payers_by_wave_day(spark, folder).collect()}
        assert set(got) == set(truth)
        close = sum(1 for k, n in truth.items() if abs(got[k] - n) <= 0.05 * n)
        assert close >= 0.95 * len(truth)
        assert all(abs(got[k] - n) <= 0.15 * n for k, n in truth.items())


def test_fee_quantiles_have_the_promised_rank(spark, odd):
    fees = {}
    for r in spark.read.parquet(f"{odd}/service_rows.parquet").where("SERVICE_CODE is not null and FEE is not null") \
            .select("SERVICE_CODE", "FEE").collect():
        fees.setdefault(r["SERVICE_CODE"], []).append(r["FEE"])
    for row in approx.approx_fee_quantiles_by_service(spark, odd).collect():
        values = sorted(fees[row["SERVICE_CODE"]])
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(spark, small, odd):
    for folder in (small, odd):
        rows = spark.read.parquet(f"{folder}/service_rows.parquet").where("PLATCE_ID is not null")
        n = rows.count()
        exact = {r["PLATCE_ID"]: r["count"] for r in rows.groupBy("PLATCE_ID").count().collect()}
        got = {r["PLATCE_ID"]: r["rows_estimate"] for r in approx.heavy_hitter_payers_approx(spark, folder).collect()}
        assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
        assert all(exact[p] >= 0.005 * n for p in got)
        assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_risk_model_ranks_held_out_payer_days(spark, medium):
    services = spark.read.parquet(f"{medium}/service_rows.parquet")
    states = spark.read.parquet(f"{medium}/payer_states.parquet")
    scored = risk_model.train_and_score(services, states)
    # Labels computed independently of the feature code, from the status rows alone.
    first = (states.where("STAV = 'storno' and ID_PLATCE is not null and REPORT_DATE is not null")
             .groupBy("ID_PLATCE").agg(F.to_date(F.min("REPORT_DATE")).alias("fs")))
    labelled = scored.join(first, scored["PLATCE_ID"] == first["ID_PLATCE"], "left").select(
        "score", F.when(F.col("fs") <= F.date_add("score_day", 7), 1.0).otherwise(0.0).alias("label"),
        "fs", "score_day")
    assert labelled.where("fs is not null and fs <= score_day").count() == 0
    assert scored.where("score < 0 or score > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(labelled)
    assert auc >= 0.6
