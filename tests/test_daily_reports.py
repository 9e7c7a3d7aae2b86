"""Daily reports on a few rows made up for the tests, with the expected results written out."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payrecon.plans import discrepancies, quality, reconciliation, service_analytics, service_history
from payrecon.sources.tables import PAYER_STATES_SCHEMA, SERVICE_ROWS_SCHEMA


def service(spark, *rows):
    """Service rows from (report id, day of October, payer, state, severity) with fixed other values."""
    return spark.createDataFrame([(i, day and dt.datetime(2025, 10, day, 6), 1, payer, None, "A", "INET_1", state, None,
                                   Decimal("5.00"), severity, None, None) for i, day, payer, state, severity in rows],
                                 SERVICE_ROWS_SCHEMA)


def october(day):
    return dt.date(2025, 10, day)


def test_a_discrepancy_lasts_until_the_next_reported_calm_day(spark):
    rows = service(spark, (1, 1, 7, "ACTIVE", "HIGH"), (2, 1, 7, "ACTIVE", None), (3, 4, 7, "ACTIVE", "CRITICAL"),
                   (4, 6, 7, "ACTIVE", "LOW"), (5, 7, 7, "ACTIVE", "HIGH"), (5, 7, 7, "ACTIVE", "HIGH"),
                   (6, 12, 7, "ACTIVE", None), (7, None, 7, "ACTIVE", "HIGH"), (8, 2, None, "ACTIVE", "HIGH"))
    got = sorted(tuple(r)[3:] for r in discrepancies.resolution_times(rows).collect())
    assert got == [(october(1), october(4), october(6), 5), (october(7), october(7), None, None)]


def test_a_payer_is_ready_in_all_waves_or_in_none(spark):
    rows = service(spark, (1, 9, 1, "ACTIVE", None), (2, 9, 2, "ACTIVE", "high"), (3, 9, 3, "ACTIVE", "HIGH"),
                   (4, 9, 4, None, None), (5, 9, None, "ACTIVE", None), (6, 8, 1, "PENDING", None))
    elsewhere = service(spark, (7, 9, 2, "PENDING", None)).withColumn("WAVE_ID", F.lit(None).cast("long"))
    assert [tuple(r) for r in discrepancies.cutover_readiness(rows).collect()] == [(1, 4, 2, 0.5)]
    assert [tuple(r) for r in discrepancies.cutover_readiness(rows.unionByName(elsewhere)).collect()] == [(1, 4, 1, 0.25)]


def test_history_is_the_same_in_any_order_of_loads(spark, tmp_path):
    rows = [(1, 1, 7, "ACTIVE", None), (2, 2, 7, "ACTIVE", None), (3, 3, 7, "PENDING", None), (4, 5, 7, "PENDING", None),
            (5, 3, 7, "ACTIVE", None), (6, None, 7, "ACTIVE", None)]
    expected = [(dt.date(2025, 10, 1), dt.date(2025, 10, 3), "ACTIVE"), (dt.date(2025, 10, 5), dt.date(2025, 10, 5), "PENDING")]

    def spans(table):
        return sorted((r["valid_from"], r["valid_to"], r["SERVICE_STATE"]) for r in table.collect())

    assert spans(service_history.load_history(service(spark, *rows), f"{tmp_path}/once")) == expected
    for part in (rows[3:], rows[:3], rows[2:4]):
        table = service_history.load_history(service(spark, *part), f"{tmp_path}/parts")
    assert spans(table) == expected


def test_accounts_are_classified_by_the_latest_status(spark):
    rows = service(spark, (1, 9, 1, "ACTIVE", None), (2, 9, 2, None, None), (3, 9, 3, "ACTIVE", None), (4, 8, 4, "ACTIVE", None))
    at = dt.datetime(2025, 10, 9, 23)
    states = [(1, None, "A", at, "storno", 1), (1, None, "A", at, "active", 1), (2, None, "A", at, "active", 2),
              (3, None, "A", at + dt.timedelta(hours=1), "storno", 1), (4, None, "A", at, "Active", 1), (5, None, None, at, "active", 1)]
    got = reconciliation.reconcile_accounts(rows, spark.createDataFrame(states, PAYER_STATES_SCHEMA))
    assert {r["PLATCE_ID"]: r["outcome"] for r in got.collect()} == {
        1: "cancelled_with_service", 2: "active_without_service", 3: "no_status", 4: "agrees"}


def test_fee_bridge_adds_up_with_missing_and_odd_fees(spark):
    before = spark.createDataFrame([(1, 1, 2.0), (1, 1, 2.0), (1, 2, 5.0), (1, None, 1.0), (None, 9, None)], "WAVE_ID long, PLATCE_ID long, FEE double")
    after = spark.createDataFrame([(1, 1, 7.0), (2, 2, 5.0), (1, None, 3.0), (1, 3, float("nan")), (2, 4, float("inf"))],
                                  "WAVE_ID long, PLATCE_ID long, FEE double")
    got = {r[0]: tuple(int(v) for v in r[1:]) for r in reconciliation.fee_bridge(before, after).collect()}
    assert got == {1: (10, 6, 3, 3, 10), 2: (0, 0, 5, 0, 5), None: (0, 0, 0, 0, 0)}


def test_a_termination_plan_needs_waves(spark, small):
    with pytest.raises(ValueError, match="wave list"):
        reconciliation.service_termination_plan(spark, small, waves=" , ")


def test_churn_counts_days_without_reports(spark):
    rows = service(spark, (1, 1, 1, None, None), (1, 1, 1, None, None), (2, 1, 2, None, None), (3, 3, 1, None, None),
                   (4, 3, None, None, None), (5, 9, 1, None, None))
    got = sorted(tuple(r) for r in service_analytics.payer_churn(rows, october(4)).collect())
    assert got == [(october(1), 2, 2, 0), (october(2), 0, 0, 2), (october(3), 1, 1, 0), (october(4), 0, 0, 1)]


def test_escalations_skip_days_without_a_known_severity(spark):
    rows = service(spark, (1, 1, 7, None, "LOW"), (2, 3, 7, None, "HIGH"), (3, 3, 7, None, "LOW"), (4, 4, 7, None, "low"),
                   (5, 5, 7, None, "CRITICAL"), (6, 6, 7, None, None), (7, 7, 7, None, "MEDIUM"))
    got = sorted(tuple(r)[3:] for r in service_analytics.escalations(rows).collect())
    assert got == [(october(3), "LOW", "HIGH"), (october(5), "HIGH", "CRITICAL")]


def test_volume_is_compared_with_the_seven_days_before(spark):
    rows = service(spark, *[(i, 1, 7, None, None) for i in range(14)], *[(i, 3, 7, None, None) for i in range(5)])
    got = sorted(tuple(r) for r in service_analytics.volume_anomalies(rows, october(1), october(3)).collect())
    assert got == [(1, october(2), 0, 2.0, "low"), (1, october(3), 5, 2.0, "high")]


def test_change_log_compares_the_last_loads_of_reported_days(spark):
    rows = service(spark, (1, 1, 7, "ACTIVE", None), (2, 1, 7, "PENDING", None), (3, 4, 7, "ACTIVE", None), (4, 5, 7, "ACTIVE", "LOW"))
    got = sorted(tuple(r)[3:] for r in service_analytics.change_log(rows).collect())
    assert got == [(october(4), "SERVICE_STATE", "PENDING", "ACTIVE"), (october(5), "ZAVAZNOST", None, "LOW")]


def test_quality_rules_count_every_failing_row(spark):
    rows = service(spark, (1, 1, None, "ACTIVE", None), (1, 1, None, "ACTIVE", None), (2, 12, 7, "gone", None), (3, None, 7, None, None))
    waves = spark.createDataFrame([(1,), (1,), (None,)], "ID long")
    expected = {"null_payer": 2, "null_cu": 4, "null_date": 1, "future_date": 1, "bad_state": 2, "repeated_row": 1}
    got = {r["rule"]: r["rows"] for r in quality.quality_counts(rows, waves).collect()}
    assert got == {rule: expected.get(rule, 0) for rule in quality.QUALITY_RULES}
    assert {r["rows"] for r in quality.quality_counts(rows.limit(0), waves).collect()} == {0}
    assert {r["rule"]: r["rows"] for r in quality.quality_counts(rows, waves.limit(0)).collect()}["unknown_wave"] == 4
