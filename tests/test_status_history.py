"""Status history operators on hand-made rows: as-of lookups across time buckets, spells across days."""

import datetime as dt

from pyspark.sql import functions as F

from payrecon.operators.asof import asof_join
from payrecon.plans import status_history as sh


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_asof_join_across_buckets_and_ties(spark):
    events = spark.createDataFrame([
        (1, ts("2025-09-01 08:00:00"), "pending", "CA1"),
        (1, ts("2025-09-01 08:00:00"), "active", "CA1"),   # same time: the greater status wins
        (1, ts("2025-09-03 10:15:00"), "storno", "CA1"),
        (2, ts("2025-09-02 00:00:00"), "active", "CA2"),
    ], "ID_PLATCE long, REPORT_DATE timestamp_ntz, STAV string, CA_REF_NO string")
    lookups = spark.createDataFrame([
        (10, 1, ts("2025-09-01 07:59:59")),   # before any event
        (11, 1, ts("2025-09-01 08:00:00")),   # exactly at an event
        (12, 1, ts("2025-09-03 10:14:59")),   # carried in from two days earlier
        (13, 1, ts("2025-09-03 10:15:00")),
        (14, 2, ts("2025-09-09 00:00:00")),
        (15, None, ts("2025-09-09 00:00:00")),
        (16, 3, ts("2025-09-09 00:00:00")),
        (12, 1, ts("2025-09-03 10:14:59")),   # a repeated row stays repeated
    ], "REPORT_ID long, PLATCE_ID long, REPORT_DATE timestamp_ntz")
    out = asof_join(lookups, "PLATCE_ID", "REPORT_DATE", events, "ID_PLATCE", "REPORT_DATE", ["STAV", "CA_REF_NO"],
                    bucket_seconds=3600)
    got = sorted((r["REPORT_ID"], r["asof_STAV"], r["asof_time"]) for r in out.collect())
    assert got == [(10, None, None), (11, "pending", ts("2025-09-01 08:00:00")),
                   (12, "pending", ts("2025-09-01 08:00:00")), (12, "pending", ts("2025-09-01 08:00:00")),
                   (13, "storno", ts("2025-09-03 10:15:00")), (14, "active", ts("2025-09-02 00:00:00")),
                   (15, None, None), (16, None, None)]


def test_spells_continue_across_days(spark):
    rows = spark.createDataFrame([
        (1, "CA1", ts("2025-09-01 08:00:00"), "active"),
        (1, "CA1", ts("2025-09-01 09:00:00"), "active"),
        (1, "CA1", ts("2025-09-02 01:00:00"), "active"),    # same spell, next day
        (1, "CA1", ts("2025-09-02 05:00:00"), "storno"),
        (1, "CA1", ts("2025-09-02 05:00:00"), None),        # same time: null sorts first
        (1, "CA1", ts("2025-09-04 00:00:00"), "storno"),
        (1, "CA1", ts("2025-09-04 00:00:00"), "storno"),    # whole-row repeat counts once
        (1, "CA2", ts("2025-09-01 00:00:00"), None),
        (1, "CA2", ts("2025-09-05 00:00:00"), None),
    ], "ID_PLATCE long, CA_REF_NO string, REPORT_DATE timestamp_ntz, STAV string")
    rows = rows.withColumn("CU_REF_NO", F.lit("CU1")).withColumn("WAVE_ID", F.lit(7).cast("long"))
    got = sorted((r["CA_REF_NO"], r["spell_no"], r["STAV"], r["observations"]) for r in sh.spells(rows).collect())
    assert got == [("CA1", 1, "active", 3), ("CA1", 2, None, 1), ("CA1", 3, "storno", 2), ("CA2", 1, None, 2)]
