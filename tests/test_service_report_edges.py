"""The daily service report on hand-made rows that pin its null, cutoff and wave rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payrecon.functions.params import parse_waves
from payrecon.plans import service_report as sr

SERVICES = [(1, 10, 1, "2025-09-10 00:00:00"), (2, 10, 1, "2025-09-10 06:00:00"),
            (3, 20, 1, "2025-09-10 06:00:00"), (4, 30, 2, "2025-09-10 06:00:00"),
            (5, 40, 2, "2025-09-11 06:00:00"), (6, None, 1, "2025-09-10 06:00:00"),
            (7, 50, 3, "2025-09-10 06:00:00"), (8, 60, 1, "2025-09-09 23:59:59")]
STATUS = [(20, "CU20", "CA20", 2, "2025-09-10 05:00:00", "storno"),
          (20, "CU20", "CA20", 2, "2025-09-10 07:00:00", "active"),
          (30, "CU30", "CA30", 2, "2025-09-07 05:00:00", "storno"),
          (30, "CU30", "CA30", 2, "2025-09-08 05:00:00", "storno"),
          (30, "CU30", "CA31", 2, "2025-09-09 05:00:00", "storno"),
          (40, "CU40", "CA40", 2, "2025-09-10 05:00:00", "STORNO"),
          (10, "CU10", "CA10", 3, "2025-09-10 05:00:00", "storno"),
          (None, None, None, 4, "2025-09-10 05:00:00", "storno")]


@pytest.fixture(scope="module")
def services(spark):
    df = spark.createDataFrame(SERVICES, "report_id long, platce_id long, wave_id long, d string")
    return df.select("report_id", "platce_id", "wave_id",
                     F.col("d").cast("timestamp_ntz").alias("report_date"))


@pytest.fixture(scope="module")
def status(spark):
    df = spark.createDataFrame(STATUS, "id_platce long, cu_ref_no string, ca_ref_no string, wave_id long, "
                                       "d string, stav string")
    return df.select("id_platce", "cu_ref_no", "ca_ref_no", "wave_id",
                     F.col("d").cast("timestamp_ntz").alias("report_date"), "stav")


def ids(df):
    return sorted(r["report_id"] for r in df.collect())


@pytest.mark.parametrize("as_of,waves,all_ids,active_ids", [
    ("2025-09-10", "1,2", [1, 2, 3, 4, 5, 6], [1, 2, 4, 5]),
    ("2025-09-10", "1", [1, 2, 3, 6], [1, 2, 3, 6]),
    ("2025-09-10", "1,2,4", [1, 2, 3, 4, 5, 6], []),
    ("2025-09-11", "1", [], []),
    ("2025-09-12", "1,2", [5], [5]),
    ("2025-09-13", "1,2", [], []),
])
def test_all_and_active_services(services, status, as_of, waves, all_ids, active_ids):
    cutoff = sr.resolve_cutoff(services, as_of)
    assert ids(sr.select_all_services(services, waves, cutoff)) == all_ids
    assert ids(sr.select_active_services(services, status, waves, cutoff)) == active_ids


def test_active_is_a_sub_multiset_of_all(services, status):
    cutoff = sr.resolve_cutoff(services, "2025-09-10")
    active = sr.select_active_services(services, status, "1,2", cutoff)
    everything = sr.select_all_services(services, "1,2", cutoff)
    assert active.exceptAll(everything).count() == 0


def test_cutoff_falls_back_one_day_only(services):
    assert sr.resolve_cutoff(services, "2025-09-11") == dt.date(2025, 9, 11)
    assert sr.resolve_cutoff(services, "2025-09-12") == dt.date(2025, 9, 11)
    assert sr.resolve_cutoff(services, "2025-09-13") == dt.date(2025, 9, 12)
    row = sr.cutoff_table(services, "2025-09-12").first()
    assert row["cutoff"] == dt.datetime(2025, 9, 11) and row["fallback"] is True


def test_wave_list_parsing():
    assert parse_waves(" 1, ,2 ") == ["1", "2"]
    with pytest.raises(ValueError):
        parse_waves(" , ")
    with pytest.raises(ValueError):
        parse_waves("")


def test_backfill_agrees_with_each_day_run_alone(services, status):
    counts = sr.backfill_counts(services, status, "1,2", dt.date(2025, 9, 9), dt.date(2025, 9, 13))
    by_day = {r["as_of"]: r for r in counts.collect()}
    for offset in range(5):
        day = dt.date(2025, 9, 9) + dt.timedelta(days=offset)
        cutoff = sr.resolve_cutoff(services, day)
        assert by_day[day]["cutoff"] == dt.datetime(cutoff.year, cutoff.month, cutoff.day)
        assert by_day[day]["all_rows"] == sr.select_all_services(services, "1,2", cutoff).count()
        assert by_day[day]["active_rows"] == sr.select_active_services(services, status, "1,2", cutoff).count()


def test_service_report_bundle_writes_three_tables(spark, small, tmp_path):
    out = str(tmp_path / "reports")
    when = dt.datetime(2025, 10, 10, 7, 30, 0)
    folder, overview = sr.write_service_report(spark.read.parquet(f"{small}/service_rows.parquet"),
                                               spark.read.parquet(f"{small}/payer_states.parquet"),
                                               "202508050001, 202508120001", None, out, when)
    assert folder.endswith("service_report_20251010_073000")
    rows = {r["sheet"]: r for r in overview.collect()}
    assert rows["Detail"]["row_count"] == spark.read.parquet(f"{folder}/Detail").count()
    assert rows["Souhrn"]["row_count"] == spark.read.parquet(f"{folder}/Souhrn").count()
    assert rows["Detail"]["waves"] == "202508050001,202508120001"
    assert spark.read.parquet(f"{folder}/SQL_dotazy").count() == 2
    with pytest.raises(ValueError):
        sr.write_service_report(spark.read.parquet(f"{small}/service_rows.parquet"),
                                spark.read.parquet(f"{small}/payer_states.parquet"), " ", None, out, when)


def test_day_formats_and_query_text(spark):
    from payrecon.functions.params import as_date
    from payrecon.functions.text import flatten_whitespace

    assert as_date("10-09-2025", None) == dt.date(2025, 9, 10) == as_date("2025-09-10", None)
    text = sr.describe_selection(["1", "2"], dt.date(2025, 9, 10), True)
    flat = spark.createDataFrame([(text,)], "t string").select(flatten_whitespace(F.col("t"))).first()[0]
    assert "\n" not in flat and flat.startswith("SELECT * FROM service_rows") and "NOT IN" in flat
    assert "    " not in flat


def test_first_cancellations_in_order(status, tmp_path):
    from payrecon.plans import cancellations

    _, rows = cancellations.write_first_cancellation_report(status, "1, 2", str(tmp_path))
    got = [(r[0], r[1], r[2], r["START_STORNO_DATE"]) for r in rows.collect()]
    assert got == [(30, "CU30", "CA30", dt.datetime(2025, 9, 7, 5)), (30, "CU30", "CA31", dt.datetime(2025, 9, 9, 5)),
                   (20, "CU20", "CA20", dt.datetime(2025, 9, 10, 5))]
    with pytest.raises(ValueError):
        cancellations.first_cancellations(status, " , ")


def test_first_cancellation_order_on_tables(spark, odd):
    from payrecon.plans import cancellations

    times = [r["START_STORNO_DATE"] for r in cancellations.first_cancellation_report(spark, odd).collect()]
    present = [t for t in times if t is not None]
    assert present == sorted(present) and times[:len(present)] == present
