"""Streaming jobs: restarts with the same checkpoint and replayed batches change nothing."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from payrecon.operators.append import appended_table
from payrecon.oracle import compare
from payrecon.plans import status_history
from payrecon.sources.tables import PAYER_STATES_SCHEMA, SERVICE_ROWS_SCHEMA
from payrecon.streaming import ingest, status
from payrecon.streaming.common import run_to_end


def split_table(spark, folder, name, schema, out, parts):
    """Write the table as ``parts`` files, in REPORT_DATE order, so a stream sees several batches."""
    df = spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")
    df.repartitionByRange(parts, F.col("REPORT_DATE").asc_nulls_last()).write.parquet(out)
    return sorted(glob.glob(os.path.join(out, "part-*.parquet")))


def feed(files, into, upto):
    os.makedirs(into, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(into, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)


def drop_last_commit(checkpoint):
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def test_ingest_survives_restart_and_replay(spark, small, work):
    files = split_table(spark, small, "service_rows", SERVICE_ROWS_SCHEMA, f"{work}/parts", 4)
    source, target, ckpt = f"{work}/source", f"{work}/table", f"{work}/ckpt"
    feed(files, source, 2)
    run_to_end(ingest.ingest_stream(spark, source, target, ckpt, name_glob="*.parquet"))
    feed(files, source, 4)
    run_to_end(ingest.ingest_stream(spark, source, target, ckpt, name_glob="*.parquet"))
    drop_last_commit(ckpt)
    run_to_end(ingest.ingest_stream(spark, source, target, ckpt, name_glob="*.parquet"))
    same, why = compare(appended_table(spark, target),
                        "SELECT DISTINCT *, CAST(REPORT_DATE AS DATE) AS report_day FROM service_rows", small)
    assert same, why


def test_status_upsert_stream_any_split(spark, small, work):
    files = split_table(spark, small, "payer_states", PAYER_STATES_SCHEMA, f"{work}/parts", 3)
    source, target, ckpt = f"{work}/source", f"{work}/table", f"{work}/ckpt"
    feed(files[::-1], source, 3)  # newest files first: arrival order must not matter
    run_to_end(status.status_upsert_query(spark, source, target, ckpt, name_glob="*.parquet"))
    drop_last_commit(ckpt)
    run_to_end(status.status_upsert_query(spark, source, target, ckpt, name_glob="*.parquet"))
    same, why = compare(status_history.current_status_table(spark, target),
                        status_history.PAYER_STATUS_CURRENT_UPSERT_SQL, small)
    assert same, why


def test_first_cancellation_and_windows_after_restart(spark, small, work):
    files = split_table(spark, small, "payer_states", PAYER_STATES_SCHEMA, f"{work}/parts", 3)
    source = f"{work}/source"
    feed(files, source, 1)
    run_to_end(status.first_cancellation_stream_query(spark, source, f"{work}/first", f"{work}/c1",
                                                      name_glob="*.parquet"))
    run_to_end(status.storno_window_query(spark, source, f"{work}/win", f"{work}/c2", name_glob="*.parquet"))
    feed(files, source, 3)
    run_to_end(status.first_cancellation_stream_query(spark, source, f"{work}/first", f"{work}/c1",
                                                      name_glob="*.parquet"))
    run_to_end(status.storno_window_query(spark, source, f"{work}/win", f"{work}/c2", name_glob="*.parquet"))
    drop_last_commit(f"{work}/c2")
    run_to_end(status.storno_window_query(spark, source, f"{work}/win", f"{work}/c2", name_glob="*.parquet"))
    same, why = compare(status.first_cancellation_table(spark, f"{work}/first"),
                        status.FIRST_CANCELLATION_STREAM_SQL, small)
    assert same, why
    same, why = compare(status.storno_window_table(spark, f"{work}/win"),
                        status.STORNO_COUNTS_WINDOWED_STREAM_SQL, small)
    assert same, why


def test_merging_a_batch_twice_changes_nothing(spark, small, work):
    states = spark.read.parquet(f"{small}/payer_states.parquet")
    target = f"{work}/current"
    status_history.merge_status_batch(states, target)
    first = sorted(status_history.current_status_table(spark, target).collect())
    status_history.merge_status_batch(states, target)
    assert sorted(status_history.current_status_table(spark, target).collect()) == first


def test_row_fingerprint_separates_close_rows(spark):
    import datetime as dt

    from payrecon.functions.rowkey import row_fingerprint

    rows = [("a|", "b", None, dt.datetime(2025, 9, 1, 0, 0, 0, 1)), ("a", "|b", None, dt.datetime(2025, 9, 1, 0, 0, 0, 1)),
            ("a|", "b", "", dt.datetime(2025, 9, 1, 0, 0, 0, 1)), ("a|", "b", None, dt.datetime(2025, 9, 1, 0, 0, 0, 2)),
            ("a|", "b", None, dt.datetime(2025, 9, 1, 0, 0, 0, 1))]
    df = spark.createDataFrame(rows, "x string, y string, z string, t timestamp_ntz")
    keys = [r[0] for r in df.select(row_fingerprint(df.columns)).collect()]
    assert len(set(keys)) == 4 and keys[0] == keys[4]


def test_tables_stored_as_directories_stream_too(spark, small, work):
    folder = f"{work}/lake"
    for name, schema in (("service_rows", SERVICE_ROWS_SCHEMA), ("payer_states", PAYER_STATES_SCHEMA)):
        spark.read.schema(schema).parquet(f"{small}/{name}.parquet").repartition(3) \
            .write.parquet(f"{folder}/{name}.parquet")
    same, why = compare(ingest.service_rows_stream_ingest(spark, folder),
                        "SELECT DISTINCT *, CAST(REPORT_DATE AS DATE) AS report_day FROM service_rows", small)
    assert same, why
    same, why = compare(status.payer_status_upsert_stream(spark, folder),
                        status_history.PAYER_STATUS_CURRENT_UPSERT_SQL, small)
    assert same, why
