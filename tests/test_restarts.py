"""Runs that repeat, come in pieces or were stopped half-way leave the right tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from payrecon.config import checkpoint_root
from payrecon.functions.params import as_date
from payrecon.operators.append import append_new_rows, appended_table
from payrecon.operators.anti_join import not_in
from payrecon.operators.merge import merge_into, read_merged
from payrecon.plans.ingest import ingest_rows
from payrecon.sources.tables import MIGRATION_WAVES_SCHEMA, SERVICE_ROWS_SCHEMA


def service_rows(spark, rows):
    """Rows of (REPORT_ID, day of October 2025 or None, WAVE_ID, PLATCE_ID), all other columns null."""
    full = [(i, day and dt.datetime(2025, 10, day, 2), wave, payer, *[None] * 9) for i, day, wave, payer in rows]
    return spark.createDataFrame(full, SERVICE_ROWS_SCHEMA)


def test_ingest_adds_late_rows_and_nothing_twice(spark, tmp_path):
    waves = spark.createDataFrame([(1, None, None, None, None)], MIGRATION_WAVES_SCHEMA)
    target, quarantine = f"{tmp_path}/table", f"{tmp_path}/quarantine"
    first = service_rows(spark, [(1, 1, 1, 10), (1, 1, 1, 10), (2, 1, 1, 11), (3, 8, 1, 10), (4, None, 1, 10), (5, 1, 7, None), (6, 20, 1, 10)])
    late = service_rows(spark, [(9, 1, 1, 12)])
    ids = lambda df: sorted(r["REPORT_ID"] for r in df.collect())
    assert ids(ingest_rows(first, waves, target, quarantine)) == [1, 2, 3]
    assert ids(ingest_rows(late, waves, target, quarantine)) == [1, 2, 3, 9]
    assert ids(ingest_rows(first, waves, target, quarantine)) == [1, 2, 3, 9]
    assert ids(ingest_rows(first, waves, target, quarantine, "2025-10-05")) == [1, 2, 9]
    reasons = {(r["REPORT_ID"], tuple(r["reasons"])) for r in appended_table(spark, quarantine).collect()}
    assert reasons >= {(4, ("null_date",)), (5, ("null_payer", "unknown_wave")), (6, ("future_date",))}


def test_an_unfinished_first_append_counts_as_absent(spark, tmp_path):
    os.makedirs(f"{tmp_path}/table/_temporary/0")
    append_new_rows(service_rows(spark, [(1, 1, 1, 10)]), f"{tmp_path}/table")
    assert appended_table(spark, f"{tmp_path}/table").count() == 1


def test_merge_passes_over_unfinished_versions(spark, tmp_path):
    target = f"{tmp_path}/table"
    os.makedirs(f"{target}/version-000000000/_temporary/0")
    frame = lambda rows: spark.createDataFrame(rows, "k long, t long, v string")
    merge_into(frame([(1, 1, "a"), (2, 5, "b")]), target, ["k"], ["t"])
    os.makedirs(f"{target}/version-000000002/_temporary/0")
    merge_into(frame([(1, 2, "c"), (2, 4, "d"), (3, 1, "e")]), target, ["k"], ["t"])
    for _ in range(3):
        merge_into(frame([(1, 1, "a")]), target, ["k"], ["t"])
    assert sorted(map(tuple, read_merged(spark, target).collect())) == [(1, 2, "c"), (2, 5, "b"), (3, 1, "e")]
    with pytest.raises(FileNotFoundError):
        read_merged(spark, f"{tmp_path}/nothing")


def test_a_hot_payer_is_split_in_the_anti_join(spark, tmp_path):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        spark.range(0, 60_000, 1, 12).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("payer"), F.sha2(F.col("id").cast("string"), 256).alias("x")) \
            .write.parquet(f"{tmp_path}/rows")
        left = not_in(spark.read.parquet(f"{tmp_path}/rows"), "payer", spark.range(100, 200).withColumnRenamed("id", "gone"), "gone")
        left.collect()
        assert "skew=true" in left._jdf.queryExecution().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        checkpoint_root(Session)


def test_days_with_trailing_text_are_refused():
    assert as_date("2025-10-05 10:00:00", None) == as_date("05.10.2025", None) == dt.date(2025, 10, 5)
    with pytest.raises(ValueError):
        as_date("2025-10-05rubbish", None)
