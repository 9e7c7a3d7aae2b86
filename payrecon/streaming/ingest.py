"""Continuous ingest of service rows into a day-partitioned table, whole-row repeats dropped.

The target table itself is the deduplication state: each micro-batch adds only the rows that
the table lacks. A replayed batch therefore adds nothing, and no row is dropped for arriving
late. Streaming state stays empty however long it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrecon.config import new_work_dir
from payrecon.operators.append import append_new_rows, appended_table
from payrecon.sources.tables import SERVICE_ROWS_SCHEMA
from payrecon.streaming.common import file_stream, run_to_end, start, table_source


def ingest_stream(spark: SparkSession, source_folder: str, target: str, checkpoint: str,
                  name_glob: str = "service_rows.parquet", max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    stream = file_stream(spark, source_folder, SERVICE_ROWS_SCHEMA, name_glob, max_files_per_trigger)
    return start(stream, lambda df, _id: append_new_rows(df, target), checkpoint, "append", available_now)


def service_rows_stream_ingest(spark: SparkSession, folder: str, target: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    work = new_work_dir(spark, "service_rows_stream")
    target = target or f"{work}/table"
    checkpoint = checkpoint or f"{work}/checkpoint"
    source, name_glob = table_source(spark, folder, "service_rows")
    run_to_end(ingest_stream(spark, source, target, checkpoint, name_glob=name_glob))
    return appended_table(spark, target, SERVICE_ROWS_SCHEMA)


SERVICE_ROWS_STREAM_INGEST_SQL = """
SELECT DISTINCT *, CAST(REPORT_DATE AS DATE) AS report_day FROM service_rows
"""
