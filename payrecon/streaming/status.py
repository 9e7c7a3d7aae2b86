"""Continuous jobs over the payer status stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.config import DEFAULT_WAVES, new_work_dir
from payrecon.operators.merge import merge_into, read_merged
from payrecon.plans.cancellations import FIRST_CANCELLATION_KEYS, is_cancelled
from payrecon.plans.service_report import wave_filter
from payrecon.plans.status_history import current_status_table, merge_status_batch
from payrecon.sources.tables import PAYER_STATES_SCHEMA
from payrecon.streaming.common import file_stream, run_to_end, start, table_source

GLOB = "payer_states.parquet"


def _work(spark: SparkSession, purpose: str, target: str | None, checkpoint: str | None):
    work = new_work_dir(spark, purpose)
    return target or f"{work}/table", checkpoint or f"{work}/checkpoint"


# ---- first cancellation per (payer, CU, CA) --------------------------------------------

def _earliest_first(df: DataFrame) -> DataFrame:
    """Rank so that the greatest rank is the earliest time (null times rank lowest)."""
    return df.withColumn("_rank", -F.unix_micros(F.col("START_STORNO_DATE").cast(T.TimestampType())))


def first_cancellation_stream_query(spark: SparkSession, source_folder: str, target: str, checkpoint: str,
                                    waves=DEFAULT_WAVES, name_glob: str = GLOB,
                                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stateful minimum per key (state in the checkpoint), merged into a keyed table on update.

    The merge keeps the earlier time per key, so a replayed update changes nothing and a
    late row still lowers the minimum.
    """
    stream = file_stream(spark, source_folder, PAYER_STATES_SCHEMA, name_glob, max_files_per_trigger)
    firsts = (stream.where(is_cancelled() & wave_filter(stream, waves))
              .groupBy(*FIRST_CANCELLATION_KEYS).agg(F.min("REPORT_DATE").alias("START_STORNO_DATE")))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_into(_earliest_first(batch), target, FIRST_CANCELLATION_KEYS, ["_rank", "START_STORNO_DATE"])

    return start(firsts, merge, checkpoint, "update", available_now)


def first_cancellation_table(spark: SparkSession, target: str) -> DataFrame:
    return read_merged(spark, target).select(*FIRST_CANCELLATION_KEYS, "START_STORNO_DATE")


def first_cancellation_stream(spark: SparkSession, folder: str, waves=DEFAULT_WAVES, target: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    target, checkpoint = _work(spark, "first_cancellation_stream", target, checkpoint)
    source, name_glob = table_source(spark, folder, "payer_states")
    run_to_end(first_cancellation_stream_query(spark, source, target, checkpoint, waves, name_glob=name_glob))
    return first_cancellation_table(spark, target)


# ---- current status per payer ----------------------------------------------------------

def status_upsert_query(spark: SparkSession, source_folder: str, target: str, checkpoint: str,
                        name_glob: str = GLOB, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Each micro-batch is merged into the current-status table; the table is the only state."""
    stream = file_stream(spark, source_folder, PAYER_STATES_SCHEMA, name_glob, max_files_per_trigger)
    return start(stream, lambda df, _id: merge_status_batch(df, target), checkpoint, "append", available_now)


def payer_status_upsert_stream(spark: SparkSession, folder: str, target: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    target, checkpoint = _work(spark, "status_upsert_stream", target, checkpoint)
    source, name_glob = table_source(spark, folder, "payer_states")
    run_to_end(status_upsert_query(spark, source, target, checkpoint, name_glob=name_glob))
    return current_status_table(spark, target)


# ---- cancellations per wave and day ----------------------------------------------------

WINDOW_KEYS = ["WAVE_ID", "window_start", "ID_PLATCE"]


def storno_window_query(spark: SparkSession, source_folder: str, target: str, checkpoint: str,
                        name_glob: str = GLOB, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stateful count per (wave, day window, payer); updated counts replace older ones in the table.

    Keeping the payer in the state key makes the distinct-payer count exact (streaming
    has no distinct aggregate) while the counts stay mergeable. No watermark: every row
    counts, however late; state grows with the number of (wave, day, payer) groups.
    """
    stream = file_stream(spark, source_folder, PAYER_STATES_SCHEMA, name_glob, max_files_per_trigger)
    counts = (stream.where(is_cancelled() & F.col("REPORT_DATE").isNotNull())
              .groupBy("WAVE_ID", F.window("REPORT_DATE", "1 day"), "ID_PLATCE")
              .agg(F.count(F.lit(1)).alias("storno_rows")))
    flat = counts.select("WAVE_ID", F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "ID_PLATCE", "storno_rows")

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_into(batch, target, WINDOW_KEYS, ["storno_rows"])

    return start(flat, merge, checkpoint, "update", available_now)


def storno_window_table(spark: SparkSession, target: str) -> DataFrame:
    rows = read_merged(spark, target)
    return (rows.groupBy("WAVE_ID", "window_start", "window_end")
            .agg(F.sum("storno_rows").alias("storno_rows"), F.count("ID_PLATCE").alias("payers")))


def storno_counts_windowed_stream(spark: SparkSession, folder: str, target: str | None = None,
                                  checkpoint: str | None = None) -> DataFrame:
    target, checkpoint = _work(spark, "storno_windows", target, checkpoint)
    source, name_glob = table_source(spark, folder, "payer_states")
    run_to_end(storno_window_query(spark, source, target, checkpoint, name_glob=name_glob))
    return storno_window_table(spark, target)


FIRST_CANCELLATION_STREAM_SQL = """
SELECT ID_PLATCE, CU_REF_NO, CA_REF_NO, min(REPORT_DATE) AS START_STORNO_DATE
FROM payer_states WHERE STAV = 'storno' AND WAVE_ID IN (202508050001, 202508120001)
GROUP BY ID_PLATCE, CU_REF_NO, CA_REF_NO
"""

STORNO_COUNTS_WINDOWED_STREAM_SQL = """
SELECT WAVE_ID, date_trunc('day', REPORT_DATE) AS window_start, date_trunc('day', REPORT_DATE) + INTERVAL 1 DAY AS window_end,
       count(*) AS storno_rows, count(DISTINCT ID_PLATCE) AS payers
FROM payer_states WHERE STAV = 'storno' AND REPORT_DATE IS NOT NULL GROUP BY 1, 2, 3
"""
