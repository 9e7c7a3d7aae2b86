"""Stream sources and the run loop shared by the continuous jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, name_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder`` with a declared schema (no inference).

    ``name_glob`` picks the files of one table; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.format("parquet").schema(schema).option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Where to stream table ``name`` of ``folder`` from: (directory, file-name glob).

    A table stored as one file is picked out of ``folder`` by name; a table stored as a
    directory of part files is streamed from that directory.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, "*.parquet"
    return folder, f"{name}.parquet"


def start(stream: DataFrame, batch_fn, checkpoint: str, output_mode: str = "append",
          available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` writing through ``batch_fn(batch_df, batch_id)``, progress kept in ``checkpoint``."""
    writer = (stream.writeStream.foreachBatch(batch_fn).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` run to finish; re-raise its failure if any."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
