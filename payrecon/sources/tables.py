"""Declared schemas of the reconciliation tables and a Parquet reader for them.

Column names are upper case as in the source database; Spark resolves them
case-insensitively. Every column is nullable and no key is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SERVICE_ROWS_SCHEMA = T.StructType([
    T.StructField("REPORT_ID", T.LongType()),
    T.StructField("REPORT_DATE", T.TimestampNTZType()),
    T.StructField("WAVE_ID", T.LongType()),
    T.StructField("PLATCE_ID", T.LongType()),
    T.StructField("CU_REF_NO", T.StringType()),
    T.StructField("CA_REF_NO", T.StringType()),
    T.StructField("SERVICE_CODE", T.StringType()),
    T.StructField("SERVICE_STATE", T.StringType()),
    T.StructField("STATUS_REASON", T.StringType()),
    T.StructField("FEE", T.DecimalType(12, 2)),
    T.StructField("ZAVAZNOST", T.StringType()),
    T.StructField("POCET_DALSICH_SLUZEB", T.IntegerType()),
    T.StructField("POZNAMKA", T.StringType()),
])

PAYER_STATES_SCHEMA = T.StructType([
    T.StructField("ID_PLATCE", T.LongType()),
    T.StructField("CU_REF_NO", T.StringType()),
    T.StructField("CA_REF_NO", T.StringType()),
    T.StructField("REPORT_DATE", T.TimestampNTZType()),
    T.StructField("STAV", T.StringType()),
    T.StructField("WAVE_ID", T.LongType()),
])

MIGRATION_WAVES_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("DESCRIPTION", T.StringType()),
    T.StructField("PLANNED_START", T.DateType()),
    T.StructField("WAVE_STATE", T.StringType()),
    T.StructField("CREATED_AT", T.TimestampNTZType()),
])

SCHEMAS = {
    "service_rows": SERVICE_ROWS_SCHEMA,
    "payer_states": PAYER_STATES_SCHEMA,
    "migration_waves": MIGRATION_WAVES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, declared: bool = False) -> DataFrame:
    """Read one table from ``folder``.

    With ``declared=True`` the table is read with its declared schema instead of the
    file footer, as ingest jobs do, so that a drifting source fails loudly.
    """
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def service_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "service_rows")


def payer_states(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payer_states")


def migration_waves(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "migration_waves")


def detail_before(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "detail_before")


def detail_after(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "detail_after")
