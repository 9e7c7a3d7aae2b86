"""The wave catalogue: listing, text export, per-wave progress and waves missing from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.config import new_work_dir
from payrecon.functions.text import python_tuple_literal
from payrecon.operators.numbering import number_rows
from payrecon.sources import tables
from payrecon.sources.bundles import write_ordered_text

CANCELLED = "storno"


def catalog(waves: DataFrame) -> DataFrame:
    """Every wave with its description, by id ascending (nulls last), repeats kept."""
    return waves.select("ID", "DESCRIPTION").orderBy(F.col("ID").asc_nulls_last())


def catalog_lines(waves: DataFrame) -> DataFrame:
    """One numbered line per wave: ``(ID, DESCRIPTION)`` rendered as a Python tuple literal."""
    lines = waves.select("ID", "DESCRIPTION",
                         python_tuple_literal((F.col("ID"), "int"), (F.col("DESCRIPTION"), "str")).alias("line"))
    numbered = number_rows(lines, [F.col("ID").asc_nulls_last(), F.col("DESCRIPTION").asc_nulls_last()], "line_no")
    return numbered.select("line_no", "line")


def wave_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog(tables.migration_waves(spark, folder))


def export_wave_list(waves: DataFrame, path: str) -> DataFrame:
    """Write the numbered lines to ``path`` as UTF-8 text, replacing any previous export."""
    lines = catalog_lines(waves)
    write_ordered_text(lines, path)
    return lines


def wave_list_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    target = path or new_work_dir(spark, "wave_list") + "/waves.txt"
    return export_wave_list(tables.migration_waves(spark, folder), target)


def progress(waves: DataFrame, services: DataFrame, payer_states: DataFrame) -> DataFrame:
    """Per catalogued wave: distinct payers reported, distinct payers cancelled, latest report time."""
    catalogue = (waves.where(F.col("ID").isNotNull())
                 .groupBy("ID").agg(F.min(F.struct("DESCRIPTION", "WAVE_STATE")).alias("w"))
                 .select("ID", "w.DESCRIPTION", "w.WAVE_STATE"))
    reported = (services.groupBy("WAVE_ID")
                .agg(F.count_distinct("PLATCE_ID").alias("payers"), F.max("REPORT_DATE").alias("latest_report")))
    cancelled = (payer_states.where(F.col("STAV") == F.lit(CANCELLED))
                 .groupBy("WAVE_ID").agg(F.count_distinct("ID_PLATCE").alias("cancelled")))
    out = (catalogue.join(reported, catalogue["ID"] == reported["WAVE_ID"], "left").drop("WAVE_ID")
           .join(cancelled, catalogue["ID"] == cancelled["WAVE_ID"], "left").drop("WAVE_ID"))
    return out.select("ID", "DESCRIPTION", "WAVE_STATE",
                      F.coalesce("payers", F.lit(0)).cast("bigint").alias("payers"),
                      F.coalesce("cancelled", F.lit(0)).cast("bigint").alias("cancelled"),
                      "latest_report")


def wave_migration_progress(spark: SparkSession, folder: str) -> DataFrame:
    return progress(tables.migration_waves(spark, folder), tables.service_rows(spark, folder),
                    tables.payer_states(spark, folder))


def orphans(waves: DataFrame, services: DataFrame, payer_states: DataFrame) -> DataFrame:
    """Wave ids used by service or status rows that the catalogue lacks, with row and payer counts."""
    known = waves.where(F.col("ID").isNotNull()).select(F.col("ID").alias("WAVE_ID")).distinct()

    def side(df: DataFrame, payer: str, source: str) -> DataFrame:
        used = df.where(F.col("WAVE_ID").isNotNull()).join(known, "WAVE_ID", "left_anti")
        return used.groupBy("WAVE_ID").agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_distinct(payer).alias("payers")) \
            .select(F.lit(source).alias("source"), "WAVE_ID", "rows", "payers")

    return side(services, "PLATCE_ID", "service_rows").unionByName(side(payer_states, "ID_PLATCE", "payer_states"))


def orphan_wave_rows(spark: SparkSession, folder: str) -> DataFrame:
    return orphans(tables.migration_waves(spark, folder), tables.service_rows(spark, folder),
                   tables.payer_states(spark, folder))


WAVE_CATALOG_SQL = "SELECT ID, DESCRIPTION FROM migration_waves ORDER BY ID NULLS LAST"

WAVE_LIST_EXPORT_SQL = r"""
WITH esc AS (
  SELECT ID, DESCRIPTION,
         replace(replace(replace(replace(DESCRIPTION, '\', '\\'), chr(10), '\n'), chr(9), '\t'), chr(13), '\r') AS e
  FROM migration_waves)
SELECT row_number() OVER (ORDER BY ID NULLS LAST, DESCRIPTION NULLS LAST) AS line_no,
       '(' || coalesce(CAST(ID AS VARCHAR), 'None') || ', ' ||
       CASE WHEN DESCRIPTION IS NULL THEN 'None'
            WHEN contains(DESCRIPTION, '''') AND NOT contains(DESCRIPTION, '"') THEN '"' || e || '"'
            ELSE '''' || replace(e, '''', '\''') || '''' END || ')' AS line
FROM esc
"""

WAVE_MIGRATION_PROGRESS_SQL = """
WITH cat AS (SELECT ID, min(DESCRIPTION) AS DESCRIPTION FROM migration_waves WHERE ID IS NOT NULL GROUP BY ID),
rep AS (SELECT WAVE_ID, count(DISTINCT PLATCE_ID) AS payers, max(REPORT_DATE) AS latest_report
        FROM service_rows GROUP BY WAVE_ID),
can AS (SELECT WAVE_ID, count(DISTINCT ID_PLATCE) AS cancelled FROM payer_states WHERE STAV = 'storno' GROUP BY WAVE_ID)
SELECT c.ID, c.DESCRIPTION,
       (SELECT min(WAVE_STATE) FROM migration_waves m WHERE m.ID = c.ID AND m.DESCRIPTION IS NOT DISTINCT FROM c.DESCRIPTION) AS WAVE_STATE,
       coalesce(r.payers, 0) AS payers, coalesce(k.cancelled, 0) AS cancelled, r.latest_report
FROM cat c LEFT JOIN rep r ON r.WAVE_ID = c.ID LEFT JOIN can k ON k.WAVE_ID = c.ID
"""

ORPHAN_WAVE_ROWS_SQL = """
SELECT 'service_rows' AS source, WAVE_ID, count(*) AS rows, count(DISTINCT PLATCE_ID) AS payers
FROM service_rows WHERE WAVE_ID IS NOT NULL AND WAVE_ID NOT IN (SELECT ID FROM migration_waves WHERE ID IS NOT NULL)
GROUP BY WAVE_ID
UNION ALL
SELECT 'payer_states', WAVE_ID, count(*), count(DISTINCT ID_PLATCE)
FROM payer_states WHERE WAVE_ID IS NOT NULL AND WAVE_ID NOT IN (SELECT ID FROM migration_waves WHERE ID IS NOT NULL)
GROUP BY WAVE_ID
"""
