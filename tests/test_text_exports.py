"""Tuple-literal rendering of the wave list and its ordered text export."""

import os

from pyspark.sql import functions as F

from payrecon.functions.text import python_tuple_literal
from payrecon.plans import waves


def test_tuple_literals_match_python(spark):
    descriptions = [None, "it's", "plain", 'say "hi"', "both ' and \"", "line\nbreak\ttab\\", "Liberec – byt", ""]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(descriptions)], "ID long, DESCRIPTION string")
    rendered = df.select("ID", "DESCRIPTION",
                         python_tuple_literal((F.col("ID"), "int"), (F.col("DESCRIPTION"), "str")).alias("line"))
    for row in rendered.collect():
        assert row["line"] == f"{(row['ID'], row['DESCRIPTION'])}"


def test_wave_list_is_written_in_order(spark, small, tmp_path):
    target = str(tmp_path / "waves.txt")
    lines = waves.export_wave_list(spark.read.parquet(f"{small}/migration_waves.parquet"), target)
    expected = [r["line"] for r in lines.orderBy("line_no").collect()]
    parts = sorted(p for p in os.listdir(target) if p.startswith("part-"))
    written = []
    for p in parts:
        with open(os.path.join(target, p), encoding="utf-8") as fh:
            written.extend(fh.read().splitlines())
    # A description may hold an escaped newline only, never a raw one, so lines map one to one.
    assert written == expected
    ids = [r["ID"] for r in waves.wave_catalog(spark, small).collect()]
    assert ids == sorted(ids, key=lambda v: (v is None, v))
