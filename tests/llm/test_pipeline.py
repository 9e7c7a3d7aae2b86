"""The stages of the corpus pipeline on small made-up documents."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from payrecon.llm.workers import frugal

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijäß", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture
def docs(spark):
    return lambda rows: spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], SCHEMA)


def test_documents_without_letters_go(spark, docs):
    table = docs([(i, words(i, 20), "en") for i in range(30)] + [(40, "12 !", "en"), (41, None, None), (42, words(42, 9), None)])
    kept = pipeline.keep_known_languages(spark, table, "")
    assert {r["doc_id"] for r in kept.collect()} == {*range(30), 42} and kept.where("lang is null").count() == 0
    unlabelled = table.withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in pipeline.keep_known_languages(spark, unlabelled, "").collect()} == {*range(30), 42}
    assert pipeline.keep_known_languages(spark, table, "", ("de",)).count() == 0


def test_one_of_each_group_stays_and_no_other_text_goes(spark, docs):
    table = docs([(1, words(1, 40), "en"), (2, words(1, 40), "en"), (1, words(1, 40), "en"), (5, words(5, 40), "en"), (5, words(6, 40), "en")])
    kept = pipeline.keep_one_of_each_group(spark, table, "")
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted([(1, words(1, 40)), (5, words(5, 40)), (5, words(6, 40))])


def test_cuts_leave_whole_characters_and_nothing_else_changes(spark, docs):
    passage = "é" * 60
    table = docs([(1, passage, "en"), (2, "a�b " + "x" + passage + " end�", "en"), (3, passage, "en"), (4, "", "en")])
    kept = {r["doc_id"]: (r["text"], r["n_chars"]) for r in pipeline.cut_repeats(spark, table, "").collect()}
    assert kept == {1: (passage, 60), 2: ("a�b x end�", 10), 4: ("", 0)}


def test_cutting_repeats_needs_one_python_worker_for_each_task(spark, docs):
    # A Python function on the result of another holds a second worker, which stays with the executor afterwards.
    cut = pipeline.cut_repeats(spark, docs([(1, words(1, 40), "en")]), "")
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "EvalPython" not in plan


def test_all_stages_together(spark, docs, tmp_path):
    docs([(i, words(i // 2, 60), "en") for i in range(40)]).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == set(range(0, 40, 2))
    docs([]).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert pipeline.run(spark, f"{tmp_path}/empty").count() == 0


def test_a_waiting_worker_keeps_no_memory_of_its_last_task():
    def resident_mb():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * 4096 >> 20

    def work(batches):
        for batch in batches:
            held = [bytes(2000) for _ in range(100_000)]
            last = held.pop()
            del held
            yield batch.slice(0, 1)
        kept.append(last)  # above the freed memory, which the C library then keeps

    kept = []
    before = resident_mb()
    assert len(list(work([pa.array([1])]))) == 1
    assert resident_mb() - before > 100
    assert len(list(frugal(work)([pa.array([1])]))) == 1
    assert resident_mb() - before < 50
