"""From raw documents to packed training sequences, in four stages.

Each stage is a function of (spark, docs, sf_dir). Its result is written as Parquet and read
back as the next stage's documents, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.config import new_work_dir
from payrecon.llm.language import UNDETERMINED, fit_language_model, predict_language
from payrecon.llm.near_dups import near_duplicate_groups
from payrecon.llm.packing import pack_documents
from payrecon.llm.repeats import remove_repeats
from payrecon.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: tuple[str, ...] = (), least_score: float = 0.0) -> DataFrame:
    """Drop documents without any letter or text: they are in no language. A missing ``lang`` is filled in.

    With ``languages``, documents in others go too, as do those whose score is below ``least_score``.
    Where no document has a ``lang`` to learn from, all with a letter stay.
    """
    model = fit_language_model(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = predict_language(docs, model).where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= least_score))
    if languages:
        judged = judged.where(F.col("lang_pred").isin(*languages))
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; of rows with the same id and text, one."""
    return near_duplicate_groups(docs).where("is_first").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too. Documents with nothing left go.

    A cut may fall within a character. The bytes that are left of it go too; everything else stays.
    """
    cut = remove_repeats(docs, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    left = cut.where("n_removed < n_bytes or n_bytes = 0").withColumn("text", text)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2048 tokens: one row per piece, with its ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeats", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
