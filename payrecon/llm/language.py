"""Language identification in two steps: the family first, then the language within it.

Texts are described by the frequencies of their letter pairs and triples, hashed to a
fixed number of features. One linear support vector machine per family tells it from the
others. Within a family, one machine for each pair of languages votes, so close
languages are told apart by what differs between just those two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.llm.words import EDGE, LETTER, batches_of_texts, character_classes
from payrecon.llm.workers import frugal, ship_package
from payrecon.sources.tables import read_table

UNDETERMINED = "und"
N_FEATURES = 1 << 13

# Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "finnic": ["et", "fi"], "baltic": ["lt", "lv"], "turkic": ["az", "kk", "ky", "tr", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def letter_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter pairs and triples of all texts, the text of each, and the texts' letter counts.

    Case is folded and everything between two words counts as one space.
    """
    joined = " \ud800 ".join(t.lower() for t in texts) + " \ud800"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = character_classes()[points]
    text = np.cumsum(kind == EDGE) - (kind == EDGE)
    letter = kind == LETTER
    keep = letter | np.r_[True, letter[:-1]] & (kind != EDGE)
    code, text = np.where(letter, points, 32)[keep], text[keep]
    letters = np.bincount(text, code != 32, len(texts)).astype(np.int64)
    code = (code * np.uint32(0x9E3779B1)) ^ (code >> np.uint32(7))
    pairs = code[:-1] * np.uint32(0x85EBCA6B) + code[1:]
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + code[2:]
    shift = np.uint32(32 - N_FEATURES.bit_length() + 1)
    mix = np.uint32(0x27D4EB2F)
    hashed = np.r_[(pairs * mix) >> shift, (triples * mix) >> shift]
    same = np.r_[text[:-1] == text[1:], text[:-2] == text[2:]]
    return hashed[same], np.r_[text[:-1], text[:-2]][same], letters


def linear_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 12) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss) by dual coordinate descent.

    ``y`` holds 1 and -1. Both sides weigh the same in total, whatever their numbers.
    """
    share = np.where(y > 0, np.mean(y > 0), np.mean(y < 0)) * 2
    slack = share / (2 * cost)
    norm, alpha, w = np.einsum("ij,ij->i", x, x) + slack, np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            step = max(alpha[i] - (y[i] * (x[i] @ w) - 1 + slack[i] * alpha[i]) / norm[i], 0.0) - alpha[i]
            if step:
                alpha[i] += step
                w += step * y[i] * x[i]
    return w


@dataclass
class LanguageModel:
    """Weights per feature: a column for each family, then one for each pair of languages of a family."""

    families: list[str]
    languages: dict[str, list[str]]
    weights: np.ndarray
    scale: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], labels: list[str]) -> LanguageModel:
        feature, text, letters = letter_features(texts)
        counts = np.bincount(text * N_FEATURES + feature, minlength=len(texts) * N_FEATURES).reshape(len(texts), -1).astype(np.float32)
        x = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        scale = 1 / np.sqrt(x.mean(axis=0) + 1e-5)
        x = np.c_[x * scale, np.full(len(x), 0.3, np.float32)]
        known = np.array(labels)
        family = np.array([family_of(v) for v in labels])
        families = sorted(set(family))
        languages = {f: sorted(set(known[family == f])) for f in families}
        columns = [linear_svm(x, np.where(family == f, 1, -1)) if len(families) > 1 else np.zeros(x.shape[1]) for f in families]
        for f in families:
            for a, b in combinations(languages[f], 2):
                own = (known == a) | (known == b)
                columns.append(linear_svm(x[own], np.where(known[own] == a, 1, -1)))
        w = np.stack(columns, axis=1)
        return cls(families, languages, (w[:-1] * scale[:, None]).astype(np.float32), scale, w[-1] * 0.3)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each whole text. A model without languages knows none."""
        if not self.families:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        feature, text, letters = letter_features(texts)
        counts = np.bincount(text * N_FEATURES + feature, minlength=len(texts) * N_FEATURES).reshape(len(texts), -1)
        margins = counts @ self.weights / np.maximum(counts.sum(axis=1), 1)[:, None] + self.bias
        sure = 1 / (1 + np.exp(-4 * margins))
        labels, scores, column = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), len(self.families)
        best = margins[:, :column].argmax(axis=1)
        for i, f in enumerate(self.families):
            own = np.flatnonzero((best == i) & (letters > 0))
            members = self.languages[f]
            votes, trust = np.zeros((len(own), len(members))), np.full((len(own), len(members)), 1.0)
            for a, b in combinations(range(len(members)), 2):
                p = sure[own, column]
                votes[:, a] += (p > 0.5) + p / 100
                votes[:, b] += (p <= 0.5) + (1 - p) / 100
                trust[:, a], trust[:, b] = np.minimum(trust[:, a], p), np.minimum(trust[:, b], 1 - p)
                column += 1
            won = votes.argmax(axis=1)
            labels[own] = np.array(members, object)[won]
            family_trust = sure[own, i] if len(self.families) > 1 else 1.0
            scores[own] = trust[np.arange(len(own)), won] * family_trust
        return labels.tolist(), scores


def held_out(id_col: str) -> F.Column:
    """A fifth of the documents by a checksum of their id; they are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_language_model(docs: DataFrame, texts_per_language: int = 400, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> LanguageModel:
    """Learn from about ``texts_per_language`` labelled texts of each language.

    The sample is spread over the whole table by a hash of the id, and is all that reaches
    the driver. Rows without text or label, and held-out ones, take no part. If no row is
    left, the model knows no language and every text is ``und``.
    """
    labelled = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), docs[lang_col].alias("lang")) \
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out("id"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return LanguageModel([], {}, np.empty((N_FEATURES, 0)), np.ones(N_FEATURES), np.empty(0))
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, texts_per_language / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    sample = drawn.select("id", "text", "lang").limit(2 * texts_per_language * len(sizes)).collect()
    if len({r["lang"] for r in sample}) < len(sizes):  # tiny tables: a rare language may have been missed
        sample += labelled.dropDuplicates(["lang"]).collect()
    sample.sort(key=lambda r: (r["id"] is None, r["id"], r["text"]))
    return LanguageModel.fit([r["text"] for r in sample], [r["lang"] for r in sample])


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), from the whole text alone.

    A text that is null or has no letter gets ``und`` and 0. Other columns, rows and repeats
    stay as they are; columns already named so are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: features x machines

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in batches_of_texts(batches, text_col, 1 << 19, max_texts=200):
            labels, scores = shared.value.predict(texts)
            yield pa.record_batch([*batch.columns, pa.array(labels, pa.string()), pa.array(scores)], [*batch.schema.names, "lang_pred", "lang_score"])

    kept = docs.drop("lang_pred", "lang_score")
    return kept.mapInArrow(frugal(run), T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether the document was held out of the learning."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs)
    return (predict_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))
