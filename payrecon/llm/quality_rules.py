"""Quality rules learned from labelled documents, as an ordered list of readable conditions.

Sequential covering: a rule is a conjunction of thresholds on text statistics. It is grown
on two thirds of the labelled rows until it catches only bad documents, then pruned on the rest
while that makes it more precise. The rows it catches are set aside, and the next rule is
learned from what is left. The list becomes one Spark CASE expression: the first rule that
holds rejects a document, and a document that meets no rule is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.config import checkpoint_root
from payrecon.llm.byte_words import byte_table, hash_between, hash_sums, runs, slices, text_bytes, totals, window_hashes
from payrecon.llm.workers import reuse_freed_memory, ship_package
from payrecon.sources.tables import read_table

WINDOW = 5  # words
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_digits")
# What the rules may test: counts of a text, or one count divided by another.
FEATURES = {
    "n_words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "digits": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}
LABELLED_ROWS = 20_000  # about as many labelled rows are fetched to learn from

_SPACE, _SYMBOL = byte_table(b" \t\n\v\f\r"), byte_table(b"#*$%&|<>")
_CAPITAL, _DIGIT = byte_table(bytes(range(65, 91))), byte_table(b"0123456789")
_MARK = byte_table(b"!?;:=_~^@+/\\[]{}")


def count_features(texts: pa.Array) -> list[np.ndarray]:
    """The ``COUNTS`` of every text, as arrays."""
    data, bounds = text_bytes(texts)
    inside = ~_SPACE[data]
    first, end, sums = *runs(inside, bounds), hash_sums(data)
    word_bounds = np.searchsorted(first, bounds)
    owner = np.repeat(np.arange(len(texts)), np.diff(word_bounds))

    at, window = window_hashes(hash_between(sums, first, end), owner, WINDOW)
    _, which, uses = np.unique(_own(window, owner[at]), return_inverse=True, return_counts=True)
    covered = np.zeros(len(first) + 1, np.int64)
    again = at[uses[which] > 1]
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW, -1)
    repeated = np.cumsum(covered[:-1]) > 0

    line_first, line_end = runs(data != 10, bounds)
    words_in_line = np.searchsorted(first, line_end) - np.searchsorted(first, line_first)
    line_first, line_end = line_first[words_in_line > 0], line_end[words_in_line > 0]
    line_owner = np.searchsorted(bounds, line_first, "right") - 1
    _, kept = np.unique(_own(hash_between(sums, line_first, line_end), line_owner), return_index=True)
    lines = np.bincount(line_owner, minlength=len(texts))

    return [np.diff(word_bounds), totals(inside & ((data & 0xC0) != 0x80), bounds), totals(_SYMBOL[data], bounds),
            lines - np.bincount(line_owner[kept], minlength=len(texts)), totals(repeated, word_bounds), lines,
            totals(_CAPITAL[data], bounds), totals(_MARK[data], bounds), totals(_DIGIT[data], bounds)]


def _own(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts."""
    with np.errstate(over="ignore"):
        mixed = (hashes ^ (hashes >> np.uint64(32))) + (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``COUNTS`` of every whole text; all are 0 for a null or empty text.

    Rows with null or repeated ids stay as they are. Other columns are left out.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for part in slices(batches, "_text", 1 << 19):
            counts = [pa.array(c, pa.int64()) for c in count_features(part.column("_text"))]
            yield pa.record_batch([part.column("_id"), *counts], ["_id", *COUNTS])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text"))
            .mapInArrow(run, f"_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS)).withColumnRenamed("_id", id_col))


def feature(name: str) -> Column:
    """A feature from the ``COUNTS`` columns; 0 where it would be divided by 0."""
    count, by = FEATURES[name]
    return F.coalesce(F.try_divide(count, by), F.lit(0.0)) if by else F.col(count).cast("double")


class Condition(NamedTuple):
    """``feature <= threshold``, or ``>`` if ``above``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.feature] > self.threshold) == self.above

    def column(self) -> Column:
        value = feature(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = list[Condition]


def caught(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    size = len(next(iter(values.values())))
    return reduce(np.logical_and, (c.holds(values) for c in rule), np.ones(size, bool))


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the highest information gain for the bad rows that it keeps."""
    n_bad, before = bad.sum(), np.log2(bad.mean())
    best = (1e-9, None)
    for name, value in values.items():
        order = np.argsort(value, kind="stable")
        ranked, hits = value[order], np.cumsum(bad[order])
        cut = np.flatnonzero(ranked[1:] > ranked[:-1])  # between different values only
        for above in (False, True):
            size = len(bad) - cut - 1 if above else cut + 1
            found = n_bad - hits[cut] if above else hits[cut]
            gain = np.where(found > 0, found * (np.log2(np.maximum(found, 1) / size) - before), 0)
            if len(cut) and gain.max() > best[0]:
                i = cut[gain.argmax()]
                best = (float(gain.max()), Condition(name, above, float((ranked[i] + ranked[i + 1]) / 2)))
    return best


def grow(values: dict[str, np.ndarray], bad: np.ndarray, longest: int = 5) -> Rule:
    """Add the best condition until only bad rows are caught or nothing helps."""
    rule: Rule = []
    while len(rule) < longest and bad.any() and not bad.all():
        _, condition = _best_condition(values, bad)
        if condition is None:
            break
        rule.append(condition)
        inside = condition.holds(values)
        values, bad = {k: v[inside] for k, v in values.items()}, bad[inside]
    return rule


def worth(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> float:
    """How much more often a rule is right than wrong, from -1 to 1, smoothed for few rows."""
    inside = caught(rule, values)
    return (2 * bad[inside].sum() - inside.sum()) / (inside.sum() + 1)


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most: int = 20) -> list[Rule]:
    """Ordered rules that catch bad rows; each is right for ``precision`` of the rows it was pruned on.

    Without bad rows, or without good ones, there are none.
    """
    rules: list[Rule] = []
    held_back = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while len(rules) < most and (bad & left & ~held_back).any() and (~bad & left).any():
        parts = [({k: v[p] for k, v in values.items()}, bad[p]) for p in (left & ~held_back, left & held_back)]
        rule = grow(*parts[0])
        if not rule:
            break
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: worth(r, *parts[1]))
        inside = caught(rule, values) & left
        tested = inside & held_back
        if not tested.any() or bad[tested].mean() < precision or bad[inside].mean() < precision:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def kept_by(rules: list[Rule]) -> Column:
    """The decision list as one ordered Spark expression over the ``COUNTS`` columns: false where a rule rejects."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(reduce(lambda a, b: a & b, (c.column() for c in rule)), False)
    return verdict.otherwise(True)


def fit_rules(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
              rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learn rules from the statistics of labelled documents (1: good, 0: bad).

    About ``rows`` labelled documents are fetched, drawn by a hash of their id. Labels that are
    null or have no document are left out.
    """
    known = labels.select(F.col(id_col).alias("_id"), (F.col(label_col) == 0).alias("_bad")).dropna()
    share = min(1.0, rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    # In an order that does not depend on how the rows were dealt to tasks.
    table = (statistics.join(drawn, statistics[id_col] == drawn["_id"]).select("_id", "_bad", *(feature(k).alias(k) for k in FEATURES))
             .orderBy(F.xxhash64("_id"), "_bad", *FEATURES).toArrow())
    return learn_rules({k: table[k].to_numpy() for k in FEATURES}, table["_bad"].to_numpy().astype(bool))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ten words, and those with over a fifth of
    their words in repeated passages; they are never kept. The learned rules decide on the rest.
    """
    checkpoint_root(docs.sparkSession)
    statistics = text_statistics(docs).checkpoint()
    rules = fit_rules(statistics, labels)
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return statistics.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & kept_by(rules))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts for all documents, from rules learned on the labelled ones."""
    judged = judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
