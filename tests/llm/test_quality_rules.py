"""Text statistics against a plain count, and learned rules on held-out rows."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from payrecon.llm.quality_rules import Condition, judge_documents, kept_by, learn_rules, text_statistics

# Made-up texts: odd spacing, repeated lines and passages, symbols, characters of several bytes.
TEXTS = [None, "", "  \n\t", "one", "a b c d e f a b c d e", "x x x x x x x", "line one\nline one\n\nline one \nend", "É#é $5 *\v<b>|ü\x0cé",
         "a b c d", "tail word\n", "a b c d e\na b c d e\n", "😀 😀 😀 😀 😀 😀", "#" * 5000, ("long text with words " * 400).strip()]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    uses = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if uses[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_plain_counts(documents):
    draw = random.Random(2)
    texts = TEXTS + ["".join(draw.choices(["a", "b", " ", "\n", "é", "#", "\t"], k=draw.randint(1, 400))) for _ in range(200)]
    rows = text_statistics(documents(list(enumerate(texts)) + [(None, "no id")])).collect()
    found = {r["doc_id"]: tuple(r)[1:6] for r in rows}
    assert len(rows) == len(texts) + 1 and found[None] == (2, 4, 0, 0, 0)
    assert {i: found[i] for i in range(len(texts))} == {i: plain_counts(t) for i, t in enumerate(texts)}
    assert text_statistics(documents([])).count() == 0


def test_rules_find_a_planted_conjunction():
    draw = np.random.default_rng(1)
    values = {"capitals": draw.random(3000), "digits": draw.random(3000), "word_length": draw.random(3000) * 9}
    bad = (values["capitals"] > 0.7) & (values["digits"] <= 0.4) | (values["word_length"] > 8.5)
    rules = learn_rules({k: v[:2000] for k, v in values.items()}, bad[:2000])
    caught = np.zeros(1000, bool)
    for rule in rules:
        caught |= np.logical_and.reduce([c.holds({k: v[2000:] for k, v in values.items()}) for c in rule])
    assert (caught == bad[2000:]).mean() > 0.97
    assert learn_rules(values, np.zeros(3000, bool)) == [] == learn_rules(values, np.ones(3000, bool))


def test_the_expression_rejects_what_a_rule_catches(spark):
    rules = [[Condition("capitals", True, 0.5), Condition("n_words", False, 20.0)]]
    rows = spark.createDataFrame([(10, 10, 9), (30, 10, 9), (10, 10, 1), (0, 0, 0)], "n_words long, word_chars long, n_capitals long")
    assert [r[0] for r in rows.select(kept_by(rules)).collect()] == [False, True, True, True]
    assert str(rules[0][0]) == "capitals > 0.5"


def test_verdicts_of_unseen_documents(spark, documents):
    """Shouted texts are labelled as bad: the rules also catch those without a label."""
    draw = random.Random(4)

    def text(shout):
        words = " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(40))
        return words.upper() if shout else words

    rows = [(i, text(i % 5 == 0)) for i in range(300)] + [(900, None), (901, "too short"), (902, "a b c d e " * 10)]
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(200)] + [(None, 0), (5, None)], "doc_id long, quality int")
    judged = {r["doc_id"]: r for r in judge_documents(documents(rows), labels).collect()}
    assert all(judged[i]["kept"] == (i % 5 != 0) and not judged[i]["base_failed"] for i in range(300))
    assert all(judged[i]["base_failed"] and not judged[i]["kept"] for i in (900, 901, 902))
    unlabelled = judge_documents(documents(rows), labels.where(F.lit(False)))
    assert unlabelled.where("not base_failed and not kept").count() == 0
    assert judge_documents(documents([]), labels).count() == 0
