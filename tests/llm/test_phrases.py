"""Collocations against a count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from payrecon.llm import phrases
from payrecon.llm.phrases import collocations


def expected(rows, places, least):
    """Count every phrase of one to four words, score all candidates, drop the contained ones."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = (text or "").encode().lower().decode()
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        n, ranked = sum(c for p, c in f.items() if len(p) == 1), []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        for p, a in candidates.items():
            if p not in dropped:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:places], 1):
            out.add((lang, rank, p.decode(), -a, left, right, n, -score))
    return out


@pytest.mark.parametrize(("places", "at_once"), [(5, 200_000), (40, 200_000), (40, 640), (10_000, 200_000)])
def test_collocations_equal_a_full_count(spark, monkeypatch, places, at_once):
    monkeypatch.setattr(phrases, "OPENED_AT_ONCE", at_once)
    draw = random.Random(1)
    fixed = ["New York City hall", "of  the\tday", "a b a b a", "É é x", "in spite of it"]  # made-up phrases that recur

    def text():
        return "".join(draw.choice([*fixed, "a", "the", "b", "day", "York", "of", "Café", "é"]) + draw.choice([" ", " ", " ", ", ", "\n", "  ", ": "]) for _ in range(60))

    rows = [(text(), draw.choice(["en", "en", "fr", None])) for _ in range(120)] + [(None, "en"), ("", "de"), (" \n", "xx")]
    docs = spark.createDataFrame([(t, lang, 1, "p") for t, lang in rows], "text string, lang string, n long, phrase string")
    assert {tuple(r) for r in collocations(docs, places=places, least=4).collect()} == expected(rows, places, 4)


def test_no_texts_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
