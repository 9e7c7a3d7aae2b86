"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from payrecon.llm.spelling import RUN, SortedList, spelling_variants


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_sorted_list_finds_all_pairs_at_one_edit():
    draw = random.Random(1)
    words = sorted({"".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(400)})
    found = SortedList(words, np.zeros(len(words), np.int64)).one_edit_apart(np.arange(len(words)))
    assert sorted(map(tuple, found.tolist())) == [(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_edit(a, b)]


def test_variants_equal_those_of_all_pairs(documents):
    draw = random.Random(3)
    # Made-up words of few letters, so that many lie at one edit, some of them long.
    words = ["".join(draw.choices("abÀ", k=draw.choice([4, 5, 6, 7, 8, 9, 13]))) for _ in range(500)] + ["ab" * 40, "ab" * 40 + "a", "x" * 70_000, "x" * 70_001]
    bag = [w for w in words for _ in range(draw.choice([1, 3, 6, 12, 30]))] + words[-4:] * 3
    draw.shuffle(bag)
    texts = [" ".join(bag[i:i + 50]).replace("a", "A", 3) for i in range(0, len(bag), 50)]
    counts = {w: n for w, n in Counter(bag).items() if n >= 3 and len(w) >= 5}
    rows = [*enumerate(texts), (None, ""), (7, None), (8, "12 -- . ×3")]
    found = {tuple(r) for r in spelling_variants(documents(rows)).collect()}
    assert found == expected(counts) and any(r[1] and r[2] != r[1] for r in found)
    assert spelling_variants(documents([])).count() == 0 and RUN.startswith("[A-Z")
