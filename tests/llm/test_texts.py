"""Duplicates, repeats, languages, fingerprints, pages and search on small invented rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrecon.llm.fingerprints import SHINGLE, containment, fingerprint_documents, likeness, merge, sketch
from payrecon.llm.language import fit_language_model, held_out, predict_language
from payrecon.llm.main_text import extract_main_text, fit_block_model, page_blocks
from payrecon.llm.near_dups import bag_minhash, near_duplicate_groups, spread
from payrecon.llm.repeats import remove_repeats
from payrecon.llm.top_k import arrange, search_blocks, top_k


def sentences(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n))


def without_repeats(rows):
    """Brute force: every 50-byte string that an earlier document has."""
    first, out = {}, []
    keyed = [(2 ** 63 - 1 if i is None else i, (t or "").encode()) for i, t in rows]
    for i, t in sorted(keyed):
        for a in range(len(t) - 49):
            first.setdefault(t[a:a + 50], i)
    for i, t in keyed:
        gone = np.zeros(len(t), bool)
        for a in range(len(t) - 49):
            gone[a:a + 50] |= first[t[a:a + 50]] < i
        out.append(np.frombuffer(t, np.uint8)[~gone].tobytes())
    return out


@pytest.mark.parametrize("options", [{}, {"chunk_bytes": 500}, {"chunk_bytes": 500, "common": 1}])
def test_repeats_are_those_of_brute_force(documents, options):
    passage = sentences(1, 40)
    rows = [(i, sentences(10 + i, 30) + passage[i:150 + 2 * i] + sentences(50 + i, 5)) for i in range(30)]
    rows += [(40, None), (41, ""), (42, passage), (42, passage), (None, passage), (43, "é" * 120), (44, "aé" * 60), (45, "é" * 60)]
    found = remove_repeats(documents(rows), **options).select("doc_id", "kept", "id").collect()
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(((r["doc_id"], bytes(r["kept"])) for r in found), key=key) == sorted(zip([i for i, _ in rows], without_repeats(rows), strict=True), key=key)
    assert remove_repeats(documents([])).count() == 0


def test_signatures_estimate_weighted_similarity():
    draw, errors = random.Random(3), []
    for n in range(100):
        a = [draw.randrange(60) for _ in range(80)]
        b = a[:draw.randint(20, 80)] + [draw.randrange(60, 140) for _ in range(20)]
        bags = Counter(a), Counter(b)
        hashes = np.array([x + 1000 * n for bag in bags for x in bag], np.uint64)
        signature = bag_minhash(spread(hashes, 9), np.repeat([0, 1], [len(x) for x in bags]), np.array([c for bag in bags for c in bag.values()]), 2, 125)
        errors.append((signature[0] == signature[1]).mean() - sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values()))
    assert abs(np.mean(errors)) < 0.02


def test_near_copies_share_a_class_and_others_stay_apart(documents):
    base = sentences(5, 300).split()
    near = base.copy()
    near[100] = "changed"
    rows = [(7, " ".join(base)), (3, " ".join(near)), (9, " ".join(base).upper() + "!"), (4, sentences(6, 300)), (5, None), (6, ""), (8, "two words"),
            (12, "Two words."), (None, "no id"), (7, " ".join(base))]
    found = {(r["doc_id"], r["class_id"], r["is_first"]) for r in near_duplicate_groups(documents(rows)).collect()}
    assert found == {(7, 3, False), (3, 3, True), (9, 3, False), (4, 4, True), (5, 5, True), (6, 6, True), (8, 8, True), (12, 8, False), (None, None, True)}


def test_rows_that_share_an_id_are_judged_by_their_own_text(documents):
    rows = [(1, sentences(1, 50)), (2, sentences(1, 50)), (2, sentences(2, 50)), (3, sentences(2, 50))]
    found = [(r["doc_id"], r["text"] == rows[0][1], r["class_id"], r["is_first"]) for r in near_duplicate_groups(documents(rows)).collect()]
    assert sorted(found) == [(1, True, 1, True), (2, False, 2, True), (2, True, 1, False), (3, False, 2, False)]
    assert near_duplicate_groups(documents([])).count() == 0


def test_languages_of_held_out_texts(spark):
    # Invented sentences from typical words of each language.
    vocabulary = {"en": "the of and with this from that which would", "de": "der die und nicht mit auch einer werden über", "fr": "le les des une dans avec pour que était",
                  "es": "el los una con para que más está como"}
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(vocabulary[lang].split(), k=30)), lang) for i in range(300) for lang in [list(vocabulary)[i % 4]]]
    schema = "doc_id long, text string, lang string, lang_pred int"
    docs = spark.createDataFrame([(*r, 1) for r in [*rows, (900, None, "en"), (901, "12 !!", "de"), (902, "the of", None)]], schema)
    learned, unseen = docs.where(~held_out("doc_id")), docs.where(held_out("doc_id") | (F.col("doc_id") >= 900))
    found = {r["doc_id"]: r for r in predict_language(unseen, fit_language_model(learned)).collect()}
    assert len(found) > 50 and all(found[i]["lang_pred"] == lang for i, _, lang in rows if i in found)
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und" and found[902]["lang_pred"] == "en"
    nothing = fit_language_model(docs.where("doc_id > 900 and lang is null"))
    assert {(r["lang_pred"], r["lang_score"]) for r in predict_language(docs, nothing).collect()} == {("und", 0.0)}


def test_fingerprints_estimate_the_exact_likeness(documents):
    def exact(a, b):
        a, b = ({t[i:i + SHINGLE] for i in range(max(1, len(t) - SHINGLE + 1))} for t in (a, b))
        return len(a & b) / len(a | b)

    errors = []
    for seed in range(60):
        text = sentences(seed, 20 if seed % 2 else 800)
        edited = text[:len(text) * (seed % 5 + 1) // 5] + sentences(99, 30)
        errors.append(likeness(sketch(text), sketch(edited)) - exact(text, edited))
    assert abs(np.mean(errors[::2])) < 0.01 and np.abs(errors[::2]).max() < 0.12  # long texts
    assert abs(np.mean(errors[1::2])) < 0.06
    long, part = sentences(1, 4000), sentences(1, 4000)[:3000]
    assert containment(sketch(part), sketch(long)) == 1 and likeness(sketch(part), sketch(long)) < 0.3
    assert merge(sketch(part), sketch(sentences(2, 50))).tolist() == sorted({*sketch(part).tolist(), *sketch(sentences(2, 50)).tolist()})


def test_equal_texts_alone_have_equal_fingerprints(documents):
    texts = ["", "a", "b", "some words", "some words", None, sentences(1, 300)]
    found = fingerprint_documents(documents(list(enumerate(texts)))).orderBy("doc_id")
    marks = [r["fingerprint"] for r in found.collect()]
    assert len(set(marks)) == 5 and marks[0] == marks[5] and marks[3] == marks[4]
    pairs = documents(list(enumerate(texts))).withColumn("other", F.lit("a"))
    near = {r["doc_id"]: r["near_a"] for r in fingerprint_documents(pairs, "text", {"a": "other"}).collect()}
    assert near == {i: float(t == "a") for i, t in enumerate(texts)}


LAYOUTS = [
    "<html><body><nav><a href=/>Home</a> <a href=/b>News</a></nav><article><h1>{0}</h1><p>{1}</p><ul><li>{2}</li><li>{3}</li></ul><table><tr><td>{4}</td><td>{5}</td></tr></table>"
    "<pre>{6}</pre></article><footer>(c) site</footer></body></html>",
    "<body><div class='menu'><ul><li><a href=/>Home</a></li><li><a href=/b>News</a></li></ul></div><div class='post-content'><h2>{0}</h2><p>{1}</p><ol><li>{2}</li><li>{3}</li></ol>"
    "<blockquote>{4}</blockquote><p>{5}</p><div class='advert'><p>Buy now! Buy now!</p></div><p>{6}</p></div><div class='sidebar'><h3>Related</h3><p>Other things</p></div>",
    "<body><header><h3>Site name</h3></header><main><p>{0}</p><p>{1}</p><table><tbody><tr><th>{2}</th><td>{3}</td></tr></tbody></table><dl><dt>{4}</dt><dd>{5}</dd></dl><p>{6}</p></main>"
    "<form><input><p>Subscribe to our letter</p></form><div id='comments'><p>First!</p></div></body>",
]


def test_main_text_keeps_lists_tables_and_code_of_any_layout(spark):
    """Made-up pages; the model learns from other ones, of which only some mark up their article."""
    def page(i):
        parts = [f"{sentences(10 * i + j, n).capitalize()}." for j, n in enumerate((4, 40, 6, 9, 3, 30, 25))]
        return LAYOUTS[i % 3].format(*parts), "\n".join(parts)

    pages = [page(i) for i in range(60)]
    table = spark.createDataFrame([(i, html, "old") for i, (html, _) in enumerate(pages)], "page_id long, html string, text string")
    model = fit_block_model(table.where("page_id < 30"))
    found = {r["page_id"]: r["text"] for r in extract_main_text(table.where("page_id >= 30"), model).collect()}
    assert found == {i: text for i, (_, text) in enumerate(pages) if i >= 30}


def test_main_text_without_marked_pages_to_learn_from(spark):
    page = "<body><ul class='menu'><li><a href=/>Home</a></li></ul><div class='content'><p>{}</p><p>{}</p></div><div class='footer'><p>Terms</p></div>"
    texts = [(f"{sentences(i, 40)}.", f"{sentences(i + 50, 30)}.") for i in range(5)]
    table = spark.createDataFrame([(i, page.format(*t)) for i, t in enumerate(texts)], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(table, fit_block_model(table)).collect()}
    assert found == {i: "\n".join(t) for i, t in enumerate(texts)}
    assert extract_main_text(table.limit(0), fit_block_model(table.limit(0))).count() == 0


def nearest(vectors, k):
    """Brute force: (query, rank, id, score) of every 50th vector."""
    scores = vectors @ vectors.T
    return {(q, rank + 1, int(i), int(scores[q, i])) for q in range(0, len(vectors), 50)
            for rank, i in enumerate([j for j in np.lexsort((np.arange(len(vectors)), -scores[q])) if j != q][:k])}


def test_top_k_is_exact_with_ties(spark, monkeypatch):
    monkeypatch.setattr("payrecon.llm.top_k.VECTORS_AT_ONCE", 150)
    monkeypatch.setattr("payrecon.llm.top_k.SAMPLE", 40)
    vectors = np.random.default_rng(1).integers(-3, 4, (400, 6))
    table = spark.createDataFrame([(i, v.tolist(), 1, 2) for i, v in enumerate(vectors)] + [(1000, None, 1, 2)], "vec_id long, vector array<long>, id int, v int")
    assert {tuple(r) for r in top_k(table, table.where(F.col("vec_id") % 50 == 0), 5).collect()} == nearest(vectors, 5)
    assert top_k(table.limit(0), table, 5).count() == top_k(table, table.limit(0), 5).count() == 0


def test_top_k_of_short_and_repeated_vectors(spark):
    """A shorter vector counts as if zeros followed; queries that share an id each have their own ranks."""
    table = spark.createDataFrame([(1, [2, 1]), (2, []), (3, [1]), (4, [0, 5]), (4, [9, 0])], "vec_id long, vector array<int>")
    found = [tuple(r) for r in top_k(table, table.where("vec_id in (1, 4)"), 2).collect()]
    assert sorted(found) == [(1, 1, 4, 18), (1, 2, 4, 5), (4, 1, 1, 5), (4, 1, 1, 18), (4, 2, 2, 0), (4, 2, 3, 9)]


def test_search_skips_blocks_of_clustered_vectors():
    draw = np.random.default_rng(2)
    centres = draw.normal(0, 60, (40, 16))
    vectors = (centres[draw.integers(0, 40, 8000)] + draw.normal(0, 3, (8000, 16))).round().astype(np.float32)
    blocks, queries = arrange(vectors, np.arange(8000)), np.arange(0, 8000, 50)
    scores, ids, scored = search_blocks(vectors[queries], queries, blocks, 5, np.full(len(queries), -np.inf))
    assert scored < 0.25 * len(queries) * len(blocks.members)
    assert {(int(q), r + 1, int(ids[i, r]), int(scores[i, r])) for i, q in enumerate(queries) for r in range(5)} == nearest(vectors.astype(int), 5)


def test_groups_hold_every_link_of_a_crowd_of_variants(spark):
    """Variants of one text, many below the threshold to each other: groups equal those of all pairs."""
    draw = random.Random(5)
    base = [f"word{i}" for i in range(120)]
    texts = []
    for _ in range(150):  # made-up variants: some words replaced, each breaking up to five shingles
        words = list(base)
        for place in draw.sample(range(120), draw.randint(0, 5)):
            words[place] = f"other{draw.randint(0, 3)}"
        texts.append(words)
    sets = [{tuple(w[i:i + 5]) for i in range(116)} for w in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    rows = [(i, " ".join(w)) for i, w in enumerate(texts)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == dict(enumerate(root))
    assert 1 < len(set(root)) < len(root)
