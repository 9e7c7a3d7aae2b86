"""Splitting, encoding, packing, storing and counting against the tokenizer libraries."""

import random

import numpy as np
import pytest
import regex

from payrecon.llm import words
from payrecon.llm.bpe import ByteBpe, encode_and_decode
from payrecon.llm.id_shards import ShardReader, build_index, look_up, read_id_shards, write_id_shards
from payrecon.llm.packing import fill_sequences, pack_documents
from payrecon.llm.piece_counts import count_pieces, ranked_vocabulary

WITH_SPACES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WITHOUT_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ROWS = [(1, "The don't of 12 things!!  \n\n ßtraße"), (2, None), (3, ""), (3, "a repeated id"), (None, "no id"), (4, "x" * 5000 + " \t word's"), (5, "日本 🙂 <|endoftext|>"), (5, "日本 🙂 <|endoftext|>")]


@pytest.mark.parametrize(("split", "pattern"), [(words.split_with_spaces, WITH_SPACES), (words.split_without_spaces, WITHOUT_SPACES)])
def test_words_are_those_of_the_pattern(split, pattern):
    draw = random.Random(1)
    for _ in range(1500):
        texts = ["".join(draw.choices("a'strevlmd  \n\t1٣é!?ß", k=draw.randint(0, 14))) for _ in range(3)]
        joined = "\ud800".join(texts) + "\ud800"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        first, end = split(points, words.character_classes()[points])
        assert [joined[a:b] for a, b in zip(first, end, strict=True)] == [w for t in texts for w in regex.findall(pattern, t)]


def test_byte_bpe_is_exact_and_decodes_to_the_text(documents, tokenizers_dir):
    import tiktoken

    path = f"{tokenizers_dir}/byte_bpe_50k.tiktoken"
    library = tiktoken.Encoding("test", pat_str=WITH_SPACES, mergeable_ranks=ByteBpe.from_file(path).ranks, special_tokens={})
    found = encode_and_decode(documents(ROWS), path).collect()
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(((r["doc_id"], list(r["ids"]), bytes(r["decoded"])) for r in found), key=key) \
        == sorted(((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in ROWS), key=key)


def test_packing_places_every_token_once_without_padding(documents, tokenizers_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizers_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = [(i, "some words go here " * (37 * i % 211)) for i in range(60)] + [(60, None)]
    pieces = pack_documents(documents(rows), path, max_tokens=256).toPandas()
    for doc_id, text in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    sizes = []
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
        sizes.append(own.length.sum())
    assert all(n == 256 or n & (n - 1) == 0 and n < 256 for n in sizes)


def test_long_pieces_go_to_the_cheapest_sequence_with_room():
    placed, rest = fill_sequences([60, 50, 30, 20], [100, 100])
    assert (placed, rest) == ([(0, 0, 60, 0, 0), (1, 0, 50, 1, 0), (2, 0, 30, 1, 50), (3, 0, 20, 0, 60)], [])


def test_a_piece_that_fits_nowhere_is_cut():
    placed, rest = fill_sequences([80, 70, 50], [100, 100])
    assert rest == [] and sorted((p, a, n) for p, a, n, _, _ in placed) == [(0, 0, 80), (1, 0, 70), (2, 0, 30), (2, 30, 20)]


def test_id_shards_give_back_every_document(documents, spark, tokenizers_dir, tmp_path):
    from tokenizers import Tokenizer

    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    shards = write_id_shards(documents(ROWS), f"file://{tmp_path}", path)
    found = read_id_shards(shards).orderBy("start").collect()
    expected = [(i, [*library.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in ROWS]
    key = lambda x: (x[0] is not None, x[0] or 0, x[1])
    assert sorted(((r["doc_id"], list(r["ids"])) for r in found), key=key) == sorted(expected, key=key)
    assert [r["start"] for r in found] == np.r_[0, np.cumsum([len(r["ids"]) for r in found])][:-1].tolist()
    readers = [ShardReader(r["path"]) for r in shards.collect()]
    assert any(r.get(1) is not None for r in readers) and all(r.get(99) is None for r in readers)


@pytest.fixture
def shards_stay_apart(spark):
    """Spark would merge shards as small as those of the tests."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def test_keys_are_looked_up_across_shards(documents, spark, tokenizers_dir, tmp_path, shards_stay_apart):
    rows = [(7 * i, f"text {i} " * (i % 5)) for i in range(2000)] + [(None, "no id"), (21, "zz, a repeated id that comes later")]
    shards = write_id_shards(documents(rows), f"file://{tmp_path}", f"{tokenizers_dir}/byte_bpe_50k.json")
    assert shards.where("first_key is not null").count() > 3
    stored = {}
    for r in read_id_shards(shards).orderBy("start").collect():
        stored.setdefault(r["doc_id"], list(r["ids"]))
    asked = spark.createDataFrame([(k,) for k in [0, 21, 21, 700, 13993, 5, -1, 10 ** 12, None]], "doc_id long")
    found = look_up(shards, asked).collect()
    assert sorted((r["doc_id"], list(r["ids"])) for r in found) == [(k, stored[k]) for k in (0, 21, 700, 13993)]
    assert look_up(shards, asked.limit(0)).count() == look_up(shards.limit(0), asked).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 3, 1000])
def test_the_index_gives_each_key_a_slot_of_its_own(size):
    _, slots, _ = build_index(np.arange(size, dtype=np.int64) * 7919)
    assert sorted(slots.tolist()) == list(range(size))


def test_piece_counts_are_those_of_the_unigram_library(documents, tokenizers_dir):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = ranked_vocabulary(f"{tokenizers_dir}/piece_bpe_32k.model")
    library = Tokenizer(models.Unigram([("<unk>", min(s for _, s in vocabulary)), *vocabulary], 0, True))
    library.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    found = count_pieces(documents(ROWS), vocabulary).collect()
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(((r["doc_id"], r["n_pieces"]) for r in found), key=key) == sorted(((i, len(library.encode(t or "").ids)) for i, t in ROWS), key=key)


def test_ties_are_settled_as_the_unigram_library_does(documents):
    """A made-up vocabulary in which many ways to cut a word have the same score."""
    from tokenizers import Tokenizer, models

    vocabulary = [("▁", -1.0), ("a", -1.0), ("b", -1.0), ("aa", -2.0), ("ab", -2.0), ("ba", -1.0), ("aab", -3.0), ("▁a", -2.0), ("▁ab", -2.0), ("bab", -2.0)]
    library = Tokenizer(models.Unigram([("<unk>", -3.0), *vocabulary], 0, False))
    draw = random.Random(1)
    rows = [(i, "".join(draw.choices("aabbx", k=draw.randint(1, 14)))) for i in range(500)]
    found = {r["doc_id"]: r["n_pieces"] for r in count_pieces(documents(rows), vocabulary).collect()}
    assert found == {i: len(library.encode("▁" + t).ids) for i, t in rows}


def test_empty_tables_give_empty_results(documents, tokenizers_dir):
    empty = documents([])
    assert pack_documents(empty, f"{tokenizers_dir}/word_bpe_49k.json").count() == 0
    assert encode_and_decode(empty, f"{tokenizers_dir}/byte_bpe_50k.tiktoken").count() == 0
