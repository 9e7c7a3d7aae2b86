"""Near-duplicate documents by weighted MinHash over the multiset of five-word shingles.

Copies that differ only in case, punctuation or spacing fall together first, by a digest of
their words. Each remaining text gets a BagMinHash signature: every shingle drives Poisson
processes over its weight levels, and each signature component keeps the earliest event
that the shingle's count reaches. Two components agree with the probability of the weighted
Jaccard similarity. Bands of components propose pairs, and every pair is checked on the
shingles themselves.

A band shared by many texts is not expanded into pairs. First each text meets the band's
first text, which gathers most groups. Bands that still hold several groups are then cut into
blocks of bounded size, and every two blocks of a band are compared in a task of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.config import checkpoint_root
from payrecon.llm.words import batches_of_texts, lower_nfc, word_keys
from payrecon.llm.workers import frugal, frugally, ship_package
from payrecon.operators.components import connected_components
from payrecon.sources.tables import read_table

BANDS, BAND_SIZE = 25, 5  # at a similarity of 0.8 a pair shares a band in 99.99 % of cases
WORDS = 5
SLICE_CHARS = 1 << 18  # of text that a task works on at once
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 20  # on average, of the bands compared in blocks


def spread(x: np.ndarray, step: int) -> np.ndarray:
    """Random 64-bit numbers, the ``step``-th of each element's own sequence."""
    with np.errstate(over="ignore"):
        x = x + np.uint64((step * 0x9E3779B97F4A7C15) % (1 << 64))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def shingles(keys: np.ndarray, bounds: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``words`` words, and its text's number. A shorter text is one shingle."""
    lengths = np.diff(bounds)
    doc = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(keys)) - bounds[:-1][doc]
    padded = np.r_[keys, np.zeros(words, np.uint64)]
    total = np.zeros(len(keys), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(words):
            inside = place + i < lengths[doc]
            total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(inside, padded[i:i + len(keys)], np.uint64(0))
    keep = (place + words <= lengths[doc]) | (place == 0)
    return spread(total[keep], 1), doc[keep]


def counted(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, shingle) with the number of times it occurs."""
    order = np.lexsort((hashes, doc))
    h, d = hashes[order], doc[order]
    first = np.flatnonzero(np.r_[True, (h[1:] != h[:-1]) | (d[1:] != d[:-1])]) if len(h) else np.empty(0, np.int64)
    return h[first], d[first], np.diff(np.r_[first, len(h)])


def bag_minhash(hashes: np.ndarray, doc: np.ndarray, counts: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """Signatures (``n_docs`` x ``size``) of texts given as distinct shingles with counts.

    The weight axis is cut at the powers of two. Each part (a, b] of a shingle's axis has a
    Poisson process of rate b - a; an event lies at a random level of its part, and counts
    if the shingle occurs that often. Events come in order of time, so only those before
    the time at which a text's components are filled are made.
    """
    parts = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1
    which = np.repeat(np.arange(len(hashes)), parts)
    part = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
    low = np.where(part > 0, 1 << np.maximum(part - 1, 0), 0)
    rate = np.where(part > 0, low, 1).astype(float)
    seed, owner, reach = spread(hashes[which], 2) + part.astype(np.uint64), doc[which], counts[which]
    weight = np.maximum(np.bincount(doc, counts, n_docs), 1)
    signature = np.full(n_docs * size, np.inf)
    horizon, open_docs = (np.log(size) + 4) / weight, np.ones(n_docs, bool)
    open_docs[np.bincount(doc, minlength=n_docs) == 0] = False
    while open_docs.any():
        alive = np.flatnonzero(open_docs[owner])
        time, step = np.zeros(len(alive)), 0
        while len(alive):
            step += 3
            gap = (spread(seed[alive], step) >> np.uint64(11)).astype(float) + 1
            time = time - np.log(gap * 2.0 ** -53) / (rate[alive] * size)
            early = time <= horizon[owner[alive]]
            alive, time = alive[early], time[early]
            level = low[alive] + 1 + (spread(seed[alive], step + 1) % rate[alive].astype(np.uint64)).astype(np.int64)
            hit = level <= reach[alive]
            slot = (spread(seed[alive[hit]], step + 2) % np.uint64(size)).astype(np.int64)
            np.minimum.at(signature, owner[alive[hit]] * size + slot, time[hit])
        open_docs &= np.isinf(signature.reshape(n_docs, size)).any(axis=1)
        horizon[open_docs] *= 2
    return signature.reshape(n_docs, size)


def sign_documents(docs: DataFrame) -> DataFrame:
    """``id``, ``text_key``, ``copy_key`` (digest of the words) and ``bands`` (array<long>) of every text with a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in batches_of_texts(batches, "text", SLICE_CHARS):
            keys, bounds = word_keys([lower_nfc(t) for t in texts])
            signature = bag_minhash(*counted(*shingles(keys, bounds)), len(texts), BANDS * BAND_SIZE)
            band = np.zeros((len(texts), BANDS), np.uint64)
            for i in range(BAND_SIZE):
                band = spread(band ^ np.ascontiguousarray(signature[:, i::BAND_SIZE]).view(np.uint64), i + 1)
            copies = [hashlib.md5(keys[a:b].tobytes()).digest() if b > a else None for a, b in zip(bounds, bounds[1:], strict=False)]
            out = pa.record_batch([batch.column("id"), batch.column("text_key"), pa.array(copies, pa.binary()),
                                   pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), pa.array(band.view(np.int64).ravel()))],
                                  ["id", "text_key", "copy_key", "bands"])
            yield out.filter(out.column("copy_key").is_valid())

    return docs.mapInArrow(frugal(run), "id long, text_key long, copy_key binary, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``id`` and its shingles as a set: the n-th occurrence of a shingle is an element of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in batches_of_texts(batches, "text", SLICE_CHARS):
            hashes, doc, counts = counted(*shingles(*word_keys([lower_nfc(t) for t in texts])))
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            values = spread(np.repeat(hashes, counts) + nth.astype(np.uint64), 5).view(np.int64)
            bounds = np.r_[0, np.cumsum(np.bincount(np.repeat(doc, counts), minlength=len(texts)))]
            yield pa.record_batch([batch.column("id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))], ["id", "elements"])

    return docs.mapInArrow(frugal(run), "id long, elements array<long>")


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b, ...) whose weighted Jaccard similarity is ``threshold`` or more."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("elements").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("elements").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(common >= threshold * (F.size("of_a") + F.size("of_b") - common)).select(pairs.columns)


def join_similar(texts: pa.Table, threshold: float) -> pa.Table:
    """Links (a, b) that join the groups of similar texts, given as (group, elements)."""
    group, elements = texts["group"].to_numpy(), texts["elements"].combine_chunks()
    n, lengths = len(group), elements.value_lengths().to_numpy()
    owner = np.repeat(np.arange(n), lengths)
    _, column, uses = np.unique(elements.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    column, owner = (np.cumsum(uses > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column)
    column, owner = column[order], owner[order]
    common, columns = np.zeros((n, n), np.float32), int((uses > 1).sum())
    for start in range(0, columns, 4096):
        width = min(4096, columns - start)
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((n, width), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has @ has.T
    similar = common >= threshold * (lengths[:, None] + lengths[None, :] - common)
    np.fill_diagonal(similar, True)
    label, before = group, None
    while before is None or (label != before).any():
        label, before = np.where(similar, label[None, :], np.iinfo(np.int64).max).min(axis=1), label
    links = np.unique(np.c_[group, label][group != label], axis=0).reshape(-1, 2)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def links_between_groups(met: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between groups of ``met`` (id, band, group) that hold similar texts of one band."""
    # Of bands with the same texts, one is enough.
    mixed = (met.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"),
                                     F.bit_xor(F.xxhash64("id")).alias("texts"))
             .where("low != high").groupBy("texts", "n").agg(F.min("band").alias("band")))
    apart = met.join(mixed, "band", "left_semi").checkpoint()
    sets = shingle_sets(texts.join(apart.select("id").distinct(), "id", "left_semi")).distinct().checkpoint()
    sized = apart.distinct().join(sets.groupBy("id").agg(F.sum(F.size("elements")).alias("size")), "id")
    cuts = sized.groupBy("band").agg(F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).alias("blocks"))
    block = F.pmod(F.xxhash64("id"), "blocks")
    dealt = (sized.join(cuts, "band").select("id", "group", "band", "blocks", block.alias("own"),
                                              F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
             .where("own != other or blocks = 1")
             .select("id", "group", "band", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))
    return (dealt.join(sets, "id").groupBy("band", "one", "two")
            .applyInArrow(lambda table: frugally(join_similar, table, threshold), "a long, b long").distinct().checkpoint())


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``class_id`` (smallest id of its group) and ``is_first`` (whether it is that document).

    A null text, or one without letters and digits, is a group of its own, as is a row without
    an id (its class is null). Rows that share an id are judged each by its own text.
    Columns already named so are replaced. The signatures are written to the checkpoint folder
    once; later steps read only narrow columns and the texts of candidate pairs.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"), F.xxhash64(docs[text_col]).alias("text_key"))
    signed = sign_documents(texts.where("id is not null and text is not null")).checkpoint()
    firsts = signed.groupBy("copy_key").agg(F.min("id").alias("first"))
    # One signature for each set of copies: that of its first document.
    members = (signed.join(firsts.select(F.col("first").alias("id"), F.col("copy_key").alias("own_key")), "id")
               .where("copy_key = own_key").dropDuplicates(["id", "copy_key"])
               .select("id", F.posexplode("bands")).select("id", F.xxhash64("pos", "col").alias("band")))
    shared = members.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("hub")).where("n > 1").drop("n")
    met = members.join(shared, "band").checkpoint()
    pairs = met.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    links = verified(pairs, shingle_sets(texts.join(wanted, "id", "left_semi")), threshold).checkpoint()
    groups = connected_components(links)
    grouped = met.join(groups, met["id"] == groups["node"], "left").select("id", "band", F.coalesce("component", "id").alias("group"))
    more = links_between_groups(grouped, texts, threshold)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    classes = (firsts.join(groups, firsts["first"] == groups["node"], "left")
               .select("copy_key", F.coalesce("component", "first").alias("class_id")))
    known = (signed.select("id", "text_key", "copy_key").join(classes, "copy_key").groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_key"))
             .agg(F.min("class_id").alias("class_id")))
    rows = docs.drop("class_id", "is_first").withColumns({"_id": F.col(id_col).cast("long"), "_key": F.xxhash64(text_col)})
    return (rows.join(known, ["_id", "_key"], "left").withColumn("class_id", F.coalesce("class_id", "_id"))
            .withColumn("is_first", F.coalesce(F.col("class_id") == F.col("_id"), F.lit(True))).drop("_id", "_key"))


def document_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).select("doc_id", "class_id", "is_first")
