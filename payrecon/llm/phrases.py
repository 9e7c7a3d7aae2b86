"""Collocations: the phrases of a language whose words go together most, by best-first growth.

A phrase scores by its weakest cut: twice its count over the counts of both parts. No phrase
that begins with a prefix P can occur more often than P, so the count of P and that of its
first word bound the score of everything that P can grow into. Words and pairs are counted
first. Then, round by round, only phrases whose bound reaches the language's current bar (its
last place) are opened: what they grow into by one word, on either side, is counted in one pass over
the texts. The search ends when no unopened phrase reaches the bar, ties included. Then every
place is settled, because opening a phrase also shows whether a longer one takes its place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.config import checkpoint_root
from payrecon.llm.byte_words import byte_table, hash_between, hash_sums, runs, slices, text_bytes
from payrecon.llm.workers import reuse_freed_memory, ship_package
from payrecon.sources.tables import read_table

LONGEST = 4  # words
LEAST = 30  # occurrences of a candidate
PLACES = 2000  # in each language
OPENED_AT_ONCE = 200_000  # phrases sent to every task in one round
SCALE = 1_000_000
UNKNOWN = "und"
FILTER_BITS = 1 << 26  # of the filter that tells rare words and pairs apart
KEYS_AT_ONCE = 1 << 22  # that a task counts before it hands them on
PHRASES_AT_ONCE = 400_000
_SLICES = 16  # that the phrases of one language are dealt into, to find its best

_BREAK, _SPACE = byte_table(b".,;:!?\n\v\f\r"), byte_table(b" \t")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def phrase_keys(hashes: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Keys of phrases in their languages, from the hashes of their bytes."""
    with np.errstate(over="ignore"):
        mixed = hashes ^ seed
        return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def language_seed(lang: str) -> int:
    return zlib.crc32(lang.encode()) << 32 | len(lang)


class Words:
    """Lower-case words of a batch of texts, one space apart, with the piece of text that holds each."""

    def __init__(self, texts: pa.Array, langs: list[str]):
        data, bounds = text_bytes(texts)
        inside = ~(_BREAK | _SPACE)[data]
        first, end = runs(inside, bounds)
        keep = inside | ~inside & np.r_[False, inside[:-1]]
        self.data = np.where(inside, _LOWER[data], np.uint8(32))[keep]
        self.first = (np.cumsum(keep) - 1)[first]
        self.end = self.first + end - first
        text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(first, bounds)))
        self.piece = np.cumsum(_BREAK[data])[first] + text
        names, which = np.unique(np.array(langs, object), return_inverse=True)
        self.names, self.lang = pa.array(names, pa.string()), which[text]
        self.seed, self.sums = np.array([language_seed(x) for x in names], np.uint64)[self.lang], hash_sums(self.data)

    def phrases(self, size: int) -> np.ndarray:
        """The first words of all phrases of ``size`` words."""
        if len(self.piece) < size:
            return np.empty(0, np.int64)
        return np.flatnonzero(self.piece[:len(self.piece) - size + 1] == self.piece[size - 1:])

    def keys(self, at: np.ndarray, size: int) -> np.ndarray:
        return phrase_keys(hash_between(self.sums, self.first[at], self.end[at + size - 1]), self.seed[at])

    def holding(self, opened: np.ndarray, size: int) -> np.ndarray:
        """Phrases of ``size`` words that begin or end with an opened phrase of one word less."""
        shorter, found = self.phrases(size - 1), np.zeros(len(self.piece) + 1, bool)
        keys = self.keys(shorter, size - 1)
        found[shorter] = opened[np.minimum(np.searchsorted(opened, keys), len(opened) - 1)] == keys
        at = self.phrases(size)
        return at[found[at] | found[at + 1]]

    def counted(self, at: np.ndarray, size: int) -> tuple[np.ndarray, pa.RecordBatch]:
        """The keys, and ``lang``, ``phrase`` and ``n`` of the different phrases of ``size`` words that begin at ``at``."""
        keys, n, sample = tally(self.keys(at, size))
        at = at[sample]
        begin, length = self.first[at], self.end[at + size - 1] - self.first[at]
        stop = np.cumsum(length)
        text = self.data[np.repeat(begin - (stop - length), length) + np.arange(length.sum())]
        phrase = _slices_of(text, np.r_[0, stop], pa.string())
        return keys, pa.record_batch([self.names.take(pa.array(self.lang[at])), phrase, pa.array(n)], ["lang", "phrase", "n"])


def tally(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys, how often each occurs (or the sum of its ``n``), and where one of each lies."""
    which, distinct = pd.factorize(keys)
    sample = np.empty(len(distinct), np.int64)
    sample[which] = np.arange(len(keys))
    return distinct, np.bincount(which, n, len(distinct)).astype(np.int64), sample


def _slices_of(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def added_up(counted: Iterator[tuple[np.ndarray, pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """The same phrases with their counts added up, as far as ``PHRASES_AT_ONCE`` different ones allow."""
    held: list[tuple[np.ndarray, pa.RecordBatch]] = []

    def together() -> tuple[np.ndarray, pa.RecordBatch]:
        rows = pa.Table.from_batches([batch for _, batch in held]).combine_chunks()
        keys, n, sample = tally(np.concatenate([keys for keys, _ in held]), rows["n"].to_numpy())
        return keys, pa.record_batch([*(rows[c].combine_chunks().take(pa.array(sample)) for c in ("lang", "phrase")), pa.array(n)], ["lang", "phrase", "n"])

    for item in counted:
        held.append(item)
        if sum(len(keys) for keys, _ in held) > 2 * PHRASES_AT_ONCE:
            held = [together()]
            if len(held[0][0]) > PHRASES_AT_ONCE:
                yield held.pop()[1]
    if held:
        yield together()[1]


def frequent_filter(texts: DataFrame, least: int) -> np.ndarray:
    """A bit for every key of a word or pair with ``least`` occurrences or more in ``texts`` (text, lang), by its remainder.

    Most pairs are rare. They are never spelled out: tasks exchange only their keys and counts,
    packed by ranges of keys. The filter has a fixed size; rare ones that share a bit with others
    are sorted out later.
    """
    ranges = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(held))
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        n, keys = np.diff(np.r_[first, len(keys)]).astype(np.uint32), keys[first]
        place = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        begin = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][:len(place)])
        bounds = np.r_[begin, len(place)]
        return pa.record_batch([pa.array(place[begin]), _slices_of(keys, 8 * bounds, pa.binary()), _slices_of(n, 4 * bounds, pa.binary())], ["range", "keys", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        held: list[np.ndarray] = []
        for part in slices(batches, "text", 1 << 18):
            words = Words(part.column("text"), part.column("lang").to_pylist())
            held += [words.keys(words.phrases(size), size) for size in (1, 2)]
            if sum(map(len, held)) > KEYS_AT_ONCE:
                yield packed(held)
                held.clear()
        if held:
            yield packed(held)

    def frequent(held: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        keys, n, _ = tally(*(np.frombuffer(b"".join(part), kind) for part, kind in zip(zip(*held, strict=True), (np.uint64, np.uint32), strict=True)))
        return pa.record_batch([pa.array(keys[n >= least].view(np.int64) % FILTER_BITS)], ["place"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        last, held = None, []
        for batch in batches:
            for place, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place != last and held:
                    yield frequent(held)
                    held = []
                last = place
                held.append(row)
        if held:
            yield frequent(held)

    places = (texts.mapInArrow(count, "range long, keys binary, n binary").repartition("range").sortWithinPartitions("range")
              .mapInArrow(add, "place long"))
    blocks = (places.groupBy(F.shiftright("place", 6).alias("block")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return bits


def count_phrases(texts: DataFrame, least: int, frequent: np.ndarray | None = None, opened: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of phrases in ``texts`` (text, lang) with ``least`` occurrences or more.

    With the filter of the ``frequent`` ones: all words and pairs; the empty phrase counts all words.
    With the sorted keys of ``opened`` phrases: everything that is one word longer than one of those and holds it.
    """
    shared = texts.sparkSession.sparkContext.broadcast((frequent, opened))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, opened = shared.value
        reuse_freed_memory()
        totals: Counter[str] = Counter()

        def counted() -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
            for part in slices(batches, "text", 1 << 19):
                words = Words(part.column("text"), part.column("lang").to_pylist())
                if opened is not None:
                    yield from (words.counted(words.holding(opened, size), size) for size in range(3, LONGEST + 1))
                    continue
                for size in (1, 2):
                    at = words.phrases(size)
                    place = words.keys(at, size).view(np.int64) % FILTER_BITS
                    yield words.counted(at[(frequent[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) > 0], size)
                totals.update(dict(zip(words.names.to_pylist(), np.bincount(words.lang, minlength=len(words.names)).tolist(), strict=True)))

        yield from added_up(counted())
        yield pa.record_batch([pa.array(totals.keys(), pa.string()), pa.array([""] * len(totals), pa.string()), pa.array(totals.values(), pa.int64())], ["lang", "phrase", "n"])

    return (texts.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("phrase") == "")))


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, n) with the lowest score of all cuts into two parts.

    Returns ``lang``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of the parts), ``score`` (in
    millionths, rounded down) and ``bound``, which no phrase that begins with it can exceed.
    Decimals keep the products exact.
    """
    cuts = (phrases.select("lang", "phrase", F.col("n").alias("a"), F.expr("explode(sequence(1, size(split(phrase, ' ')) - 1)) as k"))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring(phrase, length(left) + 2)")))
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    share = "cast(a as decimal(20,0)) * 2000000 div (cast({} as decimal(20,0)) + {})"
    return (cuts.withColumn("score", F.expr(share.format("l", "r")))
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.max(F.when(F.col("k") == 1, F.col("l"))).alias("word"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.expr(share.format("word", "a")).alias("bound")))


def without_contained(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` but for those of which a longer phrase in ``counts`` holds four fifths or more.

    Phrases of one more word are enough: what a still longer one holds, one of them holds too.
    """
    held = (counts.where("phrase like '% % %'")
            .select("lang", "n", F.expr("explode(array(substring_index(phrase, ' ', size(split(phrase, ' ')) - 1), substring(phrase, locate(' ', phrase) + 1))) as phrase"))
            .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    return (phrases.join(held, ["lang", "phrase"], "left")
            .where("longer is null or cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * 80").drop("longer"))


def best_of_each(phrases: DataFrame, places: int) -> DataFrame:
    """The first ``places`` phrases of each language, with their ``rank``.

    Slices of a language are ranked first, so no task sorts all of it.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_SLICES))
    first = phrases.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    return (first.where(F.col("rank") <= places).drop("part")
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= places))


def to_open(scored: DataFrame, alive: DataFrame, opened: DataFrame, places: int) -> list[tuple[str, str]]:
    """The phrases to open next, (lang, phrase); none if the first ``places`` of all languages are settled.

    Settled needs every phrase whose bound reaches the last place to be open. As some of the
    first will fall, a round opens what reaches twice as many places. Never more than
    ``OPENED_AT_ONCE`` phrases are taken, those with the highest bounds first.
    """
    bars = best_of_each(alive, 2 * places).groupBy("lang").agg(
        F.max(F.when(F.col("rank") == places, F.struct("score", "a"))).alias("bar"),
        F.max(F.when(F.col("rank") == 2 * places, F.struct("score", "a"))).alias("reach"))
    reached = lambda bar: F.col(bar).isNull() | (F.struct("bound", "a") >= F.col(bar))
    closed = (scored.where("phrase not like '% % % %'").join(opened, ["lang", "phrase"], "left_anti").join(bars, "lang", "left")
              .where(reached("reach")).select("lang", "phrase", "bound", "a", reached("bar").alias("needed")).checkpoint())
    if closed.where("needed").isEmpty():
        return []
    best = Window.partitionBy(F.pmod(F.xxhash64("lang", "phrase"), F.lit(_SLICES))).orderBy(F.desc("needed"), F.desc("bound"), F.desc("a"), "phrase", "lang")
    chosen = closed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= OPENED_AT_ONCE // _SLICES)
    return [(r["lang"], r["phrase"]) for r in chosen.select("lang", "phrase").collect()]


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", places: int = PLACES, least: int = LEAST) -> DataFrame:
    """The first ``places`` phrases of two to four words of each language.

    Texts are cut into pieces at line ends and at ``.,;:!?``; words are what blanks and tabs
    separate, with A-Z in lower case. Candidates occur ``least`` times or more. One goes if a
    longer candidate that contains it occurs at least four fifths as often. Returns ``lang``
    (null: ``und``), ``rank`` (by score, then count, then phrase), ``phrase``, ``a`` (its count), ``l`` and ``r`` (those
    of its parts at the weakest cut), ``n`` (words in the language) and ``score``. Null and
    empty texts have no phrases; repeated rows count each time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    texts = docs.select(docs[text_col].alias("text"), F.coalesce(docs[lang_col], F.lit(UNKNOWN)).alias("lang"))
    counts = count_phrases(texts, least, frequent_filter(texts, least)).checkpoint()
    scored = score_phrases(counts.where("phrase like '% %'"), counts).checkpoint()
    opened = scored.select("lang", "phrase").limit(0)
    while True:
        alive = without_contained(scored, counts).checkpoint()
        chosen = to_open(scored, alive, opened, places)
        if not chosen:
            break
        # The parts of what three words grow into are counted only if both its pairs are open too.
        chosen = {(lang, part) for lang, phrase in chosen for words in [phrase.split(" ")]
                  for part in ({phrase} if len(words) == 2 else {phrase, " ".join(words[:2]), " ".join(words[1:])})}
        found = count_phrases(texts, least, opened=opened_keys(chosen)).join(counts, ["lang", "phrase"], "left_anti").checkpoint()
        counts = counts.unionByName(found)
        scored = scored.unionByName(score_phrases(found, counts).checkpoint())
        opened = opened.unionByName(spark.createDataFrame(pa.table([pa.array(c, pa.string()) for c in zip(*chosen, strict=True)], ["lang", "phrase"])))
    total = counts.where("phrase = ''").select("lang", "n")
    return best_of_each(alive, places).join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def opened_keys(phrases: set[tuple[str, str]]) -> np.ndarray:
    """The sorted keys of (lang, phrase), as ``Words.keys`` makes them."""
    coded = [p.encode() for _, p in phrases]
    stop = np.cumsum([len(p) for p in coded])
    seeds = np.array([language_seed(lang) for lang, _ in phrases], np.uint64)
    return np.sort(phrase_keys(hash_between(hash_sums(np.frombuffer(b"".join(coded), np.uint8)), np.r_[0, stop[:-1]], stop), seeds))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2000 collocations of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
