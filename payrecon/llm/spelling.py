"""Group spelling variants: words that differ by one code point, with the commonest as their form.

A sorted list of words is searched for all words within one edit of each of them at once. The
rows of the edit matrix, three cells wide, are worked out once for every distinct prefix and
are shared by the successive words that have it. A range of the list is skipped for a word as soon
as their prefixes differ by more than one edit.

To spread the search over tasks, words meet in groups: two words at one edit agree outside a
short segment around the edit. Each word goes to one group for every segment, so the size of a
group is bounded by the number of spellings of four letters and never by the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.config import checkpoint_root
from payrecon.llm.workers import ship_package

RUN = "[A-Za-zÀ-ÿ]+"
SEGMENT, MOST_SEGMENTS = 4, 16
QUERIES = 1024  # words searched for at once


def count_words(docs: DataFrame, text_col: str = "text", pattern: str = RUN, distinct_words: int = 500_000) -> DataFrame:
    """``word`` and ``n``: how often each match of ``pattern`` occurs in all texts, with A-Z in lower case.

    Null texts have no words. Tasks add up their own words first, at most ``distinct_words`` at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(pattern).findall, Counter()

        def found() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    # Bytes, because they lower only A-Z.
                    counts.update(find(text.as_buffer().to_pybytes().lower().decode()))
                if len(counts) > distinct_words:
                    yield found()
                    counts = Counter()
        yield found()

    return docs.select(docs[text_col]).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class SortedList:
    """Sorted words of several groups as levels of shared prefixes.

    A node of level d is a range of successive words of one group that share their first d
    characters. Every level holds, for each node, where its nodes of the next level begin,
    the character that each of those adds, and the word that ends there (or -1).
    """

    def __init__(self, words: list[str], group: np.ndarray):
        self.group = group
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.levels = []
        left, node = np.arange(len(words)), group
        while len(left):
            ends, n = self.sizes[left] == len(self.levels), int(node[-1]) + 1
            last = np.full(n, -1)
            last[node[ends]] = left[ends]
            left, node = left[~ends], node[~ends]
            added = self.points[self.begin[left] + len(self.levels)]
            new = np.r_[True, (node[1:] != node[:-1]) | (added[1:] != added[:-1])][:len(left)]
            self.levels.append((last, np.searchsorted(node[new], np.arange(n + 1)), added[new]))
            node = np.cumsum(new) - 1

    def character(self, word: np.ndarray, place: int) -> np.ndarray:
        """The character of each word at ``place``, 0 outside."""
        inside = (place >= 0) & (place < self.sizes[word])
        return np.where(inside, self.points[np.where(inside, self.begin[word] + place, 0)], 0)

    def one_edit_apart(self, words: np.ndarray) -> np.ndarray:
        """All pairs (one of ``words``, a word of its group) that differ by exactly one edit."""
        word, node = words, self.group[words]
        # Edits between the first d characters of the list's word and the first d-1, d and d+1 of the other.
        less, same, more = np.full(len(word), 2), np.zeros(len(word), np.int64), np.ones(len(word), np.int64)
        pairs = []
        for depth, (last, children, added) in enumerate(self.levels):
            ending, longer = last[node], self.sizes[word] - depth
            edits = np.select([longer == -1, longer == 0, longer == 1], [less, same, more], 2)
            hit = (ending >= 0) & (edits == 1)
            pairs.append(np.c_[word[hit], ending[hit]])

            fan = children[node + 1] - children[node]
            up = np.repeat(np.arange(len(node)), fan)
            node = np.arange(len(up)) + np.repeat(children[node] - (np.cumsum(fan) - fan), fan)
            word, less, same, more, new = word[up], less[up], same[up], more[up], added[node]
            low = np.minimum(less + (new != self.character(word, depth - 1)), same + 1)
            middle = np.minimum(np.minimum(same + (new != self.character(word, depth)), more + 1), low + 1)
            high = np.minimum(more + (new != self.character(word, depth + 1)), middle + 1)
            near = np.minimum(np.minimum(low, middle), high) <= 1
            word, node, less, same, more = word[near], node[near], low[near], middle[near], high[near]
            if not len(word):
                break
        return np.concatenate(pairs) if pairs else np.empty((0, 2), np.int64)


def meeting_groups(words: DataFrame) -> DataFrame:
    """Every word once for each segment in which another word may differ from it.

    ``rest`` is what lies outside the segment, with a full stop in its place, and ``middle``
    the segment. ``size`` is the length of the shorter word of a pair, so a word joins
    groups for its own length and for one less.
    """
    sized = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"))
    width = F.greatest(F.lit(SEGMENT), F.ceil(F.col("size") / MOST_SEGMENTS)).cast("int")
    cut = sized.withColumn("width", width).withColumn("at", F.expr("explode(sequence(0, greatest(size - 1, 0), width))"))
    cut = cut.withColumn("end", F.expr("length(word) - greatest(size - at - width, 0)"))
    return cut.select("word", "n", "size", F.expr("concat(left(word, at), '.', substring(word, end + 1))").alias("rest"),
                      F.expr("substring(word, at + 1, end - at)").alias("middle"))


def group_numbers(rows: pa.Table) -> np.ndarray:
    """The number of each row's group, from 0, in rows sorted by group."""
    new = np.zeros(len(rows), bool)
    for name in ("size", "rest"):
        column = rows[name].combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.cumsum(new)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by group, in tables that split no group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*held, batch])
        if len(rows):
            number = group_numbers(rows)
            last = int(np.searchsorted(number, number[-1]))
            yield rows.slice(0, last)
            held = rows.slice(last).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for all words (``word``, ``n``; each once) that differ by exactly one edit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            number = group_numbers(rows)
            rows = rows.filter(pa.array(np.bincount(number)[number] > 1))
            if not len(rows):
                continue
            listed = SortedList(rows["middle"].to_pylist(), group_numbers(rows))
            for start in range(0, len(rows), QUERIES):
                one, other = listed.one_edit_apart(np.arange(start, min(start + QUERIES, len(rows)))).T
                found = [rows[name].combine_chunks().take(pa.array(at)) for at in (one, other) for name in ("word", "n")]
                yield pa.record_batch(found, ["word", "n", "near", "near_n"])

    sorted_list = meeting_groups(words).repartition("size", "rest").sortWithinPartitions("size", "rest", "middle")
    # Two words meet again where either of several places explains their edit.
    return (sorted_list.mapInArrow(run, "word string, n long, near string, near_n long")
            .repartition("word").dropDuplicates(["word", "near"]))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` from ``word`` and ``form``: where the chain of forms that begins at a word ends.

    Each round doubles the length of chain that is followed, and every form is at least
    twice as common as its word, so a few rounds are enough for any corpus.
    """
    roots, moved = forms.select("word", F.col("form").alias("root")).checkpoint(), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                            F.col("further").isNotNull().alias("moved")).checkpoint()
        moved = not joined.where("moved").isEmpty()
        roots = joined.drop("moved")
    return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Words of all texts with their counts and the spelling that each may be a variant of.

    Returns each word of ``least_length`` code points and ``least_count`` occurrences or more:
    ``word``, ``n``, ``n_near`` (words at one edit), ``form`` and ``form_n`` (the most frequent of those,
    of equals the first in code-point order, if at least twice as frequent as the word, else
    null) and ``root`` (the last form reached from the word through forms; the word itself
    if it has none). Null and empty texts add nothing; repeated rows count each time.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    words = count_words(docs, text_col).where((F.length("word") >= least_length) & (F.col("n") >= least_count)).checkpoint()
    best = (near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"), F.first("n").alias("n"))
            .select("word", "n_near", F.when(-F.col("best.col1") >= 2 * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))).alias("best"))
            .select("word", "n_near", "best.form", "best.form_n").checkpoint())
    return (words.join(best, "word", "left").join(follow_forms(best.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
