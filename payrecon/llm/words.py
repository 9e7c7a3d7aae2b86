"""Encode texts word by word: split a batch at once, encode each distinct word once.

Byte-pair and unigram tokenizers never look across the words ("pre-tokens") that their
split pattern cuts, and a corpus repeats its words. So a batch of texts is split with
array operations, the distinct words are encoded by the real tokenizer, and the ids are
put back in text order. Both split patterns below give the words of the regular
expression that they name.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

SPACE, LETTER, NUMBER, OTHER, EDGE = range(5)
_SEPARATOR = "\ud800"  # a lone surrogate never occurs in stored text
_BASE, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


@cache
def character_classes() -> np.ndarray:
    """The class of every code point: white space, letter, number, or other."""
    table = np.full(0x110000, OTHER, np.uint8)
    known = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    shift = 0x800
    for pattern, kind in ((r"\p{White_Space}+", SPACE), (r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        for m in regex.finditer(pattern, known):
            a, b = (x + shift * (x >= 0xD800) for x in (m.start(), m.end() - 1))
            table[a:b + 1] = kind
    table[0xD800:0xE000] = EDGE
    return table


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        base = np.full(size, _BASE, np.uint64)
        inverse = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        base[0] = inverse[0] = 1
        return np.cumprod(base), np.cumprod(inverse)


def _split_contractions(points: np.ndarray, start: np.ndarray) -> None:
    """Cut 's 't 'm 'd 're 've 'll where a word would begin with the apostrophe."""
    at = np.flatnonzero((points[:-2] == ord("'")) & start[:-2])
    one, two = points[at + 1], points[np.minimum(at + 2, len(points) - 1)]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    start[at[short | long] + 1] = False
    start[at[short] + 2] = True
    start[at[long] + 3] = True


def split_with_spaces(points: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    r"""Words of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``."""
    before, after = np.r_[np.uint8(EDGE), kind[:-1]], np.r_[kind[1:], np.uint8(EDGE)]
    joined = np.r_[False, points[:-1] == 32] & (kind != SPACE) & (kind != EDGE)
    start = (kind != before) & ~joined | (kind == SPACE) & (after != SPACE) & (after != EDGE)
    _split_contractions(points, start)
    first = np.flatnonzero(start)
    end = np.r_[first[1:], len(points)]
    keep = kind[first] != EDGE
    return first[keep], end[keep]


def split_without_spaces(points: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    r"""Words of ``'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+``; white space is dropped."""
    start = (kind != np.r_[np.uint8(EDGE), kind[:-1]]) | (kind == NUMBER)
    _split_contractions(points, start)
    first = np.flatnonzero(start)
    end = np.r_[first[1:], len(points)]
    keep = (kind[first] != EDGE) & (kind[first] != SPACE)
    return first[keep], end[keep]


def split_at_spaces(points: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of anything but white space."""
    gap = (kind == SPACE) | (kind == EDGE)
    first = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
    end = np.flatnonzero(~gap & np.r_[gap[1:], True]) + 1
    return first, end


def split_alphanumeric(points: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters and digits."""
    inside = (kind == LETTER) | (kind == NUMBER)
    first = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    end = np.flatnonzero(inside & ~np.r_[inside[1:], False]) + 1
    return first, end


def _hash_words(points: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the code points of each word."""
    with np.errstate(over="ignore"):
        power, inverse = _powers(1 << max(16, int(len(points)).bit_length()))
        mixed = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(_MIX)
        mixed ^= mixed >> np.uint64(31)
        total = np.r_[np.uint64(0), np.cumsum(mixed * power[:len(points)])]
        return (total[end] - total[first]) * inverse[first] + (end - first).astype(np.uint64) * np.uint64(_MIX)


def _points(joined: str) -> np.ndarray:
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)


def word_keys(texts: list[str], split: Callable = split_alphanumeric) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin."""
    points = _points(_SEPARATOR.join(texts) + _SEPARATOR)
    kind = character_classes()[points]
    first, end = split(points, kind)
    return _hash_words(points, first, end), np.r_[0, np.searchsorted(first, np.flatnonzero(kind == EDGE))]


class WordEncoder:
    """Values of texts, put together from the values of their words.

    ``encode_words`` turns a list of words into one list of whole numbers for each. The
    values of up to ``max_words`` words are kept between calls; beyond that the store
    starts afresh, so memory stays bounded.
    """

    def __init__(self, split: Callable, encode_words: Callable[[list[str]], Iterable], max_words: int = 700_000):
        self.split, self.encode_words, self.max_words = split, encode_words, max_words
        self._clear()

    def _clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.at = np.empty((0, 2), np.int64)
        self.values = np.empty(0, np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All values of ``texts`` in order, and where each text's values begin (one more entry than texts)."""
        joined = _SEPARATOR.join(texts) + _SEPARATOR
        points = _points(joined)
        kind = character_classes()[points]
        first, end = self.split(points, kind)
        edges = np.flatnonzero(kind == EDGE)
        if not len(first):
            return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        key = _hash_words(points, first, end)
        unique, sample, back = np.unique(key, return_index=True, return_inverse=True)
        at = self._look_up(unique, lambda i: joined[first[sample[i]]:end[sample[i]]])[back]
        lengths = at[:, 1]
        ends = np.cumsum(lengths)
        where = np.repeat(at[:, 0] - (ends - lengths), lengths) + np.arange(ends[-1])
        bounds = np.r_[0, ends][np.searchsorted(first, edges)]
        return self.values[where], np.r_[0, bounds]

    def _look_up(self, unique: np.ndarray, word: Callable[[int], str]) -> np.ndarray:
        if len(self.keys) > self.max_words:
            self._clear()
        slot = np.searchsorted(self.keys, unique)
        known = slot < len(self.keys)
        known[known] = self.keys[slot[known]] == unique[known]
        new = np.flatnonzero(~known)
        if len(new):
            found = [np.asarray(v, np.int32) for v in self.encode_words([word(i) for i in new])]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            begin = len(self.values) + np.cumsum(lengths) - lengths
            self.values = np.concatenate([self.values, *found])
            keys = np.r_[self.keys, unique[new]]
            order = np.argsort(keys, kind="stable")
            self.keys, self.at = keys[order], np.r_[self.at, np.c_[begin, lengths]][order]
            slot = np.searchsorted(self.keys, unique)
        return self.at[slot]


def batches_of_texts(batches: Iterator[pa.RecordBatch], text: str = "text",
                     max_chars: int = 1 << 20, max_texts: int = 100_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of Arrow batches with about ``max_chars`` bytes or ``max_texts`` texts each, and their texts (null: empty)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
        begin = 0
        while begin < len(batch):
            end = int(np.searchsorted(total, total[begin] + max_chars))
            end = min(max(end, begin + 1), begin + max_texts, len(batch))
            part = batch.slice(begin, end - begin)
            yield part, [t or "" for t in part.column(text).to_pylist()]
            begin = end


def lower_nfc(text: str) -> str:
    """Composed, lower-case text, character by character (a capital sigma always becomes σ)."""
    import unicodedata

    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


def library_encoder(path: str, split: Callable) -> WordEncoder:
    """A word encoder over a byte-level tokenizer file of the ``tokenizers`` library.

    The words that ``split`` gives are cut and normalised already, so those steps of the
    tokenizer are left out.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.normalizer = None
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def encode_words(words: list[str]) -> Iterator[list[int]]:
        for i in range(0, len(words), 10_000):
            for found in tokenizer.encode_batch_fast(words[i:i + 10_000], add_special_tokens=False):
                yield found.ids

    return WordEncoder(split, encode_words)
