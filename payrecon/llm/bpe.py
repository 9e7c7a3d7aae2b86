"""Byte-level BPE encoding and decoding by backtracking over longest matches.

A word's bytes are read as Latin-1 characters, so that an Aho-Corasick automaton over the
vocabulary finds every token in them. The encoder takes the longest token at each
position and steps back to a shorter one, or to the previous token, when two neighbours
could not stand side by side after the merges. Each position is given up at most once and
the answer for a pair of neighbours is kept, so the work grows with the length of the word.
The result is the one that the merges in rank order give.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from payrecon.llm.words import WordEncoder, batches_of_texts, split_with_spaces
from payrecon.llm.workers import ship_package
from payrecon.sources.tables import read_table


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings, ranked in merge order."""

    def __init__(self, tokens: list[bytes], max_pairs: int = 1_000_000):
        import ahocorasick

        self.max_pairs = max_pairs
        self.tokens = tokens
        self.ranks = {t: i for i, t in enumerate(tokens)}
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for i, t in enumerate(tokens):
            self.automaton.add_word(t.decode("latin-1"), (i, len(t)))
        self.automaton.make_automaton()

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Read a file with one base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
        if [r for r, _ in ranked] != list(range(len(ranked))):
            raise ValueError("the ranks of the vocabulary have gaps")
        return cls([t for _, t in ranked])

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        if token not in self._halves:
            parts = [self.ranks[bytes([b])] for b in self.tokens[token]]
            while len(parts) > 2:
                merged = [self.ranks.get(self.tokens[a] + self.tokens[b], len(self.tokens))
                          for a, b in zip(parts, parts[1:], strict=False)]
                i = min(range(len(merged)), key=merged.__getitem__)
                if merged[i] >= token:
                    break
                parts[i:i + 2] = [merged[i]]
            self._halves[token] = tuple(parts) if len(parts) == 2 else None
        return self._halves[token]

    def reachable(self, token: int) -> bool:
        """Whether merges can make the token at all."""
        return len(self.tokens[token]) == 1 or self.halves(token) is not None

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges leave ``left`` and ``right`` as neighbours.

        Undo the merges of both tokens, latest first. If at some moment the two pieces at
        the border could merge before the merge just undone, they would have.
        """
        pair = (left, right)
        known = self._fits.get(pair)
        if known is None:
            if len(self._fits) >= self.max_pairs:
                self._fits.clear()
            known = self._fits[pair] = self._undo(left, right)
        return known

    def _undo(self, left: int, right: int) -> bool:
        next_left = next_right = len(self.tokens)  # ranks of the merges that take the border pieces away
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            # At equal rank the leftmost merge goes first.
            if joined is not None and (joined < next_left and joined <= next_right):
                return False
            a, b = self.halves(left), self.halves(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and left > right:
                next_left, left = left, a[1]
                next_right = min(next_right, next_left)
            else:
                next_right, right = right, b[0]
                next_left = min(next_left, next_right + 1)

    def encode_word(self, word: bytes) -> list[int]:
        whole = self.ranks.get(word)
        if whole is not None and self.reachable(whole):
            return [whole]
        choices: list[list[int]] = [[] for _ in word]
        for end, (token, size) in self.automaton.iter(word.decode("latin-1")):
            if self.reachable(token):
                choices[end + 1 - size].append(token)  # longest last
        path: list[int] = []
        left: list[list[int]] = []
        at, dead = 0, set()
        options = choices[0].copy() if word else []
        while at < len(word):
            while options:
                token = options.pop()
                end = at + len(self.tokens[token])
                if end not in dead and (not path or self.fits(path[-1], token)):
                    path.append(token)
                    left.append(options)
                    at, options = end, choices[end].copy() if end < len(word) else []
                    break
            else:
                dead.add(at)
                at -= len(self.tokens[path.pop()])
                options = left.pop()
        return path

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` (array<int>) and ``decoded`` (binary) of every whole text.

    A null text counts as empty: no ids, no bytes. Rows with a null id or a repeated id
    are encoded like any other. ``vocabulary`` is the path of the rank file on the executors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.from_file(vocabulary)
        encoder = WordEncoder(split_with_spaces, lambda words: (bpe.encode_word(w.encode()) for w in words))
        for batch, texts in batches_of_texts(batches, "_text"):
            ids, bounds = encoder.encode(texts)
            decoded = [bpe.decode(ids[a:b].tolist()) for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.record_batch([batch.column("_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                                   pa.array(decoded, pa.binary())], ["_id", "ids", "decoded"])

    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text"))
            .mapInArrow(run, f"_id {kind}, ids array<int>, decoded binary").withColumnRenamed("_id", id_col))


def document_ids_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the ids of every document, and the digest of the bytes they decode to."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, decoded = batch.column("ids"), batch.column("decoded")
            values, bounds = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4"), np.r_[0, np.cumsum(ids.value_lengths().to_numpy())]
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()),
                pa.array([hashlib.sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(bounds, bounds[1:], strict=False)], pa.string()),
                pa.array([hashlib.sha256(d.as_buffer()).hexdigest() for d in decoded], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return (encode_and_decode(read_table(spark, folder, "documents"), vocabulary)
            .mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))
