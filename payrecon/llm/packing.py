"""Pack tokenized documents into training sequences of one length, balanced by cost.

A step of training waits for its most expensive sequence, and attention costs the square
of a document's length. So pieces are placed in descending length, each into the sequence
with the lowest estimated cost that still has room for it. A piece that fits nowhere is
cut, which leaves no padding. Each task packs the documents it reads, a bounded block at
a time: nothing is shuffled, and no group of documents meets in one task.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from payrecon.llm.words import batches_of_texts, library_encoder, lower_nfc, split_without_spaces
from payrecon.llm.workers import frugal, ship_package
from payrecon.sources.tables import read_table

PIECES = "doc_row long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def attention_cost(length, hidden_size: int = 4096):
    """Relative cost of a piece: a linear part, and attention within the piece, which grows with its square."""
    return length + length * length / (6 * hidden_size)


def fill_sequences(lengths: list[int], rooms: list[int]) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int, int]]]:
    """Place pieces of the given lengths into sequences with the given room.

    Returns (piece, from, length, sequence, offset) for each part placed, and (piece, from,
    length) for what no sequence had room for.
    """
    room = np.array(rooms, np.int64)
    size, cost = room.copy(), np.zeros(len(rooms))
    queue = [(-n, i, 0) for i, n in enumerate(lengths)]
    heapify(queue)
    placed, rest = [], []
    while queue:
        n, piece, begin = heappop(queue)
        n = -n
        best = int(np.where(room >= n, cost, np.inf).argmin()) if len(room) else 0
        if not len(room) or room[best] < n:  # no room for all of it: cut it
            best = int(np.where(room > 0, cost, np.inf).argmin()) if len(room) else 0
            if not len(room) or room[best] == 0:
                rest.append((piece, begin, n))
                continue
            heappush(queue, (int(room[best]) - n, piece, begin + int(room[best])))
            n = int(room[best])
        placed.append((piece, begin, n, best, int(size[best] - room[best])))
        room[best] -= n
        cost[best] += attention_cost(n)
    return placed, rest


class Packer:
    """Packs pieces as they come; keeps at most one block of them."""

    def __init__(self, first_sequence: int, max_tokens: int, block: int = 256):
        self.sequence, self.max_tokens, self.block = first_sequence, max_tokens, block
        self.waiting: list[tuple[int, int, int, np.ndarray]] = []  # document, its tokens, start, ids
        self.tokens = 0

    def add(self, doc: int, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document's ids; give the pieces that have their place now."""
        whole = len(ids) // self.max_tokens * self.max_tokens
        for start in range(0, whole, self.max_tokens):
            yield doc, start, self.max_tokens, ids[start:start + self.max_tokens].tobytes(), len(ids), self.sequence, 0
            self.sequence += 1
        if whole < len(ids):
            self.waiting.append((doc, len(ids), whole, ids[whole:].copy()))
            self.tokens += len(ids) - whole
        if self.tokens >= self.block * self.max_tokens:
            yield from self.pack([self.max_tokens] * self.block)

    def pack(self, rooms: list[int]) -> Iterator[tuple]:
        placed, rest = fill_sequences([len(ids) for *_, ids in self.waiting], rooms)
        for piece, begin, n, sequence, offset in placed:
            doc, total, start, ids = self.waiting[piece]
            yield doc, start + begin, n, ids[begin:begin + n].tobytes(), total, self.sequence + sequence, offset
        self.sequence += len(rooms)
        self.waiting = [(doc, total, start + begin, ids[begin:begin + n])
                        for (doc, total, start, ids), begin, n in ((self.waiting[p], b, n) for p, b, n in rest)]
        self.tokens = sum(n for _, _, n in rest)

    def finish(self) -> Iterator[tuple]:
        """Place the rest: full sequences, then one for each power of two in what is left over."""
        full, left = divmod(self.tokens, self.max_tokens)
        powers = [1 << b for b in reversed(range(left.bit_length())) if left >> b & 1]
        if self.tokens:
            yield from self.pack([self.max_tokens] * full + powers)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, max_tokens: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``id_col``, start, length, ids (uint32, little-endian), doc_tokens, sequence_id, offset.

    A document's tokens are the ids of its whole text and ``end_id``; a null text counts as
    empty. Sequences hold exactly ``max_tokens`` tokens, except that each task ends with
    sequences whose lengths are smaller powers of two, so that nothing is padded. Every
    row is packed, rows with a null or repeated id too. ``sequence_id`` is unique, not gapless.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    names = [f.split()[0] for f in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer, split_without_spaces)
        packer = Packer(TaskContext.get().partitionId() << 33, max_tokens)
        keys: dict[int, object] = {}  # ids of documents that still wait
        seen, ready = 0, []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            return pa.record_batch([pa.array([keys[r] for r in columns[0]], key_type),
                                    *(pa.array(c, pa.binary() if isinstance(c[0], bytes) else pa.int64()) for c in columns[1:])],
                                   ["_id", *names[1:]])

        for batch, texts in batches_of_texts(batches, "_text"):
            key_type = batch.column("_id").type
            ids, bounds = encoder.encode([lower_nfc(t) for t in texts])
            for key, a, b in zip(batch.column("_id").to_pylist(), bounds, bounds[1:], strict=False):
                keys[seen] = key
                ready += packer.add(seen, np.append(ids[a:b], end_id).astype("<u4"))
                seen += 1
            if ready:
                yield batch_of(ready)
                ready = []
            waiting = {doc for doc, *_ in packer.waiting}
            keys = {doc: key for doc, key in keys.items() if doc in waiting}
        if ready := list(packer.finish()):
            yield batch_of(ready)

    return (docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text"))
            .mapInArrow(frugal(run), PIECES.replace("doc_row long", f"_id {kind}")).withColumnRenamed("_id", id_col))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.array([zlib.crc32(ids.as_buffer()) for ids in batch.column("ids")], pa.int64())
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids_crc32", sums)

    return (pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
            .mapInArrow(digest, PIECES.replace("doc_row", "doc_id").replace("ids binary", "ids_crc32 long")))
