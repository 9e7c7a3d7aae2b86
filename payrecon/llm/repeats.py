"""Remove every stretch of bytes that an earlier document has too.

A byte goes if some string of 50 bytes that covers it also starts in a document with a
smaller id. Sorting all suffixes of a corpus would show such strings side by side, but no
machine holds them. So the suffixes are sorted bucket by bucket, and only those that can tie:

1. A cover sample picks a few positions of every text so that each 50-byte string holds one,
   and equal strings hold it at the same place: the smallest hash of 24 bytes in the string.
   Documents are read in chunks, and the hash names of a chunk go to their buckets. Only
   names that come up in two documents can belong to a tie.
2. Around each tied position a chunk sends the stretch of suffixes that share it, once for all
   copies in the chunk. A bucket sorts the suffixes of its stretches by their first 50 bytes
   and answers which of them an earlier document has.
3. Each chunk turns the answers into removed bytes.

A chunk sends a name or a stretch once however often it holds it, so copies do not pile up in
a bucket. Names that very many chunks share are sent as single suffixes, which spreads their
surroundings over all buckets. Tasks hold one chunk or one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.config import new_work_dir
from payrecon.llm.workers import frugal, frugally, ship_package
from payrecon.sources.tables import read_table

LENGTH = 50
GRAM = 24
REACH = LENGTH - GRAM + 1  # positions of a gram within a string, and of strings around a gram
PIECE = 1 << 18
CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 32 << 20  # text per bucket
COMMON = 64  # chunks; a name in more of them is sent as single suffixes
_POSITION = np.uint64(19)
_LAST = np.iinfo(np.int64).max


@cache
def _hashing() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers for the bytes, and the powers of a base and of its inverse modulo 2 ** 64."""
    base = 0x9E3779B97F4A7C15
    size = PIECE + LENGTH
    with np.errstate(over="ignore"):
        power, inverse = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
        power[0] = inverse[0] = 1
        return np.random.default_rng(50).integers(1, 1 << 64, 256, np.uint64), np.cumprod(power), np.cumprod(inverse)


def _scramble(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last suffix, name and digest of each stretch of suffixes that share a sampled position.

    ``data`` holds the texts' bytes one after the other, ``ends`` where each text ends. Only
    suffixes with 50 bytes left in their text count. The digest is of all bytes that the
    stretch's strings cover.
    """
    table, power, inverse = _hashing()
    found = []
    for begin in range(0, max(0, len(data) - LENGTH + 1), PIECE):
        own = data[begin:begin + PIECE + LENGTH - 1]
        n = len(own) - LENGTH + 1
        edge = np.zeros(n + 1, np.int32)
        near = ends[(ends > begin) & (ends < begin + n + LENGTH - 1)] - begin
        np.add.at(edge, np.clip(near - LENGTH + 1, 0, n), 1)
        np.add.at(edge, np.clip(near, 0, n), -1)
        valid = np.cumsum(edge[:-1]) == 0
        with np.errstate(over="ignore"):
            total = np.r_[np.uint64(0), np.cumsum(table[own] * power[:len(own)])]
            gram = _scramble((total[GRAM:] - total[:-GRAM]) * inverse[:len(total) - GRAM])
            low = (gram >> _POSITION << _POSITION) | np.arange(len(gram), dtype=np.uint64)
            for step in (1, 2, 4, 8):
                low = np.minimum(low[:-step], low[step:])
            low = np.minimum(low[:n], low[REACH - 16:REACH - 16 + n])
            change = np.r_[True, low[1:] != low[:-1], True]
            first = np.flatnonzero(valid & (change[:-1] | np.r_[True, ~valid[:-1]]))
            last = np.flatnonzero(valid & (change[1:] | np.r_[~valid[1:], True]))
            digest = (total[last + LENGTH] - total[first]) * inverse[first]
        found.append((first + begin, last + begin, low[first] >> _POSITION, _scramble(digest + (last - first).astype(np.uint64))))
    if not found:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _string_hashes(rows: np.ndarray) -> np.ndarray:
    """Hash of each string of 50 bytes in rows of ``LENGTH + n - 1`` bytes: n for a row."""
    table, power, inverse = _hashing()
    with np.errstate(over="ignore"):
        total = np.cumsum(np.c_[np.zeros(len(rows), np.uint64), table[rows] * power[:rows.shape[1]]], axis=1, dtype=np.uint64)
        return _scramble((total[:, LENGTH:] - total[:, :-LENGTH]) * inverse[:rows.shape[1] - LENGTH + 1])


def squeeze(values: np.ndarray) -> bytes:
    """An array's bytes, compressed, after their number."""
    raw = np.ascontiguousarray(values).view(np.uint8)
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", 5).compress(raw, asbytes=True)


def expand(packed: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], size, "zstd"), kind) if size else np.empty(0, kind)


def squeeze_sorted(names: np.ndarray) -> bytes:
    """Ascending numbers, kept as their steps."""
    return squeeze(np.diff(names, prepend=np.uint64(0)))


def expand_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(expand(packed, np.uint64), dtype=np.uint64)


def _digests(text: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hash of the ``size`` bytes from each beginning."""
    table, power, _ = _hashing()
    at = np.arange(LENGTH + REACH - 1)
    with np.errstate(over="ignore"):
        parts = table[text[begin[:, None] + at]] * power[at]
        return _scramble(np.where(at < size[:, None], parts, np.uint64(0)).sum(axis=1, dtype=np.uint64) + size.astype(np.uint64))


class Chunk:
    """Some documents, as Arrow rows, and the bytes of their texts."""

    def __init__(self, packed: bytes, id_col: str, text_col: str):
        self.rows = pa.ipc.open_stream(packed).read_all().combine_chunks()
        texts = self.rows.column(text_col).cast(pa.large_binary()).fill_null(b"").combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.chunk(0) if texts.num_chunks else pa.array([], pa.large_binary())
        lengths = np.array([len(t) for t in (x.as_buffer() for x in texts)], np.int64)
        self.data = np.frombuffer(b"".join(x.as_buffer() for x in texts), np.uint8)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.ids = self.rows.column(id_col).cast(pa.int64()).fill_null(_LAST).to_numpy()
        self.first, self.last, self.name, self.digest = stretches(self.data, self.ends)
        self.doc = np.searchsorted(self.ends, self.first, "right")

    def names(self) -> np.ndarray:
        """Names in the chunk in ascending order; the last bit tells if two documents have it."""
        order = np.argsort(self.name, kind="stable")
        name, ids = self.name[order], self.ids[self.doc[order]]
        begin = np.flatnonzero(np.r_[True, name[1:] != name[:-1]]) if len(name) else np.empty(0, np.int64)
        if not len(begin):
            return name
        several = np.minimum.reduceat(ids, begin) != np.maximum.reduceat(ids, begin)
        return name[begin] << np.uint64(1) | several

    def tie(self, shared: np.ndarray) -> None:
        """Keep the stretches with a shared name. The last bit of a name tells if it is a common one."""
        shared = np.sort(shared)
        at = np.minimum(np.searchsorted(shared >> np.uint64(1), self.name), max(0, len(shared) - 1))
        tied = np.flatnonzero(shared[at] >> np.uint64(1) == self.name) if len(shared) else np.empty(0, np.int64)
        common = (shared[at[tied]] & np.uint64(1)).astype(bool) if len(tied) else np.empty(0, bool)
        whole, split = tied[~common], tied[common]
        sizes = self.last[split] - self.first[split] + 1
        single = np.repeat(self.first[split] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        hashes = np.concatenate([np.empty(0, np.uint64), *(_string_hashes(self.data[single[i:i + PIECE // 8, None] + np.arange(LENGTH)])[:, 0]
                                                           for i in range(0, len(single), PIECE // 8))])
        self.first, self.last = np.r_[self.first[whole], single], np.r_[self.last[whole], single]
        self.name, self.digest = np.r_[self.name[whole], hashes], np.r_[self.digest[whole], hashes]
        self.whole = np.r_[np.ones(len(whole), bool), np.zeros(len(single), bool)]
        self.doc = np.r_[self.doc[whole], np.repeat(self.doc[split], sizes)]
        # Copies within the chunk are asked about once, for the earliest document that has them.
        _, self.sample, self.group = np.unique(self.digest, return_index=True, return_inverse=True)
        self.earliest = np.full(len(self.sample), _LAST)
        np.minimum.at(self.earliest, self.group, self.ids[self.doc])


def _by_bucket(names: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Bucket numbers and which of the names belong there, in a fixed order."""
    bucket = (_scramble(names) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    begin = np.flatnonzero(np.r_[True, np.diff(bucket[order]) > 0]) if len(order) else []
    for part in np.split(order, begin[1:]) if len(order) else []:
        yield int(bucket[part[0]]), part


def _table(names: list[str], kinds: list[pa.DataType], rows: list[tuple]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def shared_names(asked: pa.Table, common: int = COMMON) -> pa.Table:
    """Which names of each chunk come up in two documents of the corpus."""
    parts = [expand_sorted(b) for b in asked.column("names").to_pylist()]
    every = np.concatenate(parts)
    name, back, chunks = np.unique(every >> np.uint64(1), return_inverse=True, return_counts=True)
    tied = chunks > 1
    tied[back[(every & np.uint64(1)).astype(bool)]] = True
    answer = name << np.uint64(1) | (chunks > common)
    rows, at = [], 0
    for chunk, part in zip(asked.column("chunk").to_pylist(), parts, strict=True):
        own = back[at:at + len(part)]
        at += len(part)
        rows.append((chunk, squeeze_sorted(answer[own[tied[own]]])))
    return _table(["chunk", "names"], [pa.int64(), pa.binary()], rows)


def earlier_suffixes(asked: pa.Table) -> pa.Table:
    """For each stretch asked about, which of its suffixes an earlier document has: one bit each."""
    get = lambda column, kind: [expand(b, kind) for b in asked.column(column).to_pylist()]
    sizes = [len(x) for x in get("ids", np.int64)]
    name, ids = np.concatenate(get("names", np.uint64)), np.concatenate(get("ids", np.int64))
    width, text = np.concatenate(get("widths", np.uint8)).astype(np.int64), np.concatenate(get("texts", np.uint8))
    covered = np.where(width > 0, width + LENGTH - 1, 0)
    begin = np.cumsum(covered) - covered
    text = np.r_[text, np.zeros(LENGTH + REACH, np.uint8)]
    digest = np.concatenate([_digests(text, begin[i:i + PIECE // 8], covered[i:i + PIECE // 8]) for i in range(0, len(ids), PIECE // 8)])
    digest = np.where(width > 0, digest, name)
    _, sample, back = np.unique(digest, return_index=True, return_inverse=True)
    first = np.full(len(sample), _LAST)
    np.minimum.at(first, back, ids)
    best = np.repeat(first[:, None], REACH, axis=1)
    # Stretches with one name but different surroundings may still share some of their suffixes: sort those.
    _, name_of, like = np.unique(name[sample], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero((like[name_of] > 1) & (width[sample] > 0))
    if len(mixed):
        hashes = np.concatenate([_string_hashes(text[begin[sample[mixed[i:i + PIECE // 8]], None] + np.arange(LENGTH + REACH - 1)])
                                 for i in range(0, len(mixed), PIECE // 8)])
        real = np.arange(REACH) < width[sample[mixed]][:, None]
        owner = np.broadcast_to(first[mixed][:, None], real.shape)[real]
        _, suffix = np.unique(hashes[real], return_inverse=True)
        earliest = np.full(suffix.max() + 1, _LAST)
        np.minimum.at(earliest, suffix, owner)
        found = best[mixed]
        found[real] = earliest[suffix]
        best[mixed] = found
    bits = np.concatenate([(best[back[i:i + PIECE]] < ids[i:i + PIECE, None]) @ (1 << np.arange(REACH)) for i in range(0, len(ids), PIECE)]).astype(np.uint32)
    parts = np.split(bits, np.cumsum(sizes)[:-1])
    return _table(["chunk", "bucket", "bits"], [pa.int64(), pa.int64(), pa.binary()],
                  [(c, b, squeeze(x)) for c, b, x in zip(asked.column("chunk").to_pylist(), asked.column("bucket").to_pylist(), parts, strict=True)])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = CHUNK_BYTES,
                   common: int = COMMON, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (binary: the text without its repeats), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A null text counts as empty. A row without an id counts as later than all others; rows
    with the same id do not remove each other's text. Columns that already have the added
    names are replaced. The rows are written once to the shared working folder, compressed,
    in chunks of about ``chunk_bytes`` of text; ``common`` is the number of chunks from which
    a shared name is sent as single suffixes. Neither changes the result.

    A cut may fall within a character. With ``whole_characters``, ``kept`` lacks the bytes that
    are left of it too; ``n_removed`` does not count them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*added)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, waiting, size = TaskContext.get().partitionId() << 33, [], 0

        def packed() -> pa.RecordBatch:
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, waiting[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))) as stream:
                for part in waiting:
                    stream.write_batch(part)
            return pa.record_batch([pa.array([chunk]), pa.array([size]), pa.array([out.getvalue().to_pybytes()], pa.binary())], ["chunk", "n_bytes", "docs"])

        for batch in batches:
            lengths = np.cumsum([len(t) if t else 0 for t in batch.column(text_col).cast(pa.binary()).to_pylist()])
            at = 0
            while at < len(batch):
                before = lengths[at - 1] if at else 0
                end = min(len(batch), int(np.searchsorted(lengths, before + chunk_bytes - size)) + 1)
                waiting.append(batch.slice(at, end - at))
                size += int(lengths[end - 1] - before)
                at = end
                if size >= chunk_bytes:
                    yield packed()
                    chunk, waiting, size = chunk + 1, [], 0
        if waiting:
            yield packed()

    folder = f"{new_work_dir(spark, 'repeats')}/chunks"
    docs.mapInArrow(frugal(pack), "chunk long, n_bytes long, docs binary").write.option("compression", "none").parquet(folder)
    chunks = spark.read.schema("chunk long, n_bytes long, docs binary").parquet(folder)
    total = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_BYTES)

    def ask_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch.column("chunk").to_pylist(), batch.column("docs"), strict=True):
                names = Chunk(packed.as_buffer(), id_col, text_col).names()
                rows = [(bucket, number, squeeze_sorted(names[own])) for bucket, own in _by_bucket(names >> np.uint64(1), buckets)]
                yield from _table(["bucket", "chunk", "names"], [pa.int64(), pa.int64(), pa.binary()], rows).to_batches()

    def tied(left: pa.Table, right: pa.Table, column: str) -> Chunk | None:
        if not len(left):
            return None
        chunk = Chunk(left.column("docs")[0].as_buffer(), id_col, text_col)
        chunk.tie(np.concatenate([np.empty(0, np.uint64), *(expand_sorted(b) for b in right.column(column).to_pylist() if b)]))
        return chunk

    def ask_suffixes(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, chunk = [], tied(left, right, "names")
        if chunk:
            number = left.column("chunk")[0].as_py()
            for bucket, own in _by_bucket(chunk.name[chunk.sample], buckets):
                at = chunk.sample[own]
                width = np.where(chunk.whole[at], chunk.last[at] - chunk.first[at] + 1, 0)
                text = b"".join(chunk.data[a:a + w + LENGTH - 1].tobytes() for a, w in zip(chunk.first[at].tolist(), width.tolist(), strict=True) if w)
                rows.append((bucket, number, *map(squeeze, (chunk.name[at], chunk.earliest[own], width.astype(np.uint8), np.frombuffer(text, np.uint8)))))
        return _table(["bucket", "chunk", "names", "ids", "widths", "texts"], [pa.int64()] * 2 + [pa.binary()] * 4, rows)

    fields = [f for f in docs.schema if f.name not in added]
    schema = T.StructType([*fields, T.StructField("kept", T.BinaryType()), *(T.StructField(n, T.LongType()) for n in added[1:])])

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk = tied(left, right, "names")
        bits = np.zeros(len(chunk.sample), np.uint32)
        answers = {b: x for b, x in zip(right.column("bucket").to_pylist(), right.column("bits").to_pylist(), strict=True) if x}
        for bucket, own in _by_bucket(chunk.name[chunk.sample], buckets):
            bits[own] = expand(answers[bucket], np.uint32)
        later = chunk.ids[chunk.doc] > chunk.earliest[chunk.group]
        bits = np.where(later, np.uint32((1 << REACH) - 1), bits[chunk.group])
        cover = np.zeros(len(chunk.data) + 1, np.int32)
        for i in range(REACH):
            at = chunk.first[(bits >> np.uint32(i) & np.uint32(1)).astype(bool) & (chunk.first + i <= chunk.last)] + i
            np.add.at(cover, at, 1)
            np.add.at(cover, at + LENGTH, -1)
        gone = np.cumsum(cover[:-1]) > 0
        kept, removed, spans = [], [], []
        for a, b in zip(chunk.starts.tolist(), chunk.ends.tolist(), strict=True):
            own = gone[a:b]
            removed.append(int(own.sum()))
            spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
            rest = chunk.data[a:b][~own].tobytes() if removed[-1] else chunk.data[a:b].tobytes()
            kept.append(rest.decode("utf-8", "ignore").encode() if whole_characters and removed[-1] else rest)
        out = chunk.rows
        for name, values, kind in (("kept", kept, pa.binary()), ("n_bytes", (chunk.ends - chunk.starts).tolist(), pa.int64()),
                                   ("n_removed", removed, pa.int64()), ("n_spans", spans, pa.int64())):
            out = out.append_column(name, pa.array(values, kind))
        return out

    names = (chunks.select("chunk", "docs").mapInArrow(frugal(ask_names), "bucket long, chunk long, names binary")
             .groupBy("bucket").applyInArrow(lambda asked: frugally(shared_names, asked, common), "chunk long, names binary").checkpoint())
    asked = (chunks.groupBy("chunk").cogroup(names.groupBy("chunk"))
             .applyInArrow(lambda left, right: frugally(ask_suffixes, left, right), "bucket long, chunk long, names binary, ids binary, widths binary, texts binary"))
    answers = asked.groupBy("bucket").applyInArrow(lambda asked: frugally(earlier_suffixes, asked), "chunk long, bucket long, bits binary")
    both = names.select("chunk", "names", F.lit(None).cast("long").alias("bucket"), F.lit(None).cast("binary").alias("bits")) \
        .unionByName(answers.select("chunk", F.lit(None).cast("binary").alias("names"), "bucket", "bits"))
    return chunks.groupBy("chunk").cogroup(both.groupBy("chunk")).applyInArrow(lambda left, right: frugally(cut, left, right), schema)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
