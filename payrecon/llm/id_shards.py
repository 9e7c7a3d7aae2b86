"""Write token ids to binary shard files with a keyed index, and read them back.

A shard holds the documents of one range of keys, in ascending order, in two files. ``.ids``
has the raw ids of all documents, one after the other. ``.index`` is little-endian:

    header         8 uint64: format, documents, rows without a key, tokens, bytes per id,
                   distinct keys, buckets, seed
    displacements  an int64 for each bucket of keys
    slots          for each distinct key 3 uint64: its fingerprint, and the first id and the
                   number of ids of its first document
    bounds         documents + 1 uint64: where each document's ids begin
    keys           an int64 for each document with a key

The index is a minimal perfect hash: each distinct key has a slot of its own and no slot is
empty. A key is found with two small reads, one more fetches its ids, whatever the size of the
shard. Fingerprints have 64 bits and differ for different keys, so an absent key is never
taken for another.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.config import new_work_dir
from payrecon.llm.words import batches_of_texts, library_encoder, split_with_spaces
from payrecon.llm.workers import ship_package
from payrecon.sources.tables import read_table

FORMAT = 2
SHARDS = "path string, shard long, n_docs long, n_tokens long, first_key long, last_key long"
READ_IDS = 1 << 20  # ids that are read at once


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of int64 keys."""
    with np.errstate(over="ignore"):
        x = np.asarray(keys, np.int64).view(np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return x ^ (x >> np.uint64(31))


def _slot(hashes: np.ndarray, displacement, size: int) -> np.ndarray:
    """The slot at a displacement; below 0 the displacement names the slot itself."""
    displacement = np.asarray(displacement, np.int64)
    with np.errstate(over="ignore"):
        tried = ((hashes >> np.uint64(20)) * np.uint64(2) + np.uint64(1)) * (displacement.astype(np.uint64) + np.uint64(1))
        tried = (tried ^ (tried >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return np.where(displacement < 0, -1 - displacement, ((tried >> np.uint64(24)) % np.uint64(size)).astype(np.int64))


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Displacements per bucket, slot per key, and the seed, for distinct keys."""
    size = len(keys)
    buckets = max(1, size // 4)
    for seed in range(1, 100):
        hashes = mixed(keys, seed)
        if len(np.unique(hashes)) < size:
            continue
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        counts = np.bincount(bucket, minlength=buckets)
        ends = np.cumsum(counts)
        displacement, slots, taken = np.zeros(buckets, np.int64), np.empty(size, np.int64), np.zeros(size, bool)
        free, done = 0, True
        for b in np.argsort(-counts, kind="stable"):
            own = order[ends[b] - counts[b]:ends[b]]
            if len(own) == 1:  # any free slot will do
                free += int(taken[free:].argmin())
                displacement[b], at = -1 - free, np.array([free])
            else:
                d = 0 if len(own) else None
                while d is not None and d < 64 * size:  # 256 displacements at a time
                    tried = np.sort(_slot(hashes[own][:, None], np.arange(d, d + 256), size), axis=0)
                    fine = np.flatnonzero(~taken[tried].any(axis=0) & (tried[1:] != tried[:-1]).all(axis=0))
                    if len(fine):
                        displacement[b] = d + fine[0]
                        break
                    d += 256
                else:
                    if len(own):
                        done = False
                        break
                    continue
                at = _slot(hashes[own], displacement[b], size)
            slots[own], taken[at] = at, True
        if done:
            return displacement, slots, seed
    raise ValueError("no perfect hash was found for these keys")


class ShardWriter:
    """Writes one shard; documents come in ascending order of their keys, those without a key first."""

    def __init__(self, path: str, id_type: str):
        self.store, self.path = fs.FileSystem.from_uri(path)
        self.id_type = np.dtype(id_type).newbyteorder("<")
        self.lengths: list[np.ndarray] = []
        self.keys: list[np.ndarray] = []
        self.missing = 0
        self.body = self.store.open_output_stream(self.path + ".ids")

    def add(self, keys: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.body.write(ids.astype(self.id_type).tobytes())
        self.lengths.append(lengths)
        self.missing += keys.null_count
        self.keys.append(keys.drop_null().to_numpy(zero_copy_only=False).astype("<i8"))

    def close(self) -> tuple[int, int, int | None, int | None]:
        """Write the index; returns the numbers of documents and tokens, and the lowest and highest key."""
        self.body.close()
        keys = np.concatenate([np.empty(0, "<i8"), *self.keys])
        bounds = np.r_[0, np.cumsum(np.concatenate([np.empty(0, np.int64), *self.lengths]))].astype("<u8")
        distinct, first = np.unique(keys, return_index=True)
        displacement, slots, seed = build_index(distinct)
        entries = np.empty((len(distinct), 3), "<u8")
        entries[slots] = np.c_[mixed(distinct, 0), bounds[first + self.missing], np.diff(bounds)[first + self.missing]]
        header = np.array([FORMAT, len(bounds) - 1, self.missing, bounds[-1], self.id_type.itemsize, len(distinct), len(displacement), seed], "<u8")
        with self.store.open_output_stream(self.path + ".index") as out:
            for part in (header, displacement.astype("<i8"), entries, bounds, keys):
                out.write(part.tobytes())
        return len(bounds) - 1, int(bounds[-1]), *((int(keys[0]), int(keys[-1])) if len(keys) else (None, None))


class ShardReader:
    """Reads documents of one shard by key or in order."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        self.index, self.body = store.open_input_file(place + ".index"), store.open_input_file(place + ".ids")
        header = np.frombuffer(self.index.read_at(64, 0), "<u8").astype(int).tolist()
        if header[0] != FORMAT:
            raise ValueError(f"{path} has format {header[0]}")
        _, self.n_docs, self.missing, self.n_tokens, width, self.size, self.buckets, self.seed = header
        self.id_type = np.dtype(f"<u{width}")
        self.slots_at = 64 + 8 * self.buckets
        self.bounds_at = self.slots_at + 24 * self.size

    def _read(self, at: int, kind: str, count: int = 1) -> np.ndarray:
        return np.frombuffer(self.index.read_at(8 * count, at), kind)

    def _ids(self, begin: int, count: int) -> np.ndarray:
        width = self.id_type.itemsize
        return np.frombuffer(self.body.read_at(count * width, begin * width), self.id_type)

    def get(self, key: int) -> np.ndarray | None:
        """The ids stored under ``key``, or None. Of repeated keys the first document counts."""
        if not self.size:
            return None
        own = np.array([key], np.int64)
        hashes = mixed(own, self.seed)
        shift = self._read(64 + 8 * int(hashes[0] % np.uint64(self.buckets)), "<i8")
        mark, begin, count = self._read(self.slots_at + 24 * int(_slot(hashes, shift, self.size)[0]), "<u8", 3)
        return self._ids(int(begin), int(count)) if mark == mixed(own, 0)[0] else None

    def documents(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """All documents in order, some at a time: their keys (fewer than documents where the first have none),
        where the ids of each begin, with the end of the last, and all their ids.

        The index is read once, and places every key's first document.
        """
        bounds = self._read(self.bounds_at, "<u8", self.n_docs + 1).astype(np.int64)
        keys = self._read(self.bounds_at + 8 * (self.n_docs + 1), "<i8", self.n_docs - self.missing)
        if len(keys):
            hashes = mixed(keys, self.seed)
            displacement = self._read(64, "<i8", self.buckets)[(hashes % np.uint64(self.buckets)).astype(np.int64)]
            entries = self._read(self.slots_at, "<u8", 3 * self.size).reshape(-1, 3)[_slot(hashes, displacement, self.size)]
            first = np.r_[True, keys[1:] != keys[:-1]]
            if (entries[:, 0] != mixed(keys, 0)).any():
                raise ValueError("the index does not fit the keys")
            bounds[self.missing:-1][first] = entries[first, 1]
        begin = 0
        while begin < self.n_docs:
            end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + READ_IDS, "right")) - 1)
            yield keys[max(0, begin - self.missing):max(0, end - self.missing)], bounds[begin:end + 1], self._ids(int(bounds[begin]), int(bounds[end] - bounds[begin]))
            begin = end


def id_type_of(tokenizer: str, end_id: int) -> str:
    """The smallest type that holds every id of a tokenizer file and ``end_id``."""
    from tokenizers import Tokenizer

    highest = max([end_id, *Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=True).values()])
    return "uint16" if highest < 1 << 16 else "uint32"


def write_id_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` and write shards in ascending order of ``id_col``.

    Returns one row per shard, in the order of ``shard``: path, shard, n_docs, n_tokens, first_key,
    last_key. The number of shards follows ``spark.sql.shuffle.partitions``. A null text counts as
    empty; rows without a key come first; rows with the same key lie side by side. A task that
    runs again writes files of its own, and only those of the successful run are returned.
    """
    ship_package(docs.sparkSession)
    id_type, names = id_type_of(tokenizer, end_id), [c.split()[0] for c in SHARDS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = library_encoder(tokenizer, split_with_spaces), None
        shard = TaskContext.get().partitionId()
        path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}"
        for batch, texts in batches_of_texts(batches, "_text"):
            writer = writer or ShardWriter(path, id_type)
            ids, bounds = encoder.encode(texts)
            writer.add(batch.column("_key"), np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1)
        if writer:
            row = pa.array([path]), *(pa.array([x], pa.int64()) for x in (shard, *writer.close()))
            yield pa.record_batch(list(row), names)

    return (docs.select(docs[id_col].cast("long").alias("_key"), docs[text_col].alias("_text"))
            .repartitionByRange("_key").sortWithinPartitions("_key", F.length("_text"), F.xxhash64("_text"))
            .mapInArrow(run, SHARDS).checkpoint())


def read_id_shards(shards: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), and ``ids`` (array<int>) of every stored document."""
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    placed = shards.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                for keys, bounds, ids in ShardReader(path).documents():
                    known = pa.array(keys, pa.int64())
                    yield pa.record_batch([
                        pa.concat_arrays([pa.nulls(len(bounds) - 1 - len(keys), pa.int64()), known]), pa.array(before + bounds[:-1], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), pa.array(ids.astype(np.int32)))], ["doc_id", "start", "ids"])

    # One shard per task: as many partitions as shards, dealt evenly.
    return (placed.select("path", "before", "shard").repartitionByRange(max(1, shards.count()), "shard")
            .mapInArrow(run, "doc_id long, start long, ids array<int>"))


def look_up(shards: DataFrame, keys: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``ids`` for each of ``keys`` that is stored; each key once, absent and null ones left out.

    The key ranges of the shards (one row a shard) tell which shard to ask.
    """
    ranges = shards.where("first_key is not null").select("first_key", "last_key", "path").orderBy("first_key").toArrow()
    first, last = ranges["first_key"].to_numpy(), ranges["last_key"].to_numpy()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column(0).to_numpy()
            at = np.searchsorted(first, key, "right") - 1
            inside = (at >= 0) & (key <= last[at]) if len(last) else np.zeros(len(key), bool)
            yield pa.record_batch([pa.array(key[inside]), ranges["path"].combine_chunks().take(pa.array(at[inside]))], ["key", "path"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in batches:
            found = []
            for key, own in zip(batch.column("key").to_pylist(), batch.column("path").to_pylist(), strict=True):
                if own != path:
                    path, reader = own, ShardReader(own)
                if (ids := reader.get(key)) is not None:
                    found.append((key, ids.tolist()))
            yield pa.record_batch([pa.array([k for k, _ in found], pa.int64()), pa.array([i for _, i in found], pa.list_(pa.int32()))], ["doc_id", "ids"])

    asked = keys.select(keys[key_col].cast("long").alias("key")).dropna().distinct()
    return (asked.mapInArrow(place, "key long, path string").repartitionByRange("path", "key").sortWithinPartitions("path", "key")
            .mapInArrow(read, "doc_id long, ids array<int>"))


def stored_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to shards and return place, number and checksum of each document's ids as read back."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            bounds = np.r_[0, np.cumsum(ids.value_lengths().to_numpy())]
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("start"), pa.array(np.diff(bounds), pa.int64()),
                pa.array([zlib.crc32(values[a:b].tobytes()) for a, b in zip(bounds, bounds[1:], strict=False)], pa.int64()),
            ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    out = new_work_dir(spark, "id_shards")
    out = out if "://" in out or out.startswith("file:") else f"file://{out}"
    shards = write_id_shards(read_table(spark, folder, "documents"), out, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_id_shards(shards).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
