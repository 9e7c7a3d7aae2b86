"""Exact top-k search by inner product, one range of documents at a time.

Queries are written in sets to the shared folder, where every task reads them one set at a
time. A task arranges its vectors in blocks of like ones and keeps what bounds the score of
any vector of a block: the largest and smallest value of each term, and the block's centre
and radius. For each query, blocks are scored in descending order of that bound, from the
block's own forward index, until no remaining bound reaches the query's k-th best score.

That score is known early: a small sample of the vectors gives every query a floor before
the search begins, and a task carries what it has found on to its next vectors. Both only
save work; the result is exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.config import new_work_dir
from payrecon.llm.workers import ship_package
from payrecon.sources.tables import read_table

QUERIES_AT_ONCE = 4096
VECTORS_AT_ONCE = 1 << 15
SAMPLE = 4096  # vectors that give the queries their floors
BLOCK = 128


class Blocks(NamedTuple):
    """Vectors in blocks, and for each block the bounds of its terms, its centre and its radius."""

    members: list[tuple[np.ndarray, np.ndarray]]
    high: np.ndarray
    low: np.ndarray
    centre: np.ndarray
    radius: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that any vector of each block can score for each query."""
        terms = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        ball = queries @ self.centre.T + np.linalg.norm(queries, axis=1)[:, None] * self.radius
        return np.minimum(terms, ball + np.abs(ball) * 1e-4 + 1)  # room for rounding, which whole terms don't need


def arrange(vectors: np.ndarray, ids: np.ndarray, block: int = BLOCK) -> Blocks:
    """Blocks of like vectors: each joins the nearest of a few spread-out ones, so that bounds are tight."""
    pivots = vectors[np.linspace(0, len(vectors) - 1, max(1, len(vectors) // block)).astype(int)]
    near = (vectors @ pivots.T - (pivots * pivots).sum(axis=1) / 2).argmax(axis=1)
    order = np.lexsort((ids, near))
    begins = np.flatnonzero(np.r_[True, near[order][1:] != near[order][:-1]])
    cuts = [c for a, b in zip(begins, [*begins[1:], len(order)], strict=True) for c in range(a, b, block)]
    members = [(vectors[own], ids[own]) for own in np.split(order, cuts[1:])]
    centre = np.stack([v.mean(axis=0, dtype=float) for v, _ in members]).astype(vectors.dtype)
    radius = np.array([np.linalg.norm(v - c, axis=1).max() for (v, _), c in zip(members, centre, strict=True)])
    return Blocks(members, np.stack([v.max(axis=0) for v, _ in members]), np.stack([v.min(axis=0) for v, _ in members]), centre, radius)


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, blocks: Blocks, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The k best scores and ids of every query, and how many times a block was scored for a query.

    Scores below the query's ``floor`` may be missing; unused places hold -inf. Ties go to the
    smaller id.
    """
    bounds = blocks.bounds(queries)
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    active, scored = np.arange(len(queries)), 0
    for step in range(len(blocks.members)):
        # An equal bound may still hold a smaller id.
        active = active[bounds[active, order[active, step]] >= np.maximum(scores[active, -1], floor[active])]
        if not len(active):
            break
        scored += len(active)
        following = order[active, step]
        for b in np.unique(following):
            own = active[following == b]
            vectors, ids = blocks.members[b]
            new = (queries[own] @ vectors.T).astype(float)
            new[query_ids[own][:, None] == ids[None, :]] = -np.inf
            all_scores = np.c_[scores[own], new]
            all_ids = np.c_[found[own], np.broadcast_to(ids, new.shape)]
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[own], found[own] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
    return scores, found, scored


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of a matrix, in the smallest type that keeps their products exact."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size) if size else np.zeros((len(column), 1))
    most = np.abs(values).max(initial=0) ** 2 * max(size, 1)
    if most >= 2 ** 53:
        raise ValueError("scores of these vectors would not be exact")
    return values.astype(np.float32) if most < 2 ** 24 else values


def _read_set(path: str, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_stream(place) as source:
        table = pa.ipc.open_stream(source).read_all().combine_chunks()
    number, ids, floor = (table[c].to_numpy() for c in ("number", "id", "floor"))
    return number, ids, floor, _matrix(table["v"].combine_chunks(), size)


def write_query_sets(queries: DataFrame, sample: pa.Table, size: int, k: int, folder: str) -> list[str]:
    """Write numbered queries with their floors, at most ``QUERIES_AT_ONCE`` to a file; returns the files."""
    blocks = arrange(_matrix(sample["v"].combine_chunks(), size), sample["id"].to_numpy()) if len(sample) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERIES_AT_ONCE):
                part = batch.slice(start, QUERIES_AT_ONCE)
                floor, ids = np.full(len(part), -np.inf), part.column("id").to_numpy()
                if blocks:
                    floor = search_blocks(_matrix(part.column("v"), size), ids, blocks, k, floor)[0][:, -1]
                part = part.append_column("floor", pa.array(floor))
                path = f"{folder}/queries-{uuid.uuid4().hex}"
                store, place = fs.FileSystem.from_uri(path)
                with store.open_output_stream(place) as out, pa.ipc.new_stream(out, part.schema) as writer:
                    writer.write_batch(part)
                yield pa.record_batch([pa.array([path])], ["path"])

    return [r["path"] for r in queries.mapInArrow(run, "path string").collect()]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` of each query's ``k`` best vectors.

    Vectors are arrays of whole numbers; a shorter one counts as if zeros followed. Rows with a
    null id or vector take no part; a row with the query's own id is not a candidate. Queries
    that share an id each have ranks of their own. Scores are summed in floating point, which
    is exact while no sum exceeds 2 ** 53; a larger one raises an error.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(rows[id_col].cast("long").alias("id"), rows[vector_col].alias("v")).where("id is not null and v is not null")

    candidates, asked = usable(vectors), usable(queries)
    counts = candidates.unionByName(asked).agg(F.max(F.size("v")).alias("size"), F.min(F.size("v")).alias("least"), F.count("*").alias("n")).first()
    size = counts["size"] or 0
    if counts["least"] != size:
        candidates, asked = (x.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("v")))) for x in (candidates, asked))
    # A few times the sample's size at most reaches the driver, whatever the number of vectors.
    share = min(1_000_000, -(-SAMPLE * 1_000_000 // max(1, counts["n"])))
    sample = candidates.where(F.pmod(F.xxhash64("id", F.lit(8)), F.lit(1_000_000)) < share).limit(2 * SAMPLE).toArrow()
    folder = new_work_dir(spark, "query_sets")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    sets = write_query_sets(asked.withColumn("number", F.monotonically_increasing_id()), sample, size, k, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[str, np.ndarray] = {}
        held: list[pa.RecordBatch] = []

        def search() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            blocks = arrange(_matrix(table["v"].combine_chunks(), size), table["id"].to_numpy())
            for path in sets:
                number, query_ids, floor, matrix = _read_set(path, size)
                floor = floors.get(path, floor)
                scores, ids, _ = search_blocks(matrix, query_ids, blocks, k, floor)
                floors[path] = np.maximum(floor, scores[:, -1])
                real = np.isfinite(scores) & (scores >= floor[:, None])
                owner = np.broadcast_to(np.arange(len(scores))[:, None], scores.shape)[real]
                yield pa.record_batch([pa.array(number[owner]), pa.array(query_ids[owner]), pa.array(ids[real]), pa.array(scores[real].astype(np.int64))],
                                      ["number", "query_id", "id", "score"])

        for batch in batches:
            if len(batch):
                held.append(batch)
            if sum(map(len, held)) >= VECTORS_AT_ONCE:
                yield from search()
                held.clear()
        if held:
            yield from search()

    found = candidates.mapInArrow(run, "number long, query_id long, id long, score long")
    best = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every 50th embedding among all others, by the product of their whole-number codes."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    usable = rows.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    coded = usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k(coded, coded.where("vec_id % 50 = 0"), 5)
