"""Document fingerprints: every shingle hash below one fixed fraction of the hash range.

Because the fraction is the same for all texts, the sketches of two texts of very different
length sample the same shingles. They can be merged by union, and they estimate how alike two
texts are and how much of one is contained in the other.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from payrecon.llm.workers import reuse_freed_memory, ship_package

SHINGLE = 8  # code points
FRACTION = 1 / 8  # of all shingles: about 60 for a text of 500 characters
_RANGE = 1 << 32


def sketch(text: str) -> np.ndarray:
    """The kept hashes of a text's distinct shingles, in ascending order. A shorter text is one shingle."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(points):
        return np.empty(0, np.uint32)
    width = min(SHINGLE, len(points))
    total = np.zeros(len(points) - width + 1, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(width):
            total = total * np.uint64(0xD6E8FEB86659FD93) + points[i:i + len(total)] + np.uint64(1)
        total = (total ^ (total >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    hashes = (total >> np.uint64(32)).astype(np.uint32)
    return np.unique(hashes[hashes < int(_RANGE * FRACTION)])


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts taken together."""
    return np.union1d(a, b)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of both texts that they have in common; 0 if nothing of either was kept."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(1, len(a) + len(b) - common)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 0 if nothing of ``a`` was kept."""
    return len(np.intersect1d(a, b, assume_unique=True)) / max(1, len(a))


def encode_fingerprint(text: str) -> str:
    """A checksum of the whole text, which tells apart texts too short to leave a hash, and its sketch."""
    return base64.b64encode(zlib.crc32(text.encode()).to_bytes(4, "little") + sketch(text).astype("<u4").tobytes()).decode()


def decode_sketch(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")[1:]


def _likeness_of(a: str, b: str) -> float:
    return 1.0 if a == b else likeness(decode_sketch(a), decode_sketch(b))


def fingerprint_documents(docs: DataFrame, text_col: str = "text", others: dict[str, str] | None = None) -> DataFrame:
    """``docs`` without its texts, with the ``fingerprint`` of each whole text.

    ``others`` names further text columns to compare with: ``{"edited": column}`` adds
    ``edited_fingerprint`` and ``near_edited``, the likeness of both fingerprints (1 for equal ones). Null
    texts count as empty. Rows and repeats stay; columns that are already named so are replaced.
    """
    ship_package(docs.sparkSession)
    others = others or {}
    sources = {"fingerprint": text_col} | {f"{name}_fingerprint": column for name, column in others.items()}
    new = [T.StructField(name, T.StringType()) for name in sources] + [T.StructField(f"near_{name}", T.DoubleType()) for name in others]
    left_out = {c.lower() for c in [*sources.values(), *(f.name for f in new)]}
    kept = [f for f in docs.schema if f.name.lower() not in left_out]
    names = [f.name for f in [*kept, *new]]
    texts = [docs[c].alias(f"_text{i}") for i, c in enumerate(sources.values())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                marks = [[encode_fingerprint(t.as_py() or "") for t in part.column(f"_text{i}")] for i in range(len(sources))]
                near = [[_likeness_of(a, b) for a, b in zip(marks[0], other, strict=True)] for other in marks[1:]]
                yield pa.record_batch([*(part.column(f.name) for f in kept), *(pa.array(m, pa.string()) for m in marks), *(pa.array(n, pa.float64()) for n in near)], names)

    return docs.select(*(docs[f.name] for f in kept), *texts).mapInArrow(run, T.StructType([*kept, *new]))
