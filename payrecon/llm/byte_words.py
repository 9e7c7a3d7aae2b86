"""Words of a batch of texts as array positions in their UTF-8 bytes.

For words that only ASCII characters separate, the bytes of an Arrow column can be split and
hashed at once, without making a string for any text or word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0x94D049BB133111EB)


def byte_table(members: bytes) -> np.ndarray:
    """Whether a byte is one of ``members``, for every byte."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def slices(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of Arrow batches with about ``max_bytes`` of text each; a longer text is a part of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, begin = np.r_[0, np.cumsum(sizes, dtype=np.int64)], 0
        while begin < len(batch):
            end = max(int(np.searchsorted(total, total[begin] + max_bytes, "right")) - 1, begin + 1)
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in a row, and where each text begins (one more entry than texts). Null: empty."""
    column = pc.fill_null(column, "")
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    content = column.buffers()[2]
    data = np.frombuffer(content, np.uint8)[bounds[0]:bounds[-1]] if content else np.empty(0, np.uint8)
    return data, bounds - bounds[0]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end positions of the longest runs of ``inside`` that cross none of ``bounds``."""
    cut = np.zeros(len(inside) + 1, bool)
    cut[bounds] = True
    first = np.flatnonzero(inside & (cut[:-1] | ~np.r_[False, inside[:-1]]))
    end = np.flatnonzero(inside & (cut[1:] | ~np.r_[inside[1:], False])) + 1
    return first, end


def totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set ``flags`` between successive ``bounds``."""
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][bounds])


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, x, np.uint64)]) for x in (_BASE, pow(_BASE, -1, 1 << 64)))


def hash_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``hash_between`` needs to hash any stretch of ``data``."""
    with np.errstate(over="ignore"):
        power, inverse = _powers(1 << max(16, len(data).bit_length()))
        mixed = (data.astype(np.uint64) + np.uint64(1)) * _MIX
        mixed ^= mixed >> np.uint64(31)
        mixed *= power[:len(data)]
        return np.r_[np.uint64(0), np.cumsum(mixed)], inverse


def hash_between(sums: tuple[np.ndarray, np.ndarray], first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from ``first`` to ``end``, the same wherever they lie."""
    total, inverse = sums
    with np.errstate(over="ignore"):
        return (total[end] - total[first]) * inverse[first] + (end - first).astype(np.uint64) * _MIX


def window_hashes(keys: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where ``size`` successive keys have one owner, and a hash of each such window."""
    if len(keys) < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.flatnonzero(owner[:len(keys) - size + 1] == owner[size - 1:])
    total = np.zeros(len(at), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(size):
            total = (total ^ (total >> np.uint64(29))) * _MIX + keys[at + i]
    return at, total
