"""Set up the Python workers on the executors, and keep them small."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parents[1]


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors, once for each Spark application."""
    context = spark.sparkContext
    if getattr(context, "_shipped_package", None) != PACKAGE.name and PACKAGE.is_dir():
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name)
        context.addPyFile(archive)
        context._shipped_package = PACKAGE.name


def reuse_freed_memory(most_bytes: int = 1 << 27) -> None:
    """Let this process keep up to ``most_bytes`` of freed memory for its next arrays.

    By default the memory of every larger array goes back to the system, and fetching
    new pages can cost several times the arithmetic. Does nothing where the C library has no such setting.
    """
    if mallopt := getattr(ctypes.CDLL(None), "mallopt", None):
        for setting, value in ((-3, 1 << 25), (-1, most_bytes), (-2, 1 << 24)):  # size from which arrays are mapped, trim threshold, padding
            mallopt(setting, value)


def hand_back_memory() -> None:
    """Return this process's freed memory to the system, as far as Arrow and the C library can."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def frugal(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on a task's batches that keeps no freed memory after the last one.

    Spark's Python workers outlive their tasks. While they wait for the next one, an executor's
    other workers and its JVM need the memory.
    """
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        hand_back_memory()

    return run


def frugally(work: Callable[..., pa.Table], *given) -> pa.Table:
    """What ``work`` makes of a group. The memory that it freed is not kept."""
    done = work(*given)
    hand_back_memory()
    return done
