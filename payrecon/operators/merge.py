"""Keyed merge into a Parquet table kept as numbered versions.

Each merge reduces the incoming rows to one per key, combines them with the newest finished
version by a caller-given "winner" order, and writes the result as the next version. The
winner rule is a maximum, so merging the same rows twice, or in another order or split,
gives the same table. A version counts only once its write has finished; one that was
stopped half-way is passed over, so the table never loses rows.

The version before the newest stays for readers. Older ones are removed if this process
wrote them; those of earlier runs are left to the deployment's clean-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.operators.append import visible_names

_written: dict[str, list[int]] = {}


def _path(target: str, version: int) -> str:
    return f"{target.rstrip('/')}/version-{version:09d}"


def versions(spark: SparkSession, target: str) -> tuple[int | None, int]:
    """The newest finished version of the table (None without one), and the next free number."""
    numbers = sorted((int(n.removeprefix("version-")) for n in visible_names(spark, target) if n.startswith("version-")), reverse=True)
    jvm = spark.sparkContext._jvm
    for number in numbers:
        marker = jvm.org.apache.hadoop.fs.Path(f"{_path(target, number)}/_SUCCESS")
        if marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
            return number, numbers[0] + 1
    return None, numbers[0] + 1 if numbers else 0


def reduce_to_winners(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (nulls lowest), other columns carried along."""
    rest = [c for c in rows.columns if c not in keys and c not in order]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + rest])


def write_version(rows: DataFrame, target: str) -> None:
    """Write ``rows`` as the next version of the table at ``target``."""
    spark = rows.sparkSession
    _, following = versions(spark, target)
    rows.write.parquet(_path(target, following))
    own = _written.setdefault(target, [])
    own.append(following)
    while len(own) > 2:
        old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_path(target, own.pop(0)))
        old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)


def merge_into(batch: DataFrame, target: str, keys: list[str], order: list[str]) -> None:
    """Merge ``batch`` into the table at ``target`` (created on first use)."""
    spark = batch.sparkSession
    newest, _ = versions(spark, target)
    if newest is not None:
        batch = spark.read.parquet(_path(target, newest)).select(batch.columns).unionByName(batch)
    write_version(reduce_to_winners(batch, keys, order), target)


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    newest, _ = versions(spark, target)
    if newest is None:
        raise FileNotFoundError(f"no finished table at {target}")
    return spark.read.parquet(_path(target, newest))
