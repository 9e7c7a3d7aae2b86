"""Session settings, run defaults and the shared working folder."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Waves a report covers when the caller names none, and the as-of day of the shipped data.
DEFAULT_WAVES = "202508050001,202508120001"
DEFAULT_AS_OF = dt.date(2025, 10, 10)

# Settings a production session should carry; all are standard Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (first cancellations, daily windows) lives in RocksDB on local disk,
    # not in executor heap, so it can grow with the number of keys.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "payrecon",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir). A local session
    without either gets a fresh local folder, registered so that ``DataFrame.checkpoint()``
    works. On a cluster the executors could not share such a folder, so an error is raised.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="payrecon-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's outputs."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/payrecon/{purpose}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def run_stamp(now: dt.datetime | None = None) -> str:
    """Run time as ``yyyyMMdd_HHmmss``, the suffix of every run-stamped report."""
    return (now or dt.datetime.now()).strftime("%Y%m%d_%H%M%S")


def ship_with_tasks(module) -> None:
    """Pickle ``module``'s functions by value when Spark sends them to Python workers.

    Executor-side Python (``mapInPandas``, ``applyInPandas``) then works even where the
    package is installed on the driver only; where it is installed everywhere this
    changes nothing but the size of the task closure.
    """
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
