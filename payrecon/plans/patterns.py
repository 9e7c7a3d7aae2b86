"""Recurring courses of payer statuses, and lasting changes in a wave's report volume."""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.config import checkpoint_root, ship_with_tasks
from payrecon.functions.params import as_date, midnight
from payrecon.plans.service_analytics import report_day
from payrecon.plans.status_history import spells
from payrecon.sources import tables

ship_with_tasks(sys.modules[__name__])

LEAST_SHARE, LONGEST_PATH = 0.02, 5
SHORTEST_LEVEL = 3  # days


def frequent_paths(payer_states: DataFrame, least_share: float = LEAST_SHARE, longest: int = LONGEST_PATH) -> DataFrame:
    """Courses of two to ``longest`` statuses that at least ``least_share`` of all payer accounts went through.

    A course counts for an account if its statuses followed one another in that order, others
    in between or not. Unchanged observations count once; null statuses are left out.
    Returns ``path``, ``accounts`` and ``share`` of all accounts with a status.
    """
    checkpoint_root(payer_states.sparkSession)
    runs = spells(payer_states).where(F.col("STAV").isNotNull())
    courses = (runs.groupBy("ID_PLATCE", "CA_REF_NO").agg(F.sort_array(F.collect_list(F.struct("spell_no", "STAV"))).alias("runs"))
               .select(F.transform("runs", lambda r: F.array(r["STAV"])).alias("sequence")).checkpoint())
    total = courses.count()
    found = PrefixSpan(minSupport=least_share, maxPatternLength=longest).findFrequentSequentialPatterns(courses)
    return (found.where(F.size("sequence") > 1)
            .select(F.flatten("sequence").alias("path"), F.col("freq").alias("accounts"), (F.col("freq") / max(1, total)).alias("share")))


def frequent_status_paths(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_paths(tables.payer_states(spark, folder))


def best_levels(values: np.ndarray, shortest: int = SHORTEST_LEVEL) -> list[int]:
    """Where the levels of a series begin: the cut with the least squared error plus a price for each level.

    The price rises with the series' day-to-day noise, so a steady series has one level.
    """
    n = len(values)
    noise = np.median(np.abs(np.diff(values))) / 0.954 if n > 1 else 0.0  # the deviation of normal noise
    price = 4 * max(noise, 0.02 * np.abs(values).mean(), 1e-9) ** 2 * np.log(max(n, 2))
    total, square = np.r_[0, np.cumsum(values)], np.r_[0, np.cumsum(values ** 2)]
    best, cut = np.r_[0.0, np.full(n, np.inf)], np.zeros(n + 1, int)
    for end in range(1, n + 1):
        begin = np.r_[0, np.arange(shortest, end - shortest + 1)] if end >= shortest else np.array([0])
        size = end - begin
        error = square[end] - square[begin] - (total[end] - total[begin]) ** 2 / size
        cost = best[begin] + error + price
        cut[end], best[end] = begin[cost.argmin()], cost.min()
    starts, end = [], n
    while end:
        end = int(cut[end])
        starts.append(end)
    return starts[::-1]


def level_shifts(services: DataFrame, last_day: dt.date) -> DataFrame:
    """Days on which a wave's number of report rows a day moved to a new lasting level.

    Returns ``WAVE_ID``, ``shifted_on``, and the mean rows a day of the levels before and after. Days
    without rows between a wave's first and last day count as 0; rows dated after
    ``last_day`` are left out. Rows are counted per day first, so a task gets a wave's days only.
    """
    per_day = (services.where((F.col("REPORT_DATE") < midnight(last_day + dt.timedelta(days=1))) & F.col("WAVE_ID").isNotNull())
               .groupBy("WAVE_ID", report_day().alias("day")).agg(F.count("*").alias("n")))

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        series = days.set_index(pd.to_datetime(days["day"]))["n"].sort_index().asfreq("D", fill_value=0)
        values = series.to_numpy(float)
        starts = best_levels(values)
        means = [part.mean() for part in np.split(values, starts[1:])]
        return pd.DataFrame({"WAVE_ID": days["WAVE_ID"].iloc[0], "shifted_on": pd.Series([series.index[s].date() for s in starts[1:]], dtype=object),
                             "rows_before": means[:-1], "rows_after": means[1:]})

    return per_day.groupBy("WAVE_ID").applyInPandas(shifts, "WAVE_ID long, shifted_on date, rows_before double, rows_after double")


def report_volume_level_shifts(spark: SparkSession, folder: str, last_day=None) -> DataFrame:
    """Level shifts up to ``last_day``: by default the last day that is loaded in full."""
    return level_shifts(tables.service_rows(spark, folder), as_date(last_day, dt.date(2025, 10, 9)))
