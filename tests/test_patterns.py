"""Status courses against a count of all subsequences, and planted level shifts."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np

from payrecon.plans.patterns import best_levels, frequent_paths, level_shifts
from payrecon.sources.tables import PAYER_STATES_SCHEMA, SERVICE_ROWS_SCHEMA


def test_status_courses_equal_a_count_of_subsequences(spark):
    draw = random.Random(1)
    courses = [[draw.choice(["pending", "active", "suspended", "storno", None]) for _ in range(draw.randint(1, 7))] for _ in range(80)]
    rows = [(p, "CU", "CA", dt.datetime(2025, 10, 1 + i), state, 1) for p, course in enumerate(courses) for i, state in enumerate(course)]
    counts, runs = Counter(), [[s for i, s in enumerate(c) if i == 0 or s != c[i - 1]] for c in courses]
    runs = [[s for s in r if s] for r in runs]
    for run in runs:
        counts.update({p for size in (2, 3) for p in combinations(run, size)})
    total = sum(1 for r in runs if r)
    found = frequent_paths(spark.createDataFrame(rows * 2, PAYER_STATES_SCHEMA), 0.1, 3).collect()
    assert {(tuple(r["path"]), r["accounts"]) for r in found} == {(p, n) for p, n in counts.items() if n >= 0.1 * total}
    assert frequent_paths(spark.createDataFrame([], PAYER_STATES_SCHEMA)).count() == 0


def test_planted_shifts_are_found_on_their_day(spark):
    noise = np.random.default_rng(1).integers(-3, 4, 30)
    volumes = {1: np.r_[np.full(12, 100), np.full(18, 160)] + noise, 2: np.full(30, 80) + noise, 3: np.r_[np.full(10, 50), np.zeros(5), np.full(15, 50)].astype(int)}
    rows = [(None, dt.datetime(2025, 9, 1 + day, 2), wave, *[None] * 10) for wave, days in volumes.items() for day, n in enumerate(days) for _ in range(n)]
    found = level_shifts(spark.createDataFrame(rows, SERVICE_ROWS_SCHEMA), dt.date(2025, 9, 30)).collect()
    assert sorted((r["WAVE_ID"], r["shifted_on"].day, round(r["rows_after"], -1)) for r in found) == [(1, 13, 160), (3, 11, 0), (3, 16, 50)]
    assert best_levels(np.array([5.0])) == [0] and best_levels(np.zeros(9)) == [0]
