"""Partition-sensitive operators against brute force on generated rows."""

import random

from pyspark.sql import functions as F

from payrecon.operators.prefix import prior_maximum
from payrecon.operators.sketches import heavy_hitters


def test_heavy_hitters_across_many_tasks(spark):
    rng = random.Random(5)
    items = [1] * 600 + [2] * 300 + [3] * 180 + [4] * 120 + [None] * 500
    items += [rng.randrange(1000, 60000) for _ in range(28300)]
    rng.shuffle(items)
    df = spark.createDataFrame([(v,) for v in items], "p long").repartition(16)
    n = sum(1 for v in items if v is not None)
    got = {r["p"]: r["rows_estimate"] for r in heavy_hitters(df, "p", 0.01).collect()}
    exact = {1: 600, 2: 300, 3: 180, 4: 120}
    assert {1, 2} <= set(got)                                   # at least 1% of the rows
    assert all(exact.get(p, 0) >= 0.005 * n for p in got)      # nothing below 0.5%
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_heavy_hitters_keep_large_ids_apart(spark):
    big = 2 ** 53
    df = spark.createDataFrame([(v,) for v in [big] * 60 + [big + 1] * 40 + [None] * 9], "p long")
    assert {tuple(r) for r in heavy_hitters(df, "p", 0.1).collect()} == {(big, 60), (big + 1, 40)}
    assert heavy_hitters(df.where("p is null"), "p").count() == 0


def test_prior_maximum_with_repeated_order_keys(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(0, 300), rng.randrange(0, 10_000)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(7)
    got = {(r["k"], r["v"]): r["m"] for r in prior_maximum(df, "k", "v", "m", blocks=9).collect()}
    for k, v in set(rows):
        earlier = [w for j, w in rows if j < k]
        assert got[(k, v)] == (max(earlier) if earlier else None)
