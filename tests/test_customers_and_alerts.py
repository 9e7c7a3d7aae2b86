"""Customer records, re-keyed payers, survival, silence and loads on small made-up tables, and against SQL."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from payrecon.operators.intervals import join_containing
from payrecon.operators.load_diff import differing_rows
from payrecon.operators.matching import match_best_first
from payrecon.oracle import compare
from payrecon.plans import customers, service_history, survival
from payrecon.sources.tables import SERVICE_ROWS_SCHEMA
from payrecon.streaming import silence

CASES = [
    (service_history.service_state_on_day, service_history.SERVICE_STATE_ON_DAY_SQL),
    (service_history.service_state_at_cancellation, service_history.SERVICE_STATE_AT_CANCELLATION_SQL),
    (customers.customer_master_table, customers.CUSTOMER_MASTER_TABLE_SQL),
    (survival.cancellation_survival_by_wave, survival.CANCELLATION_SURVIVAL_BY_WAVE_SQL),
    (silence.silent_payer_alerts_stream, silence.SILENT_PAYER_ALERTS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, small, odd, job, sql):
    for folder in (small, odd):
        same, why = compare(job(spark, folder), sql, folder)
        assert same, why


def services(spark, rows):
    """Service rows from (payer, day of October, CU, CA, code)."""
    full = [(1, dt.datetime(2025, 10, day, 3), 1, payer, cu, ca, code, *[None] * 6) for payer, day, cu, ca, code in rows]
    return spark.createDataFrame(full, SERVICE_ROWS_SCHEMA)


def test_a_vanished_payer_is_matched_with_its_new_id(spark):
    rows = [(1, 1, "CU1", "A", "NET"), (1, 1, "CU1", "A", "TV"), (11, 2, "cu1 ", "A", "NET"), (11, 2, None, "A", "TV"),  # 1 goes on as 11
            (2, 1, "CU1", "B", "NET"), (12, 2, "CU1", None, None),  # what is left of the same customer
            (3, 1, "CU3", "C", "NET"), (3, 2, "CU3", "C", "NET"), (13, 2, "CU3", "C", "NET"),  # 3 did not vanish
            (4, 1, "CU4", "D", "NET"), (14, 3, "CU4", "D", "NET")]  # a day too late
    found = customers.matched_payers(services(spark, rows + rows), dt.date(2025, 10, 3)).collect()
    assert {tuple(r) for r in found} == {(dt.date(2025, 10, 2), 1, 11, 2), (dt.date(2025, 10, 2), 2, 12, 0)}


def test_matching_equals_taking_pairs_one_by_one(spark):
    draw = random.Random(1)
    pairs = {(g, draw.randrange(15), draw.randrange(15)): draw.randrange(3) for g in (1, 2) for _ in range(80)}
    rows = sorted((g, score, a, b) for (g, a, b), score in pairs.items())
    taken, used = set(), set()
    for g, score, a, b in rows:
        if not {(g, "a", a), (g, "b", b)} & used:
            used |= {(g, "a", a), (g, "b", b)}
            taken.add((g, score, a, b))
    table = spark.createDataFrame(rows, "g int, score int, a int, b int")
    assert {tuple(r) for r in match_best_first(table, "g", "a", "b", ["score", "a", "b"]).collect()} == taken
    assert match_best_first(table.limit(0), "g", "a", "b", ["score", "a", "b"]).count() == 0


def test_days_meet_the_intervals_that_contain_them(spark):
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(days=n)
    intervals = [(k, day(a), day(b)) for k in (1, 2) for a, b in ((0, 3), (5, 5), (9, 200), (300, 301))]
    asked = [(k, day(n)) for k in (1, 2, 3) for n in range(-2, 310, 3)] + [(1, None), (None, day(1))]
    found = join_containing(spark.createDataFrame(asked, "k int, day date"), spark.createDataFrame(intervals, "k int, valid_from date, valid_to date"), ["k"], "day")
    assert {tuple(r) for r in found.collect()} == {(k, d, a, b) for (k, d), (j, a, b) in itertools.product(asked, intervals) if k == j and d and a <= d <= b}


def test_survival_counts_uncancelled_payers_until_they_leave(spark):
    """A worked example: 4 payers; one cancelled after 2 days, one gone after 2, one cancelled after 5, one after 5 still there."""
    rows = [(p, dt.datetime(2025, 10, 1 + n), state) for p, n, state in
            [(1, 0, "active"), (1, 2, "storno"), (1, 9, "active"), (2, 0, "active"), (2, 2, "STORNO"), (3, 0, None), (3, 5, "storno"), (4, 0, "active"), (4, 5, "active")]]
    table = spark.createDataFrame(rows, "ID_PLATCE long, REPORT_DATE timestamp_ntz, STAV string").withColumn("WAVE_ID", F.lit(7))
    assert {tuple(r) for r in survival.survival_by_wave(table).collect()} == {(7, 2, 4, 1, 1, 0.75), (7, 5, 2, 1, 1, 0.375)}


def test_alerts_do_not_depend_on_the_split_and_late_rows_take_them_back(spark, tmp_path):
    source, table, state = (str(tmp_path / n) for n in ("in", "table", "state"))

    def take_in(rows):
        services(spark, [(p, d, None, None, None) for p, d in rows]).write.mode("append").parquet(source)
        silence.run_to_end(silence.reported_days_query(spark, source, f"{table}/days", state, "*.parquet"))

    def alerts(day):
        return {(r[0], r[1].day, r[2] and r[2].day) for r in silence.write_alerts(spark, f"{table}/days", f"{table}/alerts", dt.date(2025, 10, day)).collect()}

    take_in([(1, 1), (1, 8), (2, 1), (2, 2), (3, 20)])
    assert alerts(4) == {(1, 1, None)} and alerts(5) == {(1, 1, None), (2, 2, None)}  # no further row was needed
    assert alerts(9) == {(1, 1, 8), (2, 2, None)}
    take_in([(2, 4), (2, 4)])  # a late row, after a restart
    assert alerts(9) == {(1, 1, 8), (2, 4, None)}


def test_only_rows_with_other_counts_are_listed(spark):
    rows = [(i % 50, dt.datetime(2025, 10, 1 + i % 7), None if i % 5 else "x") for i in range(400)] + [(None, None, None)]
    first = spark.createDataFrame(rows, "k int, at timestamp_ntz, t string")
    second = spark.createDataFrame(rows[1:] + [rows[5], (900, None, "new")], first.schema)
    assert differing_rows(first, first, "at").count() == 0
    count = lambda r: (rows.count(r), (rows[1:] + [rows[5]]).count(r))
    expected = {(*rows[0], *count(rows[0])), (*rows[5], *count(rows[5])), (900, None, "new", 0, 1)}
    assert {tuple(r) for r in differing_rows(first, second, "at").collect()} == expected
    assert {(*r[:3], r[4], r[3]) for r in differing_rows(second, first, "at").collect()} == expected
