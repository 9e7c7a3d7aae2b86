"""Run a DuckDB SQL text over a folder of Parquet tables and compare it with a DataFrame.

Used by the tests: each report that SQL can state carries its SQL text beside its
code, and the comparison treats both results as multisets of rows, with numbers
compared by value and NaN equal to NaN.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

TABLE_NAMES = ("service_rows", "payer_states", "migration_waves", "detail_before", "detail_after")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal)):
        return ("num", round(float(value), 6)) if isinstance(value, decimal.Decimal) else ("num", float(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 6))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(df, sql: str, folder: str, columns: list[str] | None = None) -> tuple[bool, str]:
    """Compare a DataFrame with SQL over ``folder``; return (same, explanation)."""
    sql_cols, sql_rows = duckdb_rows(sql, folder)
    cols = columns or df.columns
    spark_rows = [tuple(r) for r in df.select(*cols).collect()]
    idx = [ [c.lower() for c in sql_cols].index(c.lower()) for c in cols ]
    sql_rows = [tuple(r[i] for i in idx) for r in sql_rows]
    a, b = normalise(spark_rows), normalise(sql_rows)
    if a == b:
        return True, f"{sum(a.values())} rows match"
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return False, (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
                   f"only in spark: {only_a}; only in sql: {only_b}")
