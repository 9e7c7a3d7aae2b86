"""A fingerprint of a whole row, for finding repeats without comparing every column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_fingerprint(columns: list[str]) -> Column:
    """SHA-256 over every column's text form, each prefixed by its length, null marked apart.

    Text forms keep full precision (microseconds, decimal digits), and the length prefix
    keeps ``('a|', 'b')`` and ``('a', '|b')`` apart, so equal fingerprints mean equal rows
    (with null equal to null) up to a SHA-256 collision.
    """
    parts = []
    for name in columns:
        text = F.col(f"`{name}`").cast(T.StringType())
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat_ws("|", *parts), 256)
