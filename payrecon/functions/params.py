"""Run parameters: the wave list, the as-of day and the midnight literals built from them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_waves(waves: str | Iterable) -> list:
    """Split a comma-separated wave list, trimming items and dropping blanks.

    An empty result is an error: a report over no waves is never what the caller meant.
    """
    items = waves.split(",") if isinstance(waves, str) else list(waves)
    parsed = [str(v).strip() for v in items if str(v).strip()]
    if not parsed:
        raise ValueError("the wave list is empty")
    return parsed


def typed_values(values: list, data_type: T.DataType) -> list:
    """Convert wave ids given as text to the type of the column they are compared with."""
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return [int(v) for v in values]
    if isinstance(data_type, T.DecimalType):
        from decimal import Decimal
        return [Decimal(v) for v in values]
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return [float(v) for v in values]
    return [str(v) for v in values]


# Day formats accepted for as-of arguments: ISO, and day-month-year as the source database writes it.
DAY_FORMATS = ("%Y-%m-%d", "%d-%m-%Y", "%d.%m.%Y")


def as_date(value: str | dt.date | dt.datetime | None, default: dt.date) -> dt.date:
    """Normalise an as-of argument to a date (text in ``DAY_FORMATS``, date or datetime)."""
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    try:
        return dt.datetime.fromisoformat(text).date()
    except ValueError:
        pass
    for fmt in DAY_FORMATS:
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            continue
    raise ValueError(f"not a day: {value!r}")


def as_timestamp(value: str | dt.date | dt.datetime | None, default: dt.datetime) -> dt.datetime:
    """Normalise a moment argument to a naive datetime."""
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def midnight(day: dt.date) -> Column:
    """``day`` at 00:00 as a zone-less timestamp literal (a date cast keeps it zone-free)."""
    return F.lit(day).cast(T.TimestampNTZType())


def ntz(moment: dt.datetime) -> Column:
    """A zone-less timestamp literal for a naive datetime."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())


def field_type(df, name: str) -> T.DataType:
    """Type of column ``name``, matched case-insensitively as Spark resolves names."""
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    for f in df.schema.fields:
        if f.name.upper() == name.upper():
            return f.dataType
    raise KeyError(f"no column {name!r} in {df.columns}")
