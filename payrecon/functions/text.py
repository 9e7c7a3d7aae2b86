"""Text rendering and tidying expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_whitespace(c: Column) -> Column:
    """Trim every kind of white space at both ends (``trim`` alone removes spaces only)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def tidy_reference(c: Column) -> Column:
    """A customer reference as compared across sources: white space trimmed, upper case."""
    return F.upper(strip_whitespace(c))


def python_str_literal(c: Column) -> Column:
    """Render a string as Python's ``repr`` does for ordinary text, or ``None`` for null.

    Single quotes are used unless the text holds a single quote and no double quote.
    Backslash, the chosen quote, newline, tab and carriage return are escaped.
    """
    use_double = F.contains(c, F.lit("'")) & ~F.contains(c, F.lit('"'))
    base = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    base = F.replace(base, F.lit("\n"), F.lit("\\n"))
    base = F.replace(base, F.lit("\t"), F.lit("\\t"))
    base = F.replace(base, F.lit("\r"), F.lit("\\r"))
    single = F.concat(F.lit("'"), F.replace(base, F.lit("'"), F.lit("\\'")), F.lit("'"))
    double = F.concat(F.lit('"'), base, F.lit('"'))
    return F.when(c.isNull(), F.lit("None")).when(use_double, double).otherwise(single)


def python_tuple_literal(*cols: Column) -> Column:
    """Render a row as a Python tuple literal, e.g. ``(1, 'name')`` or ``(1, None)``.

    Integer columns are rendered in decimal, string columns with ``python_str_literal``.
    """
    parts = []
    for c, kind in cols:
        if kind == "str":
            parts.append(python_str_literal(c))
        else:
            parts.append(F.coalesce(c.cast("string"), F.lit("None")))
    inner = F.concat_ws(", ", *parts)
    return F.concat(F.lit("("), inner, F.lit(",)" if len(parts) == 1 else ")"))


def flatten_whitespace(c: Column) -> Column:
    """Query text on one line: trimmed, newlines as spaces, runs of four spaces as one."""
    return F.replace(F.replace(strip_whitespace(c), F.lit("\n"), F.lit(" ")), F.lit("    "), F.lit(" "))
