"""Null- and blank-aware column expressions used across the library."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only spaces (a warehouse ignores trailing blanks)."""
    c = col_(c)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def non_blank(c: Column | str) -> Column:
    """The value itself, or NULL when it is NULL, empty or only spaces."""
    c = col_(c)
    return F.when(F.rtrim(c) != F.lit(""), c)


def first_non_blank(*cols: Column | str) -> Column:
    """First argument that is neither NULL nor blank."""
    return F.coalesce(*[non_blank(c) for c in cols])


def sum_skip_nulls(*cols: Column | str) -> Column:
    """Row-wise sum that ignores NULLs; NULL only when every input is NULL."""
    cs = [col_(c) for c in cols]
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in cs])
    return F.when(F.coalesce(*cs).isNotNull(), total)


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces only (not tabs or newlines)."""
    return F.trim(col_(c))


def money(c: Column | str, precision: int = 38, scale: int = 2) -> Column:
    return col_(c).cast(f"decimal({precision},{scale})")
