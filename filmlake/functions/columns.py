"""Column expressions shared by the loaders and reports.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of text fields: space and tab.
PAD_CHARS = " \t"

# Inclusive lower bound of a plausible birth or death year.
MIN_YEAR = 1000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blank(c: str | Column) -> Column:
    """Strip spaces and tabs from both ends; an empty result becomes NULL."""
    trimmed = F.btrim(col_of(c), F.lit(PAD_CHARS))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def current_year() -> int:
    """Calendar year of the run, on the UTC clock."""
    return datetime.datetime.now(datetime.timezone.utc).year


def null_outside(c: str | Column, low: int, high: int) -> Column:
    """Keep a value inside [low, high] (both inclusive); anything else becomes NULL."""
    v = col_of(c)
    return F.when(v.between(low, high), v)


def clean_year(c: str | Column, max_year: int | None = None) -> Column:
    """Null years below 1000 or after ``max_year``; the row itself stays."""
    return null_outside(c, MIN_YEAR, current_year() if max_year is None else max_year)


def split_list(c: str | Column, sep: str = ",") -> Column:
    """Split joined text on every separator; pieces are kept exactly as written.

    ``sep`` is plain text (it is escaped before Spark reads it as a pattern), and a
    limit of -1 keeps trailing empty pieces.
    """
    return F.split(col_of(c), re.escape(sep), -1)


def decade(c: str | Column) -> Column:
    """Year minus its remainder modulo 10 (1994 gives 1990); NULL stays NULL."""
    v = col_of(c)
    return (v - F.pmod(v, F.lit(10))).cast("int")


def rating_is_valid(c: str | Column = "averageRating") -> Column:
    """A change-feed rating is usable when present and within 1.0..10.0."""
    v = col_of(c)
    return v.isNotNull() & v.between(1.0, 10.0)


def decimal_mean(c: str | Column, scale: int = 4) -> Column:
    """Mean of the non-NULL values, summed as exact decimals and divided once.

    A floating-point sum depends on the order rows arrive in, which changes with the
    partitioning; an exact sum makes the mean repeatable. Values are taken at
    ``scale`` decimal places (ratings have one, counts and years none).
    """
    v = col_of(c)
    total = F.sum(v.cast(f"decimal(38,{int(scale)})"))
    return F.try_divide(total.cast("double"), F.count(v))
