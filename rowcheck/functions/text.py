"""Text helpers used by rules and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_length(value: Column | str) -> Column:
    """Characters of a value written as text; a number is written in decimal with its sign.

    Lengths count Unicode code points. NULL stays NULL.
    """
    return F.length(_col(value).cast("string"))


def strip_spaces(value: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and inner spaces stay."""
    return F.trim(_col(value))


def join_present(sep: str, *values: Column | str) -> Column:
    """Join the non-NULL values with ``sep``; ``''`` when all are NULL."""
    return F.concat_ws(sep, *[_col(v) for v in values])
