"""Lenient-but-exact date reading for raw landed text.

Landed expiry dates are free text: ``yyyy-mm-dd`` mostly, but also
``dd/mm/yyyy``, impossible dates, words and ISO timestamps. A value counts as a
date when, after stripping outer spaces, it starts with a real calendar date
``yyyy-m-d`` (one or two digits for month and day) followed by the end of the
text, a space or ``T``. Anything else gives NULL; nothing ever raises, so the
job is safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A four-digit year, one- or two-digit month and day, then end of text, a space or T.
DATE_PREFIX_PATTERN = r"^(\d{4}-\d{1,2}-\d{1,2})(?:[ T]|\z)"


def parse_date(text: Column | str) -> Column:
    """Return the date that ``text`` starts with, or NULL when it gives none."""
    col = F.col(text) if isinstance(text, str) else text
    prefix = F.regexp_extract(F.trim(col), DATE_PREFIX_PATTERN, 1)
    # One regular expression finds the prefix ('' when there is none); try_to_date
    # then rejects impossible calendar dates such as 2026-02-30 instead of failing.
    # Text without a prefix never reaches the date parser, whose failures are costly.
    return F.when(prefix != "", F.try_to_date(prefix, "yyyy-M-d"))
