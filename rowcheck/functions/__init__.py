"""Column-level helpers shared by rules and reports.

Every helper returns a Spark ``Column`` built from built-in functions, so
expressions stay inside whole-stage code generation and never call Python
per row.
"""

from rowcheck.functions.dates import parse_date
from rowcheck.functions.text import decimal_length, join_present, strip_spaces

__all__ = ["decimal_length", "join_present", "parse_date", "strip_spaces"]
