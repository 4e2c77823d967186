"""rowcheck: data validation as ordinary Spark DataFrame jobs.

Rules are boolean Columns. A validation splits valid rows from invalid ones
and says why each row failed, validates nested documents and rolls child
errors up to their parent, finds repeated keys, measures dataset-level
compliance and checks landed JSON against a schema contract, all lazily and
on the cluster.
"""

from rowcheck.operators.checks import Check, verify
from rowcheck.operators.nested import child_rule, child_unique, validate_nested
from rowcheck.operators.rows import Split, annotate, invalid_rows, number_rows, split, valid_rows, violations
from rowcheck.operators.rules import (
    Rule,
    all_of,
    columns_equal,
    length_between,
    length_equals,
    not_expired,
    not_null,
    sql,
    unique,
)

__all__ = [
    "Check",
    "Rule",
    "Split",
    "all_of",
    "annotate",
    "child_rule",
    "child_unique",
    "columns_equal",
    "invalid_rows",
    "length_between",
    "length_equals",
    "not_expired",
    "not_null",
    "number_rows",
    "split",
    "sql",
    "unique",
    "valid_rows",
    "validate_nested",
    "verify",
    "violations",
]
