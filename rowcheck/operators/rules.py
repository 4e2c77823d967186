"""The rule model: a rule is a boolean Column where TRUE means the row passes.

A rule carries its condition, an optional message shown when it is broken, a
short name for reports and, for SQL rules, the SQL text. The same Column drives
filtering, error text and compliance metrics, so every report agrees with
every other one.

Conditions follow SQL three-valued logic. A NULL (unknown) result is neither
pass nor fail by itself; the caller's null policy decides (see ``rows``).

Uniqueness rules (``unique``) need the whole table: they are resolved by one
grouped count joined back on the key (``keys.with_key_count``) before the
row-local rules run.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowcheck.functions.dates import parse_date
from rowcheck.functions.text import decimal_length


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True, eq=False)
class Rule:
    """One business rule.

    ``condition`` is a Column or a Spark SQL predicate string (evaluated on its
    own, so an ``OR`` inside one rule never mixes with other rules).
    ``keys`` is set only for table-wide uniqueness rules.
    """

    condition: Column | str | None = None
    message: str | None = None
    name: str | None = None
    text: str | None = None
    keys: tuple[str, ...] = field(default=())

    @property
    def is_unique(self) -> bool:
        return bool(self.keys)

    def predicate(self) -> Column:
        if self.is_unique:
            return F.col(key_count_column(self.keys)) == 1
        if isinstance(self.condition, str):
            return F.expr(self.condition)
        return self.condition

    def label(self) -> str:
        """Message when given, else the negated rule text ``!(text)``."""
        if self.message is not None:
            return self.message
        return f"!({self.rule_text()})"

    def rule_text(self) -> str:
        if self.text is not None:
            return self.text
        if isinstance(self.condition, str):
            return self.condition
        if self.is_unique:
            return f"unique({', '.join(self.keys)})"
        return self.name or "rule"

    def with_message(self, message: str | None) -> "Rule":
        return replace(self, message=message)

    def named(self, name: str) -> "Rule":
        return replace(self, name=name)


def key_count_column(keys: tuple[str, ...] | list[str]) -> str:
    """Name of the helper column holding the table-wide count of a key."""
    return "__n" + "_".join(f"{len(key)}_{key}" for key in keys)


def sql(condition: str, message: str | None = None, name: str | None = None) -> Rule:
    """Any Spark SQL predicate as one rule."""
    return Rule(condition=condition, message=message, name=name, text=condition)


def not_null(col: Column | str, message: str | None = None, name: str | None = None) -> Rule:
    """The value is present; empty text counts as present. Never unknown."""
    text = f"{col} IS NOT NULL" if isinstance(col, str) else None
    return Rule(_col(col).isNotNull(), message, name, text)


def not_expired(
    col: Column | str,
    as_of: _dt.date | str | Column | None = None,
    message: str | None = None,
    name: str | None = None,
) -> Rule:
    """The text gives a date on or after ``as_of`` (inclusive).

    ``as_of`` defaults to the current date, fixed once per query. Pass a date
    to make the result independent of the day the job runs. Text that gives no
    date makes the rule unknown.
    """
    if as_of is None:
        bound = F.current_date()
        shown = "CURRENT_DATE"
    elif isinstance(as_of, Column):
        bound = as_of
        shown = "as_of"
    else:
        day = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of)
        bound = F.lit(day)
        shown = f"DATE '{day.isoformat()}'"
    text = f"to_date({col}) >= {shown}" if isinstance(col, str) else None
    return Rule(parse_date(col) >= bound, message, name, text)


def length_between(
    col: Column | str, lo: int, hi: int, message: str | None = None, name: str | None = None
) -> Rule:
    """Characters of the value (numbers in decimal, sign included) lie in ``[lo, hi]``."""
    text = f"length({col}) BETWEEN {lo} AND {hi}" if isinstance(col, str) else None
    return Rule(decimal_length(col).between(lo, hi), message, name, text)


def length_equals(col: Column | str, n: int, message: str | None = None, name: str | None = None) -> Rule:
    """The value has exactly ``n`` characters."""
    text = f"length({col}) = {n}" if isinstance(col, str) else None
    return Rule(decimal_length(col) == n, message, name, text)


def columns_equal(
    a: Column | str,
    b: Column | str,
    exceptions: tuple[tuple[str, str], ...] | list[tuple[str, str]] = (),
    message: str | None = None,
    name: str | None = None,
) -> Rule:
    """``a`` equals ``b`` exactly, or ``(a, b)`` is one of the allowed directional pairs."""
    cond = _col(a) == _col(b)
    for x, y in exceptions:
        cond = cond | ((_col(a) == F.lit(x)) & (_col(b) == F.lit(y)))
    text = f"{a} = {b}" if isinstance(a, str) and isinstance(b, str) and not exceptions else None
    return Rule(cond, message, name, text)


def all_of(*rules: Rule, message: str | None = None, name: str | None = None) -> Rule:
    """Conjunction of rules as one rule, in three-valued logic."""
    cond = rules[0].predicate()
    for r in rules[1:]:
        cond = cond & r.predicate()
    texts = [r.rule_text() for r in rules]
    return Rule(cond, message, name, " AND ".join(texts))


def unique(*keys: str, message: str | None = None, name: str | None = None) -> Rule:
    """The key occurs in exactly one row of the table; every copy fails.

    A NULL key makes the rule unknown (broken under the default null policy).
    """
    return Rule(None, message if message is not None else f"{', '.join(keys)} repeated", name, None, tuple(keys))
