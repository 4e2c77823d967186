"""Row validation: split, annotate and report rows against a list of rules.

Everything here is a lazy DataFrame-to-DataFrame function. Row-local rules are
evaluated in one projection or filter, so a validation is one scan with no
shuffle and no data on the Spark driver. Uniqueness rules add one grouped count
joined back on the key (see ``keys``).

Null policy (``on_null``):

* ``"fail"`` (default): an unknown rule result counts as broken, so
  valid + invalid is exactly the input.
* ``"drop"``: only a FALSE result breaks a rule; a row with an unknown result
  and no FALSE one lands in neither output (the behaviour of filtering on
  ``r1 AND r2 ...`` and ``!(r1) OR !(r2) ...``).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcheck.operators.keys import with_key_count
from rowcheck.operators.rules import Rule, key_count_column
from rowcheck.session import use_checkpoints

_POLICIES = ("fail", "drop")


class Split(NamedTuple):
    """The two sides of a validation; both lazy.

    ``shared`` is the cached input both sides read when the split was made
    with ``persist=True``; release it with ``unpersist()`` once both are used.
    """

    valid: DataFrame
    invalid: DataFrame
    shared: DataFrame | None = None

    def combined(self, error_col: str = "error") -> DataFrame:
        """Both sides in one table, the valid side marked with an empty error; copies kept."""
        return self.valid.withColumn(error_col, F.lit("")).unionByName(self.invalid)

    def unpersist(self) -> None:
        if self.shared is not None:
            self.shared.unpersist()


def _check_policy(on_null: str) -> None:
    if on_null not in _POLICIES:
        raise ValueError(f"on_null must be one of {_POLICIES}, got {on_null!r}")


def prepare(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, list[str]]:
    """Add the table-wide key counts that uniqueness rules need.

    Counting happens on the whole input, before any rule removes rows.
    Returns the widened frame and the helper columns to drop afterwards.
    """
    helpers: list[str] = []
    for rule in rules:
        if rule.is_unique:
            name = key_count_column(rule.keys)
            if name not in helpers:
                df = with_key_count(df, rule.keys, name)
                helpers.append(name)
    return df, helpers


def broken(pred: Column, on_null: str = "fail") -> Column:
    """TRUE when the rule is broken under the null policy; never NULL."""
    _check_policy(on_null)
    if on_null == "fail":
        return F.coalesce(~pred, F.lit(True))
    return F.coalesce(~pred, F.lit(False))


def _any_broken_filter(preds: Sequence[Column], on_null: str) -> Column:
    # Written as a bare OR of ``NOT p`` and ``p IS NULL`` so that simple
    # predicates still push down to the Parquet scan.
    cond = None
    for p in preds:
        term = (~p) | p.isNull() if on_null == "fail" else ~p
        cond = term if cond is None else cond | term
    return cond


def _all_pass_filter(preds: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for p in preds:
        cond = cond & p
    return cond


def error_text(rules: Sequence[Rule], on_null: str = "fail", sep: str = ",") -> Column:
    """Labels of the broken rules in rule order joined by ``sep``; ``''`` when none broke."""
    _check_policy(on_null)
    parts = []
    for rule in rules:
        p = rule.predicate()
        if on_null == "fail":
            parts.append(F.when(p, F.lit(None)).otherwise(F.lit(rule.label())))
        else:
            parts.append(F.when(~p, F.lit(rule.label())))
    if not parts:
        return F.lit("")
    return F.concat_ws(sep, *parts)


def broken_count(rules: Sequence[Rule], on_null: str = "fail") -> Column:
    """Number of broken rules of a row."""
    total = F.lit(0)
    for rule in rules:
        total = total + broken(rule.predicate(), on_null).cast("int")
    return total


def _reject_existing(df: DataFrame, error_col: str) -> None:
    if error_col in df.columns:
        raise ValueError(f"column {error_col!r} already exists in the input")


def valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows where every rule is TRUE; columns unchanged."""
    prepared, helpers = prepare(df, rules)
    if not rules:
        return df
    return prepared.filter(_all_pass_filter([r.predicate() for r in rules])).drop(*helpers)


def invalid_rows(df: DataFrame, rules: Sequence[Rule], on_null: str = "fail") -> DataFrame:
    """Rows breaking at least one rule; columns unchanged."""
    _check_policy(on_null)
    prepared, helpers = prepare(df, rules)
    if not rules:
        return df.limit(0)
    return prepared.filter(_any_broken_filter([r.predicate() for r in rules], on_null)).drop(*helpers)


def split(
    df: DataFrame,
    rules: Sequence[Rule],
    on_null: str = "fail",
    error_col: str = "error",
    sep: str = ",",
    persist: bool = False,
) -> Split:
    """Separate valid rows from invalid ones; invalid rows carry ``error_col``.

    The error lists each broken rule's label (its message, or ``!(rule text)``
    when it has none) in rule order, joined by ``sep``. Each row's error is
    computed from the row itself, so copies and ties can never swap errors.

    Both sides are separate Spark jobs over the input. With uniqueness rules
    each would repeat the key-count shuffle; ``persist=True`` caches the input
    with its key counts (memory, spilling to disk) so both sides share it.
    """
    _check_policy(on_null)
    _reject_existing(df, error_col)
    prepared, helpers = prepare(df, rules)
    shared = None
    if persist:
        prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
        shared = prepared
    if not rules:
        return Split(df, df.limit(0).withColumn(error_col, F.lit("")))
    preds = [r.predicate() for r in rules]
    valid = prepared.filter(_all_pass_filter(preds)).drop(*helpers)
    invalid = (
        prepared.filter(_any_broken_filter(preds, on_null))
        .withColumn(error_col, error_text(rules, on_null, sep))
        .drop(*helpers)
    )
    return Split(valid, invalid, shared)


def annotate(
    df: DataFrame,
    rules: Sequence[Rule],
    error_col: str = "error",
    on_null: str = "fail",
    sep: str = ",",
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Every row with ``error_col``: the broken rules' labels, ``''`` when the row is valid."""
    _check_policy(on_null)
    _reject_existing(df, error_col)
    prepared, helpers = prepare(df, rules)
    out = prepared.withColumn(error_col, error_text(rules, on_null, sep)).drop(*helpers)
    if order_by:
        out = out.orderBy(*order_by)
    return out


def outcome(df: DataFrame, rules: Sequence[Rule], side_col: str = "side") -> DataFrame:
    """Three-way verdict: ``valid`` (all TRUE), ``invalid`` (any FALSE) or ``neither``."""
    prepared, helpers = prepare(df, rules)
    preds = [r.predicate() for r in rules]
    any_false = F.lit(False)
    for p in preds:
        any_false = any_false | F.coalesce(~p, F.lit(False))
    side = (
        F.when(F.coalesce(_all_pass_filter(preds), F.lit(False)), F.lit("valid"))
        .when(any_false, F.lit("invalid"))
        .otherwise(F.lit("neither"))
    )
    return prepared.withColumn(side_col, side).drop(*helpers)


def violations(
    df: DataFrame, rules: Sequence[Rule], id_cols: Sequence[str], on_null: str = "fail"
) -> DataFrame:
    """One row per (row, broken rule): the id columns, ``rule`` and ``message``."""
    prepared, _ = prepare(df, rules)
    pairs = F.array(
        *[
            F.when(
                broken(r.predicate(), on_null),
                F.struct(F.lit(r.name or f"r{i + 1}").alias("rule"), F.lit(r.label()).alias("message")),
            )
            for i, r in enumerate(rules)
        ]
    )
    return (
        prepared.select(*id_cols, F.explode(pairs).alias("_v"))
        .filter(F.col("_v").isNotNull())
        .select(*id_cols, "_v.rule", "_v.message")
    )


def rule_results(df: DataFrame, rules: Sequence[Rule], id_cols: Sequence[str], result_col: str = "result") -> DataFrame:
    """Each rule's raw three-valued result, one column per rule named after it."""
    prepared, _ = prepare(df, rules)
    return prepared.select(
        *id_cols, *[r.predicate().alias(r.name or f"{result_col}_{i + 1}") for i, r in enumerate(rules)]
    )


def summary(df: DataFrame, rules: Sequence[Rule], on_null: str = "fail") -> DataFrame:
    """One row: ``n_input``, ``n_valid``, ``n_invalid`` from a single aggregate."""
    prepared, _ = prepare(df, rules)
    n_broken = broken_count(rules, on_null)
    return prepared.agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count_if(n_broken == 0).alias("n_valid"),
        F.count_if(n_broken > 0).alias("n_invalid"),
    )


def violation_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per rule: rows breaking it (unknown counted as broken) and those broken through an unknown result."""
    prepared, _ = prepare(df, rules)
    aggs = []
    for i, r in enumerate(rules):
        p = r.predicate()
        aggs.append(F.count_if(broken(p, "fail")).alias(f"b{i}"))
        aggs.append(F.count_if(p.isNull()).alias(f"u{i}"))
    row = prepared.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name or f"r{i + 1}").alias("rule"),
                F.lit(r.label()).alias("message"),
                F.col(f"b{i}").alias("n_broken"),
                F.col(f"u{i}").alias("n_unknown"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return row.select(F.inline(entries))


def error_counts(annotated: DataFrame, error_col: str = "error", count_col: str = "n_rows") -> DataFrame:
    """Rows per distinct non-empty error text; partial aggregation keeps hot texts cheap."""
    return (
        annotated.filter(F.col(error_col) != "")
        .groupBy(error_col)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def errors_per_row(df: DataFrame, rules: Sequence[Rule], on_null: str = "fail") -> DataFrame:
    """Rows by number of broken rules: ``n_errors`` and ``n_rows``."""
    prepared, _ = prepare(df, rules)
    return (
        prepared.select(broken_count(rules, on_null).alias("n_errors"))
        .groupBy("n_errors")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def attach_errors(df: DataFrame, errors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach an ``(keys..., error)`` table to rows by key (inner equi-join)."""
    return df.join(errors, on=list(keys), how="inner")


def split_by_error(df: DataFrame, error_col: str = "error") -> Split:
    """Split an annotated table on blank versus non-blank error.

    Blank means empty after removing spaces, or NULL (text read back from CSV
    turns ``''`` into NULL).
    """
    blank = F.coalesce(F.trim(F.col(error_col)) == "", F.lit(True))
    return Split(df.filter(blank), df.filter(~blank))


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    rn_col: str = "rn",
) -> DataFrame:
    """``row_number`` in the given order, within each ``partition_by`` group (or over all rows).

    Spark's window ``row_number`` sends a whole window partition to one task,
    so a hot group (or a global numbering) would run on a single core. Instead
    the rows are range-partitioned and sorted by (group, order) with a normal
    distributed sort, and kept once with their task and their place in it. A
    small table of group sizes (at most one row per group and task), taken from
    the same kept rows, supplies the offsets. A hot group is thereby spread over
    many tasks.

    ``order_by`` must break ties (rows that tie completely, such as exact
    copies, take consecutive numbers in either order).
    """
    part = list(partition_by)
    keys = [F.col(c).asc_nulls_first() for c in part] + [F.col(c) if isinstance(c, str) else c for c in order_by]
    use_checkpoints(df.sparkSession)
    # Sorting twice could draw other task boundaries, so both uses below read the checkpoint.
    positioned = df.orderBy(*keys).withColumns({"__p": F.spark_partition_id(), "__i": F.monotonically_increasing_id()}).checkpoint()
    group_cols = [F.col(c).alias(f"__g{k}") for k, c in enumerate(part)]
    pieces = positioned.groupBy(F.col("__p").alias("__gp"), *group_cols).agg(
        F.min("__i").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    w = Window.partitionBy(*[f"__g{k}" for k in range(len(part))]).orderBy("__gp") if part else Window.orderBy("__gp")
    pieces = pieces.withColumn(
        "__before", F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("__n")
    cond = positioned["__p"] == pieces["__gp"]
    for k, c in enumerate(part):
        cond = cond & positioned[c].eqNullSafe(pieces[f"__g{k}"])
    if not part:
        # At most one row per task of the sort: a proven small side.
        pieces = F.broadcast(pieces)
    joined = positioned.join(pieces, cond, "inner")
    rn = (F.col("__before") + F.col("__i") - F.col("__first") + 1).cast("long")
    return joined.withColumn(rn_col, rn).select(*df.columns, rn_col)


def with_row_id(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """A unique, non-NULL 64-bit id per row, copies included; not consecutive, not stable across runs."""
    return df.withColumn(id_col, F.monotonically_increasing_id())
