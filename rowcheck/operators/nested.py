"""Nested documents: header fields plus one array of child structs.

Two ways to check children:

* **In-array** (default): child rules run inside the array with ``exists``,
  ``filter`` and ``transform``, on each document's own children. Children
  never leave their row, so child checks need no shuffle; the only shuffle of
  a document validation is the grouped count behind header-key uniqueness.
  Within-document uniqueness of a child field uses ``array_distinct`` (a hash
  set, linear in the array length) for the document verdict, and one sort of
  the array where children are counted.
* **Exploded**: ``flatten_children`` turns the arrays into a child table with
  the parent key, for reports per child and for pooling children by key;
  ``validate_nested_exploded`` runs rules written as SQL over child fields
  (a rule catalogue) on that table and joins the verdicts back.

A child rule sees one element (a struct Column) and, for uniqueness, the whole
array. A NULL element, or a NULL field a rule uses, breaks the rule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcheck.operators.rows import prepare
from rowcheck.operators.rules import Rule, key_count_column

__all__ = [
    "ChildRule",
    "child_error",
    "child_results",
    "child_rule",
    "child_unique",
    "combine_errors",
    "explode_with_position",
    "flatten_children",
    "header_error",
    "prepare",
    "rollup_errors",
    "validate_children",
    "validate_nested",
    "validate_nested_exploded",
]


@dataclass(frozen=True, eq=False)
class ChildRule:
    """A rule on one child element. ``unique_field`` marks within-document uniqueness of that field."""

    message: str
    name: str
    check: Callable[[Column], Column] | None = None
    unique_field: str | None = None

    def any_broken(self, array: Column, on_null: str = "fail") -> Column:
        """TRUE when some element of ``array`` breaks the rule; FALSE for an empty or NULL array.

        With ``on_null="drop"`` an unknown result (a NULL element or field) breaks nothing.
        """
        unknown_breaks = on_null == "fail"
        if self.unique_field is not None:
            f = self.unique_field
            values = F.transform(array, lambda x: x[f])
            present = F.filter(values, lambda v: v.isNotNull())
            repeated = F.size(F.array_distinct(present)) < F.size(present)
            if unknown_breaks:
                repeated = F.exists(array, lambda x: x.isNull() | x[f].isNull()) | repeated
            return F.coalesce(repeated, F.lit(False))
        return F.coalesce(
            F.exists(array, lambda x: F.coalesce(~self.check(x), F.lit(unknown_breaks))), F.lit(False)
        )

    def broken_count(self, array: Column) -> Column:
        """Elements of ``array`` breaking the rule (0 for an empty or NULL array)."""
        if self.unique_field is None:
            return F.coalesce(F.size(F.filter(array, lambda x: F.coalesce(~self.check(x), F.lit(True)))), F.lit(0))
        values = F.filter(F.transform(array, lambda x: x[self.unique_field]), lambda v: v.isNotNull())
        return F.coalesce(F.size(array) - F.size(values) + _repeated(F.sort_array(values)), F.lit(0))


def _repeated(ordered: Column) -> Column:
    """Elements of a sorted array that have an equal one beside them."""

    def step(state: Column, value: Column) -> Column:
        run = F.when(value == state["value"], state["run"] + 1).otherwise(1)
        more = F.when(run == 2, 2).when(run > 2, 1).otherwise(0)
        return F.struct(value.alias("value"), run.alias("run"), (state["repeated"] + more).alias("repeated"))

    start = F.struct(F.get(ordered, F.lit(0)).alias("value"), F.lit(0).alias("run"), F.lit(0).alias("repeated"))
    return F.aggregate(ordered, start, step, lambda state: state["repeated"])


def _with_same_counts(df: DataFrame, array: str, field: str, name: str) -> DataFrame:
    """Adds ``name``: for every element of ``array``, how many elements have its ``field`` value (NULL for a NULL value).

    The elements are sorted by value and counted run by run. Each step is a column of
    its own, because an expression used inside a lambda is evaluated for every element.
    """
    df = df.withColumn("__sorted", F.sort_array(F.transform(array, lambda x, i: F.struct(x[field].alias("value"), i.alias("at")))))
    first = lambda x, i: F.when((i == 0) | ~x["value"].eqNullSafe(F.get("__sorted", i - 1)["value"]), i)
    df = df.withColumn("__runs", F.filter(F.transform("__sorted", first), lambda i: i.isNotNull()))

    def counted(start: Column, k: Column) -> Column:
        n = F.coalesce(F.get("__runs", k + 1), F.size("__sorted")) - start
        return F.transform(F.slice("__sorted", start + 1, n), lambda x: F.struct(x["at"].alias("at"), F.when(x["value"].isNotNull(), n).alias("n")))

    in_place = F.sort_array(F.flatten(F.transform("__runs", counted)))
    return df.withColumn(name, F.transform(in_place, lambda x: x["n"])).drop("__sorted", "__runs")


def child_rule(check: Callable[[Column], Column], message: str, name: str) -> ChildRule:
    """A rule on the fields of one child; ``check`` maps the element struct to a boolean Column."""
    return ChildRule(message=message, name=name, check=check)


def child_unique(field: str, message: str, name: str) -> ChildRule:
    """The child's ``field`` occurs once among the children of its own document."""
    return ChildRule(message=message, name=name, unique_field=field)


def _message_union(parts: Sequence[tuple[str, Column]], sep: str) -> Column:
    """Distinct messages whose condition holds, sorted by code point, joined by ``sep``."""
    by_message: dict[str, Column] = {}
    for msg, cond in parts:
        by_message[msg] = cond if msg not in by_message else (by_message[msg] | cond)
    ordered = sorted(by_message.items())
    if not ordered:
        return F.lit("")
    return F.concat_ws(sep, *[F.when(cond, F.lit(msg)) for msg, cond in ordered])


def child_error(array: Column, child_rules: Sequence[ChildRule], sep: str = ", ") -> Column:
    """Distinct messages of the child rules broken by any element, sorted; ``''`` when none."""
    return _message_union([(r.message, r.any_broken(array)) for r in child_rules], sep)


def header_error(rules: Sequence[Rule], sep: str = ", ") -> Column:
    """Distinct messages of the broken header rules (unknown counts as broken), sorted."""
    return _message_union([(r.label(), F.coalesce(~r.predicate(), F.lit(True))) for r in rules], sep)


def validate_nested(
    df: DataFrame,
    array_col: str,
    header_rules: Sequence[Rule],
    child_rules: Sequence[ChildRule],
    error_col: str = "error",
    childless: str = "keep",
    dedupe: bool = False,
    sep: str = ", ",
    on_null: str = "fail",
) -> DataFrame:
    """Every document with ``error_col``: distinct messages of its broken header and child rules.

    Each row is its own document, copies included. ``childless="keep"``
    judges documents with a NULL or empty array on header rules alone;
    ``"drop"`` leaves them out (after header keys were counted over all rows).
    ``dedupe=True`` first collapses exact copies, so that a document delivered
    twice counts once for key uniqueness. ``on_null="drop"`` leaves out
    documents whose header-rule keys are NULL and lets unknown results break
    no rule; the default counts them as broken.
    """
    if childless not in ("keep", "drop"):
        raise ValueError("childless must be 'keep' or 'drop'")
    if on_null not in ("fail", "drop"):
        raise ValueError("on_null must be 'fail' or 'drop'")
    if error_col in df.columns:
        raise ValueError(f"column {error_col!r} already exists in the input")
    if dedupe:
        if any(t.startswith("map") for _, t in df.dtypes):
            raise ValueError("dedupe=True cannot compare map columns; drop or convert them first")
        df = df.distinct()
    if on_null == "drop":
        for rule in header_rules:
            for k in rule.keys:
                df = df.filter(F.col(k).isNotNull())
    prepared, helpers = prepare(df, header_rules)
    arr = F.col(array_col)
    unknown_breaks = F.lit(on_null == "fail")
    parts = [(r.label(), F.coalesce(~r.predicate(), unknown_breaks)) for r in header_rules]
    parts += [(r.message, r.any_broken(arr, on_null)) for r in child_rules]
    out = prepared.withColumn(error_col, _message_union(parts, sep))
    if childless == "drop":
        out = out.filter(F.coalesce(F.size(arr), F.lit(0)) > 0)
    return out.drop(*helpers)


def child_results(
    df: DataFrame, id_cols: Sequence[str], array_col: str, child_rules: Sequence[ChildRule], fields: Sequence[str]
) -> DataFrame:
    """One row per element (NULL elements included) with ``pos`` (1-based), ``fields`` and each rule's result.

    Results are named after the rules; uniqueness rules also give ``n_same_<name>``.
    """
    counted = df.select(*id_cols, F.col(array_col).alias("__child"))
    same = {r.name: f"__same_{r.name}" for r in child_rules if r.unique_field is not None}
    for r in child_rules:
        if r.name in same:
            counted = _with_same_counts(counted, "__child", r.unique_field, same[r.name])
    exploded = counted.select(*id_cols, F.posexplode(F.arrays_zip("__child", *same.values())).alias("pos", "__e"))
    child = F.col("__e")["__child"]
    results = []
    for r in child_rules:
        if r.name in same:
            n = F.col("__e")[same[r.name]]
            results += [(n == 1).alias(r.name), n.alias(f"n_same_{r.name}")]
        else:
            results.append(r.check(child).alias(r.name))
    return exploded.select(*id_cols, (F.col("pos") + 1).alias("pos"), *[child[f].alias(f) for f in fields], *results)


def flatten_children(df: DataFrame, keys: Sequence[str], array_col: str) -> DataFrame:
    """Child table: the parent keys and the fields of each element; NULL elements give NULL fields."""
    return df.select(*keys, F.inline(F.col(array_col)))


def explode_with_position(df: DataFrame, keys: Sequence[str], array_col: str) -> DataFrame:
    """One row per element with its 0-based ``pos``; a NULL or empty array gives one row of NULLs."""
    return df.select(*keys, F.posexplode_outer(F.col(array_col)).alias("pos", "_c")).select(
        *keys, "pos", "_c.*"
    )


def validate_nested_exploded(
    df: DataFrame,
    array_col: str,
    header_rules: Sequence[Rule],
    child_rules: Sequence[Rule],
    doc_keys: Sequence[str],
    error_col: str = "error",
    sep: str = ", ",
) -> DataFrame:
    """Like ``validate_nested``, with child rules as ordinary rules over the child table.

    This path serves rules written as SQL over child field names (a rule
    catalogue).
    Children are exploded from the distinct (keys, array) pairs, so copies of a
    document are checked once; ``unique`` child rules count within one
    document. A document is identified by a SHA-256 digest of its keys and array,
    NULL fields included; the per-document verdicts are joined back on that
    identity.
    """
    if error_col in df.columns:
        raise ValueError(f"column {error_col!r} already exists in the input")
    arr = F.col(array_col)
    ident = ["__id"]
    content = F.to_json(F.struct(*[F.col(k) for k in doc_keys], arr.alias("__children")), {"ignoreNullFields": "false"})
    digest = F.unhex(F.sha2(content.cast("binary"), 256))
    pairs = df.select(digest.alias("__id"), array_col).dropDuplicates(ident)
    children = pairs.select(*ident, F.explode(arr).alias("__c")).select(*ident, "__c.*")
    for rule in child_rules:
        if rule.is_unique:
            name = key_count_column(rule.keys)
            if name not in children.columns:
                # The children of a document are already together, so a window counts them in place.
                present = reduce(and_, [F.col(k).isNotNull() for k in rule.keys])
                n = F.count(F.lit(1)).over(Window.partitionBy(*ident, *rule.keys))
                children = children.withColumn(name, F.when(present, n))
    flags = children.groupBy(*ident).agg(
        *[F.bool_or(F.coalesce(~r.predicate(), F.lit(True))).alias(f"__b{i}") for i, r in enumerate(child_rules)]
    )
    prepared, _ = prepare(df, header_rules)
    joined = prepared.withColumn("__id", digest).join(flags.hint("shuffle_hash"), ident, "left")
    parts = [(r.label(), F.coalesce(~r.predicate(), F.lit(True))) for r in header_rules]
    parts += [(r.label(), F.coalesce(F.col(f"__b{i}"), F.lit(False))) for i, r in enumerate(child_rules)]
    out = joined.withColumn(error_col, _message_union(parts, sep))
    return out.select(*df.columns, error_col)


def validate_children(
    df: DataFrame, keys: Sequence[str], array_col: str, child_rules: Sequence[ChildRule], fields: Sequence[str], sep: str = ","
) -> DataFrame:
    """One row per child (1-based ``pos``) with ``error``: broken child rules' messages in rule order."""
    res = child_results(df, keys, array_col, child_rules, fields)
    err = F.concat_ws(sep, *[F.when(F.col(r.name), F.lit(None)).otherwise(F.lit(r.message)) for r in child_rules])
    return res.select(*keys, "pos", *fields, err.alias("error"))


def rollup_errors(
    df: DataFrame, keys: Sequence[str], array_col: str, child_rules: Sequence[ChildRule], sep: str = ", "
) -> DataFrame:
    """Per key: documents, children and the distinct messages broken by any child of its documents.

    Each document contributes one flag per rule; flags are OR-ed per key by a
    partial aggregate, so a hot key never gathers its documents in one task.
    """
    arr = F.col(array_col)
    flags = df.select(
        *keys,
        F.coalesce(F.size(arr), F.lit(0)).alias("__size"),
        *[r.any_broken(arr).alias(f"__b_{r.name}") for r in child_rules],
    )
    agg = flags.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.sum("__size").cast("bigint").alias("n_children"),
        *[F.bool_or(f"__b_{r.name}").alias(f"__b_{r.name}") for r in child_rules],
    )
    err = _message_union([(r.message, F.col(f"__b_{r.name}")) for r in child_rules], sep)
    return agg.select(*keys, "n_documents", "n_children", err.alias("error"))


def combine_errors(
    headers: DataFrame,
    child_errors: DataFrame,
    keys: Sequence[str],
    header_col: str = "header_error",
    child_col: str = "error",
    out_col: str = "error",
    sep: str = ", ",
) -> DataFrame:
    """Headers with their rolled-up child errors joined by key; ``out_col`` joins the non-empty parts.

    A header without child errors (no children, or none matched) keeps its
    own error only.
    """
    children = child_errors.select(*keys, F.col(child_col).alias("__child_error"))
    joined = headers.join(children, list(keys), "left")
    h = F.coalesce(F.col(header_col), F.lit(""))
    c = F.coalesce(F.col("__child_error"), F.lit(""))
    combined = F.concat_ws(sep, F.when(h != "", h), F.when(c != "", c))
    return joined.withColumn(out_col, combined).drop("__child_error")
