"""Columns that nearly determine another column."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import combinations
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A set of columns and another column that it may determine.
Pair = tuple[tuple[str, ...], str]


def near_dependencies(df: DataFrame, columns: Sequence[str], max_share: float, rows_per_task: int = 250_000) -> list[tuple[tuple[str, ...], str, int]]:
    """The smallest sets of columns that determine another one, but for at most ``max_share`` of all rows.

    Returns (determinant, dependent, exceptions): exceptions is the least number of rows to
    remove so that rows equal in the determinant are equal in the dependent column. NULL equals NULL.
    The columns hold plain values, such as texts, whole numbers or dates.

    Rows equal in several columns are equal in each of them. So once all rows are shuffled by
    one column, every set with that column is judged in place. This is done column by column,
    the one with most values first. A value of more than ``rows_per_task`` rows would overload
    its task: its rows go by another column of the set, and groups that have only such values
    are counted by a plain aggregate. So are columns of few values, as tasks then combine most
    of their rows before the shuffle.

    Exceptions only add up, and a set has no fewer than a larger set that contains it. A pair is
    therefore dropped as soon as those seen are too many. For many pairs this shows in a first
    pass over the rows as they are stored, without a shuffle.
    """
    sketches = [F.struct(F.approx_count_distinct(c).alias("n_values"), F.expr(f"approx_top_k(`{c}`, 1000, 4096)").alias("top")).alias(c) for c in columns]
    seen = df.agg(F.count(F.lit(1)).alias("n rows"), *sketches).first()
    total = seen["n rows"]
    if not total:
        return []
    order = sorted(columns, key=lambda c: -seen[c].n_values)
    common = {c: [top.item for top in seen[c].top if top["count"] > rows_per_task] for c in columns}
    is_common = {c: F.when(F.col(c).isNull(), None in common[c]).otherwise(F.col(c).isin([v for v in common[c] if v is not None])) for c in columns}

    pairs = [(x, a) for size in range(1, len(columns)) for x in combinations(columns, size) for a in columns if a not in x]
    few = [(x, a) for x, a in pairs if prod(seen[c].n_values + 1 for c in (*x, a)) <= rows_per_task]
    counted = dict.fromkeys(pairs, 0) | _exceptions_by_aggregate(df, columns, dict.fromkeys(few, F.lit(True)))
    holds = [pair for pair in few if counted[pair] <= max_share * total]
    least = dict(counted)

    def undecided() -> list[Pair]:
        """Pairs that may still hold, without those that a smaller set makes needless."""
        return [
            (x, a) for x, a in pairs
            if (x, a) not in few and not any(a == b and set(y) < set(x) for y, b in holds)
            and all(max(counted[y, b], least[y, b]) <= max_share * total for y, b in pairs if a == b and set(x) <= set(y))
        ]

    least |= _exceptions_in_tasks(df.select(*columns), dict.fromkeys(undecided(), ()), rows_per_task)
    for i, column in enumerate(order):
        # Groups with a rarer value in an earlier column were counted with that column.
        earlier = {(x, a): [c for c in order[:i] if c in x] for x, a in undecided() if column in x}
        earlier = {pair: before for pair, before in earlier.items() if all(common[c] for c in before)}
        if not earlier:
            continue
        own = [c for c in columns if any(c in (*x, a) for x, a in earlier)]
        flags = {c: f"{c} is common" for c in order[:i] if any(c in before for before in earlier.values())}
        needed = reduce(Column.__or__, [_all(is_common[c] for c in before) for before in sorted(set(map(tuple, earlier.values())))])
        rows = df.filter(~is_common[column] & needed).select(*own, *[is_common[c].alias(flag) for c, flag in flags.items()])
        by_column = rows.repartition(-(-total // rows_per_task), column)
        for pair, n in _exceptions_in_tasks(by_column, {pair: [flags[c] for c in before] for pair, before in earlier.items()}).items():
            counted[pair] += n

    for size in range(1, len(columns)):
        tries = [(x, a) for x, a in undecided() if len(x) == size]
        for pair, n in _exceptions_by_aggregate(df, columns, {(x, a): _all(is_common[c] for c in x) for x, a in tries if all(common[c] for c in x)}).items():
            counted[pair] += n
        holds += [pair for pair in tries if counted[pair] <= max_share * total]
    return [(x, a, counted[x, a]) for x, a in holds if not any(a == b and set(y) < set(x) for y, b in holds)]


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(Column.__and__, conditions, F.lit(True))


def _exceptions_by_aggregate(df: DataFrame, columns: Sequence[str], pairs: Mapping[Pair, Column]) -> dict[Pair, int]:
    """The exceptions of each pair among the rows that meet its condition, which holds for whole groups."""
    if not pairs:
        return {}
    each = F.array(*[
        F.when(condition, F.struct(
            F.lit(i).alias("pair"), F.lit(a).alias("dependent"), *[(F.col(c) if c in (*x, a) else F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in columns]
        )) for i, ((x, a), condition) in enumerate(pairs.items())
    ])
    by_value = df.select(F.inline(F.array_compact(each))).groupBy("pair", "dependent", *columns).agg(F.count(F.lit(1)).alias("n"))
    determinant = [F.when(F.col("dependent") != c, F.col(c)).alias(c) for c in columns]
    groups = by_value.select("pair", "n", *determinant).groupBy("pair", *columns).agg((F.sum("n") - F.max("n")).alias("n"))
    return _by_pair(groups, pairs)


def _exceptions_in_tasks(df: DataFrame, pairs: Mapping[Pair, Sequence[str]], at_once: int | None = None) -> dict[Pair, int]:
    """The exceptions of each pair within the rows of each task, or of every ``at_once`` of them, added up.

    Only groups count for which all the columns named with the pair are true.
    """
    if not pairs:
        return {}
    tries = [(x, a, flags) for (x, a), flags in pairs.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if at_once and sum(b.num_rows for b in held) >= at_once:
                yield _exceptions(pa.Table.from_batches(held), tries)
                held = []
        if held:
            yield _exceptions(pa.Table.from_batches(held), tries)

    return _by_pair(df.mapInArrow(run, "pair int, n long"), pairs)


def _by_pair(found: DataFrame, pairs: Iterable[Pair]) -> dict[Pair, int]:
    sums = {row.pair: row.n for row in found.groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    return {pair: sums.get(i, 0) for i, pair in enumerate(pairs)}


def _exceptions(table: pa.Table, tries: Sequence[tuple[tuple[str, ...], str, Sequence[str]]]) -> pa.RecordBatch:
    """The exceptions of each pair among the rows of ``table``."""
    groups: dict[tuple[str, ...], np.ndarray] = {}

    def group(names: tuple[str, ...]) -> np.ndarray:
        """The number of each row's group, counted from 0."""
        if names not in groups:
            if len(names) == 1:
                groups[names] = table[names[0]].dictionary_encode("encode").combine_chunks().indices.to_numpy().astype(np.int64)
            else:
                last = group(names[-1:])
                groups[names] = np.unique(group(names[:-1]) * (last.max() + 1) + last, return_inverse=True)[1]
        return groups[names]

    found = []
    for x, a, flags in tries:
        of, both = group(tuple(sorted(x))), group(tuple(sorted((*x, a))))
        n = np.bincount(both)
        row = np.empty(len(n), np.int64)
        row[both] = np.arange(len(both))
        for flag in flags:
            kept = table[flag].to_numpy()[row]
            row, n = row[kept], n[kept]
        most = np.zeros(len(both), np.int64)
        np.maximum.at(most, of[row], n)
        found.append(int(n.sum() - most.sum()))
    return pa.RecordBatch.from_arrays([pa.array(range(len(tries)), pa.int32()), pa.array(found, pa.int64())], ["pair", "n"])
