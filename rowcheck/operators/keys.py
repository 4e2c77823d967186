"""Key frequency operators: counts per key and their attachment to rows.

Counting uses ``groupBy().count()``, whose partial (map-side) aggregation
collapses a hot key before the shuffle, so a key holding a third of all rows
costs one combined row per task. Counts are attached with an equi-join on the
key instead of a window: a window partitioned by a hot key would send all of
its rows to one task, while the join lets adaptive execution split a skewed
partition of the large side (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_counts(df: DataFrame, keys: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """One row per distinct key (NULL is one group) with its number of rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def with_key_count(df: DataFrame, keys: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """Give every row the number of rows sharing its key; NULL when any key part is NULL.

    Only keys occurring more than once are joined back; a present key missing
    from that table occurs once. The repeated keys are usually a small share of
    all keys, so each task looks them up in a hash table and the (possibly wide)
    rows need no sort, which would hold them in memory.
    """
    keys = list(keys)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    repeated = key_counts(df.select(*keys).filter(present), keys, "__key_n").filter(F.col("__key_n") > 1)
    joined = df.join(repeated.hint("shuffle_hash"), on=keys, how="left")
    n = F.when(present, F.coalesce(F.col("__key_n"), F.lit(1)).cast("bigint"))
    return joined.select(*df.columns, n.alias(count_col))


def duplicate_rows(df: DataFrame, report_cols: Sequence[str], count_col: str = "n_copies") -> DataFrame:
    """Groups of identical rows (all columns equal, NULL matching NULL) with more than one member.

    Most rows have no copy. Counting by a 64-bit hash leaves them out, so that
    only rows with a repeated hash are compared in full.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*df.columns))
    repeated = key_counts(hashed, ["__hash"], "__n").filter(F.col("__n") > 1)
    return (
        hashed.join(repeated.hint("shuffle_hash"), "__hash", "left_semi")
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) > 1)
        .select(*report_cols, count_col)
    )


def conflicting_values(
    df: DataFrame,
    key: str,
    value_col: str,
    extra_distinct: Sequence[str] = (),
    count_col: str = "n_rows",
) -> DataFrame:
    """Per non-NULL key: rows, and exact distinct non-NULL counts of ``value_col`` and ``extra_distinct``.

    Each column is counted on its own: first by ``(key, value)``, then by key. A
    hot key is spread over tasks by its values and combined map-side; no task
    ever holds all rows of one key, or the values of several columns at once.
    """
    present = df.filter(F.col(key).isNotNull())
    counts = None
    for c in dict.fromkeys([value_col, *extra_distinct]):
        by_value = present.groupBy(F.col(key), F.col(c).alias("__value")).agg(F.count(F.lit(1)).alias("__n"))
        by_key = by_value.groupBy(key).agg(F.sum("__n").alias(count_col), F.count("__value").alias(f"n_{c}"))
        counts = by_key if counts is None else counts.join(by_key.drop(count_col), key)
    return counts
