"""Texts that differ by a single slip of typing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcheck.operators.keys import key_counts

#: Up to so many texts of a group are compared pair by pair.
SMALL_GROUP = 64


def _without(text: Column, position: Column) -> Column:
    """``text`` without its character at ``position``, counted from 1; the whole text for 0."""
    return F.when(position == 0, text).otherwise(F.concat(F.substring(text, F.lit(1), position - 1), F.substring(text, position + 1, F.length(text))))


def _one_step(a: Column, b: Column) -> Column:
    """Whether one step turns ``a`` into ``b``: a character inserted, deleted or replaced, or two neighbours swapped."""
    distance = F.levenshtein(a, b, 2)
    swapped = F.exists(
        F.sequence(F.lit(1), F.length(a) - 1),
        lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b,
    )
    return (F.abs(F.length(a) - F.length(b)) <= 1) & ((distance == 1) | F.when((distance == 2) & (F.length(a) == F.length(b)), swapped).otherwise(False))


def single_slips(df: DataFrame, group: str, text: str, keep: Sequence[str] = ()) -> DataFrame:
    """Pairs of texts of one group that a single step turns into each other.

    A step inserts, deletes or replaces one character or swaps two neighbours. ``df`` has
    distinct texts in each group. Returns ``group``, ``text_a`` and ``text_b`` (the smaller
    first) and the columns of ``keep`` of both, marked ``_a`` and ``_b``.

    The texts of a group of up to ``SMALL_GROUP`` are compared with each other in one task.
    Larger groups are searched by what is left of their texts (see ``_slips_by_loss``).
    """
    present = df.filter(F.col(group).isNotNull() & F.col(text).isNotNull())
    large = key_counts(present, [group], "_n").filter(F.col("_n") > SMALL_GROUP).select(group)
    texts = present.join(large, group, "left_anti").groupBy(F.col(group).alias("group")).agg(F.collect_list(F.struct(F.col(text).alias("text"), *keep)).alias("texts"))
    pairs = texts.select("group", "texts", F.explode("texts").alias("a")).select("group", "a", F.explode("texts").alias("b"))
    near = pairs.filter((F.col("a.text") < F.col("b.text")) & _one_step(F.col("a.text"), F.col("b.text")))
    kept = [F.col(f"{side}.{name}").alias(f"{name}_{side}") for name in keep for side in "ab"]
    small = near.select(F.col("group").alias(group), F.col("a.text").alias(f"{text}_a"), F.col("b.text").alias(f"{text}_b"), *kept)
    return small.unionByName(_slips_by_loss(present.join(large, group, "left_semi"), group, text, keep))


def _slips_by_loss(df: DataFrame, group: str, text: str, keep: Sequence[str]) -> DataFrame:
    """``single_slips`` for groups of very many texts.

    Two such texts are equal once each has lost at most one character, so the join is on
    what is left after every possible loss, not on the group. It brings together hardly
    any other pairs, also in a group of very many texts.
    """
    lost = F.transform(F.sequence(F.lit(0), F.length(text)), lambda i: F.struct(i.alias("at"), F.substring(F.col(text), i, F.lit(1)).alias("char"), F.xxhash64(_without(F.col(text), i)).alias("left")))
    shorter = df.select(F.col(group).alias("group"), F.col(text).alias("text"), F.struct(*keep, F.lit(0).alias("none")).alias("keep"), F.inline(lost))
    a, b = shorter.alias("a"), shorter.alias("b")
    at_a, at_b = F.col("a.at"), F.col("b.at")
    # Both losses at one place: a replacement. One text whole: an insertion. The same character lost one place apart: a swap.
    step = (at_a == at_b) | (at_a == 0) | (at_b == 0) | ((F.abs(at_a - at_b) == 1) & (F.col("a.char") == F.col("b.char")))
    pairs = a.join(b, (F.col("a.group") == F.col("b.group")) & (F.col("a.left") == F.col("b.left")) & (F.col("a.text") < F.col("b.text")) & step)
    same = _without(F.col("a.text"), at_a) == _without(F.col("b.text"), at_b)
    kept = [F.col(f"{side}.keep.{name}").alias(f"{name}_{side}") for name in keep for side in "ab"]
    return pairs.filter(same).select(F.col("a.group").alias(group), F.col("a.text").alias(f"{text}_a"), F.col("b.text").alias(f"{text}_b"), *kept).distinct()
