"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a token target. A source whose target exceeds its own size is
taken in complete epochs first; what remains is a fractional selection. For it,
every document draws an exponential key divided by its quality weight (the
Efraimidis-Spirakis scheme), documents are sorted by key within their source, and
a prefix sum of their sizes fills the remaining budget.

Draws are hashes of the document's id, text and a seed, so reruns agree. The
prefix sum runs in two steps, over key ranges and within each range, so a source
with a third of all documents is never sorted in one task.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Key ranges per source.
RANGES = 4096
#: ASCII digits and marks.
MARKS = re.sub(rb"[A-Za-z]", b"", bytes(range(0x21, 0x7F)))


@F.arrow_udf(T.StructType().add("size", "long").add("letters", "double"))
def measured(texts: pa.Array) -> pa.Array:
    """Words of each text, and the share of its characters that are neither digits nor marks, from 0 to 1.

    Python splits bytes at exactly the six white-space characters that part words here.
    """
    sizes, marks = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts.cast(pa.binary())):
        if data := text.as_py():
            sizes[k] = len(data.split())
            marks[k] = len(data) - len(data.translate(None, MARKS))
    characters = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    return pa.StructArray.from_arrays([pa.array(sizes), pa.array(1.0 - marks / np.maximum(characters, 1))], ["size", "letters"])


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Adds ``target`` to rows (source, source_size), one per source.

    Sources in code-point order, NULL last, take the weights in turn. Together the
    targets come to the total of all sizes. None exceeds ``max_epochs`` times its
    source's size; the excess goes to the others by weight. That is the level L at
    which the sum of min(L * weight, cap) is the total, found by one pass over the
    sources ordered by cap / weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))).withColumn("cap", (max_epochs * F.col("source_size")).cast("double"))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(after))
    # The first source that stays below its cap sets the level for all that follow it.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct((F.col("cap") / F.col("weight")).alias("at"), "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least(F.coalesce(level * F.col("weight"), F.col("cap")), F.col("cap")).alias("target"))


def mix_sources(
    df: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    source: str = "source",
    text: str = "text",
    quality: Column | None = None,
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """Every row of ``df`` with the words the mix takes from it.

    Returns ``keep`` and ``size, source_size, target, taken``. ``quality`` is a
    positive weight per row (default: 0.1 plus the share of letters); higher ones are selected
    earlier. The document at which a budget ends is taken in part, which meets the
    target. Rows equal in id and text draw the same key and are taken by turns in
    any order; NULL texts have size 0; NULL is a source of its own.
    """
    weight = F.col("measures.letters") + 0.1 if quality is None else F.col("quality")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(text), *[F.col(c) for c in keep if c != text]), 11) + 0.5) / float(1 << 53)
    staged = df.select(
        F.struct(*[F.col(c) for c in keep]).alias("kept"),
        F.col(source).alias("source"),
        measured(F.col(text)).alias("measures"),
        draw.alias("draw"),
        (F.lit(1.0) if quality is None else quality).alias("quality"),
    )
    rows = staged.select("kept", "source", "measures.size", (-F.log("draw") / weight).alias("key")).withColumns(
        {"range": F.floor(RANGES * (1 - F.exp(-F.col("key")))).cast("int"), "name": _name("source")}
    )
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs).select(_name("source").alias("name"), "source_size", "target")
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(_name("source").alias("name"), "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("before")).join(targets, "name")
    within = Window.partitionBy("name", "range").orderBy("key", F.xxhash64("kept"))
    summed = rows.withColumn("inside", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    placed = summed.join(starts, ["name", "range"])
    epochs = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_epochs))).otherwise(0)
    budget = F.floor(F.col("target") - F.col("epochs") * F.col("source_size"))
    part = F.greatest(F.least(budget - F.col("before") - F.col("inside"), F.col("size")), F.lit(0))
    taken = F.col("size") * F.col("epochs") + F.when(F.col("epochs") < max_epochs, part).otherwise(0)
    return placed.withColumn("epochs", epochs).select("kept.*", "size", "source_size", "target", taken.cast("long").alias("taken"))


def _name(source: str) -> Column:
    """The source as a join key that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
