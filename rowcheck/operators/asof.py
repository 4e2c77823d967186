"""As-of lookup: for each event the newest of the rows that were there before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowcheck.session import use_checkpoints


def latest_before(events: DataFrame, lookups: DataFrame, key: str, event_time: str, lookup_time: str, newest_by: Sequence[str]) -> DataFrame:
    """``events`` with the struct ``found``: of the lookup rows with the same ``key`` and a time no later, the one with the greatest ``newest_by``.

    Rows that tie in ``newest_by`` are compared by their other columns. ``found`` is NULL
    without such a row, and for events without key or time.

    Both tables are sorted once by key and time, and each task carries the greatest row
    along. A key with very many rows is spread over tasks; what the tasks before have found
    for it is a table of at most one row for each border between tasks.
    """
    use_checkpoints(events.sparkSession)
    value = F.struct(*newest_by, *[c for c in lookups.columns if c not in newest_by])
    known = lookups.filter(F.col(key).isNotNull() & F.col(lookup_time).isNotNull()).select(
        F.col(key).alias("key"), F.col(lookup_time).alias("time"), F.lit(False).alias("is_event"), value.alias("found")
    )
    asked = events.select(F.col(key).alias("key"), F.col(event_time).alias("time"), F.lit(True).alias("is_event"), F.struct(*events.columns).alias("event"))
    both = known.unionByName(asked, allowMissingColumns=True).withColumn("copy", F.monotonically_increasing_id())
    # Sorting twice could draw other borders, so both uses below read the checkpoint.
    placed = both.orderBy("key", "time", "is_event", "copy").withColumn("task", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("task", "key").orderBy("time", "is_event").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("key").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        placed.filter("NOT is_event").groupBy("key", "task").agg(F.max("found").alias("found"))
        .unionByName(placed.filter("is_event AND key IS NOT NULL").select("key", "task").distinct(), allowMissingColumns=True)
        .groupBy("key", "task").agg(F.max("found").alias("found"))
        .select("key", "task", F.max("found").over(earlier).alias("carried")).filter("carried IS NOT NULL")
    )
    here = placed.withColumn("found", F.max("found").over(within)).filter("is_event")
    joined = here.join(F.broadcast(carried), ["key", "task"], "left")
    return joined.select("event.*", F.greatest("found", "carried").alias("found"))
