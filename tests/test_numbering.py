"""Distributed row numbering equals window row_number, also with a hot group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from rowcheck.operators.rows import number_rows, with_row_id


def _data(spark):
    # A third of the rows share one group; NULL groups and NULL order values included.
    df = spark.range(0, 3000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 17 == 0, F.lit(None)).otherwise((F.col("id") % 40).cast("string")).alias("g"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise((F.col("id") * 7919 % 101).cast("string")).alias("name"),
    )
    return df.repartition(7)


def test_partitioned_numbering_matches_window(spark):
    df = _data(spark)
    order = [F.col("name").asc_nulls_first(), F.col("id")]
    got = {(r.id, r.rn) for r in number_rows(df, order, ["g"]).collect()}
    want = {
        (r.id, r.rn)
        for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()
    }
    assert got == want


def test_global_numbering_is_consecutive_and_ordered(spark):
    df = _data(spark)
    order = [F.col("name").asc_nulls_first(), F.col("id")]
    got = number_rows(df, order).collect()
    assert sorted(r.rn for r in got) == list(range(1, 3001))
    want = {(r.id, r.rn) for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert {(r.id, r.rn) for r in got} == want


def test_row_ids_unique_with_copies(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,)], "x int").repartition(3)
    ids = [r.row_id for r in with_row_id(df).collect()]
    assert len(set(ids)) == 4 and None not in ids


def test_numbering_keeps_columns_outside_the_sort_keys(spark):
    df = spark.range(0, 400_000, numPartitions=8).select(
        (F.xxhash64("id") % 1_000_003).alias("k"), F.col("id"), (F.xxhash64("id", F.lit(1)) % 3).alias("g"), F.sha1(F.col("id").cast("string")).alias("extra")
    )
    for part in ((), ("g",)):
        got = number_rows(df, ["k", "id"], part)
        window = Window.partitionBy(*part).orderBy("k", "id") if part else Window.orderBy("k", "id")
        want = df.withColumn("want", F.row_number().over(window))
        assert got.count() == 400_000
        assert got.join(want.select("id", "want"), "id").filter("rn <> want").count() == 0
