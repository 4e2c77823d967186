"""Approximate and frequency summaries.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``): fixed
memory per task whatever the data size, merged across tasks. Quantiles use
``percentile_approx`` (a mergeable quantile summary with a stated rank error).
Frequent values use an exact grouped count: with map-side combining, each task
ships one row per distinct value, which is cheaper and more precise than a
sketch whenever the value domain is bounded (error texts are combinations of a
fixed rule list).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(
    df: DataFrame, col: str, probabilities: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """One row per probability ``p`` with a value whose rank is within ``n / accuracy`` of ``p * n``."""
    qs = df.agg(F.percentile_approx(F.col(col), list(probabilities), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("_q").alias("value"))
    return qs.select(F.inline(pairs))


def frequent_values(df: DataFrame, col: str, min_share: float, count_col: str = "n_rows") -> DataFrame:
    """Values carried by at least ``min_share`` of the rows, with exact counts.

    The row total is a scalar subquery (one aggregate), so no step gathers the
    distinct values in one task however many there are.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col(count_col) >= F.lit(min_share) * total)
