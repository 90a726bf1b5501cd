"""Approximate aggregates with stated error bounds, for tables too large for exact passes.

* Quantiles: Spark's ``percentile_approx`` (a Greenwald-Khanna summary); with
  accuracy ``A`` the returned value is an input value whose rank is within
  ``n / A`` of the target.
* Distinct counts: theta sketches, exact for keys with few values.
* Heavy hitters: grouped counts, which fold before the shuffle and are exact.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, value_col: str, qs: Sequence[float],
                     rank_error: float = 0.001) -> DataFrame:
    """Quantiles within ``rank_error * n`` ranks; one row per ``q`` with an input value."""
    accuracy = max(100, int(round(2.0 / rank_error)))
    qs = [float(q) for q in qs]
    values = df.select(F.col(value_col).cast("double").alias("v")).where(F.col("v").isNotNull())
    est = values.agg(F.percentile_approx("v", qs, accuracy).alias("vals"))
    return est.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                             F.col("vals").alias("value"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def approx_bounds(df: DataFrame, columns: Sequence[str], lo: float, hi: float,
                  rank_error: float = 0.001) -> DataFrame:
    """One row of approximate low and high quantiles per column, in one pass."""
    accuracy = max(100, int(round(2.0 / rank_error)))
    aggs = []
    for c in columns:
        aggs.append(F.percentile_approx(c, [lo, hi], accuracy).alias(c))
    row = df.agg(*aggs)
    return row.select(*[x for c in columns for x in (F.col(c)[0].alias(f"{c}_low"),
                                                     F.col(c)[1].alias(f"{c}_high"))])


def approx_distinct_per_key(df: DataFrame, key: str, value: str, log_entries: int = 14) -> DataFrame:
    """Distinct ``value`` per ``key`` in one pass with mergeable theta sketches.

    A sketch keeps up to ``2 ** log_entries`` hashes: below that many distinct
    values the count is exact, above it the standard error is
    ``2 ** (-log_entries / 2)``, under one percent by default.
    """
    sketch = F.theta_sketch_agg(value, log_entries)
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long").alias("estimate"))


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their number of rows.

    Counts are summed inside each task before the shuffle, so they cost one pass
    and are exact.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("estimate"))
    total = df.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    return counts.where(F.col(key).isNotNull() & (F.col("estimate") >= F.lit(share) * total))
