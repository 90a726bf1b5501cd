"""Distributed ordering: running totals, exact quantiles, percentile ranks, positions.

A window ordered over a whole table (``Window.orderBy`` with no partition)
runs in one task, and Spark's exact ``percentile`` merges every distinct value
into one buffer. Neither survives a table of billions of rows. The operators
here get the same exact answers with bounded work per task:

1. Rows are range-partitioned by group and ordering key, so partitions are
   contiguous in the order and hold about the same number of rows, and a large
   group spans as many of them as it needs.
2. The partitions are written to the shared checkpoint folder with their number.
3. Totals for each group and partition give the offset of every partition; a
   window inside the partition gives the running total within it.

Exact quantiles and percentile ranks first reduce a column to its distinct
values with counts, so a value held by a third of all rows is one row there;
that table is checkpointed, so the source is scanned once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platepick.session import checkpointed


def with_running_totals(df: DataFrame, order_cols: Sequence[str], weight: str | None = None,
                        by: Sequence[str] = (), buckets: int | None = None,
                        before_col: str = "_before", total_col: str = "_total") -> DataFrame:
    """Add the summed weight of the rows ordered strictly before each row.

    ``before_col`` is the sum of ``weight`` (1 per row when ``None``) over the
    rows of the same ``by`` group that come earlier in ``order_cols`` order;
    ``total_col`` is the group's total weight. Rows equal in every order column
    get distinct, arbitrary positions among themselves. ``buckets`` sets the
    number of range partitions; by default the session's shuffle setting and
    adaptive execution do.
    """
    by = list(by)
    weighted = df.withColumn("_w", (F.col(weight) if weight else F.lit(1)).cast("long"))
    keys = [*by, *order_cols]
    ranged = weighted.repartitionByRange(buckets, *keys) if buckets else weighted.repartitionByRange(*keys)
    # Written with its partition number, so that every later read sees the same ranges.
    ranged = checkpointed(ranged.withColumn("_part", F.spark_partition_id()))

    totals = ranged.groupBy(*by, "_part").agg(F.sum("_w").alias("_part_w"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *(F.col(c).alias(f"_by_{c}") for c in by), F.col("_part").alias("_of_part"),
        F.coalesce(F.sum("_part_w").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_part_w").over(Window.partitionBy(*by)).alias(total_col))

    inside = Window.partitionBy("_part", *by).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    same = F.col("_part") == F.col("_of_part")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    return (local.join(offsets, same).withColumn(before_col, F.col("_offset") + F.col("_local"))
            .drop("_w", "_part", "_local", "_offset", "_of_part", *(f"_by_{c}" for c in by)))


def value_counts_ranked(df: DataFrame, value: Column, by: Sequence[str] = (),
                        buckets: int | None = None) -> DataFrame:
    """Distinct non-NULL values with their count ``_n``, rows below ``_before`` and ``_total``."""
    by = list(by)
    vc = (df.select(*by, value.alias("_v")).where(F.col("_v").isNotNull())
          .groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_n")))
    return with_running_totals(vc, ["_v"], weight="_n", by=by, buckets=buckets)


def exact_quantiles(df: DataFrame, value_col: str | Column, qs: Sequence[float],
                    by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Exact, linearly interpolated quantiles of the non-NULL values.

    Returns one row per group and ``q`` with columns ``(*by, q, value)``. With
    sorted values ``v[0..n-1]`` and ``h = q (n - 1)`` the value is
    ``v[floor h] + (h - floor h) (v[floor h + 1] - v[floor h])``, as pandas,
    NumPy and DuckDB's ``quantile_cont`` compute it.
    """
    by = list(by)
    value = (F.col(value_col) if isinstance(value_col, str) else value_col).cast("double")
    ranked = value_counts_ranked(df, value, by, buckets)
    before, count, total = F.col("_before"), F.col("_n"), F.col("_total")
    targets = []
    for q in qs:
        h = F.lit(float(q)) * (total - 1)
        r0 = F.floor(h)
        r1 = F.least(r0 + 1, total - 1)
        targets.append(F.struct(
            F.lit(float(q)).alias("q"),
            ((before <= r0) & (r0 < before + count)).alias("h0"),
            ((before <= r1) & (r1 < before + count)).alias("h1"),
            (h - r0).alias("frac")))
    hits = ranked.select(*by, "_v", F.explode(
        F.filter(F.array(*targets), lambda t: t["h0"] | t["h1"])).alias("t"))
    picked = hits.groupBy(*by, F.col("t.q").alias("q")).agg(
        F.max(F.when(F.col("t.h0"), F.col("_v"))).alias("_v0"),
        F.max(F.when(F.col("t.h1"), F.col("_v"))).alias("_v1"),
        F.max("t.frac").alias("_frac"))
    return picked.select(*by, "q", (F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0")))
                         .alias("value"))


def exact_quantile_columns(df: DataFrame, value_col: str | Column, qs: Sequence[float],
                           names: Sequence[str], by: Sequence[str] = (),
                           buckets: int | None = None) -> DataFrame:
    """:func:`exact_quantiles` pivoted to one row per group, one column per ``q``."""
    long = exact_quantiles(df, value_col, qs, by, buckets)
    return long.groupBy(*by).agg(*[
        F.max(F.when(F.col("q") == F.lit(float(q)), F.col("value"))).alias(name)
        for q, name in zip(qs, names)])


def exact_quantile_value(df: DataFrame, value_col: str | Column, q: float,
                         buckets: int | None = None) -> Column:
    """One exact quantile of a whole table as a scalar subquery column."""
    return exact_quantiles(df, value_col, [q], buckets=buckets).select("value").scalar()


def percentile_rank(df: DataFrame, value_col: str | Column, out_col: str, by: Sequence[str] = (),
                    digits: int | None = None, buckets: int | None = None) -> DataFrame:
    """Average-rank percentile of a column, as pandas ``rank(pct=True)``.

    ``(rows with a smaller value + (rows with an equal value + 1) / 2) / rows``
    among the non-NULL values of the group; NULL values get NULL. With
    ``digits`` values compare after rounding, so summation order cannot split
    a tie.
    """
    by = list(by)
    value = (F.col(value_col) if isinstance(value_col, str) else value_col)
    if digits is not None:
        value = F.round(value.cast("double"), digits)
    ranked = value_counts_ranked(df, value, by, buckets)
    ranks = ranked.select(*by, "_v", ((F.col("_before") + (F.col("_n") + 1) / 2.0)
                                      / F.col("_total")).alias(out_col))
    return (df.withColumn("_v", value).join(ranks, [*by, "_v"], "left").drop("_v"))


def row_positions(df: DataFrame, order_cols: Sequence[str], out_col: str = "position",
                  start: int = 0, buckets: int | None = None) -> DataFrame:
    """Number rows along ``order_cols`` (``start`` for the first), distributed."""
    out = with_running_totals(df, order_cols, buckets=buckets)
    return out.withColumn(out_col, F.col("_before") + F.lit(start)).drop("_before", "_total")
