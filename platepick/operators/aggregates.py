"""Aggregate operators: modes, frequencies, top-k, group sizes, histograms.

Every operator is a hash aggregate with map-side partial aggregation, so a hot
key (one vendor with a tenth of all orders, or a third) is combined inside each
task before the shuffle and never gathers its rows in one place.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platepick.functions.expressions import indicator, percentage
from platepick.operators.ranking import exact_quantile_columns


def group_mode(df: DataFrame, keys: Sequence[str], value_col: str, out_col: str,
               default=None) -> DataFrame:
    """Most frequent non-NULL value per group; the smallest value wins ties.

    Counts per (group, value) are combined map-side, then the best pair per
    group is kept with a ``min`` over ``(-count, value)``. A group whose values
    are all NULL gets ``default``.
    """
    keys = list(keys)
    counts = (df.groupBy(*keys, value_col).agg(F.count(value_col).alias("_c")))
    best = counts.groupBy(*keys).agg(
        F.min(F.when(F.col(value_col).isNotNull(), F.struct((-F.col("_c")).alias("c"),
                                                             F.col(value_col).alias("v")))).alias("_best"))
    out = F.col("_best.v")
    if default is not None:
        out = F.coalesce(out, F.lit(default))
    return best.select(*keys, out.alias(out_col))


STATS = {
    "count": F.count, "sum": F.sum, "mean": F.avg, "std": F.stddev_samp, "min": F.min,
    "max": F.max,
}


def group_stats(df: DataFrame, keys: Sequence[str], spec: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Grouped statistics from ``(output, function, column)`` triples.

    Functions: ``count`` (non-NULL values), ``size`` (rows), ``sum``, ``mean``,
    ``std`` (sample), ``min``, ``max``, ``nunique`` (distinct non-NULL). NULL
    keys are dropped, as grouping in the original tables did.
    """
    keys = list(keys)
    rows = df
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    aggs = []
    for out, fn, column in spec:
        if fn == "size":
            aggs.append(F.count(F.lit(1)).alias(out))
        elif fn == "nunique":
            aggs.append(F.count_distinct(column).alias(out))
        else:
            aggs.append(STATS[fn](column).alias(out))
    return rows.groupBy(*keys).agg(*aggs) if keys else rows.agg(*aggs)


def distinct_count(df: DataFrame, keys: Sequence[str], column: str, out_col: str = "distinct") -> DataFrame:
    """Exact count of distinct non-NULL values per group (the distinct column joins the shuffle key)."""
    return group_stats(df, keys, [(out_col, "nunique", column)])


def match_count(c: str | Column, value: str = "Yes") -> Column:
    """Rows whose value equals ``value`` exactly (NULL does not match)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(indicator(c == F.lit(value))).cast("long")


def match_rate(c: str | Column, value: str = "Yes") -> Column:
    """Share of **all** rows whose value equals ``value``; NULL rows count in the denominator."""
    return F.try_divide(match_count(c, value).cast("double"), F.count(F.lit(1)).cast("double"))


def value_counts(df: DataFrame, value_col: str, by: Sequence[str] = (),
                 denominator: str = "non_null", digits: int = 2) -> DataFrame:
    """Rows per non-NULL value with its percentage.

    ``denominator`` is ``'non_null'`` (rows with a value) or ``'all'`` (all
    rows of the group). Returns ``(*by, value, n, pct)``. Counts include a
    NULL group, so both denominators come from the counts themselves in one
    scan; the window per group sees one row per distinct value.
    """
    by = list(by)
    counts = df.groupBy(*by, F.col(value_col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*by)
    if denominator == "all":
        whole = F.sum("n").over(group)
    else:
        whole = F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).over(group)
    return counts.select(*by, "value", "n", whole.alias("_whole")).where(
        F.col("value").isNotNull()).select(*by, "value", "n", percentage("n", "_whole", digits).alias("pct"))


def top_values(df: DataFrame, value_col: str, k: int, count_name: str = "n",
               rank_name: str = "rank", where_not_null: bool = True) -> DataFrame:
    """The ``k`` most frequent values, ties to the smaller value; ``rank`` 1 is the largest.

    The sort is a top-k (``TakeOrderedAndProject``): each task keeps only its
    best ``k`` rows, so nothing unbounded is gathered.
    """
    base = df.where(F.col(value_col).isNotNull()) if where_not_null else df
    counts = base.groupBy(value_col).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc(value_col)).limit(k)
    # The numbering window sees at most k rows.
    w = Window.orderBy(F.desc(count_name), F.asc(value_col))
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


def argmax_row(df: DataFrame, score: str, tiebreak: str) -> DataFrame:
    """The row with the highest ``score``; the smallest ``tiebreak`` wins ties (one row)."""
    return df.where(F.col(score).isNotNull()).orderBy(F.desc(score), F.asc(tiebreak)).limit(1)


def group_sizes(df: DataFrame, key: str, by: Sequence[str] = (), out_col: str = "size") -> DataFrame:
    """Rows per key (repeats included), per ``by`` group."""
    return df.where(F.col(key).isNotNull()).groupBy(*by, key).agg(
        F.count(F.lit(1)).alias(out_col))


def group_size_stats(df: DataFrame, key: str, by: Sequence[str] = (), prefix: str = "") -> DataFrame:
    """Keys, and the mean, exact median and largest of the rows per key."""
    by = list(by)
    sizes = group_sizes(df, key, by)
    stats = sizes.groupBy(*by).agg(
        F.count(F.lit(1)).alias("keys"), F.avg("size").alias(f"mean{prefix}"),
        F.max("size").alias(f"max{prefix}"))
    medians = exact_quantile_columns(sizes, "size", [0.5], [f"median{prefix}"], by=by)
    if by:
        return stats.join(medians, by, "left")
    return stats.withColumn(f"median{prefix}", medians.select(f"median{prefix}").scalar())


def group_size_distribution(df: DataFrame, key: str, size_name: str = "size",
                            count_name: str = "keys") -> DataFrame:
    """How many keys have each row count."""
    sizes = group_sizes(df, key, out_col=size_name)
    return sizes.groupBy(size_name).agg(F.count(F.lit(1)).alias(count_name))


def category_shares(c: str | Column, values: Sequence[str]) -> list[Column]:
    """Per-group share of rows whose value is exactly each listed category.

    Other values count in the denominator only; NULL counts as a row too.
    """
    c = F.col(c) if isinstance(c, str) else c
    return [F.avg(indicator(c == F.lit(v)).cast("double")).alias(v) for v in values]


def histogram(df: DataFrame, value_col: str, bins: int, count_name: str = "n") -> DataFrame:
    """Equal-width histogram from the smallest to the largest value.

    Bin ``b`` covers ``[lo + b w, lo + (b + 1) w)`` and the last bin also holds
    the largest value; a constant column spans ``lo - 0.5`` to ``lo + 0.5``.
    Empty bins are rows with count 0. Returns ``(bin, lower, upper, n)``; no
    rows when there are no values.

    The range is fitted first (one aggregate, one row back); binning is then
    a narrow map with literal edges and a partial aggregate per bin.
    """
    values = df.select(F.col(value_col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    stats = values.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")).first()
    spark = df.sparkSession
    schema = f"bin int, lower double, upper double, {count_name} bigint"
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / bins

    def edge(b: Column) -> Column:
        return F.when(b >= F.lit(bins), F.lit(hi)).otherwise(F.lit(lo) + b.cast("double") * F.lit(step))

    x = F.col("_x")
    guess = F.floor((x - F.lit(lo)) * F.lit(bins / (hi - lo))).cast("long")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    # Correct the float guess against the bin edges, as NumPy does.
    down = F.when((x < edge(guess)) & (guess > 0), guess - 1).otherwise(guess)
    up = F.when((x >= edge(down + 1)) & (down < bins - 1), down + 1).otherwise(down)
    counts = values.select(up.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    all_bins = spark.range(bins).select(F.col("id").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name))
