"""Cleaning operators: constant fills, exact-median imputation, quantile trims, column sets.

Statistics a cleaning step needs (medians, quantile bounds) are fitted first
with the distributed exact ranking and come back as a handful of numbers, so
the cleaning itself is a narrow map whose filters reach the scan.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platepick.operators.ranking import exact_quantiles


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a constant per column; other columns are untouched."""
    return df.select(*[
        F.coalesce(F.col(f"`{c}`"), F.lit(values[c]).cast(df.schema[c].dataType)).alias(c)
        if c in values else F.col(f"`{c}`") for c in df.columns])


def fit_quantiles(df: DataFrame, columns: Sequence[str], qs: Sequence[float]) -> dict[str, dict[float, float | None]]:
    """Exact, interpolated quantiles of several columns in one ranking job: ``{column: {q: value}}``."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value"))
        for c in columns])).alias("p")).select("p.column", "p.value")
    found: dict[str, dict[float, float | None]] = {c: {float(q): None for q in qs} for c in columns}
    for r in exact_quantiles(long, "value", qs, by=["column"]).collect():
        found[r["column"]][r["q"]] = r["value"]
    return found


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill NULL in each column with that column's exact median (interpolated)."""
    medians = fit_quantiles(df, columns, [0.5])
    return fill_constant(df, {c: medians[c][0.5] for c in columns if medians[c][0.5] is not None})


def trim_quantile_box(df: DataFrame, columns: Sequence[str], lo: float = 0.01,
                      hi: float = 0.99) -> DataFrame:
    """Keep rows inside the inclusive [lo, hi] quantile range of every column.

    All bounds are fitted on the untrimmed table before any row is dropped;
    a NULL in any of the columns drops the row. The bounds are literals, so
    the filter is pushed to the scan.
    """
    bounds = fit_quantiles(df, columns, [lo, hi])
    cond = F.lit(True)
    for c in columns:
        low, high = bounds[c][float(lo)], bounds[c][float(hi)]
        if low is None or high is None:
            return df.where(F.lit(False))
        cond = cond & F.col(f"`{c}`").between(F.lit(low), F.lit(high))
    return df.where(cond)


def trim_upper_tail(df: DataFrame, column: str, q: float = 0.99) -> DataFrame:
    """Keep rows whose value is at or below the column's exact ``q`` quantile."""
    cut = fit_quantiles(df, [column], [q])[column][float(q)]
    if cut is None:
        return df.where(F.lit(False))
    return df.where(F.col(f"`{column}`") <= F.lit(cut))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with NULL in any of the given columns."""
    return df.dropna(subset=list(columns))


def numeric_columns(df: DataFrame, keys: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns, keys excluded by name (every numeric type counts)."""
    return [f.name for f in df.schema.fields
            if f.name not in keys and isinstance(f.dataType, T.NumericType)]


def select_numeric(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys followed by every numeric column."""
    return df.select(*[F.col(f"`{k}`") for k in keys],
                     *[F.col(f"`{c}`") for c in numeric_columns(df, keys)])


def align_columns(df: DataFrame, schema: T.StructType, fill=0) -> DataFrame:
    """Project to ``schema``'s columns in order; absent columns are added as ``fill``."""
    present = set(df.columns)
    return df.select(*[
        F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) if f.name in present
        else F.lit(fill).cast(f.dataType).alias(f.name) for f in schema.fields])
