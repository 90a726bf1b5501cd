"""Relational operators: tagged unions, left enrichment, request grids, key overlap."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platepick.functions.expressions import percentage


def union_tagged(frames: Mapping[str, DataFrame], tag: str = "dataset") -> DataFrame:
    """Bag union by column name with a source tag as the first column."""
    out = None
    for name, df in frames.items():
        tagged = df.select(F.lit(name).alias(tag), *[F.col(f"`{c}`") for c in df.columns])
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def split_tagged(df: DataFrame, values: Sequence[str] = ("train", "test"),
                 tag: str = "dataset") -> dict[str, DataFrame]:
    """Split on the tag and drop it: one lazy filter per tag value."""
    return {v: df.where(F.col(tag) == F.lit(v)).drop(tag) for v in values}


def enrich_left(df: DataFrame, features: DataFrame, on: Sequence[str] | str,
                fill: Mapping[str, object] | None = None) -> DataFrame:
    """Left equi-join, then replace NULL with a constant in chosen columns.

    The planner (and adaptive execution at run time) decides between a
    broadcast of a small side and a shuffle join; skewed keys are split.
    """
    out = df.join(features, on, "left")
    if fill:
        out = out.select(*[
            F.coalesce(F.col(f"`{c}`"), F.lit(fill[c])).alias(c) if c in fill else F.col(f"`{c}`")
            for c in out.columns])
    return out


def lookup_inner(df: DataFrame, dim: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Keep rows whose key is in ``dim`` and attach its columns (inner equi-join)."""
    return df.join(dim, on, "inner")


def request_grid(customers: DataFrame, n: int, key: str = "customer_id",
                 out_col: str = "location_number") -> DataFrame:
    """Pair every customer row with location numbers ``0..n-1``."""
    return customers.select(key, F.explode(F.sequence(F.lit(0).cast("long"),
                                                     F.lit(n - 1).cast("long"))).alias(out_col))


def key_overlap(train: DataFrame, test: DataFrame, key: str = "customer_id") -> DataFrame:
    """Row counts, distinct shared keys and their share of the test rows."""
    shared = (train.select(key).where(F.col(key).isNotNull()).distinct()
              .join(test.select(key).distinct(), key, "left_semi"))
    train_rows = train.select(F.count(F.lit(1))).scalar()
    test_rows = test.select(F.count(F.lit(1))).scalar()
    return shared.agg(F.count(F.lit(1)).alias("shared_customers")).select(
        train_rows.cast("long").alias("train_rows"), test_rows.cast("long").alias("test_rows"),
        F.col("shared_customers").cast("long"),
        percentage("shared_customers", test_rows).alias("shared_pct"))
