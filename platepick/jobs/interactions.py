"""Jobs over the interaction table and the per-customer and per-vendor order features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platepick.config import DEFAULT, Settings
from platepick.jobs.common import output_path, table
from platepick.plans import interactions as I
from platepick.plans import orders as O
from platepick.sources.sinks import read_written, write_table


def interaction_matrix(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Build the interaction table, write it as a feature table (replacing an earlier run), read it back."""
    pairs = I.interaction_matrix(table(spark, data_dir, "delivery_orders"))
    path = write_table(pairs, output_path(spark, data_dir, output_dir, "interaction_matrix"), fmt)
    return read_written(spark, path, fmt, pairs.schema)


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.interaction_matrix(table(spark, data_dir, "delivery_orders"))


def vendor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.vendor_scores(interactions(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.customer_profiles(interactions(spark, data_dir))


def customer_top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.customer_top_vendors(interactions(spark, data_dir))


def vendor_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.vendor_repeat_rate(interactions(spark, data_dir))


def customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.customer_order_stats(table(spark, data_dir, "delivery_orders"))


def customer_order_scores(spark: SparkSession, data_dir: str,
                          settings: Settings = DEFAULT) -> DataFrame:
    return O.customer_order_scores(table(spark, data_dir, "delivery_orders"), settings)


def vendor_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.vendor_order_stats(table(spark, data_dir, "delivery_orders"))


def vendor_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = O.vendor_order_stats(table(spark, data_dir, "delivery_orders"))
    return O.vendor_popularity(stats).select("vendor_id", "popularity_score", "revenue_rank",
                                             "order_rank")
