"""Jobs of the profiling, quality and cross-table reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platepick.config import DEFAULT, Settings
from platepick.jobs.common import output_path, table, tables, written_table
from platepick.plans import analytics as A
from platepick.plans import customers as C
from platepick.plans import profiling as P
from platepick.plans import quality as Q
from platepick.sources.schemas import INPUT_TABLES
from platepick.sources.sinks import write_table


def _all(spark, data_dir):
    return tables(spark, data_dir, *INPUT_TABLES)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.table_shapes(_all(spark, data_dir))


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_catalog(spark, _all(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_columns(_all(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_values(_all(spark, data_dir))


def customer_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.customer_distributions(table(spark, data_dir, "train_customers"))


def age_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return P.age_summary(table(spark, data_dir, "train_customers"), settings.as_of_year)


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "train_locations", "test_locations")
    return P.location_summary(t["train_locations"], t["test_locations"])


def location_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.location_count_distribution(table(spark, data_dir, "train_locations"))


def location_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "train_locations", "test_locations")
    return P.location_type_counts(t["train_locations"], t["test_locations"])


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.order_summary(table(spark, data_dir, "delivery_orders"))


def top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_vendors(table(spark, data_dir, "delivery_orders"))


def order_flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.order_flag_shares(table(spark, data_dir, "delivery_orders"))


def vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.vendor_summary(table(spark, data_dir, "merchants"))


def orders_per_customer_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.orders_per_customer_histogram(table(spark, data_dir, "delivery_orders"))


def order_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.order_value_histogram(table(spark, data_dir, "delivery_orders"))


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.order_value_quantiles(table(spark, data_dir, "delivery_orders"))


def key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _all(spark, data_dir)
    return P.key_insights(t["train_customers"], t["test_customers"], t["train_locations"],
                          t["delivery_orders"], t["merchants"])


def customer_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "train_customers", "test_customers")
    return P.customer_key_overlap(t["train_customers"], t["test_customers"])


def exploration_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Load and check the six tables and write every report as a table; lists each with its path and row count."""
    folder = output_path(spark, data_dir, output_dir, "reports")
    rows = []
    for name, report in P.explore(_all(spark, data_dir), settings.as_of_year).items():
        path = f"{folder}/{name}"
        rows.append((name, path, written_table(report, path).count()))
    return spark.createDataFrame(rows, "report string, path string, rows long")


def input_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.input_schema_check(_all(spark, data_dir))


def data_quality_audit(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return Q.data_quality_audit(_all(spark, data_dir), settings)


def duplicate_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "train_customers", "test_customers")
    return Q.duplicate_customer_rows(t["train_customers"], t["test_customers"])


def orphan_orders(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine orphan order rows into their own table (the source is untouched) and read it back."""
    t = tables(spark, data_dir, "delivery_orders", "merchants", "train_customers", "test_customers")
    orphans = Q.orphan_orders(t["delivery_orders"], t["merchants"], t["train_customers"],
                              t["test_customers"])
    path = write_table(orphans, output_path(spark, data_dir, output_dir, "orphan_orders"))
    return spark.read.parquet(path)


def test_customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "test_customers", "train_customers", "delivery_orders")
    return A.test_customers_with_orders(t["test_customers"], t["train_customers"],
                                        t["delivery_orders"])


def order_location_match(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "delivery_orders", "train_locations", "test_locations")
    return A.order_location_match(t["delivery_orders"], t["train_locations"], t["test_locations"])


def vendor_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "merchants", "delivery_orders")
    return A.vendor_category_summary(t["merchants"], t["delivery_orders"])


def customer_segment_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    t = tables(spark, data_dir, "train_customers", "test_customers", "delivery_orders")
    clean = C.clean_customers(t["train_customers"], t["test_customers"], settings)
    return A.customer_segment_summary(clean, t["delivery_orders"])


def vendor_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "merchants", "delivery_orders")
    return A.vendor_rating_gap(t["merchants"], t["delivery_orders"])


def vendor_rank_within_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "merchants", "delivery_orders")
    return A.vendor_rank_within_category(t["merchants"], t["delivery_orders"])


def vendor_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.vendor_delivery_times(table(spark, data_dir, "delivery_orders"))


def promo_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.promo_code_usage(table(spark, data_dir, "delivery_orders"))
