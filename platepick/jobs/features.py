"""Jobs of the cleaning and feature steps: customers, locations, vendors, feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platepick.config import DEFAULT, Settings
from platepick.jobs.common import output_path, table, tables, written_table
from platepick.plans import customers as C
from platepick.plans import features as FT
from platepick.plans import locations as L
from platepick.plans import orders as O
from platepick.plans import vendors as V
from platepick.sources.schemas import INPUT_TABLES
from platepick.sources.sinks import read_feature_tables, write_feature_tables, write_table


def _customers(spark, data_dir):
    t = tables(spark, data_dir, "train_customers", "test_customers")
    return t["train_customers"], t["test_customers"]


def _locations(spark, data_dir):
    t = tables(spark, data_dir, "train_locations", "test_locations")
    return t["train_locations"], t["test_locations"]


def clean_customers(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return C.clean_customers(*_customers(spark, data_dir), settings=settings)


def label_codes(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return C.label_codes(clean_customers(spark, data_dir, settings))


def standardized_customer_demographics(spark: SparkSession, data_dir: str,
                                       settings: Settings = DEFAULT) -> DataFrame:
    return C.standardized_demographics(clean_customers(spark, data_dir, settings))


def cold_start_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cold_start_order_features(table(spark, data_dir, "test_customers"))


def clean_locations(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return L.clean_locations(*_locations(spark, data_dir), settings=settings)


def rejected_locations(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       settings: Settings = DEFAULT) -> DataFrame:
    """The rows location cleaning drops, written to their own table and read back."""
    rejected = L.rejected_locations(*_locations(spark, data_dir), settings=settings)
    path = write_table(rejected, output_path(spark, data_dir, output_dir, "rejected_locations"))
    return spark.read.parquet(path)


def cluster_count(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    clean = clean_locations(spark, data_dir, settings)
    counted = clean.agg(F.count(F.lit(1)).alias("valid_points"))
    return counted.select(F.col("valid_points").cast("long"),
                          L.cluster_count(F.col("valid_points"), settings).alias("k"))


def location_clusters(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    clustered, _ = L.location_clusters(clean_locations(spark, data_dir, settings), settings)
    return clustered.select("dataset", "customer_id", "location_number", "latitude", "longitude",
                            "location_cluster", "centre_latitude", "centre_longitude")


def customer_location_features(spark: SparkSession, data_dir: str,
                               settings: Settings = DEFAULT) -> DataFrame:
    clustered, _ = L.location_clusters(clean_locations(spark, data_dir, settings), settings)
    return L.customer_location_features(clustered)


def cluster_demand(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    clustered, _ = L.location_clusters(clean_locations(spark, data_dir, settings), settings)
    return L.cluster_demand(table(spark, data_dir, "delivery_orders"), clustered)


def vendor_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vendor_attributes(table(spark, data_dir, "merchants"))


def tag_vocabulary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return V.tag_vocabulary(table(spark, data_dir, "merchants"), settings.tag_vocabulary_size)


def vendor_tag_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vendor_tag_list(table(spark, data_dir, "merchants"))


def vendor_tag_flags(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    merchants = table(spark, data_dir, "merchants")
    return V.vendor_tag_flags(merchants, V.tag_vocabulary(merchants, settings.tag_vocabulary_size))


def top_tag_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.top_tag_strings(table(spark, data_dir, "merchants"))


def _written_features(spark: SparkSession, data_dir: str, output_dir: str | None,
                      settings: Settings) -> tuple[dict[str, DataFrame], int]:
    features = FT.preprocess(tables(spark, data_dir, *INPUT_TABLES), settings)
    folder = output_path(spark, data_dir, output_dir, "features")
    write_feature_tables(features.as_dict(), folder)
    return read_feature_tables(spark, folder), features.clusters


def preprocess_feature_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                              settings: Settings = DEFAULT) -> DataFrame:
    """Whole preprocessing run: write the four feature tables; returns their summary."""
    written, clusters = _written_features(spark, data_dir, output_dir, settings)
    return FT.feature_summary(written, clusters)


def feature_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                    settings: Settings = DEFAULT) -> DataFrame:
    written, clusters = _written_features(spark, data_dir, output_dir, settings)
    return FT.feature_summary(written, clusters)


def _customer_tables(spark, data_dir, settings):
    t = tables(spark, data_dir, *INPUT_TABLES)
    clean = C.clean_customers(t["train_customers"], t["test_customers"], settings)
    clustered, _ = L.location_clusters(
        L.clean_locations(t["train_locations"], t["test_locations"], settings), settings)
    history = O.customer_order_history(t["delivery_orders"], settings)
    train, test = FT.customer_feature_tables(clean, L.customer_location_features(clustered), history)
    return FT.scale_customer_tables(train, test)


def train_customer_features(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            settings: Settings = DEFAULT) -> DataFrame:
    """Write the train customers' feature table for the recommender, replacing an earlier one, and read it back."""
    return written_table(_customer_tables(spark, data_dir, settings)[0],
                         output_path(spark, data_dir, output_dir, "features/train_customer_features"))


def test_customer_features(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            settings: Settings = DEFAULT) -> DataFrame:
    """Write the test customers' feature table for the recommender, replacing an earlier one, and read it back."""
    return written_table(_customer_tables(spark, data_dir, settings)[1],
                         output_path(spark, data_dir, output_dir, "features/test_customer_features"))


def vendor_features(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Write the vendor feature table for the recommender, replacing an earlier one, and read it back."""
    t = tables(spark, data_dir, "merchants", "delivery_orders")
    return written_table(FT.scale_vendor_table(V.vendor_features(t["merchants"], t["delivery_orders"], settings)),
                         output_path(spark, data_dir, output_dir, "features/vendor_features"))
