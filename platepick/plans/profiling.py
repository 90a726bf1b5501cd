"""Profiling reports over the raw inputs, each returned as a DataFrame.

Reports that would be printed or charted become tables: shapes, column
catalogue, summary statistics, missing values, distributions, top lists and
histograms. Column-wise reports unpivot a table into ``(column, value)`` rows
so one grouped aggregate covers every column.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platepick.functions.expressions import age_from_year, percentage, safe_divide, utc_text
from platepick.operators.aggregates import (group_size_distribution, group_size_stats,
                                            group_sizes, histogram, top_values, value_counts)
from platepick.operators.ranking import exact_quantile_columns, exact_quantile_value, exact_quantiles
from platepick.operators.cleaning import trim_upper_tail
from platepick.operators.relational import key_overlap, union_tagged
from platepick.plans.vendors import top_tag_strings
from platepick.session import checkpointed

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _quoted(c: str) -> Column:
    return F.col(f"`{c}`")


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and columns of each table as read."""
    return _union_all([df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.col("rows").cast("long"),
        F.lit(len(df.columns)).cast("int").alias("columns")) for name, df in tables.items()])


def column_catalog(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Position (from 1), name and Spark SQL type of every column; built from the schemas."""
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


def column_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, standard deviation and range of each numeric column, from one aggregate over the rows as they are."""
    measures = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    wide = df.agg(*[F.struct(F.lit(c).alias("column_name"), *[
        measure(_quoted(c).cast("double")).alias(name) for name, measure in measures.items()]).alias(f"_{i}")
        for i, c in enumerate(columns)])
    return wide.select(F.inline(F.array(*wide.columns)))


def _frequencies(values: DataFrame) -> DataFrame:
    """Per ``_column`` the non-NULL values, the different ones, and the most frequent one with its count, ties to the smallest.

    Values that occur equally often are folded first, so that all but a few rows are gone before tops are compared.
    """
    counts = values.groupBy("_column", "value").agg(F.count(F.lit(1)).alias("_n"))
    alike = counts.groupBy("_column", "_n").agg(F.count("value").alias("_values"), F.min("value").alias("_first"))
    top = F.min(F.when(F.col("_values") > 0, F.struct((-F.col("_n")).alias("n"), F.col("_first").alias("v"))))
    return alike.groupBy("_column").agg(F.sum(F.col("_n") * F.col("_values")).alias("count"), F.sum("_values").alias("unique"), top.alias("_top")).select(
        "_column", "count", "unique", F.col("_top.v").alias("top"), (-F.col("_top.n")).alias("freq"))


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: count; moments and exact quartiles for numbers; unique, top, freq otherwise.

    Values are counted under the number of their column, and times as numbers too, as tasks hold one row for each different value.
    """
    names: list[Column] = []
    numbers, moments, times, texts = [], [], [], []
    for name, df in tables.items():
        def unpivoted(fields: list[T.StructField], value) -> DataFrame:
            first = len(names)
            names.extend(F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name")) for f in fields)
            return df.select(F.inline(F.array(*[F.struct(F.lit(first + i).alias("_column"), value(_quoted(f.name)).alias("value"))
                                                for i, f in enumerate(fields)])))
        nums = [f for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]
        stamps = [f for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
        others = [f for f in df.schema.fields if f not in nums and f not in stamps]
        if nums:
            numbers.append(unpivoted(nums, lambda c: c.cast("double")))
            moments.append(column_moments(df, [f.name for f in nums]).select(F.lit(name).alias("table_name"), "*"))
        if stamps:
            times.append(unpivoted(stamps, lambda c: F.unix_micros(c.cast("timestamp"))))
        if others:
            texts.append(unpivoted(others, lambda c: c.cast("string")))

    def named(df: DataFrame) -> DataFrame:
        return df.select(F.array(*names)[F.col("_column")].alias("_name"), "*").select("_name.*", *(c for c in df.columns if c != "_column"))

    keys = ["table_name", "column_name"]
    result = []
    if numbers:
        quartiles = named(exact_quantile_columns(_union_all(numbers), "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], by=["_column"]))
        result.append(_union_all(moments).join(quartiles, keys, "left").select(
            *keys, F.col("count").cast("long"), "mean", "std", "min", "q25", "q50", "q75", "max",
            F.lit(None).cast("long").alias("unique"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("long").alias("freq")))
    for parts, text in ((times, F.when(F.col("top").isNotNull(), utc_text(F.timestamp_micros("top")))), (texts, F.col("top"))):
        if parts:
            result.append(named(_frequencies(_union_all(parts))).select(
                *keys, "count", *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
                "unique", text.alias("top"), "freq"))
    return _union_all(result)


def missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns holding NULLs: count, percentage of rows, rank by count within the table."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[
            F.count_if(_quoted(c).isNull()).alias(f"_m{i}") for i, c in enumerate(df.columns)])
        long = counts.select("_rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.col(f"_m{i}").alias("missing_count")) for i, c in enumerate(df.columns)]))
            .alias("p")).select(F.lit(name).alias("table_name"), "_rows", "p.*")
        parts.append(long)
    long = _union_all(parts).where(F.col("missing_count") > 0)
    # Ranking window per table sees at most one row per column.
    w = Window.partitionBy("table_name").orderBy(F.desc("missing_count"), F.asc("position"))
    return long.select("table_name", "column_name", F.col("missing_count").cast("long"),
                       percentage("missing_count", "_rows").alias("missing_pct"),
                       F.row_number().over(w).cast("int").alias("rank_in_table"))


def customer_distributions(customers: DataFrame, top_languages: int = 10) -> DataFrame:
    """Gender, status and verified frequencies and the top languages, in long form.

    One pass: the four attributes are unpivoted to ``(attribute, value)`` and
    counted together. Every attribute covers every row once (NULL included),
    so its counts also give the row total each percentage divides by.
    """
    long = customers.select(F.explode(F.array(
        F.struct(F.lit("gender").alias("attribute"), F.col("gender").alias("value")),
        F.struct(F.lit("status").alias("attribute"), F.col("status").cast("string").alias("value")),
        F.struct(F.lit("verified").alias("attribute"), F.col("verified").cast("string").alias("value")),
        F.struct(F.lit("language").alias("attribute"), F.col("language").alias("value")),
    )).alias("p")).select("p.attribute", "p.value")
    counts = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    # Windows per attribute see one row per distinct value of a categorical column.
    total = F.sum("n").over(Window.partitionBy("attribute"))
    order = F.row_number().over(Window.partitionBy("attribute", F.col("value").isNull())
                                .orderBy(F.desc("n"), F.asc("value")))
    ranked = counts.select("attribute", "value", "n", total.alias("_rows"), order.alias("_pos"))
    kept = ranked.where(F.col("value").isNotNull() & (
        (F.col("attribute") != "language") | (F.col("_pos") <= top_languages)))
    return kept.select("attribute", "value", F.col("n").cast("long"),
                       percentage("n", "_rows").alias("pct"))


def age_summary(customers: DataFrame, as_of_year: int) -> DataFrame:
    """Rows with a birth year, and mean, exact median, min and max of the unclipped age."""
    ages = customers.where(F.col("dob").isNotNull()).select(
        age_from_year("dob", as_of_year).alias("age"))
    median = exact_quantile_value(ages, "age", 0.5)
    return ages.agg(F.count(F.lit(1)).cast("long").alias("customers_with_age"),
                    F.avg("age").alias("mean_age"), F.min("age").alias("min_age"),
                    F.max("age").alias("max_age")).select(
        "customers_with_age", "mean_age", median.alias("median_age"), "min_age", "max_age")


def location_summary(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per split: customers with locations and the mean, median and largest count per customer."""
    both = union_tagged({"train": train.select("customer_id"), "test": test.select("customer_id")})
    stats = group_size_stats(both, "customer_id", by=["dataset"], prefix="_locations")
    return stats.select("dataset", F.col("keys").cast("long").alias("customers"),
                        "mean_locations", "median_locations",
                        F.col("max_locations").cast("long"))


def location_count_distribution(train: DataFrame) -> DataFrame:
    """How many training customers have each number of location rows."""
    return group_size_distribution(train, "customer_id", "locations", "customers").select(
        F.col("locations").cast("long"), F.col("customers").cast("long"))


def location_type_counts(train: DataFrame, test: DataFrame) -> DataFrame:
    both = union_tagged({"train": train.select("location_type"),
                         "test": test.select("location_type")})
    return value_counts(both, "location_type", by=["dataset"]).select(
        "dataset", F.col("value").alias("location_type"), F.col("n").cast("long"), "pct")


def order_summary(orders: DataFrame) -> DataFrame:
    """Rows, distinct customers and vendors, orders per customer and order value figures."""
    # Rows per customer feed both the mean/max and the median: written once.
    per_customer = checkpointed(group_sizes(orders, "customer_id"))
    pc = per_customer.agg(F.avg("size").alias("m"), F.max("size").alias("x"), F.count("customer_id").alias("c"))
    pc_packed = pc.select(F.struct("m", "x", "c").alias("p")).select("p").scalar()
    median_orders = exact_quantile_value(per_customer, "size", 0.5)
    median_value = exact_quantile_value(orders, "grand_total", 0.5)
    return orders.agg(
        F.count(F.lit(1)).cast("long").alias("order_rows"),
        F.count_distinct("vendor_id").cast("long").alias("vendors"),
        F.avg("grand_total").alias("mean_order_value"),
        F.max("grand_total").alias("max_order_value")).select(
        "order_rows", pc_packed.getField("c").cast("long").alias("customers"), "vendors",
        pc_packed.getField("m").alias("mean_orders_per_customer"),
        median_orders.alias("median_orders_per_customer"),
        pc_packed.getField("x").cast("long").alias("max_orders_per_customer"),
        "mean_order_value", median_value.alias("median_order_value"), "max_order_value")


def top_vendors(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the most order rows, ties to the smaller id."""
    return top_values(orders, "vendor_id", k, count_name="orders").select(
        "vendor_id", F.col("orders").cast("long"), "rank")


def order_flag_shares(orders: DataFrame) -> DataFrame:
    """Percentage split of each raw flag value among rows carrying a value."""
    parts = [value_counts(orders, flag).select(F.lit(flag).alias("flag"), "value",
                                               F.col("n").cast("long"), "pct")
             for flag in ("is_favorite", "is_rated")]
    return _union_all(parts)


def vendor_summary(merchants: DataFrame) -> DataFrame:
    return merchants.agg(
        F.count(F.lit(1)).cast("long").alias("vendors"),
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"))


def orders_per_customer_histogram(orders: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(group_sizes(orders, "customer_id"), "size", bins, "customers")


def order_value_histogram(orders: DataFrame, bins: int = 50, upper_quantile: float = 0.99) -> DataFrame:
    """Histogram of order values at or below their exact upper quantile."""
    return histogram(trim_upper_tail(orders, "grand_total", upper_quantile), "grand_total", bins,
                     "orders")


def order_value_quantiles(orders: DataFrame, qs=(0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    return exact_quantiles(orders, "grand_total", qs)


def key_insights(train_customers: DataFrame, test_customers: DataFrame,
                 train_locations: DataFrame, orders: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row of headline figures across the tables."""
    def n(df: DataFrame) -> Column:
        return df.select(F.count(F.lit(1))).scalar()
    # Two distinct counts in one aggregate would copy every order row; each reads one column instead.
    order_stats = orders.agg(F.count(F.lit(1)).alias("r"), F.count_distinct("customer_id").alias("c"))
    o = order_stats.select(F.struct("r", "c").alias("p")).select("p").scalar()
    vendors_ordered_from = orders.agg(F.count_distinct("vendor_id")).scalar()
    loc_stats = train_locations.agg(F.count(F.lit(1)).alias("r"),
                                    F.count_distinct("customer_id").alias("c"))
    lo = loc_stats.select(F.struct("r", "c").alias("p")).select("p").scalar()
    spark = orders.sparkSession
    return spark.range(1).select(
        n(train_customers).cast("long").alias("train_customers"),
        n(test_customers).cast("long").alias("test_customers"),
        safe_divide(o.getField("r"), o.getField("c")).alias("avg_orders_per_customer"),
        safe_divide(lo.getField("r"), lo.getField("c")).alias("avg_locations_per_customer"),
        vendors_ordered_from.cast("long").alias("vendors_ordered_from"),
        n(merchants).cast("long").alias("vendors_listed"))


def customer_key_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    return key_overlap(train, test, "customer_id")


def explore(tables: Mapping[str, DataFrame], as_of_year: int = 2025) -> dict[str, DataFrame]:
    """Every profiling report, lazily; reports whose optional columns are absent are skipped."""
    spark = next(iter(tables.values())).sparkSession
    tc, sc = tables["train_customers"], tables["test_customers"]
    tl, sl = tables["train_locations"], tables["test_locations"]
    orders, merchants = tables["delivery_orders"], tables["merchants"]
    reports = {
        "table_shapes": table_shapes(tables),
        "column_catalog": column_catalog(spark, tables),
        "describe_columns": describe_columns(tables),
        "missing_values": missing_values(tables),
        "age_summary": age_summary(tc, as_of_year),
        "customer_key_overlap": customer_key_overlap(tc, sc),
        "location_summary": location_summary(tl, sl),
        "location_count_distribution": location_count_distribution(tl),
        "location_type_counts": location_type_counts(tl, sl),
        "order_summary": order_summary(orders),
        "top_vendors": top_vendors(orders),
        "order_flag_shares": order_flag_shares(orders),
        "orders_per_customer_histogram": orders_per_customer_histogram(orders),
        "order_value_histogram": order_value_histogram(orders),
        "order_value_quantiles": order_value_quantiles(orders),
        "key_insights": key_insights(tc, sc, tl, orders, merchants),
    }
    if "language" in tc.columns:
        reports["customer_distributions"] = customer_distributions(tc)
    if {"latitude", "longitude"} <= set(merchants.columns):
        reports["vendor_summary"] = vendor_summary(merchants)
    if "vendor_tag_name" in merchants.columns:
        reports["top_tag_strings"] = top_tag_strings(merchants)
    return reports
