"""Vendor directory attributes, cuisine tags and the vendor feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platepick.config import DEFAULT, Settings
from platepick.functions.expressions import has_tag, indicator, split_tags
from platepick.operators.aggregates import top_values
from platepick.operators.ranking import exact_quantile_value
from platepick.plans.orders import VENDOR_ORDER_STATS, vendor_order_stats, vendor_popularity

POPULARITY_COLUMNS = VENDOR_ORDER_STATS + ("popularity_score", "revenue_rank", "order_rank")


def vendor_attribute_columns(merchants: DataFrame) -> dict:
    """Cleaned attributes as named column expressions over the merchants table."""
    median_rating = exact_quantile_value(merchants, "vendor_rating", 0.5)
    return {
        "is_restaurant": indicator(F.col("vendor_category_en") == F.lit("Restaurants")),
        "has_delivery_charge": indicator(F.col("delivery_charge") > 0),
        "is_verified_vendor": F.coalesce(F.col("verified").cast("long"), F.lit(0).cast("long")),
        "vendor_rating_clean": F.coalesce(F.col("vendor_rating"), median_rating),
        "is_open": F.coalesce(F.col("is_open").cast("long"), F.lit(0).cast("long")),
    }


def vendor_attributes(merchants: DataFrame) -> DataFrame:
    """Restaurant, delivery-charge and verified flags, imputed rating and open flag."""
    cols = vendor_attribute_columns(merchants)
    return merchants.select("id", *[cols[c].alias(c) for c in (
        "is_restaurant", "has_delivery_charge", "is_verified_vendor", "vendor_rating_clean",
        "is_open")])


def vendor_tag_list(merchants: DataFrame) -> DataFrame:
    """One row per vendor and tag position (1 for the first), each piece stripped."""
    return merchants.where(F.col("vendor_tag_name").isNotNull()).select(
        "id", F.posexplode(split_tags("vendor_tag_name")).alias("pos", "tag")).select(
        "id", (F.col("pos") + 1).cast("int").alias("position"), "tag")


def tag_vocabulary(merchants: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent split tags; ties go to the earliest first occurrence.

    A tag's first occurrence is its smallest (vendor id, position). The result
    is a top-k, so no task gathers more than ``k`` rows per partition.
    """
    tags = vendor_tag_list(merchants)
    counts = tags.groupBy("tag").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min(F.struct("id", "position")).alias("_first"))
    top = counts.orderBy(F.desc("occurrences"), F.asc("_first")).limit(k)
    w = Window.orderBy(F.desc("occurrences"), F.asc("_first"))
    return top.select("tag", F.col("occurrences").cast("long"),
                      F.row_number().over(w).cast("int").alias("rank"))


def vocabulary_terms(vocabulary: DataFrame) -> list[tuple[str, str]]:
    """Collect the vocabulary (at most ``k`` rows) as ``(tag, column name)``.

    When two tags give the same column name, the later (lower-ranked) tag wins.
    """
    rows = vocabulary.orderBy("rank").collect()
    terms = [(r["tag"], "tag_" + r["tag"].lower().replace(" ", "_")) for r in rows]
    keep: dict[str, str] = {}
    for tag, name in terms:
        keep.pop(next((t for t, n in keep.items() if n == name), None), None)
        keep[tag] = name
    return [(t, n) for t, n in terms if keep.get(t) == n]


def vendor_tag_flags(merchants: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One row per (vendor, vocabulary tag) with a 0/1 substring flag.

    The bounded vocabulary becomes a literal array, so each vendor row expands
    into its ``k`` flag rows in place, without a join.
    """
    terms = vocabulary_terms(vocabulary)
    if not terms:
        return merchants.select(F.col("id"), F.lit(None).cast("string").alias("tag"),
                                F.lit(None).cast("string").alias("tag_column"),
                                F.lit(None).cast("int").alias("flag")).limit(0)
    flags = F.array(*[F.struct(F.lit(t).alias("tag"), F.lit(n).alias("tag_column"),
                               has_tag("vendor_tag_name", t).alias("flag")) for t, n in terms])
    return merchants.select("id", F.explode(flags).alias("f")).select(
        "id", "f.tag", "f.tag_column", F.col("f.flag").cast("int").alias("flag"))


def tag_flag_columns(merchants: DataFrame, vocabulary: DataFrame) -> list:
    """The vocabulary as wide 0/1 columns, one per tag column name."""
    return [has_tag("vendor_tag_name", t).alias(n) for t, n in vocabulary_terms(vocabulary)]


def top_tag_strings(merchants: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most frequent whole tag strings as written (not split, not trimmed)."""
    top = top_values(merchants, "vendor_tag_name", k, count_name="vendors")
    return top.select(F.col("vendor_tag_name").alias("tag_string"),
                      F.col("vendors").cast("long"), "rank")


def vendor_features(merchants: DataFrame, orders: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Directory columns, cleaned attributes, tag flags and order popularity, unscaled.

    Vendors without orders get 0 in the ten order columns. The join is on the
    vendor id; the planner broadcasts the popularity side only when its
    measured size allows it.
    """
    attrs = vendor_attribute_columns(merchants)
    base = merchants.select(
        *[attrs["is_open"].alias("is_open") if c == "is_open" else F.col(f"`{c}`")
          for c in merchants.columns],
        *[attrs[c].alias(c) for c in ("is_restaurant", "has_delivery_charge",
                                      "is_verified_vendor", "vendor_rating_clean")])
    vocabulary = tag_vocabulary(merchants, settings.tag_vocabulary_size)
    base = base.select("*", *tag_flag_columns(merchants, vocabulary))
    popularity = vendor_popularity(vendor_order_stats(orders)).withColumnRenamed("vendor_id", "id")
    out = base.join(popularity, "id", "left")
    return out.select(*[F.coalesce(F.col(c), F.lit(0).cast(out.schema[c].dataType)).alias(c)
                        if c in POPULARITY_COLUMNS else F.col(f"`{c}`") for c in out.columns])

