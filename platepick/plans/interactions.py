"""The customer-vendor interaction table and what is derived from it.

One row per (customer, vendor) pair seen in the orders, with counts, spend,
favourites, mean rating and a weighted interaction score. Vendor scores,
customer profiles and shortlists are aggregates of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platepick.config import INTERACTION_WEIGHTS, RATING_SCALE
from platepick.functions.expressions import indicator, weighted_sum
from platepick.operators.aggregates import match_count
from platepick.operators.ranking import percentile_rank
from platepick.session import checkpointed

INTERACTION_COLUMNS = ("customer_id", "vendor_id", "order_count", "total_spent",
                       "favorite_count", "avg_rating", "interaction_score")


def pair_aggregates(orders: DataFrame) -> DataFrame:
    """Per-pair counts and sums, before the table-wide score.

    Hashing on the pair spreads a hot vendor over all its customers, and the
    map-side partial aggregate folds a hot pair into one row per task.
    """
    return (orders.where(F.col("customer_id").isNotNull() & F.col("vendor_id").isNotNull())
            .groupBy("customer_id", "vendor_id").agg(
                F.count("order_id").alias("order_count"),
                F.coalesce(F.sum("grand_total"), F.lit(0.0)).alias("total_spent"),
                match_count("is_favorite").alias("favorite_count"),
                F.coalesce(F.avg("vendor_rating"), F.lit(0.0)).alias("avg_rating")))


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``interaction_score``; its spend term divides by the largest pair spend.

    The largest spend is a scalar subquery over the pair table; if it is 0
    the score is NULL.
    """
    top_spend = pairs.select(F.max("total_spent")).scalar()
    w_orders, w_spend, w_fav, w_rating = INTERACTION_WEIGHTS
    score = weighted_sum([
        (w_orders, F.col("order_count")),
        (w_spend, F.try_divide(F.col("total_spent"), top_spend)),
        (w_fav, F.col("favorite_count")),
        (w_rating, F.col("avg_rating") / F.lit(RATING_SCALE)),
    ])
    return pairs.select(*pairs.columns, score.alias("interaction_score"))


def interaction_matrix(orders: DataFrame) -> DataFrame:
    """The interaction table of all order rows (repeats count each time).

    The pair table is checkpointed first, so the orders are read and shuffled
    once; the largest spend and the scores are then taken from the written
    pairs.
    """
    return score_pairs(checkpointed(pair_aggregates(orders))).select(*INTERACTION_COLUMNS)


def vendor_scores(interactions: DataFrame) -> DataFrame:
    """Per vendor: summed orders, mean score, summed spend, and two percentile ranks.

    ``popularity_rank`` ranks the order count and ``quality_score`` the mean
    score (compared after rounding to six places); both are average-rank
    percentiles computed without a single-task window.
    """
    per_vendor = checkpointed(interactions.groupBy("vendor_id").agg(
        F.sum("order_count").cast("long").alias("order_count"),
        F.avg("interaction_score").alias("interaction_score"),
        F.sum("total_spent").alias("total_spent")))
    ranked = percentile_rank(per_vendor, "order_count", "popularity_rank")
    ranked = percentile_rank(ranked, "interaction_score", "quality_score", digits=6)
    return ranked.select("vendor_id", "order_count", "interaction_score", "total_spent",
                         "popularity_rank", "quality_score")


def customer_profiles(interactions: DataFrame) -> DataFrame:
    """Per customer: summed orders, mean spend per vendor, mean interaction score."""
    return interactions.groupBy("customer_id").agg(
        F.sum("order_count").cast("long").alias("order_count"),
        F.avg("total_spent").alias("total_spent"),
        F.avg("interaction_score").alias("interaction_score"))


def customer_top_vendors(interactions: DataFrame, k: int = 3) -> DataFrame:
    """Each customer's ``k`` strongest vendors by score, ties to the smaller vendor id.

    A numbered window with a ``rank <= k`` filter is planned as a group limit:
    each task keeps only its best ``k`` rows per customer before the shuffle.
    """
    w = Window.partitionBy("customer_id").orderBy(F.desc_nulls_last("interaction_score"),
                                                  F.asc("vendor_id"))
    ranked = interactions.select("customer_id", "vendor_id", "interaction_score",
                                 F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "customer_id", F.col("rank").cast("int"), "vendor_id", "interaction_score")


def vendor_repeat_rate(interactions: DataFrame) -> DataFrame:
    """Share of each vendor's customers with two or more counted orders."""
    per_vendor = interactions.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(indicator(F.col("order_count") >= 2)).cast("long").alias("repeat_customers"))
    return per_vendor.select("vendor_id", "customers", "repeat_customers",
                             F.try_divide(F.col("repeat_customers").cast("double"),
                                          F.col("customers").cast("double")).alias("repeat_rate"))
