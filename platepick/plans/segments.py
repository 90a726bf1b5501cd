"""Recommendations for customers without orders, by what customers like them order.

Customers are described by gender, age group and delivery area. For each
combination the vendors ordered most by customers who share any of these
features are candidates, and a naive Bayes score decides among them: how common
the vendor is, times how typical each feature is of its customers. So it is found
out from the orders which features matter, and none has to be told.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platepick.session import checkpointed

FEATURES = ("gender", "age_group", "area")
#: Vendors that each set of shared features proposes, and customers that every vendor is taken to have besides its own.
CANDIDATES, SMOOTHING = 20, 2.0


def customer_features(clean: DataFrame) -> DataFrame:
    """One row for each customer of the cleaned table, with gender and age group."""
    return clean.groupBy("customer_id").agg(F.max(F.struct(F.col("gender_clean").alias("gender"), "age_group")).alias("_f")).select("customer_id", "_f.*")


def segment_counts(pairs: DataFrame) -> DataFrame:
    """Customers of each vendor by feature values; ``pairs`` has one row for each customer, vendor and area."""
    return pairs.groupBy("vendor_id", *FEATURES).agg(F.count(F.lit(1)).alias("customers"))


def best_by_features(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` combinations of :data:`FEATURES`, NULL being a value, each with its best ``vendor_id``.

    There are few combinations, and each is scored for at most ``CANDIDATES`` vendors for every set of features.
    """
    counts = checkpointed(counts.fillna("", ["gender", "age_group"]).fillna(-1, ["area"]))
    wanted = checkpointed(wanted.select(*FEATURES).distinct().select(*FEATURES, F.coalesce("gender", F.lit("")).alias("_gender"),
                                                                      F.coalesce("age_group", F.lit("")).alias("_age_group"), F.coalesce("area", F.lit(-1)).alias("_area")))
    keys = [f"_{name}" for name in FEATURES]
    offers = None
    for size in range(len(FEATURES) + 1):
        for shared in combinations(FEATURES, size):
            best = Window.partitionBy(*(f"_{name}" for name in shared), F.lit(0)).orderBy(F.desc("n"), "vendor_id")
            top = (counts.groupBy("vendor_id", *(F.col(name).alias(f"_{name}") for name in shared)).agg(F.sum("customers").alias("n"))
                   .withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= CANDIDATES).drop("_rank", "n"))
            found = (wanted.join(top, [f"_{name}" for name in shared]) if shared else wanted.join(F.broadcast(top))).select(*keys, "vendor_id")
            offers = found if offers is None else offers.unionByName(found)
    scored = offers.distinct().join(counts.groupBy("vendor_id").agg(F.sum("customers").alias("total")), "vendor_id").withColumn("score", F.ln("total"))
    everybody = counts.agg(F.sum("customers")).scalar()
    for name in FEATURES:
        common = counts.groupBy(F.col(name).alias(f"_{name}")).agg((F.sum("customers") / everybody).alias("_share"))
        own = counts.groupBy("vendor_id", F.col(name).alias(f"_{name}")).agg(F.sum("customers").alias("_own"))
        scored = scored.join(common, f"_{name}", "left").join(own, ["vendor_id", f"_{name}"], "left")
        typical = (F.coalesce("_own", F.lit(0)) + SMOOTHING * F.coalesce("_share", F.lit(1.0))) / (F.col("total") + SMOOTHING)
        scored = scored.withColumn("score", F.col("score") + F.ln(typical)).drop("_share", "_own")
    best = scored.groupBy(*keys).agg(F.min(F.struct((-F.col("score")).alias("less"), "vendor_id")).alias("_best"))
    return wanted.join(best, keys).select(*FEATURES, F.col("_best.vendor_id").alias("vendor_id"))
