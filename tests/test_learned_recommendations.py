"""Learned recommenders on made-up customers whose tastes are known, and the backtest by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from platepick.jobs import recommend as JR
from platepick.plans import segments as G
from platepick.sources.schemas import INPUT_TABLES, SCHEMAS

PAIR = "customer_id string, vendor_id long"


@pytest.mark.parametrize("feature, values", [("gender", ("Male", "Female")), ("age_group", ("Adult", "Elder")), ("area", (0, 3))])
def test_vendors_follow_the_feature_that_matters(spark, feature, values):
    random = np.random.default_rng(8)
    rows = []
    for i in range(600):
        row = {"gender": str(random.choice(["Male", "Female", "Unknown"])), "age_group": str(random.choice(["Young", "Adult", "Elder"])), "area": int(random.integers(5))}
        row[feature] = values[i % 2]
        rows += [(f"c{i}", int(v) + 100 * (i % 2), *row.values()) for v in random.choice(12, 3, replace=False)]
    pairs = spark.createDataFrame(rows, PAIR + ", gender string, age_group string, area int")
    wanted = pairs.select(*G.FEATURES).distinct()
    odd = spark.createDataFrame([(None, None, None)], wanted.schema)
    got = G.best_by_features(G.segment_counts(pairs), wanted.unionByName(odd)).collect()
    assert len(got) == wanted.count() + 1
    assert all(r.vendor_id // 100 == values.index(r[feature]) for r in got if r[feature] is not None)


def test_learned_recommenders_on_small_and_empty_tables(spark, sf0001, tmp_path):
    requests = spark.read.parquet(f"{sf0001}/test_locations.parquet")
    vendors = {r.vendor_id for r in spark.read.parquet(f"{sf0001}/delivery_orders.parquet").select("vendor_id").distinct().collect()}
    got = JR.feature_based_recommendations(spark, sf0001, str(tmp_path))
    assert got.count() == requests.count() and {r.vendor_id for r in got.select("vendor_id").distinct().collect()} <= vendors
    assert got.exceptAll(requests.select("customer_id", "location_number").join(got.distinct(), ["customer_id", "location_number"])).count() == 0
    held = spark.read.parquet(str(tmp_path / "feature_based_holdout")).first()
    assert held.customers > 0 and 0 <= held.hits <= held.customers
    for name in INPUT_TABLES:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert JR.feature_based_recommendations(spark, str(tmp_path)).count() == 0
    assert JR.latent_factor_recommendations(spark, str(tmp_path)).count() == 0
    assert [tuple(r) for r in JR.recommender_backtest(spark, str(tmp_path)).orderBy("recommender").collect()] == [
        (name, None, 0, 0, None) for name in ("model", "personal", "popular")]


def test_newcomers_get_the_most_ordered_vendors(spark, sf0001, tmp_path):
    orders, customers = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("delivery_orders", "test_customers"))
    got = JR.latent_factor_recommendations(spark, sf0001, str(tmp_path))
    new = got.where(F.col("score").isNull())
    ids = customers.select("customer_id").distinct().join(orders, "customer_id", "left_anti").count()
    assert new.count() == 5 * ids and new.select("rank", "vendor_id").distinct().count() == 5
    assert got.join(orders, ["customer_id", "vendor_id"], "left_semi").count() == 0
    assert spark.read.parquet(str(tmp_path / "latent_factor_backtest")).first().customers > 0


def test_requests_without_locations_keep_repeated_customers(spark, sf0001, tmp_path):
    for name in INPUT_TABLES:
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (rows.limit(3).unionByName(rows.limit(1)) if name == "test_customers" else rows.limit(200)).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = JR.recommend_vendors(spark, str(tmp_path), str(tmp_path / "out"), use_test_locations=False)
    want = JR.fallback_request_grid(spark, str(tmp_path))
    assert got.count() == 28 and got.select("customer_id", "location_number").exceptAll(want).count() == 0
