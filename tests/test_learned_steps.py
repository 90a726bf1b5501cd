"""Invariants of the fitted steps: delivery areas, the score forest, the recommendation."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from platepick.jobs import features as JF
from platepick.jobs import recommend as JR
from platepick.jobs.common import tables
from platepick.plans import interactions as I


def test_recommendation_is_one_top_vendor_per_request(spark, sf0001, tmp_path):
    recs = JR.recommend_vendors(spark, sf0001, output_dir=str(tmp_path))
    requests = tables(spark, sf0001, "test_locations")["test_locations"].count()
    got = recs.toPandas()
    assert len(got) == requests and got["vendor_id"].nunique() == 1 and (got["target"] == 0).all()
    scored = JR.vendor_score_model(spark, sf0001).toPandas()
    top = scored.sort_values(["predicted_score", "vendor_id"], ascending=[False, True]).iloc[0]
    assert got["vendor_id"].iloc[0] == top["vendor_id"]
    lines = open(tmp_path / "submission.txt", "rb").read().decode().split("\n")
    assert lines[0] == "CID X LOC_NUM X VENDOR target" and lines[-1] == ""
    assert len(lines) - 2 == requests and "\r" not in "".join(lines)


def test_feature_tables_have_forty_scaled_features(spark, sf0001, tmp_path):
    summary = {r["table_name"]: r for r in
               JF.preprocess_feature_tables(spark, sf0001, output_dir=str(tmp_path)).collect()}
    assert summary["train_customer_features"]["features"] == 40
    assert summary["test_customer_features"]["features"] == 40
    train = spark.read.parquet(os.path.join(str(tmp_path), "features", "train_customer_features"))
    stats = train.agg(F.avg("age_clean").alias("m"), F.stddev_pop("age_clean").alias("s")).first()
    assert abs(stats["m"]) < 1e-9 and abs(stats["s"] - 1) < 1e-9


def test_recommending_from_written_features_matches(spark, sf0001, tmp_path):
    JF.preprocess_feature_tables(spark, sf0001, output_dir=str(tmp_path))
    from_features = JR.recommend_from_features(spark, str(tmp_path / "features"),
                                               output_dir=str(tmp_path / "a"), data_dir=sf0001)
    direct = JR.recommend_vendors(spark, sf0001, output_dir=str(tmp_path / "b"))
    assert sorted(from_features.collect()) == sorted(direct.collect())
    grid = JR.recommend_from_features(spark, str(tmp_path / "features"), output_dir=str(tmp_path / "c"))
    customers = tables(spark, sf0001, "test_customers")["test_customers"].count()
    assert grid.count() == 7 * customers


def test_cluster_demand_accounts_for_every_order(spark, sf0001):
    demand = JF.cluster_demand(spark, sf0001).toPandas()
    orders = tables(spark, sf0001, "delivery_orders")["delivery_orders"].count()
    assert int(demand["orders"].sum()) == orders
    areas = demand[demand["area"] >= 0]
    assert areas["centre_latitude"].notna().all()
    assert demand[demand["area"] == -1]["centre_latitude"].isna().all()


@pytest.mark.parametrize("job", [JF.train_customer_features, JF.test_customer_features, JF.vendor_features])
def test_feature_tables_are_replaced_by_a_second_run(spark, sf0001, tmp_path, job):
    first = job(spark, sf0001, str(tmp_path)).count()
    assert first > 0 and job(spark, sf0001, str(tmp_path)).count() == first
