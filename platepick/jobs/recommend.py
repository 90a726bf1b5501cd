"""Recommendation jobs: requests, the vendor score model and the submission."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platepick.config import DEFAULT, Settings
from platepick.jobs.common import output_path, table
from platepick.plans import backtest as B
from platepick.plans import customers as C
from platepick.plans import delivery as D
from platepick.plans import history as H
from platepick.plans import interactions as I
from platepick.plans import latent as N
from platepick.plans import locations as L
from platepick.plans import recommend as R
from platepick.plans import segments as G
from platepick.plans import similar as S
from platepick.session import checkpointed
from platepick.sources.schemas import INPUT_TABLES
from platepick.sources.sinks import read_feature_tables, write_table, write_text_file

logger = logging.getLogger(__name__)


def _scores(spark: SparkSession, data_dir: str):
    pairs = I.interaction_matrix(table(spark, data_dir, "delivery_orders"))
    return pairs, I.vendor_scores(pairs)


def score_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, scores = _scores(spark, data_dir)
    return R.score_training_set(pairs, scores)


def candidate_features(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return R.candidate_features(scores, settings)


def vendor_score_model(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Fit the forest and predict once per candidate vendor (no rows without training data).

    The number of trees and the largest depth are logged.
    """
    pairs, scores = _scores(spark, data_dir)
    model = R.fit_score_model(R.score_training_set(pairs, scores), settings)
    candidates = R.candidate_features(scores, settings)
    if model is None:
        return candidates.select("vendor_id", F.lit(None).cast("double").alias("predicted_score")).limit(0)
    logger.info("vendor score forest: %d trees, largest depth %d", model.num_trees, model.max_depth)
    return model.predict(candidates)


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.resolve_requests(table(spark, data_dir, "test_locations"))


def fallback_request_grid(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return R.fallback_request_grid(table(spark, data_dir, "test_customers"), settings)


def popular_vendor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test location request gets the vendor with the most counted orders."""
    winner = R.most_ordered_vendor(table(spark, data_dir, "delivery_orders"))
    requests = R.resolve_requests(table(spark, data_dir, "test_locations"))
    return R.assign_vendor(requests, winner.select("vendor_id").scalar())


def similar_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers also ordered from: the vendors that share most customers with each vendor."""
    return S.similar_vendors(checkpointed(S.customer_vendors(table(spark, data_dir, "delivery_orders"))))


def collaborative_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """New vendors for every customer, by what customers with the same vendors order."""
    pairs = checkpointed(S.customer_vendors(table(spark, data_dir, "delivery_orders")))
    return S.collaborative_recommendations(pairs, S.similar_vendors(pairs))


def deliverable_vendor_recommendations(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Recommend to each test location the most ordered vendor that delivers there, and write the submission file."""
    locations, merchants, orders = (table(spark, data_dir, name) for name in ("test_locations", "merchants", "delivery_orders"))
    counts = checkpointed(R.vendor_order_counts(orders))
    winner = R.most_ordered(counts).select("vendor_id").scalar()
    recs = checkpointed(D.deliverable_vendors(locations, merchants, counts, winner))
    write_text_file(R.submission_lines(recs), output_path(spark, data_dir, output_dir, "deliverable_submission.txt"))
    return recs


def submission_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the submission file of the most-ordered vendor, replacing an earlier one; returns its lines."""
    lines = R.submission_lines(popular_vendor_recommendations(spark, data_dir))
    write_text_file(lines, output_path(spark, data_dir, output_dir, "popular_submission.txt"))
    return lines


def area_vendor_recommendations(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                settings: Settings = DEFAULT) -> DataFrame:
    """Recommend to each test location the vendor that its delivery area orders from most.

    Locations outside every area get the most ordered vendor of all. Writes the
    submission file, replacing an earlier one; returns the vendor of each area.
    """
    orders = table(spark, data_dir, "delivery_orders")
    locations = table(spark, data_dir, "train_locations"), table(spark, data_dir, "test_locations")
    bounds = L.fit_bounds(L.stack_locations(*locations), settings)
    clustered = checkpointed(L.location_clusters(L.clean_locations(*locations, settings, bounds), settings)[0])
    winner = R.most_ordered_vendor(orders).first()
    popular = F.lit(winner.vendor_id if winner else None).cast("long")
    vendors = checkpointed(R.area_vendors(orders, clustered, popular))
    recs = R.assign_area_vendors(clustered, L.rejected_locations(*locations, settings, bounds), vendors, popular)
    write_text_file(R.submission_lines(recs), output_path(spark, data_dir, output_dir, "area_submission.txt"))
    return vendors


def _choose_vendor(orders: DataFrame | None, pairs: DataFrame, settings: Settings):
    """Fit the forest on the pairs and return the winning vendor as a scalar column."""
    scores = I.vendor_scores(pairs)
    model = R.fit_score_model(R.score_training_set(pairs, scores), settings)
    if model is None:
        if orders is None:
            return R.best_vendor(scores.select("vendor_id", F.col("order_count").cast("double")
                                               .alias("s")), "s")
        return R.most_ordered_vendor(orders).select("vendor_id").scalar()
    predicted = model.predict(R.candidate_features(scores, settings))
    return R.best_vendor(predicted, "predicted_score")


def recommend_from_features(spark: SparkSession, features_dir: str, output_dir: str | None = None,
                            data_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Recommend from the written feature tables, as a separate step after preprocessing.

    Reads the interaction table (and the test customer table) from
    ``features_dir``. Requests are the raw test locations of ``data_dir`` when
    given, else every test customer row with location numbers 0..6.
    """
    features = read_feature_tables(spark, features_dir,
                                   names=("interaction_matrix", "test_customer_features"))
    if data_dir is not None:
        requests = R.resolve_requests(table(spark, data_dir, "test_locations"))
    else:
        requests = R.fallback_request_grid(features["test_customer_features"], settings)
    winner = _choose_vendor(None, features["interaction_matrix"], settings)
    recs = R.assign_vendor(requests, winner)
    write_text_file(R.submission_lines(recs), output_path(spark, data_dir or features_dir, output_dir, "submission.txt"))
    return recs


def recommend_vendors(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      settings: Settings = DEFAULT, use_test_locations: bool = True) -> DataFrame:
    """End to end: learn the vendor score, pick the best vendor, write the submission.

    Inputs are read and checked first, so a missing table stops the job before
    any work. Without test locations the requests are every test customer row
    with location numbers 0..6.
    """
    orders = table(spark, data_dir, "delivery_orders")
    customers = table(spark, data_dir, "test_customers")
    if use_test_locations:
        requests = R.resolve_requests(table(spark, data_dir, "test_locations"))
    else:
        requests = R.fallback_request_grid(customers, settings)
    winner = _choose_vendor(orders, I.interaction_matrix(orders), settings)
    recs = R.assign_vendor(requests, winner)
    write_text_file(R.submission_lines(recs), output_path(spark, data_dir, output_dir, "submission.txt"))
    return recs


def recommender_backtest(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Let each recommender learn from earlier orders and count the customers who later order what it named."""
    history, future = B.split_orders(table(spark, data_dir, "delivery_orders"))
    future, pairs = checkpointed(future), I.interaction_matrix(history)
    popular = R.most_ordered_vendor(history).first()
    popular = popular.vendor_id if popular else None
    model = spark.range(1).select(_choose_vendor(history, pairs, settings)).first()[0]
    return (B.judged("popular", future, popular).unionByName(B.judged("model", future, model))
            .unionByName(B.judged("personal", future, popular, I.customer_top_vendors(pairs, 1))))


def latent_factor_recommendations(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """New vendors for every customer from learned tastes; those without orders get the most ordered vendors.

    How well this foretells later orders, learning from history only, is written as ``latent_factor_backtest``.
    """
    orders, customers = table(spark, data_dir, "delivery_orders"), table(spark, data_dir, "test_customers")
    history, future = B.split_orders(orders)
    popular = R.most_ordered_vendor(history).first()
    first = N.latent_vendors(history, 1)
    write_table(B.judged("latent", checkpointed(future), popular.vendor_id if popular else None, checkpointed(first)),
                output_path(spark, data_dir, output_dir, "latent_factor_backtest"))
    return N.latent_vendors(orders).unionByName(N.popular_for_newcomers(customers, orders, R.vendor_order_counts(orders)))


def feature_based_recommendations(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Recommend to each test location what customers of its kind order, and write the submission file.

    How often that is right for training customers kept out of the learning is written as ``feature_based_holdout``.
    """
    t = {name: table(spark, data_dir, name) for name in INPUT_TABLES}
    current = checkpointed(H.current_customers(t["train_customers"], t["test_customers"]))
    clean = C.clean_customers(*(current.where(F.col("dataset") == name).drop("dataset", "versions") for name in ("train", "test")), settings)
    described = {name: G.customer_features(clean.where(F.col("dataset") == name)) for name in ("train", "test")}

    locations = t["train_locations"], t["test_locations"]
    bounds = L.fit_bounds(L.stack_locations(*locations), settings)
    clustered, areas = L.location_clusters(L.clean_locations(*locations, settings, bounds), settings)
    ordered = t["delivery_orders"].select("customer_id", "vendor_id", F.col("LOCATION_NUMBER").alias("location_number")).distinct()
    pairs = checkpointed(ordered.join(L.training_location_areas(clustered), ["customer_id", "location_number"], "left")
                         .select("customer_id", "vendor_id", "area").distinct().join(described["train"], "customer_id"))

    kept_out = F.crc32(F.col("customer_id").cast("binary")) % 5 == 0
    held = pairs.where(kept_out)
    named = _with_best(held.select("customer_id", *G.FEATURES).distinct(), G.segment_counts(pairs.where(~kept_out)))
    write_table(B.judged("features", held.select("customer_id", "vendor_id").distinct(), None, named.select("customer_id", "vendor_id").distinct()),
                output_path(spark, data_dir, output_dir, "feature_based_holdout"))

    places = t["test_locations"].select("customer_id", "location_number", "latitude", "longitude")
    inside = F.coalesce(bounds.inside(), F.lit(False)) if areas else F.lit(False)
    requests = places.where(~inside).withColumn("area", F.lit(None).cast("int"))
    if areas:
        requests = requests.unionByName(L.assign_areas(places.where(inside), areas).withColumnRenamed("location_cluster", "area").select(requests.columns))
    requests = checkpointed(requests.join(described["test"], "customer_id", "left"))
    popular = R.most_ordered_vendor(t["delivery_orders"]).select("vendor_id").scalar()
    recs = R.assign_vendor(_with_best(requests, G.segment_counts(pairs)), F.coalesce("vendor_id", popular))
    write_text_file(R.submission_lines(recs), output_path(spark, data_dir, output_dir, "feature_based_submission.txt"))
    return recs


def _with_best(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``rows`` with the vendor that suits their features best."""
    best = G.best_by_features(counts, rows).select(*(F.col(name).alias(f"_{name}") for name in G.FEATURES), "vendor_id")
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in G.FEATURES]
    return rows.join(best, same, "left").drop(*(f"_{name}" for name in G.FEATURES))
