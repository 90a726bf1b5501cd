"""Input validation, and plan shape: pushed filters, no Python in the hot path."""

from __future__ import annotations

import shutil

import pytest

from platepick.jobs import features as JF
from platepick.jobs import interactions as JI
from platepick.jobs import recommend as JR
from platepick.sources.schemas import INPUT_TABLES
from platepick.sources.tables import MissingInputError, read_table


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_missing_table_names_the_table(spark, tmp_path):
    with pytest.raises(MissingInputError, match="merchants"):
        read_table(spark, str(tmp_path), "merchants")


def test_missing_required_column_names_the_table(spark, sf0001, tmp_path):
    src = read_table(spark, sf0001, "delivery_orders").drop("vendor_id")
    src.write.parquet(str(tmp_path / "delivery_orders.parquet"))
    with pytest.raises(MissingInputError, match="delivery_orders.*vendor_id"):
        read_table(spark, str(tmp_path), "delivery_orders")


def test_recommender_stops_when_an_input_is_missing(spark, sf0001, tmp_path):
    folder = tmp_path / "inputs"
    folder.mkdir()
    for name in INPUT_TABLES:
        if name != "test_customers":
            shutil.copy(f"{sf0001}/{name}.parquet", folder / f"{name}.parquet")
    with pytest.raises(MissingInputError, match="test_customers"):
        JR.recommend_vendors(spark, str(folder), output_dir=str(tmp_path / "out"))


def test_extra_columns_pass_through(spark, sf0001):
    df = read_table(spark, sf0001, "merchants")
    assert "opening_time" in df.columns and "commission" in df.columns


def test_location_bounds_reach_the_scan(spark, sf0001):
    plan = _plan(JF.clean_locations(spark, sf0001))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(latitude" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(JR.popular_vendor_recommendations(spark, sf0001))
    assert "ReadSchema: struct<order_id:bigint,vendor_id:bigint>" in plan
    assert "ReadSchema: struct<customer_id:string,location_number:bigint>" in plan


@pytest.mark.parametrize("job", [JI.interaction_matrix, JI.vendor_scores, JI.customer_order_stats,
                                 JI.vendor_popularity, JR.popular_vendor_recommendations,
                                 JR.submission_lines, JF.clean_customers])
def test_no_python_evaluation_in_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_feature_tables_round_trip_as_csv(spark, sf0001, tmp_path):
    from platepick.plans import interactions as I
    from platepick.sources.sinks import read_feature_tables, write_feature_tables
    pairs = I.interaction_matrix(read_table(spark, sf0001, "delivery_orders"))
    write_feature_tables({"interaction_matrix": pairs}, str(tmp_path), fmt="csv")
    back = read_feature_tables(spark, str(tmp_path), fmt="csv", names=("interaction_matrix",))
    got = back["interaction_matrix"].select("customer_id", "vendor_id", "order_count").collect()
    want = pairs.select("customer_id", "vendor_id", "order_count").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_csv_inputs_read_like_parquet(spark, sf0001, tmp_path):
    from platepick.sources.tables import load_inputs
    src = read_table(spark, sf0001, "merchants")
    src.coalesce(1).write.option("header", True).csv(str(tmp_path / "merchants.csv"))
    back = load_inputs(spark, str(tmp_path), ["merchants"], fmt="csv")["merchants"]
    assert back.count() == src.count()
    assert dict(back.dtypes)["vendor_rating"] == "double" and dict(back.dtypes)["id"] == "bigint"
    left = {r["id"]: r["vendor_tag_name"] for r in back.collect()}
    right = {r["id"]: r["vendor_tag_name"] for r in src.collect()}
    assert left == right


def test_profiling_skips_reports_without_optional_columns(spark, sf0001):
    from platepick.jobs.common import tables
    from platepick.plans.profiling import explore
    t = dict(tables(spark, sf0001, *INPUT_TABLES))
    t["train_customers"] = t["train_customers"].drop("language")
    t["merchants"] = t["merchants"].drop("vendor_tag_name")
    reports = explore(t)
    assert "customer_distributions" not in reports and "top_tag_strings" not in reports
    assert "vendor_summary" in reports and "order_summary" in reports
