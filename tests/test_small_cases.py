"""Hand-computed cases: five orders and one case per semantic rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from platepick.config import AGE_EDGES, AGE_LABELS, DEFAULT
from platepick.functions import expressions as X
from platepick.jobs.exports import load_csv_exports
from platepick.operators import aggregates as A
from platepick.operators import ranking as R
from platepick.plans import interactions as I
from platepick.sources.schemas import CUSTOMERS, ORDERS, SCHEMAS
from platepick.sources.sinks import read_feature_tables, write_feature_tables, write_text_file
from platepick.sources.tables import MissingInputError, breaks_inside_quotes, read_csv_table

APPROX = pytest.approx


def orders_frame(spark, rows):
    full = [{f.name: r.get(f.name) for f in ORDERS.fields} for r in rows]
    return spark.createDataFrame([Row(**r) for r in full], ORDERS)


@pytest.fixture(scope="module")
def five_orders(spark):
    rows = [
        dict(order_id=1, customer_id="A", vendor_id=1, grand_total=10.0, is_favorite="Yes", vendor_rating=4.0),
        dict(order_id=2, customer_id="A", vendor_id=1, grand_total=20.0, is_favorite="No", vendor_rating=None),
        dict(order_id=3, customer_id="A", vendor_id=2, grand_total=30.0, is_favorite=None, vendor_rating=5.0),
        dict(order_id=4, customer_id="B", vendor_id=2, grand_total=60.0, is_favorite="Yes", vendor_rating=None),
        dict(order_id=5, customer_id="C", vendor_id=3, grand_total=15.0, is_favorite="No", vendor_rating=0.0),
    ]
    return orders_frame(spark, rows)


def by_key(df, key):
    return {r[key] if isinstance(key, str) else tuple(r[k] for k in key): r for r in df.collect()}


def test_interaction_scores(five_orders):
    got = by_key(I.interaction_matrix(five_orders), ("customer_id", "vendor_id"))
    assert got[("A", 1)]["interaction_score"] == APPROX(1.23)
    assert got[("A", 2)]["interaction_score"] == APPROX(0.65)
    assert got[("B", 2)]["interaction_score"] == APPROX(0.9)
    assert got[("C", 3)]["interaction_score"] == APPROX(0.475)


def test_csv_missing_tokens(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("a,b\nNA,1\nnull,2\n,3\nx,4\n")
    from platepick.sources.tables import read_csv_table
    got = [r["a"] for r in read_csv_table(spark, str(path)).orderBy("b").collect()]
    assert got == [None, None, None, "x"]


def test_null_group_key_dropped_and_counts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "k string, v int")
    got = A.group_sizes(df, "k").collect()
    assert [(r["k"], r["size"]) for r in got] == [("a", 2)]


def test_rates_and_shares_denominators(spark):
    df = spark.createDataFrame([("Yes",), ("No",), (None,)], "f string")
    assert df.agg(A.match_rate("f").alias("r")).first()["r"] == APPROX(1 / 3)
    non_null = {r["value"]: r["pct"] for r in A.value_counts(df, "f").collect()}
    every = {r["value"]: r["pct"] for r in A.value_counts(df, "f", denominator="all").collect()}
    assert non_null["Yes"] == 50.0 and every["Yes"] == 33.33


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "v double")
    got = {r["q"]: r["value"] for r in R.exact_quantiles(df, "v", [0.01, 0.5, 0.99]).collect()}
    assert [got[0.01], got[0.5], got[0.99]] == APPROX([1.03, 2.5, 3.97])


def test_gender_recoding(spark):
    df = spark.createDataFrame([("male",), ("female",), ("Female",), ("?????",), (None,)], "g string")
    got = [r[0] for r in df.select(X.map_values("g", {"Male": "Male", "male": "Male",
                                                       "Female": "Female"}, "Unknown")).collect()]
    assert got == ["Male", "Unknown", "Female", "Unknown", "Unknown"]


def customers_frame(spark, rows):
    full = [{f.name: r.get(f.name) for f in CUSTOMERS.fields} for r in rows]
    return spark.createDataFrame([Row(**r) for r in full], CUSTOMERS)


def test_age_group_bins(spark):
    df = spark.createDataFrame([(v,) for v in (25.0, 25.5, 35.0, 55.0, 100.0)], "a double")
    got = [r[0] for r in df.select(X.bin_values("a", AGE_EDGES, AGE_LABELS)).collect()]
    assert got == ["Young", "Adult", "Adult", "Senior", "Elder"]



def test_elapsed_days_floor_and_bad_text(spark):
    df = spark.createDataFrame([("2024-10-13 12:00:00",), ("2024-10-15 06:00:00",), ("bad",),
                                ("2024-10-14T10:00:00Z",), ("0000-00-00 00:00:00",)], "t string")
    got = [r[0] for r in df.select(X.elapsed_days(X.parse_utc_timestamp("t"), DEFAULT.as_of)).collect()]
    assert got == [1, -1, None, None, None]


def test_percentile_rank_averages_ties(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (20.0,), (30.0,), (None,)], "v double")
    got = sorted((r["v"] is None, r["v"], r["r"]) for r in R.percentile_rank(df, "v", "r").collect())
    assert [x[2] for x in got] == [0.25, 0.625, 0.625, 1.0, None]


def test_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([("k", v) for v in (7, 3, 7, 3)], "k string, v long")
    assert A.group_mode(df, ["k"], "v", "m").first()["m"] == 3


def test_tag_substring_and_token(spark):
    df = spark.createDataFrame([("Rice Bowls, Tea",)], "t string")
    r = df.select(X.has_tag("t", "Rice").alias("s"), X.has_tag("t", "Rice", "token").alias("k")).first()
    assert (r["s"], r["k"]) == (1, 0)


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "v double")
    got = [r["n"] for r in A.histogram(df, "v", 2).orderBy("bin").collect()]
    assert got == [2, 3]


@pytest.mark.parametrize("breaks", [True, False])
def test_csv_exports_keep_every_character(spark, tmp_path, breaks):
    # Made-up texts that a careless reader would change.
    texts = ["007", " x ", 'say "hi", then', "back\\slash", "\\", "Café", "null ", "NULL", "", "a,b", "'", "#1", *(["two\nlines", "a\r\nb"] if breaks else [])]
    (tmp_path / "part.csv").write_bytes(("vendor_tag_name,extra,id,created_at\n" + "".join(
        '"{}",{},{},2024-01-01 00:00:00.000001\n'.format(t.replace('"', '""'), "nan", i) for i, t in enumerate(texts))).encode())
    assert breaks_inside_quotes(spark, str(tmp_path / "part.csv")) == breaks
    got = read_csv_table(spark, str(tmp_path / "part.csv"), SCHEMAS["merchants"]).orderBy("id").collect()
    assert [r.vendor_tag_name for r in got] == [None if t in ("", "NULL") else t for t in texts]
    assert {(r.extra, r.created_at.microsecond) for r in got} == {(None, 1)} and [r.id for r in got] == list(range(len(texts)))


def test_missing_export_is_named(spark, sf0001, tmp_path):
    for name in ("train_customers", "test_customers", "train_locations", "test_locations", "merchants"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.option("header", True).csv(str(tmp_path / f"{name}.csv"))
    with pytest.raises(MissingInputError, match="delivery_orders.csv"):
        load_csv_exports(spark, str(tmp_path), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()


def test_text_file_is_written_in_parts_side_by_side(spark, tmp_path):
    """Many parts with lines of different byte lengths end up in order, and a rerun replaces the file."""
    path = tmp_path / "out" / "lines.txt"
    lines = spark.range(5000).repartition(7).select(
        F.col("id").alias("line_no"), F.concat(F.lit("é" * 3), F.repeat(F.lit("x"), (F.col("id") % 11).cast("int")), F.col("id")).alias("line"))
    for kept in (5000, 3):
        write_text_file(lines.where(F.col("line_no") < kept), str(path))
        assert path.read_text(encoding="utf-8") == "".join(f"ééé{'x' * (i % 11)}{i}\n" for i in range(kept))
    write_text_file(lines.limit(0), str(path))
    assert path.read_bytes() == b""
    assert [f.name for f in path.parent.iterdir()] == ["lines.txt"]


def test_customer_ids_of_digits_keep_leading_zeros_in_csv_feature_tables(spark, tmp_path):
    table = spark.createDataFrame([("007", 1, 0.5), ("010", 2, None)], "customer_id string, order_count int, avg_rating double")
    write_feature_tables({"interaction_matrix": table}, str(tmp_path), fmt="csv")
    back = read_feature_tables(spark, str(tmp_path), fmt="csv", names=("interaction_matrix",))["interaction_matrix"]
    assert back.schema == table.schema
    assert sorted(map(tuple, back.collect())) == [("007", 1, 0.5), ("010", 2, None)]
