"""Reusable operators on rows built here, checked against hand or brute-force answers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from platepick.operators import aggregates as A
from platepick.operators import cleaning as CL
from platepick.operators import ranking as R
from platepick.operators import relational as REL


def test_fill_constant_only_touches_named_columns(spark):
    df = spark.createDataFrame([(None, None), (2, "b")], "a long, b string")
    got = CL.fill_constant(df, {"a": 0}).collect()
    assert [(r["a"], r["b"]) for r in got] == [(0, None), (2, "b")]


def test_impute_median_uses_exact_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (None,)], "x double")
    assert sorted(r["x"] for r in CL.impute_median(df, ["x"]).collect()) == [1.0, 2.0, 2.0, 10.0]


def test_quantile_box_keeps_inner_rows(spark):
    df = spark.createDataFrame([(float(v), 1.0) for v in (1, 2, 3, 4)] + [(None, 1.0)], "x double, y double")
    assert sorted(r["x"] for r in CL.trim_quantile_box(df, ["x"]).collect()) == [2.0, 3.0]


def test_upper_tail_trim(spark):
    df = spark.createDataFrame([(float(v),) for v in range(101)], "x double")
    kept = [r["x"] for r in CL.trim_upper_tail(df, "x", 0.99).collect()]
    assert max(kept) == 99.0 and len(kept) == 100


def test_select_numeric_and_align(spark):
    df = spark.createDataFrame([("k", 1, 2.0, "t")], "id string, a int, b double, c string")
    assert CL.select_numeric(df, ["id"]).columns == ["id", "a", "b"]
    schema = T.StructType([T.StructField("b", T.DoubleType()), T.StructField("z", T.LongType())])
    assert CL.align_columns(df, schema).first().asDict() == {"b": 2.0, "z": 0}


def test_group_stats_size_versus_count(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), (None, 3.0)], "k string, v double")
    r = A.group_stats(df, ["k"], [("n", "count", "v"), ("rows", "size", "v"), ("s", "sum", "v"),
                                  ("u", "nunique", "v")]).collect()
    assert [(x["k"], x["n"], x["rows"], x["s"], x["u"]) for x in r] == [("a", 1, 2, 1.0, 1)]
    d = A.distinct_count(df, ["k"], "v", "d").collect()
    assert [(x["k"], x["d"]) for x in d] == [("a", 1)]


def test_lookup_inner_keeps_matching_keys(spark):
    facts = spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string")
    dim = spark.createDataFrame([(1, "one")], "id long, name string")
    assert [r.asDict() for r in REL.lookup_inner(facts, dim, "id").collect()] == [
        {"id": 1, "v": "x", "name": "one"}]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=60),
       st.sampled_from([1, 2, 3, 7]))
def test_quantiles_and_ranks_match_pandas(spark, values, buckets):
    # Many repeated values: the ranking must handle heavy ties across buckets.
    pdf = pd.DataFrame({"g": [i % 2 for i in range(len(values))], "v": [float(v) for v in values]})
    df = spark.createDataFrame(pdf)
    qs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = R.exact_quantiles(df, "v", qs, by=["g"], buckets=buckets).toPandas()
    for (g, q), value in got.set_index(["g", "q"])["value"].items():
        assert value == pytest.approx(np.quantile(pdf[pdf.g == g].v, q))
    ranks = R.percentile_rank(df, "v", "r", buckets=buckets).toPandas().sort_values("v")
    assert np.allclose(ranks["r"].to_numpy(), pdf["v"].rank(pct=True).sort_values().to_numpy())
    pos = R.row_positions(df, ["v"], buckets=buckets).toPandas()
    assert sorted(pos["position"]) == list(range(len(values)))
    assert (pos.sort_values("position")["v"].diff().dropna() >= 0).all()


def test_grouped_ranks(spark):
    pdf = pd.DataFrame({"g": [0] * 40 + [1] * 3, "v": [float(i % 7) for i in range(40)] + [5.0, 1.0, 5.0]})
    df = spark.createDataFrame(pdf)
    expect = pdf.groupby("g")["v"].rank(pct=True).to_numpy()
    for buckets in (None, 1, 4):
        got = R.percentile_rank(df, "v", "r", by=["g"], buckets=buckets).toPandas()
        merged = pdf.assign(e=expect).merge(got.drop_duplicates(), on=["g", "v"])
        assert np.allclose(merged["r"], merged["e"])


def test_histogram_counts_sum_to_rows(spark):
    rng = np.random.default_rng(3)
    vals = rng.exponential(10, 500)
    df = spark.createDataFrame(pd.DataFrame({"v": vals}))
    got = A.histogram(df, "v", 30).toPandas().sort_values("bin")
    counts, _ = np.histogram(vals, bins=30)
    assert got["n"].tolist() == counts.tolist()


def test_running_totals_of_long_shared_prefixes_and_a_hot_group(spark):
    # Made-up ids that differ only at their end; one group holds most rows.
    rows = [("hot" if i % 10 else f"g{i % 7}", f"a-long-shared-prefix-{i * 37 % 500:05d}") for i in range(500)]
    got = R.with_running_totals(spark.createDataFrame(rows, "g string, id string"), ["id"], by=["g"], buckets=6).toPandas()
    assert len(got) == 500
    for _, part in got.groupby("g"):
        assert sorted(part["_before"]) == list(range(len(part))) and set(part["_total"]) == {len(part)}
        assert part.sort_values("id")["_before"].is_monotonic_increasing
