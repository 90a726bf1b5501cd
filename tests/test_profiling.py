"""Most frequent values of columns with ties and without any values."""

from __future__ import annotations

import datetime as dt

from platepick.plans import profiling as P


def test_tops_of_times_and_texts_with_ties_and_without_values(spark):
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1.0, "b", day + dt.timedelta(days=1, microseconds=5), None, None), (2.0, "a", day, None, None), (4.0, "b", day, None, None),
            (None, "a", day + dt.timedelta(days=1, microseconds=5), None, None), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "x double, s string, t timestamp, no_text string, no_time timestamp")
    found = {r.column_name: r for r in P.describe_columns({"made": df, "also_made": df}).where("table_name = 'made'").collect()}
    assert {c: (r["count"], r.unique, r.top, r.freq) for c, r in found.items() if c != "x"} == {
        "s": (4, 2, "a", 2), "t": (4, 2, "2024-01-01 00:00:00", 2), "no_text": (0, 0, None, None), "no_time": (0, 0, None, None)}
    assert (found["x"]["count"], found["x"].q25, found["x"].q50, found["x"].q75) == (3, 1.5, 2.0, 3.0)


def test_values_that_occur_equally_often_are_folded_before_tops_are_compared(spark):
    values = spark.range(100).selectExpr("cast(id % 2 as int) as _column", "id div 4 as value")
    assert sorted(map(tuple, P._frequencies(values).collect())) == [(0, 50, 25, 0, 2), (1, 50, 25, 0, 2)]
