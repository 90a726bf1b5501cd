"""Keys spread over many tasks, poles and date line, ties and invalid times, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from platepick.functions.expressions import row_hashes
from platepick.plans import delivery as D


@pytest.fixture
def many_ranges(spark):
    """Range partitions stay apart, so that keys span several of them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", "4")


CUSTOMER = "customer_id string, gender string, dob double, status long, verified long, language string, created_at string, updated_at string"


def similar(pairs, k=10):
    """Similar vendors from sets of customers."""
    customers = defaultdict(set)
    for customer, vendor in pairs:
        customers[vendor].add(customer)
    result = []
    for a, own in customers.items():
        near = sorted((-len(own & other) / len(own | other), b, len(own & other)) for b, other in customers.items() if b != a and own & other)
        result += [(a, rank, b, common, -score) for rank, (score, b, common) in enumerate(near[:k], 1)]
    return sorted(result)


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    half = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


def test_delivery_at_the_poles_and_the_date_line(spark):
    random = np.random.default_rng(6)
    centres = [(89.99, 10.0), (-90.0, 0.0), (10.0, 179.99), (10.0, -179.99), (25.0, 55.0), (0.0, 0.0)]
    def near(size):
        return [(max(-90.0, min(90.0, lat + float(random.normal(0, 0.05)))), (lon + float(random.normal(0, 0.05)) + 180) % 360 - 180)
                for lat, lon in (centres[i % 6] for i in range(size))]
    shops = [(i, *place, float(random.choice([0.0, 0.5, 3, 9, 40]))) for i, place in enumerate(near(150))]
    shops += [(200, 25.0, 55.0, 0.0), (201, None, 1.0, 5.0), (202, 1.0, 1.0, None), (203, 95.0, 1.0, 1e9), (204, 25.0, 55.0, float("nan")), (205, 25.0, 55.0, -1.0)]
    counts = [(i, int(random.integers(0, 12))) for i in range(0, 210, 2)]
    places = [*near(300), (25.0, 55.0), (25.0, 55.0), (None, 5.0), (float("nan"), 5.0), (200.0, 5.0)]
    rows = [(str(i), i, *place) for i, place in enumerate(places)]
    tables = (spark.createDataFrame(rows, "customer_id string, location_number long, latitude double, longitude double"),
              spark.createDataFrame(shops, "id long, latitude double, longitude double, serving_distance double"), spark.createDataFrame(counts, "vendor_id long, orders long"))
    orders = dict(counts)
    for merchants in (tables[1], tables[1].where("false"), tables[1].limit(0).unionByName(spark.createDataFrame([(7, 0.0, 0.0, 30000.0)], tables[1].schema))):
        known = [tuple(r) for r in merchants.collect()]
        for row in D.deliverable_vendors(tables[0], merchants, tables[2], F.lit(77)).collect():
            place = places[row.location_number]
            valid = place[0] is not None and abs(place[0]) <= 90
            reach = [(-orders.get(i, 0), i, km(place, (a, b))) for i, a, b, r in known
                     if valid and None not in (a, b, r) and abs(a) <= 90 and km(place, (a, b)) <= r]
            want = min(reach, default=(0, 77, None))
            assert row.vendor_id == want[1] and (row.distance_km is None) == (want[2] is None), place
            assert want[2] is None or abs(row.distance_km - want[2]) < 1e-6


def test_row_hashes_tell_apart_rows_that_differ_in_where_values_are_missing(spark):
    rows = [(None, 1.0, "a", None), (1.0, None, "a", None), (1.0, None, None, "a"), (0.0, 1.0, "", None), (-0.0, 1.0, "", None), (0.0, 1.0, None, "")]
    df = spark.createDataFrame(rows, "x double, y double, s string, t string")
    assert df.select(*row_hashes(df.columns)).distinct().count() == df.distinct().count() == 5
    assert df.select(row_hashes(df.columns)[0]).distinct().count() == df.select(row_hashes(df.columns)[1]).distinct().count() == 5
