"""Declared schemas of the six raw inputs.

Columns are bound by name. A table must hold its required columns; optional
columns may be missing; any other column passes through untouched.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()

CUSTOMERS = T.StructType([
    T.StructField("customer_id", S), T.StructField("gender", S),
    T.StructField("dob", D), T.StructField("status", L),
    T.StructField("verified", L), T.StructField("language", S),
    T.StructField("created_at", S), T.StructField("updated_at", S),
])

LOCATIONS = T.StructType([
    T.StructField("customer_id", S), T.StructField("location_number", L),
    T.StructField("location_type", S), T.StructField("latitude", D),
    T.StructField("longitude", D),
])

MERCHANTS = T.StructType([
    T.StructField("id", L), T.StructField("latitude", D), T.StructField("longitude", D),
    T.StructField("vendor_category_en", S), T.StructField("vendor_category_id", L),
    T.StructField("delivery_charge", D), T.StructField("serving_distance", D),
    T.StructField("is_open", L), T.StructField("opening_time", S),
    T.StructField("prepration_time", L), T.StructField("commission", D),
    T.StructField("discount_percentage", D), T.StructField("status", L),
    T.StructField("verified", L), T.StructField("rank", L), T.StructField("language", S),
    T.StructField("vendor_rating", D), T.StructField("primary_tags", S),
    T.StructField("vendor_tag", S), T.StructField("vendor_tag_name", S),
    T.StructField("created_at", TS), T.StructField("updated_at", TS),
])

ORDERS = T.StructType([
    T.StructField("order_id", L), T.StructField("customer_id", S),
    T.StructField("vendor_id", L), T.StructField("item_count", D),
    T.StructField("grand_total", D), T.StructField("payment_mode", L),
    T.StructField("promo_code", S), T.StructField("vendor_discount_amount", D),
    T.StructField("promo_code_discount_percentage", D), T.StructField("is_favorite", S),
    T.StructField("is_rated", S), T.StructField("vendor_rating", D),
    T.StructField("driver_rating", D), T.StructField("deliverydistance", D),
    T.StructField("preparationtime", D), T.StructField("created_at", TS),
    T.StructField("delivered_time", TS), T.StructField("LOCATION_NUMBER", L),
    T.StructField("LOCATION_TYPE", S),
])

SCHEMAS: dict[str, T.StructType] = {
    "train_customers": CUSTOMERS,
    "test_customers": CUSTOMERS,
    "train_locations": LOCATIONS,
    "test_locations": LOCATIONS,
    "delivery_orders": ORDERS,
    "merchants": MERCHANTS,
}

_CUSTOMER_REQUIRED = ("customer_id", "gender", "dob", "status", "verified", "created_at")
_LOCATION_REQUIRED = ("customer_id", "location_number", "location_type", "latitude", "longitude")

REQUIRED: dict[str, tuple[str, ...]] = {
    "train_customers": _CUSTOMER_REQUIRED,
    "test_customers": _CUSTOMER_REQUIRED,
    "train_locations": _LOCATION_REQUIRED,
    "test_locations": _LOCATION_REQUIRED,
    "delivery_orders": ("order_id", "customer_id", "vendor_id", "grand_total", "item_count",
                        "deliverydistance", "preparationtime", "vendor_rating",
                        "driver_rating", "is_favorite", "is_rated", "LOCATION_NUMBER"),
    "merchants": ("id", "vendor_category_en", "delivery_charge", "is_open", "verified",
                  "vendor_rating"),
}

OPTIONAL: dict[str, tuple[str, ...]] = {
    "train_customers": ("language",),
    "test_customers": ("language",),
    "train_locations": (),
    "test_locations": (),
    "delivery_orders": (),
    "merchants": ("vendor_tag_name", "latitude", "longitude"),
}

INPUT_TABLES: tuple[str, ...] = tuple(SCHEMAS)
