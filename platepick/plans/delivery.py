"""Which vendor delivers to a place: a range join with a radius for each vendor.

Places are points on a sphere in space, so neither the poles nor the 180th
meridian need care. Each vendor lays cubes, sized to its own radius, over the
area that it serves. A cube wholly inside the area is settled there and then: only
the most ordered vendor of each such cube is kept. A cube on the border keeps the
vendors that beat that one, and only to them is the distance worked out, so a
place meets a handful of vendors however many serve its town.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platepick.config import SUBMISSION_TARGET
from platepick.session import checkpointed

EARTH_KM = 6371.0
#: Cubes from a vendor to the edge of its area.
REACH = 4
#: Areas are taken to be at least this wide, and borders this uncertain, for rounding's sake.
LEAST_KM, SLACK_KM = 0.001, 1e-6


def valid_place(latitude: str, longitude: str) -> Column:
    """Whether both are coordinates; NULL and NaN are not."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def point(latitude: str, longitude: str) -> list[Column]:
    """The place in space, in km from the centre of the earth."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [EARTH_KM * F.cos(lat) * F.cos(lon), EARTH_KM * F.cos(lat) * F.sin(lon), EARTH_KM * F.sin(lat)]


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Distance on the sphere by the haversine formula."""
    def half(a: str, b: str) -> Column:
        return F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), F.lit(2))

    part = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def total(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def served_cubes(merchants: DataFrame, counts: DataFrame) -> DataFrame:
    """Cubes that each vendor's area touches: ``level`` (size as a power of two), ``x``, ``y``, ``z``, ``whole`` and the vendor.

    ``vendor`` starts with its order count, negated, and its id, so the smallest is the most ordered one.
    """
    radius = F.col("serving_distance")
    placed = (merchants.where(valid_place("latitude", "longitude") & (radius >= 0) & ~F.isnan(radius))
              .select(F.col("id").alias("vendor_id"), "latitude", "longitude", "serving_distance").join(counts, "vendor_id", "left"))
    chord = 2 * EARTH_KM * F.sin(F.least(radius / (2 * EARTH_KM), F.lit(1.5707963267948966)))
    vendor = F.struct((-F.coalesce("orders", F.lit(0))).alias("less"), "vendor_id", "latitude", "longitude", "serving_distance")
    sized = placed.select(vendor.alias("vendor"), F.greatest(chord, F.lit(LEAST_KM)).alias("reach"), *(c.alias(n) for c, n in zip(point("latitude", "longitude"), "abc")))
    sized = sized.withColumn("level", F.ceil(F.log2(F.col("reach") / REACH)).cast("int")).withColumn("size", F.pow(F.lit(2.0), "level"))
    steps = F.sequence(F.lit(-REACH), F.lit(REACH))
    for centre, axis in zip("abc", "xyz"):
        # After each axis, cubes that are already too far are left out.
        sized = sized.select("*", F.explode(steps).alias("step")).withColumn(axis, (F.floor(F.col(centre) / F.col("size")) + F.col("step")).cast("long")).drop("step")
        low, high = F.col(axis) * F.col("size"), (F.col(axis) + 1) * F.col("size")
        sized = sized.withColumns({f"near_{axis}": F.greatest(low - F.col(centre), F.col(centre) - high, F.lit(0.0)),
                                   f"far_{axis}": F.greatest(F.abs(low - F.col(centre)), F.abs(high - F.col(centre))),
                                   f"inner_{axis}": F.greatest(low, -high, F.lit(0.0)), f"outer_{axis}": F.greatest(F.abs(low), F.abs(high))})
        done = "xyz"[:"xyz".index(axis) + 1]
        sized = sized.where(F.sqrt(total([F.pow(f"near_{n}", F.lit(2)) for n in done])) <= F.col("reach") + SLACK_KM)
    surface = ((F.sqrt(total([F.pow(f"inner_{n}", F.lit(2)) for n in "xyz"])) <= EARTH_KM + SLACK_KM)
               & (F.sqrt(total([F.pow(f"outer_{n}", F.lit(2)) for n in "xyz"])) >= EARTH_KM - SLACK_KM))
    whole = F.sqrt(total([F.pow(f"far_{n}", F.lit(2)) for n in "xyz"])) < F.col("reach") - SLACK_KM
    return sized.where(surface).select("level", "x", "y", "z", (whole & (F.col("reach") > LEAST_KM)).alias("whole"), "vendor")


def deliverable_vendors(locations: DataFrame, merchants: DataFrame, counts: DataFrame, popular: Column) -> DataFrame:
    """Every row of ``locations`` with the most ordered vendor that delivers there and its distance.

    ``counts`` has ``vendor_id`` and ``orders``. Where nobody delivers, the vendor is ``popular`` and the distance NULL.
    """
    cube = ["level", "x", "y", "z"]
    cubes = checkpointed(served_cubes(merchants, counts))
    settled = cubes.where("whole").groupBy(*cube).agg(F.min("vendor").alias("sure"))
    border = cubes.where("not whole").join(settled, cube, "left").where("sure is null or vendor.less < sure.less or (vendor.less = sure.less and vendor.vendor_id < sure.vendor_id)")
    offers = checkpointed(settled.select(*cube, F.col("sure").alias("vendor")).unionByName(border.select(*cube, "vendor")))
    levels = [row.level for row in cubes.select("level").distinct().collect()]

    # Sizes are powers of two from a millimetre to the earth's, so there are few; repeated places are looked up once.
    places = locations.where(valid_place("latitude", "longitude")).select("latitude", "longitude").distinct()
    keyed = places.select("*", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("level"), *(c.alias(n) for c, n in zip(point("latitude", "longitude"), "abc")))
    keyed = keyed.select("latitude", "longitude", "level", *(F.floor(F.col(c) / F.pow(F.lit(2.0), "level")).cast("long").alias(n) for c, n in zip("abc", "xyz")))
    offered = keyed.join(offers, cube).select("latitude", "longitude", "vendor", F.col("vendor.latitude").alias("_lat"), F.col("vendor.longitude").alias("_lon"))
    reached = offered.withColumn("km", great_circle_km("latitude", "longitude", "_lat", "_lon")).where("km <= vendor.serving_distance")
    best = reached.groupBy("latitude", "longitude").agg(F.min(F.struct("vendor.less", "vendor.vendor_id", "km")).alias("best"))
    return locations.join(best, ["latitude", "longitude"], "left").select(
        "customer_id", F.col("location_number").cast("long"), F.coalesce("best.vendor_id", popular).cast("long").alias("vendor_id"),
        F.col("best.km").alias("distance_km"), F.lit(SUBMISSION_TARGET).cast("int").alias("target"))
