"""Rival stores nearby and the customers they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_star.operators import sales as S
from retail_star.session import cut_lineage

EARTH_KM = 6371.0
CUBE = ["vendor_type", "x", "y", "z"]  # stores of one type in one cube


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Haversine distance between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def in_cubes(stores: DataFrame, radius_km: float) -> DataFrame:
    """``stores`` with the cube x, y, z of space that each lies in.

    The cubes are a little wider than the radius, so a store's rivals lie in its own
    cube or one of the 26 around it; poles and the date line need no special case.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    side = radius_km * 1.001 + 1e-6
    cube = lambda x: F.floor(x * EARTH_KM / side)
    return stores.select("storeId", "vendor_type", "lat", "lon", cube(F.cos(lat) * F.cos(lon)).alias("x"),
                         cube(F.cos(lat) * F.sin(lon)).alias("y"), cube(F.sin(lat)).alias("z"))


def as_rival(rows: DataFrame, *columns: str) -> DataFrame:
    """Store, position and other ``columns`` of ``rows``, named as those of a rival."""
    return rows.select(F.col("storeId").alias("rival"), F.col("lat").alias("rival_lat"), F.col("lon").alias("rival_lon"), *columns)


def distance_km() -> Column:
    """Between a store and a rival."""
    return great_circle_km(F.col("lat"), F.col("lon"), F.col("rival_lat"), F.col("rival_lon"))


def rivals(placed: DataFrame, radius_km: float) -> DataFrame:
    """Ordered pairs of stores of one type at most ``radius_km`` apart: storeId and its cube, rival, distance_km."""
    around = as_rival(placed, *CUBE)
    for axis in ("x", "y", "z"):
        around = around.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1)))))
    near = placed.join(around, CUBE).where(F.col("storeId") != F.col("rival"))
    return near.select("storeId", *CUBE, "rival", distance_km().alias("distance_km")).where(F.col("distance_km") <= radius_km)


def visits_around(located: DataFrame, pairs: DataFrame) -> DataFrame:
    """Visits with the cubes in which the visited store is a rival: rival, its position, customer_id and cube.

    A visit is repeated for each cube, not for each store there: where stores lie
    dense, a store has many rivals but they never fill more than 27 cubes.
    """
    return as_rival(located, "customer_id").join(pairs.select("rival", *CUBE).distinct(), "rival")


def shared_visits(located: DataFrame, pairs: DataFrame, radius_km: float) -> DataFrame:
    """Those of the ``located`` visits whose customer also visits a rival of the store."""
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("customer_id", *CUBE)]
    apart = [F.col("storeId") != F.col("rival"), distance_km() <= radius_km]
    return located.alias("a").join(visits_around(located, pairs).alias("b"), same + apart, "left_semi")


def store_competition(tickets: DataFrame, directory: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Per store with a type and a usable position: rivals nearby, the nearest, and customers shared with them."""
    stores = cut_lineage(in_cubes(directory.where(
        F.col("vendor_type").isNotNull() & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
        & ~((F.col("lat") == 0) & (F.col("lon") == 0))), radius_km))
    pairs = cut_lineage(rivals(stores, radius_km))
    visits = tickets.where(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        F.col("store_id").alias("storeId"), "customer_id")
    visits = S.in_small_parts(visits, tickets.count(), "storeId", "customer_id").distinct()

    nearest = pairs.groupBy("storeId").agg(F.count(F.lit(1)).alias("rivals"),
                                           F.min(F.struct("distance_km", "rival")).alias("nearest"))
    customers = visits.groupBy("storeId").agg(F.count(F.lit(1)).alias("customers"))
    shared = shared_visits(visits.join(stores, "storeId"), pairs, radius_km).groupBy("storeId").agg(
        F.count(F.lit(1)).alias("shared_customers"))
    out = stores.join(nearest, "storeId", "left").join(customers, "storeId", "left").join(shared, "storeId", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return out.select("storeId", count("rivals"), F.col("nearest.rival").alias("nearest_rival"), "nearest.distance_km",
                      count("customers"), count("shared_customers"))
