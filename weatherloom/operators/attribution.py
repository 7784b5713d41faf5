"""Which seed city a reading belongs to when the seed lists its name more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_SAME_PLACE_DECIMALS = 6  # distances are compared to the millimetre


def _placed(latitude: Column, longitude: Column) -> Column:
    """Whether a coordinate pair is complete and on the globe."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere by the haversine formula; NULL when a pair is missing or off the globe."""
    turn = F.abs(lon_a - lon_b)
    turn = F.least(turn, F.lit(360.0) - turn)
    half_lat, half_lon = F.radians(lat_a - lat_b) / 2, F.radians(turn) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lon), 2)
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
    return F.when(_placed(lat_a, lon_a) & _placed(lat_b, lon_b), distance)


def attribute_repeated_cities(stg: DataFrame, seed: DataFrame) -> DataFrame:
    """Each reading of a seeded name with one seed city at most, and how far away it is.

    A name listed once keeps its seed row, whatever the coordinates say.  Of
    several rows the nearest to the document's coordinates is taken, the
    smallest ``city_id`` among equally near ones; without coordinates to
    compare, ``city_id`` stays NULL.

    The seed is folded to one row per name, so the join neither multiplies
    readings nor needs a second pass to choose, and a busy name is split like
    any other skewed join key.
    """
    listed = seed.where(F.col("city_name").isNotNull()).groupBy("city_name").agg(
        F.sort_array(F.collect_list(F.struct("city_id", "latitude", "longitude"))).alias("listed")
    )
    readings = stg.select("id", "city_name", "latitude", "longitude").join(listed, "city_name")

    def measured(city: Column) -> Column:
        distance = great_circle_km(F.col("latitude"), F.col("longitude"), city["latitude"], city["longitude"])
        return F.struct(
            F.round(distance, _SAME_PLACE_DECIMALS).alias("rank"), city["city_id"].alias("city_id"), distance.alias("km")
        )

    cities = readings.withColumn("cities", F.transform("listed", measured))
    nearest = F.array_min(F.filter("cities", lambda city: city["km"].isNotNull()))
    chosen = cities.withColumn("city", F.when(F.size("cities") == 1, F.col("cities")[0]).otherwise(nearest))
    return chosen.select("id", "city_name", F.col("city.city_id").alias("city_id"), F.col("city.km").alias("distance_km"))
