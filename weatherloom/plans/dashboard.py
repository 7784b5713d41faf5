"""The feed of the weather dashboard: one row per observed city."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.numeric import round_half_away
from weatherloom.functions.timefmt import hours_before, instant, seconds_between
from weatherloom.operators.quality import freshness_status
from weatherloom.plans.models import DIM_CITIES_COLUMNS
from weatherloom.plans.reports import AS_OF
from weatherloom.session import register_checkpoints



def city_dashboard(stg: DataFrame, seed: DataFrame, as_of: str | datetime = AS_OF) -> DataFrame:
    """Place, latest conditions, change since the day before, last 24 hours and freshness.

    Equal times are settled by the greatest id.  The earlier temperature is
    the newest one at least 24 hours older than the latest reading, however
    long ago.  A city observed only without a fetch time has no readings and
    the status 'no data'.

    Documents are parsed once into narrow rows.  Both lookups are maxima over
    ordered structs, so a busy city reaches each shuffle as one row per map
    task; the as-of lookup meets one row per city, never another reading.
    """
    register_checkpoints(stg.sparkSession)
    named = stg.where(F.col("city_name").isNotNull()).select(
        "city_name", F.col("api_call_timestamp").alias("at"), "id", "temperature", "humidity", "weather_description"
    ).checkpoint()
    since = hours_before(instant(as_of), 24)
    recent = F.when(F.col("at") >= since, F.col("temperature"))
    latest = named.groupBy("city_name").agg(
        F.max(F.when(F.col("at").isNotNull(), F.struct("at", "id", "temperature", "humidity", "weather_description"))).alias("latest"),
        round_half_away(F.try_divide(F.sum(recent), F.count(recent)), 2).alias("avg_temp_24h"),
        F.min(recent).alias("min_temp_24h"),
        F.max(recent).alias("max_temp_24h"),
        F.count_if(F.col("at") >= since).alias("readings_24h"),
    )
    day_before = latest.select("city_name", hours_before(F.col("latest.at"), 24).alias("until"))
    compared = (
        named.where(F.col("temperature").isNotNull())
        .join(day_before, "city_name")
        .where(F.col("at") <= F.col("until"))
        .groupBy("city_name")
        .agg(F.max(F.struct("at", "id", "temperature")).alias("compared"))
    )
    observed = F.col("latest.at")
    return (
        seed.join(latest, "city_name")
        .join(compared, "city_name", "left")
        .select(
            *DIM_CITIES_COLUMNS,
            observed.alias("observed_at"),
            F.col("latest.temperature").alias("temperature"),
            F.col("latest.humidity").alias("humidity"),
            F.col("latest.weather_description").alias("weather_description"),
            F.col("compared.at").alias("compared_at"),
            (F.col("latest.temperature") - F.col("compared.temperature")).alias("temp_change"),
            "avg_temp_24h",
            "min_temp_24h",
            "max_temp_24h",
            "readings_24h",
            freshness_status(seconds_between(observed, instant(as_of))).alias("status"),
        )
    )
