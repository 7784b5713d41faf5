"""City reports over the star schema.

Every report groups fact readings by the seed's city name.  Two equivalent
inputs are supported:

* published marts: ``star_summary(fact, dim_cities, dim_time, ...)`` joins
  them on their surrogate keys, as the schema is declared;
* staging and the seed: ``staged_summary(stg, seed, ...)`` gives the same
  numbers without materialising the fact.  Fact rows are staged readings with
  a non-null timestamp paired with every seed row of the same exact name, and
  their time key is a function of the timestamp, so the readings are
  aggregated by exact name first and only then joined to the number of seed
  rows carrying each name.  The join then touches one row per name and group
  instead of one per reading, and a hot city is reduced map-side by the
  partial aggregate before any shuffle.

Counts are multiplied by the number of seed rows of a name (a name listed
twice counts each reading twice); sums, extremes and means are unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.functions.calendar import day_of_week, is_weekend, month_name
from weatherloom.functions.keys import reading_key
from weatherloom.functions.numeric import round_half_away
from weatherloom.functions.timefmt import hours_before, instant

AS_OF = "2024-03-31 00:00:00"

_STAT_COLUMNS = {"readings", "temp_readings", "temp_sum", "max_temp", "min_temp", "first_seen", "last_seen"}



def _ts() -> Column:
    return F.col("timestamp")


def _stats(rows: DataFrame, keys: Sequence[Column | str], weight: Column | None = None) -> DataFrame:
    temp = F.col("temperature")
    if weight is None:
        counts = [F.count(F.lit(1)).alias("readings"), F.count(temp).alias("temp_readings"), F.sum(temp).alias("temp_sum")]
    else:
        counts = [
            F.sum(weight).cast("long").alias("readings"),
            F.sum(F.when(temp.isNotNull(), weight).otherwise(0)).cast("long").alias("temp_readings"),
            F.sum(temp * weight).alias("temp_sum"),
        ]
    return rows.groupBy(*keys).agg(
        *counts,
        F.max(temp).alias("max_temp"),
        F.min(temp).alias("min_temp"),
        F.min(_ts()).alias("first_seen"),
        F.max(_ts()).alias("last_seen"),
    )


def staged_readings(stg: DataFrame) -> DataFrame:
    """Staged readings that can become fact rows, with the timestamp renamed."""
    return stg.where(F.col("api_call_timestamp").isNotNull() & F.col("city_name").isNotNull()).select(
        "city_name", F.col("api_call_timestamp").alias("timestamp"), "temperature"
    )


def name_multiplicity(seed: DataFrame) -> DataFrame:
    """Number of seed rows carrying each exact city name."""
    return seed.where(F.col("city_name").isNotNull()).groupBy("city_name").agg(F.count(F.lit(1)).alias("seed_rows"))


def staged_summary(
    stg: DataFrame,
    seed: DataFrame,
    keys: Sequence[Column] = (),
    where: Column | None = None,
) -> DataFrame:
    """Per (city_name, keys): readings, temp_readings, temp_sum, max/min temp, first/last seen.

    ``keys`` and ``where`` are expressions over ``timestamp`` and ``temperature``.
    """
    rows = staged_readings(stg)
    if where is not None:
        rows = rows.where(where)
    partial = _stats(rows, [F.col("city_name"), *keys])
    key_names = [k for k in partial.columns if k not in _STAT_COLUMNS]
    m = F.col("seed_rows")
    return partial.join(name_multiplicity(seed), "city_name", "inner").select(
        *key_names,
        (F.col("readings") * m).alias("readings"),
        (F.col("temp_readings") * m).alias("temp_readings"),
        (F.col("temp_sum") * m).alias("temp_sum"),
        "max_temp",
        "min_temp",
        "first_seen",
        "last_seen",
    )


def star_readings(fact: DataFrame, dim_cities_df: DataFrame, dim_time_df: DataFrame) -> DataFrame:
    """Fact rows joined to both dimensions on their surrogate keys."""
    return (
        fact.join(dim_cities_df.select("city_id", "city_name", "country"), "city_id", "inner")
        .join(dim_time_df, "time_id", "inner")
    )


def star_summary(
    fact: DataFrame,
    dim_cities_df: DataFrame,
    dim_time_df: DataFrame,
    keys: Sequence[Column] = (),
    where: Column | None = None,
) -> DataFrame:
    """``staged_summary`` computed from published marts."""
    rows = star_readings(fact, dim_cities_df, dim_time_df)
    if where is not None:
        rows = rows.where(where)
    return _stats(rows, [F.col("city_name"), *keys])


def _mean(summary_avg_name: str = "avg_temp") -> Column:
    return F.try_divide(F.col("temp_sum"), F.col("temp_readings")).alias(summary_avg_name)


def _rounded_mean(name: str) -> Column:
    return round_half_away(F.try_divide(F.col("temp_sum"), F.col("temp_readings")), 2).alias(name)


def trailing_window(as_of: str | datetime = AS_OF, hours: int = 24) -> Column:
    """Readings fetched at or after ``as_of - hours``; no upper bound."""
    return _ts() >= hours_before(instant(as_of), hours)


def city_report(summary: DataFrame, avg_name: str = "avg_temp_24h") -> DataFrame:
    """Finish a windowed summary into the city report, warmest first.

    NULL means sort first; ties are broken by name.
    """
    return summary.select(
        "city_name",
        _rounded_mean(avg_name),
        "max_temp",
        "min_temp",
        "readings",
    ).orderBy(F.col(avg_name).desc_nulls_first(), F.col("city_name").asc())


def city_report_staged(
    stg: DataFrame, seed: DataFrame, as_of: str | datetime = AS_OF, hours: int = 24, avg_name: str = "avg_temp_24h"
) -> DataFrame:
    """Trailing ``hours`` city report from staging and the seed."""
    return city_report(staged_summary(stg, seed, where=trailing_window(as_of, hours)), avg_name)


def city_report_marts(
    fact: DataFrame,
    dim_cities_df: DataFrame,
    dim_time_df: DataFrame,
    as_of: str | datetime = AS_OF,
    hours: int = 24,
    avg_name: str = "avg_temp_24h",
) -> DataFrame:
    """Trailing ``hours`` city report from published marts."""
    return city_report(star_summary(fact, dim_cities_df, dim_time_df, where=trailing_window(as_of, hours)), avg_name)


def daily_city_report(summary_source) -> DataFrame:
    """Per city and calendar day: rounded mean, extremes and readings."""
    summary = summary_source([F.to_date(_ts()).alias("reading_date")])
    return summary.select(
        "city_name", "reading_date", _rounded_mean("avg_temp"), "max_temp", "min_temp", "readings"
    )


def restated_daily_reports(stg: DataFrame, seed: DataFrame) -> DataFrame:
    """Daily reports that late data changed: as they stood at midnight, and now.

    A reading is late when it was stored at or after the midnight that ends
    its day, or nobody knows when.  Both versions of a day come from one pass;
    days without late readings are left out.
    """
    rows = stg.where(F.col("api_call_timestamp").isNotNull() & F.col("city_name").isNotNull())
    day = F.to_date("api_call_timestamp")
    in_time = F.coalesce(F.col("ingestion_timestamp") < F.date_add(day, 1).cast("timestamp_ntz"), F.lit(False))
    temp, early = F.col("temperature"), F.when(in_time, F.col("temperature"))
    days = rows.groupBy("city_name", day.alias("reading_date")).agg(
        F.count_if(in_time).alias("first_readings"),
        F.count(F.lit(1)).alias("final_readings"),
        *[
            total(value).alias(f"{version}_{name}")
            for version, value in (("first", early), ("final", temp))
            for name, total in (("sum", F.sum), ("temps", F.count), ("max_temp", F.max))
        ],
    )
    changed = days.where(F.col("first_readings") < F.col("final_readings")).join(name_multiplicity(seed), "city_name")
    m = F.col("seed_rows")

    def mean(version: str) -> Column:
        average = F.try_divide(F.col(f"{version}_sum") * m, F.col(f"{version}_temps") * m)
        return round_half_away(average, 2).alias(f"{version}_avg_temp")

    return changed.select(
        "city_name",
        "reading_date",
        (F.col("first_readings") * m).alias("first_readings"),
        (F.col("final_readings") * m).alias("final_readings"),
        mean("first"),
        mean("final"),
        "first_max_temp",
        "final_max_temp",
    )


def city_reading_stats(summary_source) -> DataFrame:
    """All-time per city: readings, readings with a temperature, unrounded mean,
    extremes and first and last reading times."""
    summary = summary_source([])
    return summary.select(
        "city_name",
        "readings",
        "temp_readings",
        _mean("avg_temp"),
        "min_temp",
        "max_temp",
        "first_seen",
        "last_seen",
    )


def monthly_city_summary(summary_source) -> DataFrame:
    """Per city and calendar month: readings and rounded mean temperature."""
    summary = summary_source([F.year(_ts()).alias("year"), F.month(_ts()).alias("month"), month_name(_ts()).alias("month_name")])
    return summary.select("city_name", "year", "month", "month_name", "readings", _rounded_mean("avg_temp"))


def weekend_weekday_temperature(summary_source) -> DataFrame:
    """Per city, weekend against weekday: readings and rounded mean temperature."""
    summary = summary_source([is_weekend(_ts()).alias("is_weekend")])
    return summary.select("city_name", "is_weekend", "readings", _rounded_mean("avg_temp"))


def staged_source(stg: DataFrame, seed: DataFrame):
    """A summary builder over staging and the seed, for the functions above."""
    return lambda keys: staged_summary(stg, seed, keys)


def marts_source(fact: DataFrame, dim_cities_df: DataFrame, dim_time_df: DataFrame):
    """A summary builder over published marts, for the functions above."""
    return lambda keys: star_summary(fact, dim_cities_df, dim_time_df, keys)


def hourly_report_series(
    stg: DataFrame,
    seed: DataFrame,
    first_as_of: str = "2024-01-02 00:00:00",
    last_as_of: str = AS_OF,
    hours: int = 24,
) -> DataFrame:
    """The trailing report as it read at every hour from ``first_as_of`` to ``last_as_of``.

    Window for instant ``a``: ``a - hours <= t < a``.  Readings are first
    summarised per city and clock hour; a reading in hour ``h`` belongs to the
    windows of instants ``h + 1h`` to ``h + hours``, so each hourly summary is
    copied to those instants (``hours`` copies of a small summary, never of
    the readings) and summed per instant.
    """
    start, end = instant(first_as_of), instant(last_as_of)
    window = (_ts() >= hours_before(start, hours)) & (_ts() < end)
    hourly = staged_summary(stg, seed, [F.date_trunc("hour", _ts()).alias("hour")], where=window)
    # A city has at most one summary row per hour of the span, so grouping the
    # summaries by city is bounded even for the busiest city; the copies made
    # for the following instants then meet in the same task and the partial
    # aggregate folds them before any shuffle.
    by_city = hourly.repartition("city_name")
    shifted = by_city.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("k")
    ).select("*", (F.col("hour") + F.make_dt_interval(hours=F.col("k"))).alias("as_of"))
    shifted = shifted.where((F.col("as_of") >= start) & (F.col("as_of") <= end))
    series = shifted.groupBy("as_of", "city_name").agg(
        F.sum("readings").alias("readings"),
        F.sum("temp_readings").alias("temp_readings"),
        F.sum("temp_sum").alias("temp_sum"),
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
    )
    return series.select(
        F.col("as_of").cast("timestamp_ntz").alias("as_of"),
        "city_name",
        _rounded_mean("avg_temp_24h"),
        "max_temp",
        "min_temp",
        "readings",
    )


def busiest_cities(summary_source, top: int = 10) -> DataFrame:
    """The ``top`` names with the most fact readings; ties by name (code points).

    The top-k is taken with a distributed ordered limit; only those rows are
    ranked.
    """
    per_city = summary_source([]).select("city_name", "readings")
    leaders = per_city.orderBy(F.col("readings").desc(), F.col("city_name").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("readings").desc(), F.col("city_name").asc()))
    return leaders.select(rank.cast("int").alias("city_rank"), "city_name", "readings")


def description_counts(stg: DataFrame, seed: DataFrame) -> DataFrame:
    """Per first weather description (exact text, NULL as one group): fact
    readings and distinct city ids."""
    rows = stg.where(F.col("api_call_timestamp").isNotNull() & F.col("city_name").isNotNull())
    per_name = rows.groupBy("city_name", "weather_description").agg(F.count(F.lit(1)).alias("n"))
    cities = seed.select("city_id", "city_name").where(F.col("city_name").isNotNull())
    fanned = per_name.join(cities, "city_name", "inner")
    return fanned.groupBy("weather_description").agg(
        F.sum("n").cast("long").alias("readings"), F.countDistinct("city_id").alias("cities")
    )


def description_counts_marts(fact: DataFrame) -> DataFrame:
    """``description_counts`` from a published fact table."""
    return fact.groupBy("weather_description").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("city_id").alias("cities")
    )


def readings_enriched(stg: DataFrame, seed: DataFrame) -> DataFrame:
    """Each fact reading with its city and calendar attributes (no time window)."""
    rows = stg.where(F.col("api_call_timestamp").isNotNull() & F.col("city_name").isNotNull()).select(
        "id", "city_name", "api_call_timestamp", "temperature", "humidity"
    )
    cities = seed.select("city_id", "city_name", "country").where(F.col("city_name").isNotNull())
    ts = F.col("api_call_timestamp")
    joined = rows.join(cities, "city_name", "inner")
    return joined.select(
        reading_key(F.col("id"), ts).alias("weather_id"),
        "city_id",
        "city_name",
        "country",
        ts.alias("timestamp"),
        F.hour(ts).alias("hour"),
        day_of_week(ts).alias("day_of_week"),
        is_weekend(ts).alias("is_weekend"),
        "temperature",
        "humidity",
    )


def readings_enriched_marts(fact: DataFrame, dim_cities_df: DataFrame, dim_time_df: DataFrame) -> DataFrame:
    """``readings_enriched`` from published marts."""
    rows = star_readings(fact, dim_cities_df, dim_time_df)
    return rows.select(
        "weather_id", "city_id", "city_name", "country", "timestamp", "hour", "day_of_week", "is_weekend",
        "temperature", "humidity",
    )


def readings_since(stg: DataFrame, as_of: str | datetime = AS_OF, hours: int = 24) -> DataFrame:
    """Staged readings fetched at or after ``as_of - hours``, no upper bound."""
    ts = F.col("api_call_timestamp")
    return stg.where(ts >= hours_before(instant(as_of), hours)).select(
        "id", "city_name", "api_call_timestamp", "temperature"
    )
