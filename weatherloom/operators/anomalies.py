"""Temperature readings scored against the recent past of the same city.

A reading's baseline is every reading of its city in the 168 hours before it.
A frame that slides over single readings costs (readings x frame) and puts a
whole city into one task.  Here the frame is cut at clock hours instead:

* whole hours in between are summarised once per city and hour, and a reading
  merges the summaries of at most 167 of them;
* the two hours at the ends are only partly covered.  A reading meets the
  earlier readings of its own hour, and those of the same hour a week before,
  in a group of one city and hour, where running totals answer it.

So no group is larger than one hour of one city, and the work grows with the
readings.  Summaries hold count, mean, squared deviations and extremes; they
are merged without subtracting large sums, so that small spreads stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.session import register_checkpoints

BASELINE_HOURS = 168
_HOUR = 3_600_000_000  # microseconds


def _summary(value: Column, over=None) -> Column:
    """Count, mean, sum of squared deviations and extremes of the non-null values."""
    parts = {
        "n": F.count(value),
        "mean": F.avg(value),
        "spread": F.var_pop(value),
        "low": F.min(value),
        "high": F.max(value),
    }
    if over is not None:
        parts = {name: part.over(over) for name, part in parts.items()}
    parts["spread"] = parts["spread"] * parts["n"]
    return F.struct(*[part.alias(name) for name, part in parts.items()])


def _merged(a: Column, b: Column) -> Column:
    """The summary of two disjoint sets from their summaries."""
    n = a["n"] + b["n"]
    apart = b["mean"] - a["mean"]
    both = F.struct(
        n.alias("n"),
        (a["mean"] + apart * b["n"] / n).alias("mean"),
        (a["spread"] + b["spread"] + apart * apart * a["n"] * b["n"] / n).alias("spread"),
        F.least(a["low"], b["low"]).alias("low"),
        F.greatest(a["high"], b["high"]).alias("high"),
    )
    return F.when(a["n"] == 0, b).when(b["n"] == 0, a).otherwise(both)


def _past_hours(readings: DataFrame, hours: int) -> DataFrame:
    """Per city and hour with readings: the summary of the ``hours - 1`` whole hours before it."""
    hourly = readings.groupBy("city_name", "hour").agg(_summary(F.col("temperature")).alias("summary"))
    before = Window.partitionBy("city_name").orderBy("hour").rangeBetween(1 - hours, -1)
    listed = hourly.select("city_name", "hour", F.collect_list("summary").over(before).alias("summaries"))
    empty = F.struct(
        F.lit(0).cast("long").alias("n"),
        *[F.lit(None).cast("double").alias(name) for name in ("mean", "spread", "low", "high")],
    )
    return listed.select("city_name", "hour", F.aggregate("summaries", empty, _merged).alias("between"))


def temperature_anomaly_scores(stg: DataFrame, hours: int = BASELINE_HOURS) -> DataFrame:
    """Each staged reading with a temperature against its city's preceding ``hours``.

    Readings without city, time or temperature are left out.  The baseline
    excludes every reading of the same instant and includes those exactly
    ``hours`` old; repeated keys count each time.  ``baseline_stddev`` (sample)
    is NULL below two readings and exactly 0 when all are equal; ``score`` is
    NULL whenever there is no positive deviation to divide by.
    """
    usable = stg.select("id", "city_name", "api_call_timestamp", "temperature").dropna(
        subset=["city_name", "api_call_timestamp", "temperature"]
    )
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("api_call_timestamp"))
    # Written once: the documents are parsed one time for the three uses below.
    register_checkpoints(stg.sparkSession)
    readings = usable.withColumn("at", at).withColumn("hour", F.floor(F.col("at") / _HOUR)).checkpoint()

    # Every reading appears twice: as itself, and ``hours`` later as old news.
    itself = F.struct(F.col("at"), F.col("hour"), F.col("temperature"), F.lit(None).cast("double").alias("old"))
    returning = F.struct(
        (F.col("at") + hours * _HOUR).alias("at"),
        (F.col("hour") + hours).alias("hour"),
        F.lit(None).cast("double").alias("temperature"),
        F.col("temperature").alias("old"),
    )
    both = readings.select("id", "city_name", "api_call_timestamp", F.explode(F.array(itself, returning)).alias("r"))
    in_hour = Window.partitionBy("city_name", "r.hour")
    earlier = in_hour.orderBy("r.at").rangeBetween(Window.unboundedPreceding, -1)
    not_yet_old = in_hour.orderBy(F.col("r.at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = both.select(
        "id",
        "city_name",
        "api_call_timestamp",
        F.col("r.hour").alias("hour"),
        F.col("r.temperature").alias("temperature"),
        _summary(F.col("r.temperature"), earlier).alias("this_hour"),
        _summary(F.col("r.old"), not_yet_old).alias("first_hour"),
    ).where(F.col("temperature").isNotNull())

    joined = ends.join(_past_hours(readings, hours), ["city_name", "hour"])
    partial = joined.withColumn("partial", _merged(F.col("this_hour"), F.col("first_hour")))
    scored = partial.withColumn("baseline", _merged(F.col("partial"), F.col("between")))
    n, low, high = (F.col(f"baseline.{name}") for name in ("n", "low", "high"))
    deviation = F.when(n < 2, None).when(low == high, 0.0).otherwise(F.sqrt(F.col("baseline.spread") / (n - 1)))
    return scored.select(
        "id",
        "city_name",
        "api_call_timestamp",
        "temperature",
        n.alias("baseline_readings"),
        F.when(low == high, low).otherwise(F.col("baseline.mean")).alias("baseline_mean"),
        deviation.alias("baseline_stddev"),
    ).withColumn(
        "score", F.when(F.col("baseline_stddev") > 0, (F.col("temperature") - F.col("baseline_mean")) / F.col("baseline_stddev"))
    )
