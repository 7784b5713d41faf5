"""Marts kept current from newly arrived raw rows alone.

A batch is a week of arrivals.  Its rows are staged, turned into mart rows and
appended; earlier rows are neither built nor written again.  What a mart holds
already is left out, so a batch that stopped half-way, or arrives again, adds
only what is missing.

That comparison stays small: facts are partitioned by the week their reading
arrived, instants by their day, and only the partitions of the batch are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.plans import models
from weatherloom.sources.layout import write_partitioned
from weatherloom.sources.tables import RAW_SCHEMA

NEVER = "none"
HISTORY_SCHEMA = "week DATE, model STRING, new_rows BIGINT, total_rows BIGINT"


class IncrementalMarts:
    """The three marts under ``path``, grown batch by batch."""

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame):
        self.spark, self.path, self.seed = spark, path.rstrip("/"), seed
        nothing = models.stg_weather(spark.createDataFrame([], RAW_SCHEMA))
        self._schemas = {name: rows.schema for name, (rows, _) in self._candidates(nothing, NEVER).items()}
        for name, schema in self._schemas.items():  # the folders exist from the start
            spark.createDataFrame([], schema).write.mode("append").partitionBy("part").parquet(f"{self.path}/{name}")

    def _candidates(self, stg: DataFrame, week: str) -> dict[str, tuple[DataFrame, list[str]]]:
        """The mart rows of a batch, each with its partition, and what identifies a row."""
        day = F.coalesce(F.to_date("timestamp").cast("string"), F.lit(NEVER))
        return {
            "dim_cities": (models.dim_cities(self.seed, stg).withColumn("part", F.lit("all")), ["city_id"]),
            "dim_time": (models.dim_time(stg).withColumn("part", day), ["timestamp"]),
            "fact_weather": (
                models.fact_weather(stg, self.seed).withColumn("part", F.lit(week)),
                ["weather_id", "city_id"],
            ),
        }

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._schemas[name]).parquet(f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        """A mart as it stands."""
        return self._stored(name).drop("part")

    def apply(self, arrived: DataFrame, week: str | None) -> dict[str, int]:
        """Add what the raw rows of one week bring; returns the rows each mart then has."""
        totals = {}
        for name, (rows, key) in self._candidates(models.stg_weather(arrived), week or NEVER).items():
            stored = self._stored(name)
            if name == "fact_weather":
                stored = stored.where(F.col("part") == (week or NEVER))
            elif name == "dim_time":
                stored = stored.join(rows.select("part").distinct(), "part", "left_semi")
            known = stored.select(*(F.col(column).alias(f"known_{column}") for column in key))
            same = [F.col(column).eqNullSafe(F.col(f"known_{column}")) for column in key]
            write_partitioned(rows.join(known, same, "left_anti"), f"{self.path}/{name}", ["part"], key, mode="append")
            totals[name] = self._stored(name).count()
        return totals


def update_by_week(spark: SparkSession, raw: DataFrame, seed: DataFrame, path: str) -> DataFrame:
    """Apply all raw rows week by week of their arrival, undated arrivals last.

    One row per week and mart: the rows it gained and the rows it then has.
    """
    marts = IncrementalMarts(spark, path, seed)
    monday = F.date_trunc("week", "ingestion_timestamp").cast("date")
    weeks = [row[0] for row in raw.select(monday.alias("week")).distinct().orderBy(F.asc_nulls_last("week")).collect()]
    history = []
    before = {name: marts.read(name).count() for name in ("dim_cities", "dim_time", "fact_weather")}
    for week in weeks:
        start = F.lit(str(week)).cast("timestamp_ntz") if week else None
        arrival = F.col("ingestion_timestamp")
        of_week = (arrival >= start) & (arrival < start + F.make_dt_interval(days=F.lit(7))) if week else arrival.isNull()
        after = marts.apply(raw.where(of_week), str(week) if week else None)
        history += [(week, name, total - before[name], total) for name, total in after.items()]
        before = after
    return spark.createDataFrame(history, HISTORY_SCHEMA)
