"""The hourly cycle as one job: load, rebuild, check, publish, report."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.functions.timefmt import hours_before, instant
from weatherloom.operators.append import LANDING_KEY
from weatherloom.plans import reports, warehouse
from weatherloom.plans.ingest import ingest_responses
from weatherloom.sources.seed import load_seed
from weatherloom.sources.tables import finished_tables


def run_cycle(
    spark: SparkSession,
    responses: DataFrame,
    raw_table: str,
    seed_path: str,
    rules: DataFrame,
    warehouse_path: str,
    work_path: str,
    as_of: str | datetime = reports.AS_OF,
    database: str = "analytics",
    seed_table: str = "seeds.city_seed",
    seed_format: str = "csv",
) -> DataFrame:
    """Load the fetch log into ``raw_table`` and the seed into ``seed_table``, refresh the
    warehouse and return the 24-hour city report.

    The report covers the rebuilt marts, published or not, with one column
    more: ``new_readings`` counts the readings that this cycle stored.

    After a crash, call it again with the same ``work_path``: every attempt
    keeps its own folder there, stored keys are skipped, and rows that an
    earlier attempt stored still count as this cycle's.  A later cycle takes a
    new ``work_path`` and stores nothing that is stored already.
    """
    ingest_responses(spark, responses, raw_table, f"{work_path}/attempt-{uuid.uuid4().hex[:12]}")
    seed = load_seed(spark, seed_path, seed_table, f"{warehouse_path}/city_seed", seed_format)
    warehouse.staging_view(spark, raw_table)
    refreshed = warehouse.rebuild(spark, spark.table(raw_table), seed, rules, warehouse_path, database)

    since = hours_before(instant(as_of), 24)
    planned = spark.read.parquet(*finished_tables(spark, f"{work_path}/attempt-*/batch"))
    # An interrupted attempt may have planned rows that only a later one stored.
    recent = planned.select("id", *LANDING_KEY).where(F.col("api_call_timestamp") >= since).distinct()
    stored = spark.table(raw_table).where(F.col("api_call_timestamp") >= since)
    own = recent.join(stored, ["id", *LANDING_KEY], "left_semi").groupBy("city_name").agg(F.count(F.lit(1)).alias("n"))
    per_name = own.join(reports.name_multiplicity(seed), "city_name")

    tables = [refreshed.tables[name] for name in ("fact_weather", "dim_cities", "dim_time")]
    report = reports.city_report_marts(*tables, as_of)
    new = per_name.select("city_name", (F.col("n") * F.col("seed_rows")).alias("new_readings"))
    return (
        report.join(new, "city_name", "left")
        .select(*report.columns, F.coalesce("new_readings", F.lit(0)).alias("new_readings"))
        .orderBy(F.col("avg_temp_24h").desc_nulls_first(), "city_name")
    )
