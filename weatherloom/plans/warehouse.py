"""Warehouse refresh: staging, marts, quality gate and publication.

A refresh reads the raw table once into a staging snapshot, builds the three
marts from that snapshot (so the fact's keys and the dimensions agree by
construction), writes them into a new version folder, runs every enabled
quality rule against the written tables and only then shows the new version to
readers, all three marts at the same moment.  When a rule fails they keep the
previous version, so nobody sees marts that failed their checks.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.operators.audits import first_written
from weatherloom.operators.quality import run_checks
from weatherloom.plans import models, reports
from weatherloom.session import configure_session
from weatherloom.sources.layout import write_partitioned
from weatherloom.sources.published import publish, publish_together, published_location
from weatherloom.sources.tables import RAW_COLUMNS, RAW_SCHEMA, path_relation, read_raw

__all__ = ["publish", "published_location", "rebuild", "refresh"]

MART_NAMES = ["dim_cities", "dim_time", "fact_weather"]
HISTORY_SCHEMA = (
    "refresh INT, model STRING, built_rows BIGINT, failed_rules BIGINT, published_refresh INT, published_rows BIGINT"
)


def staging_view(spark: SparkSession, relation: str, name: str = "stg_weather") -> DataFrame:
    """Expose staging as a temporary view that always shows the current raw rows.

    ``relation`` is the raw table's name, or its folder as ``path_relation`` gives it.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {models.staging_query(relation)}")
    return spark.table(name)


def build_marts(stg: DataFrame, seed: DataFrame) -> dict[str, DataFrame]:
    """The three marts from one staging relation and the seed."""
    cities = models.dim_cities(seed, stg)
    return {
        "dim_cities": cities,
        "dim_time": models.dim_time(stg),
        "fact_weather": models.fact_weather(stg, cities),
    }


def write_version(spark: SparkSession, stg: DataFrame, seed: DataFrame, version_path: str) -> dict[str, DataFrame]:
    """Snapshot staging, rebuild every mart whole under ``version_path``; return them read back."""
    stg.write.mode("error").parquet(f"{version_path}/stg_weather")
    snapshot = spark.read.parquet(f"{version_path}/stg_weather")
    written = {"stg_weather": snapshot}
    for name, df in build_marts(snapshot, seed).items():
        df.write.mode("error").parquet(f"{version_path}/{name}")
        written[name] = spark.read.parquet(f"{version_path}/{name}")
    return written


class Refreshed(NamedTuple):
    """What one refresh built: the written tables, their quality report, and whether readers see them."""

    tables: dict[str, DataFrame]
    report: DataFrame
    published: bool


def rebuild(
    spark: SparkSession,
    raw: DataFrame,
    seed: DataFrame,
    rules: DataFrame,
    warehouse_path: str,
    database: str = "analytics",
) -> Refreshed:
    """Rebuild staging and marts from raw rows, check them, publish the marts together if every rule passes."""
    configure_session(spark)
    version_path = f"{warehouse_path}/marts/v-{uuid.uuid4().hex[:12]}"
    written = write_version(spark, models.stg_weather(raw), seed, version_path)
    run_checks(written, rules).write.mode("error").parquet(f"{version_path}/_quality_report")
    report = spark.read.parquet(f"{version_path}/_quality_report")
    passed = report.where(~F.col("passed")).limit(1).count() == 0
    if passed:
        marts = {name: written[name] for name in MART_NAMES}
        publish_together(spark, database, version_path, marts, f"{warehouse_path}/{database}.db")
    return Refreshed(written, report, passed)


def refresh(
    spark: SparkSession,
    raw_path: str,
    seed: DataFrame,
    rules: DataFrame,
    warehouse_path: str,
    database: str = "analytics",
) -> DataFrame:
    """Rebuild staging and marts from raw, check them, publish only if every rule passes.

    Returns the quality report (model, column_name, rule, failures, passed),
    which is also written under the version folder.  Marts are rebuilt even
    when raw has not changed; two runs on the same input give the same marts
    and the same report.
    """
    configure_session(spark)
    staging_view(spark, path_relation(raw_path))
    return rebuild(spark, read_raw(spark, raw_path), seed, rules, warehouse_path, database).report


def publish_history(
    spark: SparkSession,
    refreshes: Sequence[tuple[DataFrame, DataFrame]],
    seed: DataFrame,
    warehouse_path: str,
    database: str,
) -> DataFrame:
    """Several refreshes in a row, and what readers of each mart see after each.

    ``refreshes`` lists raw rows and rules.  One row per refresh and mart: the
    rows it built, its failed rules, the refresh whose mart readers see once
    it has ended, and how many rows they find there.
    """
    history, seen = [], None
    for number, (raw, rules) in enumerate(refreshes, start=1):
        result = rebuild(spark, raw, seed, rules, warehouse_path, database)
        failed = result.report.where(~F.col("passed")).count()
        seen = number if result.published else seen
        for name in MART_NAMES:
            found = spark.table(f"{database}.{name}").count() if seen else None
            history.append((number, name, result.tables[name].count(), failed, seen, found))
    return spark.createDataFrame(history, HISTORY_SCHEMA)


def quality_suite(relations: Mapping[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Evaluate every enabled rule on the given relations; writes nothing."""
    return run_checks(relations, rules)


def smoke_check(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Row count per relation and whether it came out empty."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("relation"), "row_count")
        for name, df in relations.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("relation", "row_count", (F.col("row_count") > 0).alias("has_rows"))


def rewrite_raw_layout(
    spark: SparkSession, raw: DataFrame, target_path: str, max_records_per_file: int = 1_000_000
) -> DataFrame:
    """Rewrite raw partitioned by fetch_date, sorted by city and time within files.

    Rows are range-partitioned on (fetch_date, city_name, api_call_timestamp),
    so a very busy day is split over many tasks instead of landing in one,
    then sorted within each task and written per date.  Parquet statistics
    of the sorted files let city and time-range lookups skip unrelated row
    groups.  The new table is complete before anyone is pointed at it.
    """
    write_partitioned(
        raw.select(*RAW_COLUMNS),
        target_path,
        ["fetch_date"],
        ["city_name", "api_call_timestamp", "id"],
        mode="error",
        max_records_per_file=max_records_per_file,
    )
    return spark.read.schema(RAW_SCHEMA).parquet(target_path)


def repair_raw_keys(spark: SparkSession, raw: DataFrame, target_path: str) -> DataFrame:
    """Write the first-written row per (city_name, api_call_timestamp) to ``target_path``.

    Rows with a NULL key part are kept.  The old table is left as it is; the
    caller switches readers to the repaired table once it is complete.
    """
    kept = first_written(raw.select(*RAW_COLUMNS))
    write_partitioned(kept, target_path, ["fetch_date"], ["city_name", "api_call_timestamp", "id"], mode="error")
    return spark.read.schema(RAW_SCHEMA).parquet(target_path)


def report_relations(stg: DataFrame, seed: DataFrame) -> dict[str, DataFrame]:
    """Staging, marts and the 24-hour report, for smoke checks."""
    marts = build_marts(stg, seed)
    return {
        "stg_weather": stg,
        **marts,
        "city_report_24h": reports.city_report_staged(stg, seed),
    }
