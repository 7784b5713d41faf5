"""Table names that point at complete versions.

A new version is written whole to its own folder; readers move to it when the
name is repointed, which is one change of the catalog.  A crash before that
leaves the earlier version in place.  Folders of earlier versions are left to
the caller's retention rule, since running queries may still read them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "published_version"


def publish(
    spark: SparkSession, database: str, locations: Mapping[str, str], database_location: str | None = None
) -> None:
    """Point each table name of ``database`` at its new location, one after the other."""
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for name, location in locations.items():
        qualified = f"{database}.{name}"
        if spark.catalog.tableExists(qualified):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
            spark.sql(f"REFRESH TABLE {qualified}")
        else:
            spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")


def publish_together(
    spark: SparkSession,
    database: str,
    version_path: str,
    tables: Mapping[str, DataFrame],
    database_location: str | None = None,
) -> None:
    """Show the tables under ``version_path`` to readers of ``database``, all at the same moment.

    Every name is a view on that table's versions, and all views ask one
    pointer which version counts.  The new versions are registered unseen;
    repointing the pointer then switches every table in one step.
    """
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    version = version_path.rstrip("/").rsplit("/", 1)[1]
    for name, table in tables.items():
        versions = f"{database}.{name}_versions"
        if not spark.catalog.tableExists(versions):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
            spark.sql(f"CREATE TABLE {versions} ({columns}, version STRING) USING parquet PARTITIONED BY (version)")
        spark.sql(
            f"ALTER TABLE {versions} ADD IF NOT EXISTS PARTITION (version = '{version}') LOCATION '{version_path}/{name}'"
        )
    pointer = spark.range(1).select(F.lit(version).alias("version"), F.lit(version_path).alias("path"))
    pointer.coalesce(1).write.mode("error").parquet(f"{version_path}/_{POINTER}")
    publish(spark, database, {POINTER: f"{version_path}/_{POINTER}"})
    for name, table in tables.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            columns = ", ".join(f"`{column}`" for column in table.columns)
            spark.sql(
                f"CREATE VIEW {database}.{name} AS SELECT {columns} FROM {database}.{name}_versions "
                f"WHERE version = (SELECT version FROM {database}.{POINTER})"
            )


def published_location(spark: SparkSession, database: str, name: str) -> str | None:
    """Where a published table currently points, or None."""
    qualified = f"{database}.{name}"
    if not spark.catalog.tableExists(qualified):
        return None
    if spark.catalog.tableExists(f"{qualified}_versions"):
        return f"{spark.table(f'{database}.{POINTER}').first()['path']}/{name}"
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None
