"""Relational database source and sink through Spark's JDBC data source.

Reads are split into ``num_partitions`` parallel range queries on a numeric
column (the raw table's ``id``), so no single connection carries the table.
The JDBC driver jar of the database must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str = "id",
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` in parallel, split on the bounds of ``partition_column``."""
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props,
        )
        .collect()[0]
    )
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None) -> None:
    """Publish ``df`` to ``table``; ``overwrite`` replaces its rows."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
