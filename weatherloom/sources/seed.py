"""The curated city list (seed): read with an explicit schema, replace the table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from weatherloom.sources.published import publish
from weatherloom.sources.tables import SEED_SCHEMA


def read_seed(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read the seed; a value that does not fit the schema fails the read.

    CSV is read with a header row in FAILFAST mode; Parquet with the same
    schema, so a column of another type fails as well.
    """
    if fmt == "csv":
        return spark.read.csv(path, header=True, schema=SEED_SCHEMA, mode="FAILFAST", enforceSchema=False)
    return spark.read.schema(SEED_SCHEMA).format(fmt).load(path)


def load_seed(spark: SparkSession, source_path: str, table: str, folder: str, fmt: str = "csv") -> DataFrame:
    """Replace the contents of the seed table named ``table`` (``database.name``) with the rows of ``source_path``.

    Rows are kept as they are: names are not trimmed, case-folded or
    deduplicated.  Loading twice leaves the same rows.  The new seed is
    written whole to its own folder under ``folder`` and the name is repointed
    afterwards, so a bad value or a crash leaves the previous seed readable.
    Returns the table.
    """
    complete = f"{folder.rstrip('/')}/seed-{uuid.uuid4().hex[:12]}"
    read_seed(spark, source_path, fmt).write.mode("error").parquet(complete)
    database, name = table.split(".")
    publish(spark, database, {name: complete})
    return spark.table(table)
