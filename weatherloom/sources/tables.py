"""Schemas of the stored tables and readers that apply them.

Tables are Parquet folders or files named after the table inside a root
folder, e.g. ``<root>/weather_raw.parquet``.  Readers always pass an explicit
schema, so no job depends on inference and a file that does not fit fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("api_response", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampNTZType()),
        T.StructField("api_call_timestamp", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("fetch_date", T.DateType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("requested_city", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

ENVELOPE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("batch_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

SEED_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("ref_model", T.StringType()),
        T.StructField("ref_column", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

SCHEMAS = {
    "weather_raw": RAW_SCHEMA,
    "weather_responses": RESPONSES_SCHEMA,
    "weather_envelopes": ENVELOPE_FILES_SCHEMA,
    "city_seed": SEED_SCHEMA,
    "quality_rules": RULES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_relation(path: str) -> str:
    """A Parquet table at ``path`` as SQL text names it; its files are listed anew by every query."""
    return f"parquet.`{path}`"


def finished_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose writing job was completed, by name."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    files = marker.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return sorted(found.getPath().getParent().toString() for found in files.globStatus(marker) or [])


def stream_location(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """The folder to stream table ``name`` from, and a file name filter.

    A table that is a folder is streamed itself, with all its files and date
    folders.  Spark streams folders only, so a table that is a single file is
    streamed from its parent, filtered to that file.
    """
    location = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.getFileStatus(location).isDirectory():
        return table_path(root, name), None
    return root, f"{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw landing table (a file, or a folder partitioned by fetch_date)."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_named(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a published table or view by its logical name, e.g. ``analytics.fact_weather``."""
    return spark.table(f"{database}.{name}")
