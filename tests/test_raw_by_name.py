"""The raw table by its name: loads, views and interrupted loads."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from weatherloom.plans import models, warehouse
from weatherloom.sources.tables import path_relation, read_table


def _documents(spark, *rows):
    """Made-up hand-off lines from (file, line number, city or None for a broken line)."""
    lines = [(file, number, "{}" if city is None else (
        '{"_metadata": {"city_name": "%s", "api_call_timestamp": "2024-01-07T09:00:00"}}' % city
    )) for file, number, city in rows]
    landed = F.lit("2024-01-07 10:00:00").cast("timestamp_ntz").alias("landed_at")
    return spark.createDataFrame(lines, "batch_file string, line_no int, line string").select("*", landed)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_the_view_text_stages_like_the_projection(spark, data_dir, tables):
    raw = read_table(spark, f"{data_dir}/{tables}", "weather_raw")
    view = warehouse.staging_view(spark, path_relation(f"{data_dir}/{tables}/weather_raw.parquet"), "staged_text")
    expected = models.stg_weather(raw)
    assert view.dtypes == expected.dtypes
    assert view.exceptAll(expected).count() == expected.exceptAll(view).count() == 0
