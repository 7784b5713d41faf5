"""Tables stored as folders of part files, and rules for text that ends in a line break."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from weatherloom import jobs
from weatherloom.functions.casts import to_double, to_int
from weatherloom.functions.timefmt import parse_iso_local
from weatherloom.operators.audits import payload_key_inventory
from weatherloom.sources.seed import load_seed
from weatherloom.sources.tables import read_table

STREAMS = ["stream_stage_weather", "stream_latest_reading", "stream_response_outcomes"]


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folders"))
    raw = read_table(spark, f"{data_dir}/sf0.001", "weather_raw").repartition(3)
    raw.write.partitionBy("fetch_date").parquet(f"{root}/weather_raw.parquet")
    responses = read_table(spark, f"{data_dir}/sf0.001", "weather_responses")
    responses.repartition(3).write.parquet(f"{root}/weather_responses.parquet")
    return root


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_every_file_of_a_folder(spark, data_dir, folders, name):
    job = getattr(jobs, name)
    from_file = job(spark, f"{data_dir}/sf0.001").collect()
    assert from_file
    assert sorted(map(str, job(spark, folders).collect())) == sorted(map(str, from_file))


def test_text_ending_in_a_line_break_does_not_convert(spark):
    row = spark.range(1).select(
        to_double(F.lit("5\n")), to_int(F.lit("61\n")), parse_iso_local(F.lit("2024-01-01T00:00:00\n"))
    )
    assert tuple(row.first()) == (None, None, None)


def test_a_failed_seed_load_keeps_the_previous_seed(spark, data_dir, tmp_path):
    table = f"seeds_{uuid.uuid4().hex[:8]}.cities"
    before = load_seed(spark, f"{data_dir}/sf0.001/city_seed.parquet", table, str(tmp_path), fmt="parquet").count()
    bad = tmp_path / "bad.csv"
    bad.write_text("city_id,city_name,country,latitude,longitude\nnot a number,X,XX,1,2\n")
    with pytest.raises(Exception):
        load_seed(spark, str(bad), table, str(tmp_path)).count()
    assert spark.table(table).count() == before


def test_a_dotted_key_counts_once_per_document(spark):
    raw = spark.createDataFrame([('{"a": {"b": 1}, "a.b": 2}',)], "api_response string")
    shares = {row["path"]: row["share"] for row in payload_key_inventory(raw).collect()}
    assert shares == {"a": 1.0, "a.b": 1.0}
