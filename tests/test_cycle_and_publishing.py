"""The hourly cycle, marts that switch together, and the replay of hand-off files."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import uuid

import batch_fixture as fx
import pytest
from compare import data_root
from pyspark.sql import functions as F

from weatherloom import jobs
from weatherloom.plans import cycle, reports, warehouse
from weatherloom.sources.published import publish_together
from weatherloom.sources.tables import read_table


def _name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def seed_csv(tmp_path):
    path = tmp_path / "cities.csv"
    twice = [*fx.SEED_ROWS, (6, "Tokyo", "Japan", None, None)]
    rows = [",".join("" if v is None else str(v) for v in row) for row in twice]
    path.write_text("\n".join(["city_id,city_name,country,latitude,longitude", *rows]) + "\n")
    return str(path)


def _cycle(spark, tmp_path, raw_table, seed_csv, work, database, rules=None):
    return cycle.run_cycle(
        spark, fx.responses(spark), raw_table, seed_csv, rules or fx.rules(spark), str(tmp_path / "wh"),
        str(tmp_path / work), fx.AS_OF, database, _name("seeds") + ".cities",
    )


def test_marts_switch_together_and_only_one_version_is_read(spark, tmp_path):
    database = _name("marts")

    def version(number):
        path = str(tmp_path / f"v-{number}")
        tables = {name: spark.range(number).withColumn("mart", F.lit(name)) for name in ("a", "b")}
        for name, table in tables.items():
            table.write.parquet(f"{path}/{name}")
        return path, tables

    publish_together(spark, database, *version(3), str(tmp_path / "db"))
    both = f"SELECT (SELECT count(*) FROM {database}.a) AS a, (SELECT count(*) FROM {database}.b) AS b"
    assert tuple(spark.sql(both).first()) == (3, 3)
    path, tables = version(5)
    # Everything but the pointer: readers still see the earlier version of both.
    for name in tables:
        spark.sql(f"ALTER TABLE {database}.{name}_versions ADD PARTITION (version = 'v-5') LOCATION '{path}/{name}'")
    assert tuple(spark.sql(both).first()) == (3, 3)
    publish_together(spark, database, path, tables)
    assert tuple(spark.sql(both).first()) == (5, 5)
    assert warehouse.published_location(spark, database, "a").endswith("v-5/a")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        spark.table(f"{database}.a").explain("formatted")
    assert "PartitionFilters: [isnotnull(version" in plan.getvalue()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_publish_history_counts_what_readers_see(spark, scale):
    root = data_root(scale)
    got = {(r["refresh"], r["model"]): tuple(r)[2:] for r in jobs.refresh_publish_history(spark, root).collect()}
    raw, seed = read_table(spark, root, "weather_raw"), read_table(spark, root, "city_seed")
    week_ago = raw.where(F.col("ingestion_timestamp") < F.lit("2024-03-24").cast("timestamp_ntz"))
    failed = jobs.quality_suite(spark, root).where(~F.col("passed")).count()
    assert failed > 0
    for number, rows in enumerate((week_ago, raw), start=1):
        for name, mart in warehouse.build_marts(warehouse.models.stg_weather(rows), seed).items():
            seen = got[1, name][3]
            assert got[number, name] == (mart.count(), 0 if number == 1 else failed, 1, seen)
            assert number == 2 or seen == got[1, name][0]


def test_a_second_seed_load_replaces_the_first(spark, tmp_path):
    for scale in ("sf0.01", "sf0.001"):
        loaded = jobs.load_city_seed(spark, data_root(scale))
        expected = read_table(spark, data_root(scale), "city_seed")
        assert loaded.count() == spark.table("seeds.city_seed").count() == expected.count()
