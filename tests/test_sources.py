"""File sources: the CSV seed and hand-off JSON Lines files read as a stream."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from weatherloom.sources.seed import load_seed


def test_csv_seed_is_replaced_not_appended(spark, tmp_path):
    csv = tmp_path / "cities.csv"
    csv.write_text("city_id,city_name,country,latitude,longitude\n1,London ,UK,51.5,-0.12\n2,london,UK,,\n3,London ,UK,1.0,2.0\n")
    table = f"seeds_{uuid.uuid4().hex[:8]}.cities"
    first = load_seed(spark, str(csv), table, str(tmp_path)).collect()
    second = load_seed(spark, str(csv), table, str(tmp_path)).collect()
    assert spark.table(table).count() == 3
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert sorted(r["city_name"] for r in second) == ["London ", "London ", "london"]
    assert [r["latitude"] for r in second if r["city_id"] == 2] == [None]


def test_csv_seed_value_that_does_not_fit_fails(spark, tmp_path):
    csv = tmp_path / "bad.csv"
    csv.write_text("city_id,city_name,country,latitude,longitude\nseven,Oslo,NO,59.9,10.7\n")
    with pytest.raises(Exception):
        load_seed(spark, str(csv), f"seeds_{uuid.uuid4().hex[:8]}.cities", str(tmp_path))


def _write_file(folder, name, lines, landed: dt.datetime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    stamp = landed.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))
    return path


def _doc(city: str, fetched: str) -> str:
    return '{"current": {"temperature": 3}, "_metadata": {"city_name": "%s", "api_call_timestamp": "%s"}}' % (city, fetched)
