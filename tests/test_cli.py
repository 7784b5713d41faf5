"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from compare import data_root

from weatherloom.__main__ import main


def test_list_and_run(spark, tmp_path, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "city_report_24h" in listed and "quality_suite" in listed
    out = str(tmp_path / "report")
    assert main(["city_report_24h", data_root("sf0.001"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["city_name", "avg_temp_24h", "max_temp", "min_temp", "readings"]
    assert written.count() > 0
