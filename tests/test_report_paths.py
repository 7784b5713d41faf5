"""Reports from staging and the seed equal reports from the star join of the marts."""

from __future__ import annotations

import pytest
from compare import data_root

from weatherloom.plans import models, reports
from weatherloom.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark):
    root = data_root("odd")
    stg = models.stg_weather(read_table(spark, root, "weather_raw"))
    seed = read_table(spark, root, "city_seed")
    cities = models.dim_cities(seed, stg)
    times = models.dim_time(stg)
    fact = models.fact_weather_by_join(stg, cities, times)
    return stg, seed, fact, cities, times


def _same(a, b, digits=9):
    def norm(df):
        return sorted(
            (tuple(round(v, digits) if isinstance(v, float) else v for v in row) for row in df.collect()), key=str
        )

    assert a.columns == b.columns
    assert norm(a) == norm(b)


@pytest.mark.parametrize(
    "report",
    [
        reports.daily_city_report,
        reports.city_reading_stats,
        reports.monthly_city_summary,
        reports.weekend_weekday_temperature,
        reports.busiest_cities,
    ],
)
def test_summary_reports(inputs, report):
    stg, seed, fact, cities, times = inputs
    _same(report(reports.staged_source(stg, seed)), report(reports.marts_source(fact, cities, times)))


def test_trailing_reports(inputs):
    stg, seed, fact, cities, times = inputs
    for hours in (24, 168):
        staged = reports.city_report_staged(stg, seed, hours=hours)
        marts = reports.city_report_marts(fact, cities, times, hours=hours)
        assert [tuple(r) for r in staged.collect()] == [tuple(r) for r in marts.collect()]


def test_row_level_outputs(inputs):
    stg, seed, fact, cities, times = inputs
    _same(reports.description_counts(stg, seed), reports.description_counts_marts(fact))
    _same(reports.readings_enriched(stg, seed), reports.readings_enriched_marts(fact, cities, times))
    _same(models.fact_weather(stg, cities), fact)
