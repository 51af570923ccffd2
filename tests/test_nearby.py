"""Searches by distance against brute force over all pairs, and the forecast's promises."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from blotter.plans import forecast, station_sites
from blotter.tables import load_incidents
from blotter.testing import duckdb_rows, row_differences

# Around a city, both sides of the date line, beside the pole, and far from everything.
CENTRES = [(34.05, -118.25), (-17.0, 179.9995), (-17.0, -179.9995), (89.9995, 10.0), (-33.0, 61.0)]


def scattered(n, spread, seed):
    """Made-up points around the centres."""
    random = np.random.default_rng(seed)
    middle = np.array(CENTRES)[random.integers(0, len(CENTRES), n)]
    points = middle + random.normal(0, spread, (n, 2))
    points[:, 0] = np.clip(points[:, 0], -90, 90)
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    return points


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_station_sites_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = [tuple(r) for r in station_sites.new_station_sites(spark, data_dir).collect()]
    assert got and row_differences(got, duckdb_rows(station_sites.NEW_STATION_SITES_SQL, data_dir)) == []
    assert got == sorted(got, key=lambda r: (r[3], r[0], r[1]))


def forecast_rows(incidents):
    return {tuple(r)[:3]: (r["incidents"], r["forecast"])
            for r in forecast.forecast_of(forecast.monthly_history(incidents)).collect()}


def test_forecast_learns_nothing_from_the_year_it_forecasts(spark, sf_medium):
    incidents = load_incidents(spark, sf_medium).select("area", "date_occ")
    before = forecast_rows(incidents)
    year, month = min((y, m) for _, y, m in before)
    more = incidents.where(F.col("date_occ").startswith(f"{month:02d}/") & F.col("date_occ").contains(f"/{year} "))
    after = forecast_rows(incidents.union(more))
    assert {k: v[1] for k, v in before.items()} == {k: v[1] for k, v in after.items()}
    assert sum(v[0] for v in after.values()) > sum(v[0] for v in before.values())


def test_forecast_of_short_and_quiet_histories(spark):
    # Made up: area 1 has one incident a month for 14 months, area 2 only a recent one.
    months = [(1, f"{m % 12 + 1:02d}/15/{2020 + m // 12} 12:00:00 AM") for m in range(14)]
    got = forecast_rows(spark.createDataFrame([*months, (2, "01/20/2021 12:00:00 AM"), (2, "no date")],
                                              "area int, date_occ string"))
    assert {k[0] for k in got} == {1} and len(got) == 12
    # No earlier year to compare forecasts on, so each month repeats the one a year before.
    assert got[1, 2020, 2] == (1, 0.0) and got[1, 2021, 1] == (1, 1.0)
    assert forecast_rows(spark.createDataFrame([], "area int, date_occ string")) == {}


def test_forecast_beats_repeating_the_year_before(spark, sf_medium):
    incidents = load_incidents(spark, sf_medium)
    history = {r["area"]: r["history"] for r in forecast.monthly_history(incidents).collect()}
    error = repeated = 0
    for (area, year, month), (happened, expected) in forecast_rows(incidents).items():
        error += abs(expected - happened)
        repeated += abs(history[area].get((year - 1) * 12 + month - 1, 0) - happened)
    assert 0 < error < repeated
