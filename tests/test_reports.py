"""The reports on small hand-made tables, with expected rows written by hand."""

import pytest
from pyspark.sql import Row

from blotter.plans import columns, descent, part_of_day, reporting, stations
from blotter.schemas import GEOCODE_SCHEMA, INCIDENT_SCHEMA, INCOME_SCHEMA, STATION_SCHEMA
from blotter.tables import EARLY_EXTRACT, RECENT_EXTRACT, table_path


def incident(dr_no, **values):
    row = dict.fromkeys(INCIDENT_SCHEMA.fieldNames())
    row |= {"dr_no": dr_no, "date_occ": "05/01/2015 12:00:00 AM", "date_rptd": "05/03/2015 12:00:00 AM",
            "time_occ": 1200, "area": 1, "lat": 34.0, "lon": -118.0}
    return Row(**(row | values))


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    """Made-up tables: two areas with a station each, and ZIPs 1 to 5 by income."""
    folder = str(tmp_path_factory.mktemp("city"))
    incidents = [
        incident(1, lat=34.1, vict_descent="H", weapon_used_cd=101, premis_desc="STREET"),
        incident(2, lat=34.1, vict_descent="H", premis_desc="Street ", time_occ=2200),
        incident(3, lat=34.2, vict_descent="Q", weapon_used_cd=102, premis_desc="PARK"),
        incident(4, lat=34.3, vict_descent="W", date_rptd="12/01/2015 12:00:00 AM"),
        incident(5, lat=95.0, weapon_used_cd=101),
        incident(6, lat=95.0, weapon_used_cd=101, area=2),
        incident(7, lat=34.1, vict_descent="B", date_occ="05/01/2016 12:00:00 AM",
                 date_rptd="05/01/2016 12:00:00 AM"),
    ]
    # 34.1 is listed twice; ZIP 5 is picked but has no incident; ZIP 3 has no readable income.
    geocodes = [(34.1, -118.0, "1"), (34.1, -118.0, "1-1234"), (34.2, -118.0, "2"), (34.3, -118.0, "3"), (9.0, 9.0, "5")]
    income = [(1, "A", "$90,000"), (1, "A2", "$90,000"), (2, "B", "$80,000"), (3, "C", "NaN"),
              (4, "D", "$10,000"), (5, "E", "$80,000")]
    places = [(-118.0, 34.0, 1, "NORTH", "X", 1), (-118.0, 34.0, 2, "SOUTH", "Y", 2)]
    for name, data, schema in ((EARLY_EXTRACT, incidents, INCIDENT_SCHEMA), (RECENT_EXTRACT, [], INCIDENT_SCHEMA),
                               ("reverse_geocodes", geocodes, GEOCODE_SCHEMA),
                               ("zip_income_2015", income, INCOME_SCHEMA), ("police_stations", places, STATION_SCHEMA)):
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(table_path(folder, name))
    return folder


def test_descent_in_the_richest_zips(spark, city):
    # ZIPs 1, 2 and 5: the two incidents at 34.1 match two geocode rows each.
    got = [tuple(r) for r in descent.descent_in_richest_zips(spark, city).collect()]
    assert got == [("Hispanic/Latin/Mexican", 4), ("Q", 1)]
    got = [tuple(r) for r in descent.top_income_incidents(spark, city).orderBy("dr_no", "zip").collect()]
    assert got == [(1, 1), (1, 1), (2, 1), (2, 1), (3, 2), (7, 1), (7, 1)]


def test_descent_in_the_poorest_zips(spark, city):
    # ZIPs 4, 2 and 5; the tie at $80,000 needs no choice among three.
    assert [tuple(r) for r in descent.descent_in_poorest_zips(spark, city).collect()] == [("Q", 1)]


def test_mean_distance_leaves_out_incidents_without_one(spark, city):
    got = {r["division"]: r for r in stations.firearm_distance_by_division(spark, city).collect()}
    distances = {r["dr_no"]: r["distance_km"] for r in stations.enrich_incidents_with_station(spark, city).collect()}
    assert got["NORTH"]["incidents"] == 3
    assert got["NORTH"]["average_distance_km"] == pytest.approx((distances[1] + distances[3]) / 2)
    assert distances[1] == pytest.approx(11.09, abs=0.01) and distances[5] is None
    assert (got["SOUTH"]["incidents"], got["SOUTH"]["average_distance_km"]) == (1, None)


def test_reporting_delays(spark, city):
    days = {r["dr_no"]: r for r in columns.reporting_delays(spark, city).collect()}
    assert 2 in days[1].asDict().values() and 214 in days[4].asDict().values()
    north = next(r for r in reporting.reporting_delay_by_area(spark, city).collect() if 1 in r.asDict().values())
    assert 6 in north.asDict().values()


def test_part_of_day_by_premise_joins_spellings(spark, city):
    got = [tuple(r) for r in part_of_day.part_of_day_by_premise(spark, city).collect()]
    assert sum("STREET" in r for r in got) == 2 and not any("Street " in r for r in got)
