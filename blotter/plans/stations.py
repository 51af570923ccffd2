"""Incidents and their responsible police station: the station join, the
geodesic distance to it, and the firearm-distance report per division.

The station table has one row per precinct, so the station join is a
broadcast after its size is checked.  The distance is the one Python step
in the library; the report computes it once per distinct incident
location and station instead of once per incident, since many incidents
share a block location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import date_from_us_text
from blotter.functions.geodesic import geodesic_km
from blotter.operators.filters import filter_between, filter_null_island
from blotter.operators.joins import join_with_strategy
from blotter.plans import sql_checks as q
from blotter.schemas import INCIDENT_SCHEMA, STATION_SCHEMA
from blotter.sources.readers import parse_csv_column, read_text_lines
from blotter.tables import load_incidents, load_stations

# Weapon codes of firearms.
FIREARM_CODES = (100, 199)


def result_order():
    return [F.col("incidents").desc(), F.col("division").asc_nulls_first()]


JOIN_METHODS = ("broadcast", "repartition")


def canonical_stations(stations: DataFrame) -> DataFrame:
    """Station columns under canonical names; x is the longitude, y the latitude."""
    return stations.select(
        F.col("x").alias("lon"), F.col("y").alias("lat"), "fid", "division",
        F.col("location").alias("address"), F.col("prec").alias("precinct"))


def attach_station(incidents: DataFrame, stations: DataFrame, strategy: str = "none",
                   copied_rows_at_most: int | None = None) -> DataFrame:
    """Each incident with its responsible station (area = prec), inner join.

    The station columns are renamed so that they cannot clash with the
    incident's: division, station_lat (y) and station_lon (x).
    """
    side = stations.select("prec", "division", F.col("y").alias("station_lat"),
                           F.col("x").alias("station_lon"))
    joined = join_with_strategy(incidents, side, incidents["area"] == side["prec"],
                                strategy, copied_rows_at_most=copied_rows_at_most)
    return joined.drop("prec")


def placeholder_free_distance(lat: str, lon: str, to_lat: str, to_lon: str):
    """Geodesic km, null when the incident's lat or lon is null or 0."""
    located = F.col(lat).isNotNull() & F.col(lon).isNotNull() \
        & (F.col(lat) != 0) & (F.col(lon) != 0)
    return F.when(located, geodesic_km(lat, lon, to_lat, to_lon))


def incidents_with_station_distance(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """dr_no, area, division and distance_km to the responsible station."""
    joined = attach_station(incidents.select("dr_no", "area", "lat", "lon"), stations)
    return joined.select("dr_no", "area", "division",
                         placeholder_free_distance("lat", "lon", "station_lat", "station_lon")
                         .alias("distance_km"))


def enrich_incidents_with_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents_with_station_distance(load_incidents(spark, data_dir),
                                           load_stations(spark, data_dir))


def station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """dr_no, division and distance_km for each incident with a station."""
    return enrich_incidents_with_station(spark, data_dir).select("dr_no", "division", "distance_km")


def firearm_locations(incidents: DataFrame, **keys: Column) -> DataFrame:
    """Firearm incidents with a real location, counted per (area, lat, lon)
    and per any further named key expressions.

    The code range and the coordinate tests reach the Parquet reader; the
    count is combined on the map side, so a hot location costs one row per
    task in the shuffle.
    """
    firearms = filter_between(incidents, "weapon_used_cd", *FIREARM_CODES)
    located = filter_null_island(firearms)
    return located.groupBy("area", "lat", "lon", *[e.alias(k) for k, e in keys.items()]).agg(
        F.count(F.lit(1)).alias("n"))


def distance_report(located: DataFrame, *keys: str) -> DataFrame:
    """Per division (and `keys`): the incident-weighted mean distance and
    the count.  Incidents without a distance count, but not in the mean."""
    per_location = located.select(
        "division", *keys, "n",
        geodesic_km("lat", "lon", "station_lat", "station_lon").alias("km"))
    return per_location.groupBy("division", *keys).agg(
        (F.sum(F.col("km") * F.col("n")) / F.sum(F.when(F.col("km").isNotNull(), F.col("n")))).alias("average_distance_km"),
        F.sum("n").alias("incidents"),
    )


def firearm_distance_of(incidents: DataFrame, stations: DataFrame,
                        strategy: str = "none") -> DataFrame:
    located = attach_station(firearm_locations(incidents), stations, strategy)
    return distance_report(located).orderBy(*result_order())


def firearm_distance_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firearm incidents per division and their mean km from its station."""
    return firearm_distance_of(load_incidents(spark, data_dir), load_stations(spark, data_dir))


def firearm_distance_by_division_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firearm report per division and calendar year of occurrence, to
    follow the mean distance over time.

    The year joins the location in the map-side count, so the distance is
    still computed once per distinct (area, location, year) rather than per
    incident.  An unreadable occurrence date gives a null year.
    """
    incidents = load_incidents(spark, data_dir)
    counted = firearm_locations(incidents, year=F.year(date_from_us_text("date_occ")))
    located = attach_station(counted, load_stations(spark, data_dir))
    return distance_report(located, "year").orderBy(
        F.col("division").asc_nulls_first(), F.col("year").asc_nulls_first())


def firearm_distance_from_lines(spark: SparkSession, incidents_csv: str, stations_csv: str,
                                join_method: str) -> DataFrame:
    """The firearm report from raw CSV text lines with a chosen join method.

    'broadcast' copies the station table to every task; 'repartition'
    partitions both sides by area and pairs rows per partition.
    """
    if join_method not in JOIN_METHODS:
        raise ValueError(f"unknown join method {join_method!r}; expected one of {JOIN_METHODS}")
    incidents = parse_csv_column(read_text_lines(spark, incidents_csv), INCIDENT_SCHEMA)
    stations = parse_csv_column(read_text_lines(spark, stations_csv), STATION_SCHEMA)
    joined = attach_station(firearm_locations(incidents), stations,
                            "broadcast" if join_method == "broadcast" else "merge")
    return distance_report(joined).orderBy(*result_order()) \
        .select(F.lit(join_method).alias("join_method"), "*")


def firearm_distance_by_join_method(spark: SparkSession, incidents_csv: str,
                                    stations_csv: str,
                                    methods: tuple[str, ...] = JOIN_METHODS) -> DataFrame:
    """The firearm report from CSV text lines under each join method, as one
    table keyed by join_method."""
    parts = [firearm_distance_from_lines(spark, incidents_csv, stations_csv, m) for m in methods]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


_STATION_PAIRS = f"""
WITH {q.INCIDENTS_CTE},
pairs AS (
  SELECT i.dr_no, i.area, s.division, i.weapon_used_cd, i.date_occ, i.lat AS lat1, i.lon AS lon1,
         s.y AS lat2, s.x AS lon2
  FROM incidents i JOIN police_stations s ON i.area = s.prec
),
{q.vincenty_ctes('pairs')}
"""

# Checks in DuckDB: the station distance of each incident, and the report.
INCIDENTS_WITH_STATION_DISTANCE_SQL = _STATION_PAIRS + """
SELECT dr_no, area, division,
       CASE WHEN lat1 IS NULL OR lon1 IS NULL OR lat1 = 0 OR lon1 = 0 THEN NULL ELSE km END
       AS distance_km
FROM measured
"""

STATION_DISTANCES_SQL = _STATION_PAIRS + """
SELECT dr_no, division,
       CASE WHEN lat1 IS NULL OR lon1 IS NULL OR lat1 = 0 OR lon1 = 0 THEN NULL ELSE km END
       AS distance_km
FROM measured
"""

FIREARM_DISTANCE_BY_DIVISION_SQL = _STATION_PAIRS + """
SELECT division, avg(km) AS average_distance_km, COUNT(*) AS incidents
FROM measured
WHERE weapon_used_cd BETWEEN 100 AND 199 AND lat1 IS NOT NULL AND lon1 IS NOT NULL
  AND lat1 <> 0 AND lon1 <> 0
GROUP BY division ORDER BY incidents DESC, division
"""

FIREARM_DISTANCE_BY_DIVISION_AND_YEAR_SQL = _STATION_PAIRS + f"""
SELECT division, year({q.us_date('date_occ')}) AS year, avg(km) AS average_distance_km,
       COUNT(*) AS incidents
FROM measured
WHERE weapon_used_cd BETWEEN 100 AND 199 AND lat1 IS NOT NULL AND lon1 IS NOT NULL
  AND lat1 <> 0 AND lon1 <> 0
GROUP BY 1, 2 ORDER BY division NULLS FIRST, year NULLS FIRST
"""
