"""Incidents joined to the reverse-geocoding list and to the stations,
under each physical join strategy.

The coordinate join matches lat and lon exactly as doubles; a coordinate
listed twice gives two rows.  The strategy only changes the plan: the
geocode list is broadcast (after a size check), sort-merged, shuffle-hashed
or co-partitioned with the incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import first_zip
from blotter.operators.joins import join_repartitioned, join_with_strategy
from blotter.plans import sql_checks as q
from blotter.plans.stations import attach_station
from blotter.schemas import INCIDENT_COLUMNS
from blotter.tables import load_geocodes, load_incidents, load_stations

COORDINATES = ["lat", "lon"]


# Geocode and station rows that a join by name may copy to every task.
COPIED_GEOCODES, COPIED_STATIONS = 5_000_000, 1_000


def attach_zipcode(incidents: DataFrame, geocodes: DataFrame, strategy: str = "none") -> DataFrame:
    """Incidents with the raw zipcode of every geocode row at their coordinates."""
    return join_with_strategy(incidents, geocodes.select("lat", "lon", "zipcode"),
                              COORDINATES, strategy, copied_rows_at_most=COPIED_GEOCODES)


def incidents_with_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 28 incident columns plus the raw zipcode of the matching location."""
    joined = attach_zipcode(load_incidents(spark, data_dir), load_geocodes(spark, data_dir))
    return joined.select(*INCIDENT_COLUMNS, "zipcode")


INCIDENTS_WITH_ZIPCODE_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT i.*, g.zipcode FROM incidents i JOIN reverse_geocodes g ON i.lat = g.lat AND i.lon = g.lon
"""


def enrich_incidents_with_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key incident columns with the raw zipcode and its first ZIP as an integer."""
    incidents = load_incidents(spark, data_dir).select("dr_no", "area", "date_occ", "lat", "lon")
    joined = attach_zipcode(incidents, load_geocodes(spark, data_dir))
    return joined.select("dr_no", "area", "date_occ", "lat", "lon", "zipcode",
                         first_zip("zipcode").alias("zip"))


ENRICH_INCIDENTS_WITH_ZIP_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT i.dr_no, i.area, i.date_occ, i.lat, i.lon, g.zipcode, {q.first_zip('g.zipcode')} AS zip
FROM incidents i JOIN reverse_geocodes g ON i.lat = g.lat AND i.lon = g.lon
"""


def zipcode_join(spark: SparkSession, data_dir: str, strategy: str) -> DataFrame:
    """dr_no, lat, lon and zipcode of every matching pair, joined with `strategy`."""
    incidents = load_incidents(spark, data_dir).select("dr_no", "lat", "lon")
    return attach_zipcode(incidents, load_geocodes(spark, data_dir), strategy) \
        .select("dr_no", "lat", "lon", "zipcode")


def zipcode_join_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    return zipcode_join(spark, data_dir, "broadcast")


def zipcode_join_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return zipcode_join(spark, data_dir, "merge")


def zipcode_join_shuffle_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    return zipcode_join(spark, data_dir, "shuffle_hash")


def zipcode_join_repartitioned(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """The coordinate join with both sides partitioned by (lat, lon) first, into
    `partitions` parts if given, and rows paired per partition."""
    incidents = load_incidents(spark, data_dir).select("dr_no", "lat", "lon")
    geocodes = load_geocodes(spark, data_dir).select("lat", "lon", "zipcode")
    return join_repartitioned(incidents, geocodes, COORDINATES, partitions).select("dr_no", "lat", "lon", "zipcode")


ZIPCODE_JOIN_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT i.dr_no, i.lat, i.lon, g.zipcode
FROM incidents i JOIN reverse_geocodes g ON i.lat = g.lat AND i.lon = g.lon
"""


def incidents_with_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """dr_no and area with the responsible station's division, x and y."""
    joined = attach_station(load_incidents(spark, data_dir).select("dr_no", "area"),
                            load_stations(spark, data_dir))
    return joined.select("dr_no", "area", "division", F.col("station_lon").alias("x"),
                         F.col("station_lat").alias("y"))


INCIDENTS_WITH_STATION_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT i.dr_no, i.area, s.division, s.x, s.y FROM incidents i JOIN police_stations s ON i.area = s.prec
"""


def station_join_nested_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station join with every pair of rows tested; a station table that is
    not tiny is an error."""
    joined = attach_station(load_incidents(spark, data_dir).select("dr_no", "area"),
                            load_stations(spark, data_dir), "shuffle_replicate_nl", COPIED_STATIONS)
    return joined.select("dr_no", "area", "division")


STATION_JOIN_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT i.dr_no, i.area, s.division FROM incidents i JOIN police_stations s ON i.area = s.prec
"""
