"""Where one more police station would bring incidents nearest to a station.

Every map cell with incidents is a possible site. A new station changes only
the incidents that are closer to it than to any existing station, so each
location is compared with the sites within its present distance and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geodesic import geodesic_km
from blotter.operators.filters import filter_located
from blotter.operators.nearby import TIE_KM, pairs_within
from blotter.plans import sql_checks as q
from blotter.plans.hotspots import CELL, map_cell
from blotter.plans.nearest import STRETCH, nearest_stations, sphere_km
from blotter.tables import load_incidents, load_stations

#: More than the distance of any two places on Earth: what a location without a station has to go.
FARTHEST_KM = 20_100.0


def station_sites(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per possible site: incidents that it would be nearest to, and the mean km to the nearest station then.

    Incidents are counted per location first, so the work grows with the number
    of distinct locations. The mean is over all incidents with a real place; repeated rows
    count each time. Without any station, a site serves all incidents.
    """
    spot = ["lat", "lon"]
    located = filter_located(incidents).groupBy(*spot).agg(F.count(F.lit(1)).alias("n"))
    served = located.join(nearest_stations(located, spot, stations), spot, "left").select(
        *spot, "n", F.coalesce("nearest_km", F.lit(FARTHEST_KM)).alias("reach_km"))
    sites = located.select(map_cell("lat").alias("cell_lat"), map_cell("lon").alias("cell_lon")).distinct().select(
        *CELL, (F.col("cell_lat") / 100).alias("to_lat"), (F.col("cell_lon") / 100).alias("to_lon"))

    closer = (pairs_within(served, sites)
              .where(sphere_km("lat", "lon", F.col("to_lat"), F.col("to_lon")) <= F.col("reach_km") * STRETCH)
              .withColumn("km", geodesic_km("lat", "lon", "to_lat", "to_lon")).where("km < reach_km"))
    gains = closer.groupBy(*CELL).agg(
        F.sum(F.when(F.col("km") < F.col("reach_km") - TIE_KM, F.col("n"))).alias("incidents"),
        F.sum(F.col("n") * (F.col("reach_km") - F.col("km"))).alias("saved_km"))
    now = served.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("reach_km")).alias("km"))  # a single row
    return (sites.join(gains, CELL, "left").crossJoin(now)
            .select(*CELL, F.coalesce("incidents", F.lit(0)).alias("incidents"),
                    ((F.col("km") - F.coalesce("saved_km", F.lit(0.0))) / F.col("n")).alias("average_distance_km"))
            .orderBy("average_distance_km", *CELL))


def new_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_sites(load_incidents(spark, data_dir), load_stations(spark, data_dir))


NEW_STATION_SITES_SQL = f"""
WITH {q.INCIDENTS_CTE},
located AS (SELECT lat, lon, COUNT(*) AS n FROM incidents WHERE {q.LOCATED} GROUP BY ALL),
sites AS (
  SELECT DISTINCT CAST(floor(CAST(lat AS DECIMAL(9,4)) * 100) AS INTEGER) AS cell_lat,
         CAST(floor(CAST(lon AS DECIMAL(9,4)) * 100) AS INTEGER) AS cell_lon
  FROM located),
pairs AS (
  SELECT l.*, NULL::INTEGER AS cell_lat, NULL::INTEGER AS cell_lon, l.lat AS lat1, l.lon AS lon1, s.y AS lat2, s.x AS lon2
  FROM located l CROSS JOIN police_stations s
  UNION ALL
  SELECT l.*, s.cell_lat, s.cell_lon, l.lat, l.lon, s.cell_lat / 100.0::DOUBLE, s.cell_lon / 100.0::DOUBLE
  FROM located l CROSS JOIN sites s),
{q.vincenty_ctes('pairs', 6)},
present AS (SELECT lat, lon, min(km) AS least FROM measured WHERE cell_lat IS NULL GROUP BY ALL)
SELECT cell_lat, cell_lon, CAST(coalesce(sum(n) FILTER (WHERE km < least - 1e-6), 0) AS BIGINT) AS incidents,
       sum(n * least(km, present.least)) / sum(n) AS average_distance_km
FROM measured JOIN present USING (lat, lon) WHERE cell_lat IS NOT NULL
GROUP BY cell_lat, cell_lon ORDER BY average_distance_km, cell_lat, cell_lon
"""
