"""Dense clusters of firearm incidents, to see streets and blocks that need attention together.

Density clustering (DBSCAN) over the whole city at once. Incidents are counted
per place first, and a place meets only those in the cells around it, so the
pairs grow with the distinct places near each other, not with the incidents. No
cluster ends at a cell's border: core places are linked across cells, and their
connected components are the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import date_from_us_text
from blotter.functions.geodesic import geodesic_km
from blotter.operators.components import connected_components
from blotter.operators.filters import filter_located
from blotter.operators.nearby import cell, cells_around, closest
from blotter.plans import sql_checks as q
from blotter.plans.ingest import current_reports
from blotter.tables import shared_dir

NEAR_KM, LEAST_NEIGHBOURS = 0.2, 5


def density_clusters(incidents: DataFrame, km: float = NEAR_KM, least: int = LEAST_NEIGHBOURS) -> DataFrame:
    """dr_no, year, is_core and cluster of every incident (dr_no, year, lat, lon; dr_no unique).

    Neighbours are incidents of one year at most `km` apart. One with at least
    `least` of them, itself included, is core. Core neighbours share a cluster,
    named by its lowest core dr_no. Others join the cluster of their nearest
    core neighbour, the lowest one among equally near, or have a null cluster.
    """
    shared_dir(incidents.sparkSession)
    place = ["year", "lat", "lon"]
    places = incidents.groupBy(*place).agg(F.min("dr_no").alias("place"), F.count(F.lit(1)).alias("n"))
    there = places.select("year", cell("lat", "lon", km).alias("cell"), F.col("lat").alias("near_lat"),
                          F.col("lon").alias("near_lon"), F.col("place").alias("near"), "n")
    near = (places.select("place", *place, F.explode(cells_around("lat", "lon", km)).alias("cell"))
            .join(there, ["year", "cell"])
            .withColumn("km", geodesic_km("lat", "lon", "near_lat", "near_lon")).where(F.col("km") <= km)
            .select("place", "near", "n", "km").checkpoint())

    core = near.groupBy("place").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("place")
    # Whatever a core place is near to, seen from the other side.
    to_core = near.select("place", "near", "km").join(core.select(F.col("place").alias("near")), "near")
    linked = connected_components(to_core.join(core, "place").select(F.col("place").alias("a"), F.col("near").alias("b")))
    core = core.join(linked.withColumnRenamed("id", "place"), "place", "left").select(
        "place", F.coalesce("component", "place").alias("cluster"))
    edge = closest(to_core.join(core, "place", "left_anti").join(core.withColumnRenamed("place", "near"), "near"),
                   ["place"], "cluster")
    found = core.withColumn("is_core", F.lit(True)).union(edge.select("place", "cluster", F.lit(False)))
    return (incidents.join(places.select(*place, "place").join(found, "place"), place, "left")
            .select("dr_no", "year", F.coalesce("is_core", F.lit(False)).alias("is_core"), "cluster"))


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of each year's firearm incidents, by each report's current version."""
    reports = current_reports(spark, data_dir, "weapon_used_cd", "date_occ", "lat", "lon")
    firearm = filter_located(reports.where(F.col("weapon_used_cd").between(100, 199))).select(
        "dr_no", F.year(date_from_us_text("date_occ")).alias("year"), "lat", "lon")
    return density_clusters(firearm.where("year is not null"))


INCIDENT_CLUSTERS_SQL = f"""
WITH RECURSIVE {q.REPORTS_CTE},
kept AS (
  SELECT dr_no, CAST(year({q.us_date('date_occ')}) AS INTEGER) AS year, lat, lon FROM reports
  WHERE weapon_used_cd BETWEEN 100 AND 199 AND {q.LOCATED} AND {q.us_date('date_occ')} IS NOT NULL),
pairs AS (
  SELECT a.dr_no, b.dr_no AS near, a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2
  FROM kept a JOIN kept b ON a.year = b.year AND abs(a.lat - b.lat) < 0.01),
{q.vincenty_ctes('pairs')},
close_by AS MATERIALIZED (SELECT dr_no, near, km FROM measured WHERE km <= 0.2),
core AS MATERIALIZED (SELECT dr_no FROM close_by GROUP BY dr_no HAVING COUNT(*) >= 5),
links AS MATERIALIZED (SELECT dr_no, near FROM close_by WHERE dr_no IN (FROM core) AND near IN (FROM core)),
reached AS (
  SELECT dr_no, dr_no AS other FROM core
  UNION SELECT r.dr_no, l.near FROM reached r JOIN links l ON r.other = l.dr_no),
clusters AS MATERIALIZED (SELECT dr_no, min(other) AS cluster FROM reached GROUP BY dr_no),
edges AS (
  SELECT c.dr_no, k.cluster, km, min(km) OVER (PARTITION BY c.dr_no) AS least
  FROM close_by c JOIN clusters k ON c.near = k.dr_no WHERE c.dr_no NOT IN (FROM core)),
joined AS (SELECT dr_no, min(cluster) AS cluster FROM edges WHERE km <= least + 1e-6 GROUP BY dr_no)
SELECT k.dr_no, k.year, c.dr_no IS NOT NULL AS is_core, coalesce(c.cluster, j.cluster) AS cluster
FROM kept k LEFT JOIN clusters c ON k.dr_no = c.dr_no LEFT JOIN joined j ON k.dr_no = j.dr_no
"""
