"""Burglaries that follow others close by, the pattern by which patrols are planned.

Burglaries are counted per location and day first. A location then meets only
those in the cells and fortnights around it, so the join grows with the
burglaries near each other, not with all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import date_from_us_text
from blotter.functions.geodesic import geodesic_km
from blotter.operators.filters import filter_located
from blotter.operators.nearby import cell, cells_around
from blotter.plans import sql_checks as q
from blotter.plans.ingest import current_reports

# Burglary and attempted burglary.
BURGLARY_CODES = (310, 320)
NEAR_KM, NEAR_DAYS = 0.2, 14


def near_repeats(events: DataFrame, km: float = NEAR_KM, days: int = NEAR_DAYS) -> DataFrame:
    """Each event with the number of earlier ones within `km` and `days`, and the days since the latest.

    Events have dr_no, date_occ (a date), lat and lon. Those of one day don't
    count for each other.
    """
    spot = ["lat", "lon", "date_occ"]
    period = F.floor(F.unix_date("date_occ") / days)
    counted = events.groupBy(*spot).agg(F.count(F.lit(1)).alias("n"))
    before = counted.select(cell("lat", "lon", km).alias("cell"), period.alias("period"),
                            F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"),
                            F.col("date_occ").alias("near_date"), "n")
    around = (counted.select(*spot, F.explode(F.array(period - 1, period)).alias("period"))
              .withColumn("cell", F.explode(cells_around("lat", "lon", km))))
    near = (around.join(before, ["cell", "period"])
            .where(F.date_diff("date_occ", "near_date").between(1, days))
            .where(geodesic_km("lat", "lon", "near_lat", "near_lon") <= km)
            .groupBy(*spot).agg(F.sum("n").alias("earlier"), F.max("near_date").alias("latest")))
    return events.join(near, spot, "left").select(
        "dr_no", "date_occ", F.coalesce("earlier", F.lit(0)).alias("earlier"),
        F.date_diff("date_occ", "latest").alias("days_since"))


def near_repeat_burglaries(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = current_reports(spark, data_dir, "crm_cd", "date_occ", "lat", "lon")
    burglaries = filter_located(reports.where(F.col("crm_cd").isin(*BURGLARY_CODES))).select(
        "dr_no", date_from_us_text("date_occ").alias("date_occ"), "lat", "lon")
    return near_repeats(burglaries.where("date_occ is not null"))


NEAR_REPEAT_BURGLARIES_SQL = f"""
WITH {q.REPORTS_CTE},
burglaries AS (
  SELECT dr_no, {q.us_date('date_occ')} AS day, lat, lon FROM reports
  WHERE crm_cd IN (310, 320) AND {q.LOCATED} AND {q.us_date('date_occ')} IS NOT NULL),
pairs AS (
  SELECT a.dr_no, a.day - b.day AS days, a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2
  FROM burglaries a JOIN burglaries b ON b.day BETWEEN a.day - 14 AND a.day - 1 AND abs(a.lat - b.lat) < 0.01),
{q.vincenty_ctes('pairs')},
near AS (SELECT dr_no, COUNT(*) AS earlier, min(days) AS days_since FROM measured WHERE km <= 0.2 GROUP BY dr_no)
SELECT b.dr_no, b.day AS date_occ, coalesce(n.earlier, 0) AS earlier, CAST(n.days_since AS INTEGER) AS days_since
FROM burglaries b LEFT JOIN near n ON b.dr_no = n.dr_no
"""
