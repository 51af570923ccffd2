"""Map cells with significantly many or few incidents around them.

The city is cut into cells of a hundredth of a degree. The Getis-Ord Gi*
statistic compares the incidents of a cell and its eight neighbours with what
nine average cells of that year would have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import date_from_us_text
from blotter.operators.filters import filter_located
from blotter.plans import sql_checks as q
from blotter.tables import load_incidents

CELL = ["cell_lat", "cell_lon"]


def map_cell(degrees: str) -> Column:
    """Hundredths of a degree, rounded down; decimals keep 34.05 in cell 3405."""
    return F.floor(F.col(degrees).cast("decimal(9,4)") * 100).cast("int")


def incidents_per_cell(incidents: DataFrame) -> DataFrame:
    """year, cell and incidents of every cell with a dated incident."""
    return (filter_located(incidents)
            .select(F.year(date_from_us_text("date_occ")).alias("year"),
                    map_cell("lat").alias("cell_lat"), map_cell("lon").alias("cell_lon"))
            .where("year is not null")
            .groupBy("year", *CELL).agg(F.count(F.lit(1)).alias("incidents")))


def hotspots(cells: DataFrame) -> DataFrame:
    """Add z_score; null for a year of one cell, or whose cells are all alike or all neighbours.

    Every cell hands its count to its neighbours, so that one aggregation adds
    up all surroundings.
    """
    steps = F.array(*[F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon"))
                      for a in (-1, 0, 1) for b in (-1, 0, 1)])
    own = F.when((F.col("step.lat") == 0) & (F.col("step.lon") == 0), F.col("incidents"))
    around = (cells.withColumn("step", F.explode(steps))
              .groupBy("year", (F.col("cell_lat") + F.col("step.lat")).alias("cell_lat"),
                       (F.col("cell_lon") + F.col("step.lon")).alias("cell_lon"))
              .agg(F.max(own).alias("incidents"), F.sum("incidents").alias("t"), F.count(F.lit(1)).alias("k"))
              .where("incidents is not null"))
    years = cells.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("incidents").alias("m"), F.stddev_pop("incidents").alias("s"))
    n, k = F.col("n"), F.col("k")
    divisor = F.col("s") * F.sqrt(F.try_divide(n * k - k * k, n - 1))
    return around.join(years, "year").select(
        "year", *CELL, "incidents",
        F.round(F.try_divide(F.col("t") - F.col("m") * k, divisor), 6).alias("z_score"))


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots(incidents_per_cell(load_incidents(spark, data_dir)))


INCIDENT_HOTSPOTS_SQL = f"""
WITH {q.INCIDENTS_CTE},
cells AS (
  SELECT CAST(year({q.us_date('date_occ')}) AS INTEGER) AS year,
         CAST(floor(CAST(lat AS DECIMAL(9,4)) * 100) AS INTEGER) AS cell_lat,
         CAST(floor(CAST(lon AS DECIMAL(9,4)) * 100) AS INTEGER) AS cell_lon, COUNT(*) AS incidents
  FROM incidents WHERE {q.LOCATED} AND {q.us_date('date_occ')} IS NOT NULL GROUP BY ALL),
years AS (SELECT year, COUNT(*) AS n, avg(incidents) AS m, stddev_pop(incidents) AS s FROM cells GROUP BY year),
around AS (
  SELECT a.year, a.cell_lat, a.cell_lon, a.incidents, COUNT(*) AS k, SUM(b.incidents) AS t
  FROM cells a JOIN cells b ON a.year = b.year AND b.cell_lat BETWEEN a.cell_lat - 1 AND a.cell_lat + 1
       AND b.cell_lon BETWEEN a.cell_lon - 1 AND a.cell_lon + 1
  GROUP BY ALL)
SELECT year, cell_lat, cell_lon, incidents,
       CASE WHEN n > 1 AND n > k AND s > 0
            THEN round((t - m * k) / (s * sqrt((n * k - k * k) / (n - 1))), 6) END AS z_score
FROM around JOIN years USING (year)
"""
