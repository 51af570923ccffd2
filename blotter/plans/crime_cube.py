"""Incidents counted at every level of detail, as the base of dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import date_from_us_text
from blotter.functions.times import hour_from_hhmm, part_of_day
from blotter.plans import sql_checks as q
from blotter.tables import load_incidents

DIMENSIONS = ["year", "area", "premise", "part_of_day"]


def cube_counts(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """Row counts per combination of values for every subset of the dimensions.

    `level` names the subset, '' for the grand total; dimensions outside it are
    null. A null value within it is a group of its own. Rows are counted at the
    finest level first, so only groups are repeated for each level, not rows.
    """
    finest = rows.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("incidents"))
    names = [F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions]
    return finest.cube(*dimensions).agg(
        F.concat_ws(",", *names).alias("level"), F.sum("incidents").alias("incidents")).select(
        "level", *dimensions, "incidents")


def crime_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents by year, area, premise and part of the day at every level."""
    return cube_counts(load_incidents(spark, data_dir).select(
        F.year(date_from_us_text("date_occ")).alias("year"), "area", F.col("premis_desc").alias("premise"),
        part_of_day(hour_from_hhmm("time_occ")).alias("part_of_day")), DIMENSIONS)


CRIME_CUBE_SQL = f"""
WITH {q.INCIDENTS_CTE},
counted AS (
  SELECT CAST(year({q.us_date('date_occ')}) AS INTEGER) AS year, area, premis_desc AS premise,
         {q.part_of_day(q.hour_of('time_occ'))} AS part_of_day FROM incidents)
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(area) = 0 THEN 'area' END,
                 CASE WHEN grouping(premise) = 0 THEN 'premise' END,
                 CASE WHEN grouping(part_of_day) = 0 THEN 'part_of_day' END) AS level,
       year, area, premise, part_of_day, COUNT(*) AS incidents
FROM counted GROUP BY CUBE (year, area, premise, part_of_day)
"""
