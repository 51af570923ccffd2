"""Household income beside the incidents of every ZIP in each census year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import date_from_us_text
from blotter.functions.text import first_zip, money_to_number
from blotter.operators.filters import year_text_hint
from blotter.plans import sql_checks as q
from blotter.plans.stations import FIREARM_CODES
from blotter.schemas import INCOME_YEARS
from blotter.tables import load_geocodes, load_incidents, load_income_years, union_all


def incidents_by_zip(incidents: DataFrame, geocodes: DataFrame, years: tuple[int, ...]) -> DataFrame:
    """year, zip, incidents and firearm_incidents, with one join row per location and year.

    Coordinates that the geocoding list has twice count twice.
    """
    per_location = (
        incidents.where(year_text_hint(years))
        .select("lat", "lon", "weapon_used_cd", F.year(date_from_us_text("date_occ")).alias("year"))
        .where(F.col("year").isin(*years))
        .groupBy("year", "lat", "lon").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("weapon_used_cd").between(*FIREARM_CODES)).alias("firearms")))
    zips = geocodes.select("lat", "lon", first_zip("zipcode").alias("zip")).where("zip is not null")
    return per_location.join(zips, ["lat", "lon"]).groupBy("year", "zip").agg(
        F.sum("n").alias("incidents"), F.sum("firearms").alias("firearm_incidents"))


def crime_and_income_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ZIP of each year's income list with its largest readable income and its incidents."""
    income = union_all([
        df.select(F.lit(year).alias("year"), F.col("zip_code").alias("zip"),
                  money_to_number("estimated_median_income").alias("income"))
        for year, df in load_income_years(spark, data_dir)
    ]).groupBy("year", "zip").agg(F.max("income").alias("income"))
    counted = incidents_by_zip(load_incidents(spark, data_dir), load_geocodes(spark, data_dir), INCOME_YEARS)
    return income.join(counted, ["year", "zip"], "left").fillna(0, ["incidents", "firearm_incidents"])


CRIME_AND_INCOME_BY_ZIP_SQL = f"""
WITH {q.INCIDENTS_CTE},
lists AS (
  SELECT 2015 AS year, * FROM zip_income_2015 UNION ALL SELECT 2017, * FROM zip_income_2017
  UNION ALL SELECT 2019, * FROM zip_income_2019 UNION ALL SELECT 2021, * FROM zip_income_2021),
income AS (
  SELECT year, zip_code AS zip, max(CASE WHEN regexp_matches(estimated_median_income, '[0-9]')
         THEN {q.money('estimated_median_income')} END) AS income
  FROM lists GROUP BY ALL),
placed AS (
  SELECT year({q.us_date('date_occ')}) AS year, {q.first_zip('g.zipcode')} AS zip, weapon_used_cd
  FROM incidents i JOIN reverse_geocodes g ON i.lat = g.lat AND i.lon = g.lon)
SELECT i.year, i.zip, i.income, COUNT(p.zip) AS incidents,
       COUNT(p.zip) FILTER (WHERE p.weapon_used_cd BETWEEN 100 AND 199) AS firearm_incidents
FROM income i LEFT JOIN placed p ON i.year = p.year AND i.zip = p.zip
GROUP BY ALL
"""
