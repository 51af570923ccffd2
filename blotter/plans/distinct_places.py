"""How many distinct places had incidents, per area and over any months.

Distinct counts of single months don't add up, as places recur. So each area's
month is stored as a small sketch (HyperLogLog) of its places. Sketches merge
into that of any longer time, without reading an incident again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import date_from_us_text
from blotter.operators.filters import filter_located
from blotter.plans import sql_checks as q
from blotter.sources.readers import read_parquet
from blotter.sources.writers import write_parquet
from blotter.tables import job_dir, load_incidents

# 2^14 registers: a standard error of 0.65%, so that 99.7% of all counts are off by less than 2%.
LOG_REGISTERS = 14


def place_sketches(incidents: DataFrame) -> DataFrame:
    """area, month (its first day) and the sketch of the places (lat, lon) of its incidents (with date_occ, a date)."""
    place = F.concat_ws(",", "lat", "lon")
    return filter_located(incidents).where("date_occ is not null").groupBy(
        "area", F.trunc("date_occ", "month").alias("month")).agg(
            F.hll_sketch_agg(place, LOG_REGISTERS).alias("places"))


def distinct_places(sketches: DataFrame, first: dt.date, last: dt.date, *by: str) -> DataFrame:
    """Estimated distinct places per value of `by`, over the months that start from `first` to `last`."""
    return sketches.where(F.col("month").between(first, last)).groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("places")).alias("places"))


def distinct_places_any_period(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2015, 1, 1),
                               last: dt.date = dt.date(2019, 12, 1)) -> DataFrame:
    """Each area's distinct incident places over the months from `first` to `last`, from stored monthly sketches."""
    path = f"{job_dir(spark, 'monthly_places', data_dir)}/sketches"
    write_parquet(place_sketches(load_incidents(spark, data_dir).select(
        "area", date_from_us_text("date_occ").alias("date_occ"), "lat", "lon")), path)
    return distinct_places(read_parquet(spark, path), first, last, "area")


# The exact counts, which the estimates come close to.
DISTINCT_PLACES_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT area, COUNT(DISTINCT (lat, lon)) AS places FROM incidents
WHERE {q.LOCATED} AND {q.us_date('date_occ')} BETWEEN DATE '2015-01-01' AND DATE '2019-12-31' GROUP BY area
"""
