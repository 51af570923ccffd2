"""Jobs that add or convert columns of every incident or income row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import date_from_us_text
from blotter.functions.text import decode_descent, first_zip, money_to_number
from blotter.functions.times import hour_from_hhmm, part_of_day, time_from_hhmm, zero_pad
from blotter.plans import sql_checks as q
from blotter.plans.incidents import with_year_month
from blotter.tables import (
    EARLY_EXTRACT,
    RECENT_EXTRACT,
    load_geocodes,
    load_incidents,
    load_income,
    read_extract,
)


def dates_from_us_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported and occurred dates of each incident, read from US text."""
    return load_incidents(spark, data_dir).select(
        "dr_no", date_from_us_text("date_rptd").alias("reported_on"),
        date_from_us_text("date_occ").alias("occurred_on"))


DATES_FROM_US_TEXT_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT dr_no, {q.us_date('date_rptd')} AS reported_on, {q.us_date('date_occ')} AS occurred_on
FROM incidents
"""


def padded_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The HHMM time of each incident as four-character text."""
    return load_incidents(spark, data_dir).select("dr_no", zero_pad("time_occ").alias("time_text"))


PADDED_TIMES_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT dr_no, lpad(CAST(time_occ AS VARCHAR), 4, '0') AS time_text FROM incidents
"""


def times_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time of each incident as a timestamp on 1970-01-01."""
    return load_incidents(spark, data_dir).select(
        "dr_no", time_from_hhmm("time_occ").alias("time_of_day"))


TIMES_OF_DAY_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT dr_no, make_timestamp(1970, 1, 1, {q.hour_of('time_occ')}, {q.minute_of('time_occ')}, 0)
       AS time_of_day
FROM incidents
"""


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, minute and second of each incident's time of day."""
    ts = time_from_hhmm("time_occ")
    return load_incidents(spark, data_dir).select(
        "dr_no", F.hour(ts).alias("hour_occ"), F.minute(ts).alias("minute_occ"),
        F.second(ts).alias("second_occ"))


TIME_PARTS_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT dr_no, {q.hour_of('time_occ')} AS hour_occ, {q.minute_of('time_occ')} AS minute_occ,
       CASE WHEN {q.valid_time('time_occ')} THEN 0 END AS second_occ
FROM incidents
"""


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and month of each incident's occurrence date."""
    return with_year_month(load_incidents(spark, data_dir).select("dr_no", "date_occ")) \
        .select("dr_no", "year", "month")


DATE_PARTS_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT dr_no, CAST(year({q.us_date('date_occ')}) AS INTEGER) AS year,
       CAST(month({q.us_date('date_occ')}) AS INTEGER) AS month
FROM incidents
"""


def hours_from_hhmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour of each incident by integer division of its HHMM time."""
    return load_incidents(spark, data_dir).select("dr_no", hour_from_hhmm("time_occ").alias("hour"))


HOURS_FROM_HHMM_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT dr_no, {q.hour_of('time_occ')} AS hour FROM incidents
"""


def first_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each geocode row with the first ZIP of its raw ZIP text."""
    return load_geocodes(spark, data_dir).select("lat", "lon", "zipcode",
                                                 first_zip("zipcode").alias("zip"))


FIRST_ZIPS_SQL = f"""
SELECT lat, lon, zipcode, {q.first_zip('zipcode')} AS zip FROM reverse_geocodes
"""


def incomes_as_numbers(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    """Each income row with its money text read as a number."""
    return load_income(spark, data_dir, year).select(
        "zip_code", "community", money_to_number("estimated_median_income").alias("income"))


INCOMES_AS_NUMBERS_SQL = f"""
SELECT zip_code, community, {q.money('estimated_median_income')} AS income FROM zip_income_2015
"""


def parts_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident's part of the day from its HHMM time."""
    return load_incidents(spark, data_dir).select(
        "dr_no", part_of_day(hour_from_hhmm("time_occ")).alias("part_of_day"))


PARTS_OF_DAY_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT dr_no, {q.part_of_day(q.hour_of('time_occ'))} AS part_of_day FROM incidents
"""


def descent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident's descent code with its label; unknown codes kept."""
    return load_incidents(spark, data_dir).select(
        "dr_no", "vict_descent", decode_descent("vict_descent").alias("descent"))


DESCENT_LABELS_SQL = f"""
WITH {q.INCIDENTS_CTE}, labels(code, label) AS (
  VALUES ('A', 'Other Asian'), ('B', 'Black'), ('C', 'Chinese'), ('D', 'Cambodian'),
         ('F', 'Filipino'), ('G', 'Guamanian'), ('H', 'Hispanic/Latin/Mexican'),
         ('I', 'American Indian/Alaskan Native'), ('J', 'Japanese'), ('K', 'Korean'),
         ('L', 'Laotian'), ('O', 'Other'), ('P', 'Pacific Islander'), ('S', 'Samoan'),
         ('U', 'Hawaiian'), ('V', 'Vietnamese'), ('W', 'White'), ('X', 'Unknown'),
         ('Z', 'Asian Indian')
)
SELECT i.dr_no, i.vict_descent, coalesce(l.label, i.vict_descent) AS descent
FROM incidents i LEFT JOIN labels l ON l.code = i.vict_descent
"""


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident with its extract as a source tag and the days from
    occurrence to report."""
    tagged = [read_extract(spark, data_dir, name).select(
        "dr_no", "date_rptd", "date_occ", F.lit(tag).alias("source"))
        for name, tag in ((EARLY_EXTRACT, "2010_2019"), (RECENT_EXTRACT, "2020_on"))]
    rows = tagged[0].union(tagged[1])
    return rows.select("dr_no", "source", F.date_diff(date_from_us_text("date_rptd"),
                                                      date_from_us_text("date_occ"))
                       .alias("reporting_delay_days"))


REPORTING_DELAYS_SQL = f"""
WITH tagged AS (
  SELECT dr_no, date_rptd, date_occ, '2010_2019' AS source FROM crime_extract_2010_2019
  UNION ALL
  SELECT dr_no, date_rptd, date_occ, '2020_on' AS source FROM crime_extract_2020_on
)
SELECT dr_no, source,
       CAST({q.us_date('date_rptd')} - {q.us_date('date_occ')} AS INTEGER) AS reporting_delay_days
FROM tagged
"""
