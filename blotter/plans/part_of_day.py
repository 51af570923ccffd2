"""Street incidents per part of the day.

The premise filter is an equality on a stored column, so it reaches the
Parquet reader; the hour and its label are native expressions in the same
codegen stage, and the count is a two-phase aggregate over at most five
groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import hour_from_hhmm, part_of_day
from blotter.operators.aggregates import count_by
from blotter.operators.filters import filter_equals
from blotter.schemas import INCIDENT_SCHEMA
from blotter.sources.readers import parse_csv_column, read_text_lines
from blotter.tables import load_incidents


def result_order():
    return [F.col("incidents").desc(), F.col("part_of_day").asc_nulls_first()]


def with_part_of_day(df: DataFrame, time_col: str = "time_occ") -> DataFrame:
    """Add part_of_day from an HHMM time; an invalid time gives null."""
    return df.withColumn("part_of_day", part_of_day(hour_from_hhmm(time_col)))


def part_of_day_counts(incidents: DataFrame, premise: str = "STREET") -> DataFrame:
    """Incidents at `premise` (exact text) per part of the day, busiest first."""
    street = filter_equals(incidents.select("premis_desc", "time_occ"), "premis_desc", premise)
    counts = count_by(with_part_of_day(street), "part_of_day")
    return counts.orderBy(*result_order())


def incidents_by_part_of_day(spark: SparkSession, data_dir: str,
                             premise: str = "STREET") -> DataFrame:
    return part_of_day_counts(load_incidents(spark, data_dir), premise)


def part_of_day_from_lines(spark: SparkSession, csv_dir: str,
                           premise: str = "STREET") -> DataFrame:
    """The same count from the raw text lines of a CSV folder of incidents:
    header lines are dropped and each line is split honouring quotes."""
    lines = read_text_lines(spark, csv_dir)
    return part_of_day_counts(parse_csv_column(lines, INCIDENT_SCHEMA), premise)


def normalized_premise(column: str = "premis_desc"):
    """Premise text in upper case without surrounding spaces, so that
    'Street' and 'STREET ' count as STREET; null stays null."""
    return F.upper(F.trim(F.col(column)))


def part_of_day_by_premise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per (normalised premise, part of the day) for every premise.

    Both keys are native expressions evaluated before a map-side combined
    count, so the shuffle carries one row per task and group; the result
    has at most five rows per premise.  A null premise or an invalid time
    forms its own group.
    """
    incidents = load_incidents(spark, data_dir).select("premis_desc", "time_occ")
    keyed = with_part_of_day(incidents).select(
        normalized_premise().alias("premise"), "part_of_day")
    return count_by(keyed, "premise", "part_of_day").orderBy(
        F.col("premise").asc_nulls_first(), *result_order())


# Check of incidents_by_part_of_day in DuckDB over the raw extracts.
INCIDENTS_BY_PART_OF_DAY_SQL = """
WITH incidents AS (
  SELECT * FROM crime_extract_2010_2019 UNION ALL SELECT * FROM crime_extract_2020_on
), timed AS (
  SELECT CASE WHEN time_occ BETWEEN 0 AND 2359 AND time_occ % 100 < 60
              THEN CAST(floor(time_occ / 100) AS INTEGER) END AS h
  FROM incidents WHERE premis_desc = 'STREET'
)
SELECT CASE WHEN h IS NULL THEN NULL
            WHEN h >= 5 AND h < 12 THEN 'Morning'
            WHEN h >= 12 AND h < 17 THEN 'Afternoon'
            WHEN h >= 17 AND h < 21 THEN 'Evening'
            ELSE 'Night' END AS part_of_day,
       COUNT(*) AS incidents
FROM timed GROUP BY 1 ORDER BY incidents DESC, part_of_day NULLS FIRST
"""


# Check of part_of_day_by_premise in DuckDB over the raw extracts.
PART_OF_DAY_BY_PREMISE_SQL = """
WITH incidents AS (
  SELECT * FROM crime_extract_2010_2019 UNION ALL SELECT * FROM crime_extract_2020_on
), timed AS (
  SELECT upper(trim(premis_desc)) AS premise,
         CASE WHEN time_occ BETWEEN 0 AND 2359 AND time_occ % 100 < 60
              THEN CAST(floor(time_occ / 100) AS INTEGER) END AS h
  FROM incidents
)
SELECT premise,
       CASE WHEN h IS NULL THEN NULL
            WHEN h >= 5 AND h < 12 THEN 'Morning'
            WHEN h >= 12 AND h < 17 THEN 'Afternoon'
            WHEN h >= 17 AND h < 21 THEN 'Evening'
            ELSE 'Night' END AS part_of_day,
       COUNT(*) AS incidents
FROM timed GROUP BY 1, 2
ORDER BY premise NULLS FIRST, incidents DESC, part_of_day NULLS FIRST
"""
