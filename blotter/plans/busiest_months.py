"""The busiest months of each year.

Incidents are counted per (year, month) of occurrence, months are ranked
within their year by a dense rank of the count, and the months ranked at
most n are kept, so ties can return more than n months for a year.  The
count is a two-phase aggregate; the rank runs after a shuffle of at most
one row per (year, month), and the rank filter is planned as a group limit
below the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.aggregates import count_by
from blotter.operators.ranking import dense_rank_within, top_n_per_group
from blotter.plans.incidents import with_year_month
from blotter.plans.ingest import write_curated_incidents
from blotter.tables import load_incidents

def result_order():
    return [F.col("year").asc_nulls_first(), F.col("incidents").desc(), F.col("month").asc()]


def monthly_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per (year, month) of occurrence; unreadable dates form one
    group with null year and month."""
    ym = with_year_month(incidents.select("date_occ"))
    return count_by(ym, "year", "month")


def rank_months(counts: DataFrame) -> DataFrame:
    """Dense rank of each month's count within its year, largest first."""
    return dense_rank_within(counts, ["year"], "incidents")


def busiest_months_of(incidents: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n_per_group(monthly_counts(incidents), ["year"], "incidents", n)
    return ranked.select("year", "month", "incidents", "rank").orderBy(*result_order())


def busiest_months(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Months with the n highest incident counts of each year, from Parquet."""
    return busiest_months_of(load_incidents(spark, data_dir), n)


def busiest_months_of_curated(curated: DataFrame, n: int = 3,
                              years: list[int] | None = None) -> DataFrame:
    """Busiest months over the curated table, partitioned by occ_year.

    The dates there are already typed, so no date text is parsed, and a
    year restriction is a partition filter: the reader lists and opens only
    the folders of those years.  Without `years` every year is kept,
    including the null-year folder of unreadable dates.
    """
    rows = curated.select(F.col("occ_year").alias("year"), F.month("date_occ").alias("month"))
    if years is not None:
        rows = rows.where(F.col("year").isin([int(y) for y in years]))
    ranked = top_n_per_group(count_by(rows, "year", "month"), ["year"], "incidents", n)
    return ranked.select("year", "month", "incidents", "rank").orderBy(*result_order())


def busiest_months_from_curated(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Curate the extracts into the year-partitioned table, then answer the
    busiest months from that table."""
    return busiest_months_of_curated(write_curated_incidents(spark, data_dir, "curated_for_busiest_months"), n)


# The same question as one SQL statement over a view of the incidents.
BUSIEST_MONTHS_STATEMENT = """
SELECT year, month, incidents, rank
FROM (
  SELECT year, month, incidents,
         DENSE_RANK() OVER (PARTITION BY year ORDER BY incidents DESC) AS rank
  FROM (
    SELECT year(d) AS year, month(d) AS month, COUNT(*) AS incidents
    FROM (
      SELECT CASE WHEN date_occ RLIKE '{pattern}'
                  THEN try_to_date(date_occ, '{fmt}') END AS d
      FROM {view}
    ) dated
    GROUP BY year(d), month(d)
  ) counted
) ranked
WHERE rank <= {n}
ORDER BY year ASC NULLS FIRST, incidents DESC, month ASC
"""


def busiest_months_sql_of(incidents: DataFrame, n: int = 3,
                          view: str = "crime_data") -> DataFrame:
    """Register the incidents as `view` and answer with one SQL statement."""
    from blotter.functions.dates import US_DATE_TIME_FORMAT, US_DATE_TIME_PATTERN

    spark = incidents.sparkSession
    incidents.createOrReplaceTempView(view)
    return spark.sql(BUSIEST_MONTHS_STATEMENT.format(
        pattern=US_DATE_TIME_PATTERN, fmt=US_DATE_TIME_FORMAT, view=view, n=int(n)))


def busiest_months_sql(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Busiest months through SQL over the view `crime_data`."""
    return busiest_months_sql_of(load_incidents(spark, data_dir), n)


# Check of busiest_months in DuckDB over the raw extracts.
BUSIEST_MONTHS_SQL = """
WITH incidents AS (
  SELECT * FROM crime_extract_2010_2019 UNION ALL SELECT * FROM crime_extract_2020_on
), dated AS (
  SELECT CASE WHEN regexp_matches(date_occ, '^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)$')
              THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')::DATE END AS d
  FROM incidents
), counted AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         COUNT(*) AS incidents
  FROM dated GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY year ORDER BY incidents DESC) AS INTEGER) AS rank
  FROM counted
)
SELECT year, month, incidents, rank FROM ranked WHERE rank <= 3
ORDER BY year ASC NULLS FIRST, incidents DESC, month ASC
"""
