"""Jobs built from one relational operator over the incident, income or
station tables: counts, means, ranks, sorts, filters, unions, projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.aggregates import count_by, mean_and_count, mean_from_partials, \
    partial_sums
from blotter.operators.filters import (
    filter_equals,
    filter_not_null,
    filter_null_island,
    filter_prefix,
    filter_regex,
    filter_year_text,
)
from blotter.operators.ranking import dense_rank_within, top_k, top_n_per_group
from blotter.operators.sets import union_positional, union_tagged
from blotter.plans import sql_checks as q
from blotter.plans.busiest_months import result_order as month_order
from blotter.plans.busiest_months import monthly_counts
from blotter.plans.stations import canonical_stations
from blotter.tables import (
    EARLY_EXTRACT,
    RECENT_EXTRACT,
    load_incidents,
    load_income,
    load_income_years,
    load_stations,
    read_extract,
)

ALL_INCIDENTS = f"WITH {q.INCIDENTS_CTE} SELECT * FROM incidents"


def incidents_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by(load_incidents(spark, data_dir).select("area"), "area")


INCIDENTS_PER_AREA_SQL = f"""
WITH {q.INCIDENTS_CTE} SELECT area, COUNT(*) AS incidents FROM incidents GROUP BY area
"""


def incidents_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_counts(load_incidents(spark, data_dir))


INCIDENTS_PER_MONTH_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT CAST(year({q.us_date('date_occ')}) AS INTEGER) AS year,
       CAST(month({q.us_date('date_occ')}) AS INTEGER) AS month, COUNT(*) AS incidents
FROM incidents GROUP BY 1, 2
"""


def victim_age_and_weapons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: mean victim age and the number of rows with a weapon."""
    return mean_and_count(load_incidents(spark, data_dir), "area", "vict_age",
                          "weapon_used_cd", "mean_vict_age", "weapons")


VICTIM_AGE_AND_WEAPONS_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT area, avg(vict_age) AS mean_vict_age, COUNT(weapon_used_cd) AS weapons
FROM incidents GROUP BY area
"""


def victim_age_from_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the mean victim age merged from per-extract partial sums."""
    partials = union_positional(*[
        partial_sums(read_extract(spark, data_dir, name), ["area"], "vict_age", [])
        for name in (EARLY_EXTRACT, RECENT_EXTRACT)])
    return mean_from_partials(partials, ["area"], "mean_vict_age", "n_ages")


VICTIM_AGE_FROM_PARTIALS_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT area, avg(vict_age) AS mean_vict_age, COUNT(vict_age) AS n_ages
FROM incidents GROUP BY area
"""


def ranked_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (year, month) count with its dense rank within the year."""
    return dense_rank_within(monthly_counts(load_incidents(spark, data_dir)), ["year"], "incidents")


RANKED_MONTHS_SQL = f"""
WITH {q.INCIDENTS_CTE}, counted AS (
  SELECT CAST(year({q.us_date('date_occ')}) AS INTEGER) AS year,
         CAST(month({q.us_date('date_occ')}) AS INTEGER) AS month, COUNT(*) AS incidents
  FROM incidents GROUP BY 1, 2
)
SELECT year, month, incidents,
       CAST(DENSE_RANK() OVER (PARTITION BY year ORDER BY incidents DESC) AS INTEGER) AS rank
FROM counted
"""


def top_crimes_per_area(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Within each area, the crime codes with the n highest counts, ties kept."""
    counts = count_by(load_incidents(spark, data_dir).select("area", "crm_cd"), "area", "crm_cd")
    return top_n_per_group(counts, ["area"], "incidents", n).orderBy(
        F.col("area").asc_nulls_first(), F.col("incidents").desc(), F.col("crm_cd").asc_nulls_first())


TOP_CRIMES_PER_AREA_SQL = f"""
WITH {q.INCIDENTS_CTE}, counted AS (
  SELECT area, crm_cd, COUNT(*) AS incidents FROM incidents GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY area ORDER BY incidents DESC) AS INTEGER) AS rank
  FROM counted
)
SELECT * FROM ranked WHERE rank <= 3
ORDER BY area NULLS FIRST, incidents DESC, crm_cd NULLS FIRST
"""


def months_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts sorted by year (nulls first), count descending, month."""
    return monthly_counts(load_incidents(spark, data_dir)).orderBy(*month_order())


MONTHS_SORTED_SQL = INCIDENTS_PER_MONTH_SQL.rstrip() + \
    "\nORDER BY year ASC NULLS FIRST, incidents DESC, month ASC\n"


def premises_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per premise text, largest first, then premise (nulls last)."""
    counts = count_by(load_incidents(spark, data_dir).select("premis_desc"), "premis_desc")
    return counts.orderBy(F.col("incidents").desc(), F.col("premis_desc").asc_nulls_last())


PREMISES_BY_COUNT_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT premis_desc, COUNT(*) AS incidents FROM incidents GROUP BY 1
ORDER BY incidents DESC, premis_desc ASC NULLS LAST
"""


def street_incidents(spark: SparkSession, data_dir: str, value: str = "STREET") -> DataFrame:
    return filter_equals(load_incidents(spark, data_dir), "premis_desc", value)


STREET_INCIDENTS_SQL = ALL_INCIDENTS + " WHERE premis_desc = 'STREET'"


def incidents_in_year(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    return filter_year_text(load_incidents(spark, data_dir), year)


INCIDENTS_IN_YEAR_SQL = ALL_INCIDENTS + f" WHERE year({q.us_date('date_occ')}) = 2015"


def incidents_with_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_not_null(load_incidents(spark, data_dir), "vict_descent")


INCIDENTS_WITH_DESCENT_SQL = ALL_INCIDENTS + " WHERE vict_descent IS NOT NULL"


def weapon_code_matches(spark: SparkSession, data_dir: str, pattern: str = "1..") -> DataFrame:
    return filter_regex(load_incidents(spark, data_dir), "weapon_used_cd", pattern)


WEAPON_CODE_MATCHES_SQL = ALL_INCIDENTS + \
    " WHERE regexp_matches(CAST(weapon_used_cd AS VARCHAR), '1..')"


def weapon_code_prefixed(spark: SparkSession, data_dir: str, prefix: str = "1") -> DataFrame:
    return filter_prefix(load_incidents(spark, data_dir), "weapon_used_cd", prefix)


WEAPON_CODE_PREFIXED_SQL = ALL_INCIDENTS + \
    " WHERE starts_with(CAST(weapon_used_cd AS VARCHAR), '1')"


def located_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_null_island(load_incidents(spark, data_dir))


LOCATED_INCIDENTS_SQL = ALL_INCIDENTS + \
    " WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0"


def appended_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent extract appended to the early one by column position."""
    return union_positional(read_extract(spark, data_dir, EARLY_EXTRACT),
                            read_extract(spark, data_dir, RECENT_EXTRACT))


APPENDED_EXTRACTS_SQL = ALL_INCIDENTS


def income_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly income lists tagged with their year and appended."""
    return union_tagged(load_income_years(spark, data_dir), "year", "int")


INCOME_BY_YEAR_SQL = """
SELECT *, 2015 AS year FROM zip_income_2015 UNION ALL
SELECT *, 2017 AS year FROM zip_income_2017 UNION ALL
SELECT *, 2019 AS year FROM zip_income_2019 UNION ALL
SELECT *, 2021 AS year FROM zip_income_2021
"""


def incident_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns the analyses use, in a fixed order."""
    return load_incidents(spark, data_dir).select(
        "dr_no", "date_occ", "time_occ", "area", "vict_descent", "premis_desc",
        "weapon_used_cd", "lat", "lon")


INCIDENT_PROJECTION_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT dr_no, date_occ, time_occ, area, vict_descent, premis_desc, weapon_used_cd, lat, lon
FROM incidents
"""


def stations_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_stations(load_stations(spark, data_dir))


STATIONS_RENAMED_SQL = """
SELECT x AS lon, y AS lat, fid, division, location AS address, prec AS precinct
FROM police_stations
"""


def _income_extreme_rows(spark: SparkSession, data_dir: str, largest: bool, k: int,
                         year: int) -> DataFrame:
    from blotter.functions.text import money_to_number

    rows = load_income(spark, data_dir, year).select(
        "zip_code", "community", money_to_number("estimated_median_income").alias("income"))
    return top_k(rows, "income", k, ["zip_code", "community"], largest)


def highest_income_rows(spark: SparkSession, data_dir: str, k: int = 3,
                        year: int = 2015) -> DataFrame:
    """The k income rows with the largest income, ties to the lower ZIP."""
    return _income_extreme_rows(spark, data_dir, True, k, year)


def lowest_income_rows(spark: SparkSession, data_dir: str, k: int = 3,
                       year: int = 2015) -> DataFrame:
    """The k income rows with the smallest income, ties to the lower ZIP."""
    return _income_extreme_rows(spark, data_dir, False, k, year)


def _income_extreme_sql(order: str) -> str:
    return f"""
SELECT zip_code, community, {q.money('estimated_median_income')} AS income
FROM zip_income_2015 WHERE {q.money('estimated_median_income')} IS NOT NULL
ORDER BY income {order}, zip_code, community LIMIT 3
"""


HIGHEST_INCOME_ROWS_SQL = _income_extreme_sql("DESC")
LOWEST_INCOME_ROWS_SQL = _income_extreme_sql("ASC")


def area_counts_over_view(spark: SparkSession, data_dir: str, view: str = "crime_data") -> DataFrame:
    """Register the incidents as a SQL view and count rows per area in SQL."""
    load_incidents(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT area, COUNT(*) AS incidents FROM {view} GROUP BY area")


AREA_COUNTS_OVER_VIEW_SQL = INCIDENTS_PER_AREA_SQL
