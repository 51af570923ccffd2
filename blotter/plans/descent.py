"""Victim descent in the highest- and lowest-income ZIP codes of one year.

The k extreme ZIPs are picked from the whole income list before any join,
so they are a k-row table.  The reverse-geocoding list is cut down to the
coordinates of those ZIPs first (a join against k rows), and only then are
the incidents of the year joined to it: the large join meets a side of a
few rows.  Counts are taken per descent code and labelled afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.text import decode_descent, first_zip, money_to_number
from blotter.operators.aggregates import count_by
from blotter.operators.filters import filter_not_null, filter_year_text, year_text_hint
from blotter.operators.joins import join_with_strategy
from blotter.operators.ranking import top_k
from blotter.functions.dates import date_from_us_text
from blotter.plans.ingest import write_curated_incidents
from blotter.schemas import INCOME_YEARS
from blotter.tables import load_geocodes, load_incidents, load_income, union_all

EXTREMES = ("richest", "poorest")


def result_order():
    return [F.col("incidents").desc(), F.col("descent").asc_nulls_first()]


def zip_incomes(income: DataFrame) -> DataFrame:
    """One row per ZIP with its largest readable income; unreadable and null
    incomes are ignored."""
    parsed = income.select("zip_code", money_to_number("estimated_median_income").alias("income"))
    return parsed.where(F.col("income").isNotNull()).groupBy("zip_code").agg(
        F.max("income").alias("income"))


def pick_zips(income: DataFrame, k: int = 3, extreme: str = "richest") -> DataFrame:
    """The k ZIPs with the highest (richest) or lowest (poorest) income,
    ties to the lower ZIP, as a one-column table `zip`."""
    if extreme not in EXTREMES:
        raise ValueError(f"unknown extreme {extreme!r}; expected one of {EXTREMES}")
    picked = top_k(zip_incomes(income), "income", k, ["zip_code"], largest=extreme == "richest")
    return picked.select(F.col("zip_code").alias("zip"))


def geocoded_zips(geocodes: DataFrame) -> DataFrame:
    """Coordinates with the first ZIP of their raw ZIP text."""
    return geocodes.select("lat", "lon", first_zip("zipcode").alias("zip"))


def incidents_of_year(incidents: DataFrame, year: int) -> DataFrame:
    """Incidents of `year` with a recorded victim descent."""
    kept = filter_not_null(incidents.select("date_occ", "vict_descent", "lat", "lon"),
                           "vict_descent")
    return filter_year_text(kept, year).select("lat", "lon", "vict_descent")


def label_counts(counts: DataFrame, count_col: str = "incidents") -> DataFrame:
    """Label descent codes after aggregation and merge codes that share a label."""
    labelled = counts.select(decode_descent("vict_descent").alias("descent"), count_col)
    return labelled.groupBy("descent").agg(F.sum(count_col).alias("incidents")) \
        .select("descent", F.col("incidents").cast("long").alias("incidents"))


def coordinates_in(zips: DataFrame, picked: DataFrame, strategy: str = "none") -> DataFrame:
    """The (lat, lon) of every row of `zips` (lat, lon, zip) whose ZIP is picked."""
    return join_with_strategy(zips, picked, "zip", strategy).select("lat", "lon")


def picked_coordinates(geocodes: DataFrame, picked: DataFrame, strategy: str = "none") -> DataFrame:
    """The (lat, lon) of every geocode row whose first ZIP is picked."""
    return coordinates_in(geocoded_zips(geocodes), picked, strategy)


def descent_codes_in_zips(facts: DataFrame, zips: DataFrame, picked: DataFrame,
                          join1: str = "none", join2: str = "none",
                          weight: str | None = None) -> DataFrame:
    """Count `facts` (lat, lon, vict_descent[, weight]) located in the picked
    ZIPs, per descent code: (vict_descent, incidents).

    `zips` holds the geocodes as (lat, lon, zip), see `geocoded_zips`.
    join2 joins them to the picked ZIPs, join1 the facts to the resulting
    coordinates; each join uses its named strategy.  Every pair of a fact
    and an equal coordinate counts, so a coordinate listed twice counts
    twice.  With `weight`, each fact row stands for that many incidents.
    """
    coords = coordinates_in(zips, picked, join2)
    located = join_with_strategy(facts, coords, ["lat", "lon"], join1)
    if weight is None:
        return count_by(located, "vict_descent")
    return located.groupBy("vict_descent").agg(F.sum(weight).alias("incidents"))


def descent_in_zips(facts: DataFrame, geocodes: DataFrame, picked: DataFrame,
                    join1: str = "none", join2: str = "none",
                    weight: str | None = None) -> DataFrame:
    """`descent_codes_in_zips` with the codes labelled: (descent, incidents)."""
    return label_counts(descent_codes_in_zips(facts, geocoded_zips(geocodes), picked, join1,
                                              join2, weight))


def descent_in_extreme_zips(spark: SparkSession, data_dir: str, extreme: str,
                            year: int = 2015, k: int = 3, income_year: int = 2015,
                            join1: str = "none", join2: str = "none") -> DataFrame:
    picked = pick_zips(load_income(spark, data_dir, income_year), k, extreme)
    facts = incidents_of_year(load_incidents(spark, data_dir), year)
    return descent_in_zips(facts, load_geocodes(spark, data_dir), picked,
                           join1, join2).orderBy(*result_order())


def descent_in_richest_zips(spark: SparkSession, data_dir: str, year: int = 2015,
                            k: int = 3) -> DataFrame:
    """Incidents of `year` per victim descent in the k highest-income ZIPs."""
    return descent_in_extreme_zips(spark, data_dir, "richest", year, k)


def descent_in_poorest_zips(spark: SparkSession, data_dir: str, year: int = 2015,
                            k: int = 3) -> DataFrame:
    """Incidents of `year` per victim descent in the k lowest-income ZIPs."""
    return descent_in_extreme_zips(spark, data_dir, "poorest", year, k)


def extreme_zips_by_year(income_by_year: DataFrame, k: int = 3) -> DataFrame:
    """The k richest and k poorest ZIPs of every year, as (year, extreme, zip).

    `income_by_year` holds (year, zip_code, estimated_median_income).  Each
    ZIP is taken once per year at its largest readable income; ranks within a
    year break ties by the lower ZIP.  A ZIP among both extremes (a year with
    fewer than 2k ZIPs) is listed under each.  The window is partitioned by
    year over at most one row per ZIP code, a domain of bounded size.
    """
    parsed = income_by_year.select("year", "zip_code",
                                   money_to_number("estimated_median_income").alias("income"))
    incomes = parsed.where(F.col("income").isNotNull()).groupBy("year", "zip_code") \
        .agg(F.max("income").alias("income"))
    by_year = Window.partitionBy("year")
    high = F.row_number().over(by_year.orderBy(F.col("income").desc(),
                                               F.col("zip_code").asc_nulls_last()))
    low = F.row_number().over(by_year.orderBy(F.col("income").asc(),
                                              F.col("zip_code").asc_nulls_last()))
    ranked = incomes.select("year", "zip_code", high.alias("high"), low.alias("low"))
    extremes = F.array(F.when(F.col("high") <= k, F.lit("richest")),
                       F.when(F.col("low") <= k, F.lit("poorest")))
    return ranked.where((F.col("high") <= k) | (F.col("low") <= k)) \
        .select("year", F.explode(extremes).alias("extreme"), F.col("zip_code").alias("zip")) \
        .where(F.col("extreme").isNotNull())


def descent_by_census_year(spark: SparkSession, data_dir: str, k: int = 3,
                           years: tuple[int, ...] = INCOME_YEARS) -> DataFrame:
    """Victim descent in the k richest and k poorest ZIPs of every census year.

    For each year with an income list, the incidents that occurred in that
    year are counted in the extreme ZIPs of that year's list.  The extreme
    ZIPs of all years are ranked in one pass over the tagged income lists
    (at most 2k rows per year), the geocodes are cut down to their
    coordinates, and the incident table is scanned once: reduced to counts
    per (year, lat, lon, descent) on the map side, then joined on
    (year, lat, lon) to those coordinates.
    """
    tagged = union_all([load_income(spark, data_dir, y).select(
        F.lit(int(y)).alias("year"), "zip_code", "estimated_median_income") for y in years])
    picked = extreme_zips_by_year(tagged, k)
    coords = join_with_strategy(geocoded_zips(load_geocodes(spark, data_dir)), picked, "zip") \
        .select("year", "extreme", "lat", "lon")
    occurred = F.year(date_from_us_text("date_occ"))
    # The substring prefilter drops the other years' rows before any parse.
    incidents = load_incidents(spark, data_dir).where(year_text_hint(years))
    facts = filter_not_null(incidents.select(
        occurred.alias("year"), "lat", "lon", "vict_descent"), "vict_descent")
    facts = facts.where(F.col("year").isin([int(y) for y in years])) \
        .groupBy("year", "lat", "lon", "vict_descent").agg(F.count(F.lit(1)).alias("n"))
    located = join_with_strategy(facts, coords, ["year", "lat", "lon"])
    labelled = located.select("year", "extreme", decode_descent("vict_descent").alias("descent"),
                              "n")
    return labelled.groupBy("year", "extreme", "descent") \
        .agg(F.sum("n").cast("long").alias("incidents")) \
        .orderBy(F.col("year").asc(), F.col("extreme").asc(), F.col("incidents").desc(),
                 F.col("descent").asc_nulls_first())


def descent_of_curated(curated: DataFrame, geocodes: DataFrame, income: DataFrame,
                       year: int = 2015, k: int = 3) -> DataFrame:
    """Victim descent in the k richest and the k poorest ZIPs, over the
    curated table partitioned by occ_year.

    The year is a partition filter, so only that year's folder is read and
    no date text is parsed.  The picked ZIPs of both extremes are tagged
    and cut down to their coordinates as one small table, so the incidents of the year are counted
    per (lat, lon, descent) on the map side and joined once for both
    extremes.
    """
    facts = filter_not_null(curated.where(F.col("occ_year") == F.lit(int(year)))
                            .select("lat", "lon", "vict_descent"), "vict_descent") \
        .groupBy("lat", "lon", "vict_descent").agg(F.count(F.lit(1)).alias("n"))
    picked = union_all([pick_zips(income, k, e).select(F.lit(e).alias("extreme"), "zip")
                        for e in EXTREMES])
    coords = join_with_strategy(geocoded_zips(geocodes), picked, "zip").select("extreme", "lat", "lon")
    located = join_with_strategy(facts, coords, ["lat", "lon"])
    labelled = located.select("extreme", decode_descent("vict_descent").alias("descent"), "n")
    return labelled.groupBy("extreme", "descent") \
        .agg(F.sum("n").cast("long").alias("incidents")) \
        .orderBy(F.col("extreme").asc(), F.col("incidents").desc(),
                 F.col("descent").asc_nulls_first())


def descent_from_curated(spark: SparkSession, data_dir: str, year: int = 2015,
                         k: int = 3) -> DataFrame:
    """Curate the extracts into the year-partitioned table, then count
    victim descent of `year` in the k richest and k poorest ZIPs of the
    2015 income list from it."""
    curated = write_curated_incidents(spark, data_dir, "curated_for_descent")
    return descent_of_curated(curated, load_geocodes(spark, data_dir),
                              load_income(spark, data_dir, 2015), year, k)


def top_income_incidents(spark: SparkSession, data_dir: str, k: int = 3,
                         income_year: int = 2015) -> DataFrame:
    """Geocoded incidents whose ZIP is one of the k highest-income ZIPs:
    one row (dr_no, zip) per matching pair of incident and geocode row."""
    picked = pick_zips(load_income(spark, data_dir, income_year), k, "richest")
    coords = join_with_strategy(geocoded_zips(load_geocodes(spark, data_dir)), picked, "zip")
    incidents = load_incidents(spark, data_dir).select("dr_no", "lat", "lon")
    return join_with_strategy(incidents, coords, ["lat", "lon"]).select("dr_no", "zip")


def _descent_sql(order: str) -> str:
    return f"""
WITH incidents AS (
  SELECT * FROM crime_extract_2010_2019 UNION ALL SELECT * FROM crime_extract_2020_on
), facts AS (
  SELECT lat, lon, vict_descent FROM incidents
  WHERE vict_descent IS NOT NULL
    AND regexp_matches(date_occ, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)$')
    AND year(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')) = 2015
), incomes AS (
  SELECT zip_code, max(TRY_CAST(regexp_replace(estimated_median_income, '[$,]', '', 'g') AS DOUBLE)) AS income
  FROM zip_income_2015
  WHERE TRY_CAST(regexp_replace(estimated_median_income, '[$,]', '', 'g') AS DOUBLE) IS NOT NULL
  GROUP BY zip_code
), picked AS (
  SELECT zip_code AS zip FROM incomes ORDER BY income {order}, zip_code LIMIT 3
), geo AS (
  SELECT lat, lon, TRY_CAST(NULLIF(regexp_extract(zipcode, '^([0-9]+)', 1), '') AS INTEGER) AS zip
  FROM reverse_geocodes
), labels(code, label) AS (
  VALUES ('A', 'Other Asian'), ('B', 'Black'), ('C', 'Chinese'), ('D', 'Cambodian'),
         ('F', 'Filipino'), ('G', 'Guamanian'), ('H', 'Hispanic/Latin/Mexican'),
         ('I', 'American Indian/Alaskan Native'), ('J', 'Japanese'), ('K', 'Korean'),
         ('L', 'Laotian'), ('O', 'Other'), ('P', 'Pacific Islander'), ('S', 'Samoan'),
         ('U', 'Hawaiian'), ('V', 'Vietnamese'), ('W', 'White'), ('X', 'Unknown'),
         ('Z', 'Asian Indian')
)
SELECT coalesce(l.label, f.vict_descent) AS descent, COUNT(*) AS incidents
FROM facts f JOIN geo g ON f.lat = g.lat AND f.lon = g.lon
JOIN picked p ON g.zip = p.zip
LEFT JOIN labels l ON l.code = f.vict_descent
GROUP BY 1 ORDER BY incidents DESC, descent
"""


# Check of top_income_incidents in DuckDB over the raw tables.
TOP_INCOME_INCIDENTS_SQL = """
WITH incidents AS (
  SELECT * FROM crime_extract_2010_2019 UNION ALL SELECT * FROM crime_extract_2020_on
), incomes AS (
  SELECT zip_code, max(TRY_CAST(regexp_replace(estimated_median_income, '[$,]', '', 'g') AS DOUBLE)) AS income
  FROM zip_income_2015
  WHERE TRY_CAST(regexp_replace(estimated_median_income, '[$,]', '', 'g') AS DOUBLE) IS NOT NULL
  GROUP BY zip_code
), picked AS (
  SELECT zip_code AS zip FROM incomes ORDER BY income DESC, zip_code LIMIT 3
), geo AS (
  SELECT lat, lon, TRY_CAST(NULLIF(regexp_extract(zipcode, '^([0-9]+)', 1), '') AS INTEGER) AS zip
  FROM reverse_geocodes
)
SELECT i.dr_no, g.zip FROM incidents i JOIN geo g ON i.lat = g.lat AND i.lon = g.lon
WHERE g.zip IN (SELECT zip FROM picked)
"""


# Checks of the two descent jobs in DuckDB over the raw tables.
DESCENT_IN_RICHEST_ZIPS_SQL = _descent_sql("DESC")
DESCENT_IN_POOREST_ZIPS_SQL = _descent_sql("ASC")

# Check of descent_from_curated in DuckDB: both extremes, tagged.
DESCENT_FROM_CURATED_SQL = f"""
SELECT * FROM (
  SELECT 'poorest' AS extreme, descent, incidents FROM ({DESCENT_IN_POOREST_ZIPS_SQL})
  UNION ALL
  SELECT 'richest' AS extreme, descent, incidents FROM ({DESCENT_IN_RICHEST_ZIPS_SQL})
) ORDER BY extreme, incidents DESC, descent NULLS FIRST
"""


def _descent_by_census_year_sql(years=INCOME_YEARS) -> str:
    incomes = "\n  UNION ALL\n  ".join(
        f"SELECT {y} AS year, zip_code, estimated_median_income FROM zip_income_{y}" for y in years)
    return f"""
WITH incidents AS (
  SELECT * FROM crime_extract_2010_2019 UNION ALL SELECT * FROM crime_extract_2020_on
), facts AS (
  SELECT CAST(year(CASE WHEN regexp_matches(date_occ, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)$')
                        THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS year,
         lat, lon, vict_descent
  FROM incidents WHERE vict_descent IS NOT NULL
), raw_income AS (
  {incomes}
), incomes AS (
  SELECT year, zip_code, max(TRY_CAST(regexp_replace(estimated_median_income, '[$,]', '', 'g') AS DOUBLE)) AS income
  FROM raw_income
  WHERE TRY_CAST(regexp_replace(estimated_median_income, '[$,]', '', 'g') AS DOUBLE) IS NOT NULL
  GROUP BY year, zip_code
), ranked AS (
  SELECT year, zip_code,
         row_number() OVER (PARTITION BY year ORDER BY income DESC, zip_code) AS high,
         row_number() OVER (PARTITION BY year ORDER BY income ASC, zip_code) AS low
  FROM incomes
), picked AS (
  SELECT year, 'richest' AS extreme, zip_code AS zip FROM ranked WHERE high <= 3
  UNION ALL
  SELECT year, 'poorest' AS extreme, zip_code AS zip FROM ranked WHERE low <= 3
), geo AS (
  SELECT lat, lon, TRY_CAST(NULLIF(regexp_extract(zipcode, '^([0-9]+)', 1), '') AS INTEGER) AS zip
  FROM reverse_geocodes
), labels(code, label) AS (
  VALUES ('A', 'Other Asian'), ('B', 'Black'), ('C', 'Chinese'), ('D', 'Cambodian'),
         ('F', 'Filipino'), ('G', 'Guamanian'), ('H', 'Hispanic/Latin/Mexican'),
         ('I', 'American Indian/Alaskan Native'), ('J', 'Japanese'), ('K', 'Korean'),
         ('L', 'Laotian'), ('O', 'Other'), ('P', 'Pacific Islander'), ('S', 'Samoan'),
         ('U', 'Hawaiian'), ('V', 'Vietnamese'), ('W', 'White'), ('X', 'Unknown'),
         ('Z', 'Asian Indian')
)
SELECT f.year, p.extreme, coalesce(l.label, f.vict_descent) AS descent, COUNT(*) AS incidents
FROM facts f JOIN geo g ON f.lat = g.lat AND f.lon = g.lon
JOIN picked p ON g.zip = p.zip AND p.year = f.year
LEFT JOIN labels l ON l.code = f.vict_descent
GROUP BY 1, 2, 3 ORDER BY year, extreme, incidents DESC, descent
"""


# Check of descent_by_census_year in DuckDB over the raw tables.
DESCENT_BY_CENSUS_YEAR_SQL = _descent_by_census_year_sql()
