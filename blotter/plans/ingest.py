"""Ingest and curation of the raw incident extracts and income lists.

* ingest: append the extracts (or the yearly income lists, tagged with
  their year) and store the result as a CSV folder and a Parquet copy.
* normalise: type dates and times once, in one projection.
* curate: store the normalised rows partitioned by year of occurrence, so
  later year filters prune whole folders.
* quarantine: split rows whose dates or time cannot be read from the rest,
  keeping the reasons.
* upsert: keep one current version per report number and merge it into a
  target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.dates import date_from_us_text
from blotter.functions.times import time_from_hhmm
from blotter.plans import sql_checks as q
from blotter.operators.sets import union_positional, union_tagged
from blotter.plans.incidents import normalize
from blotter.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA, INCOME_SCHEMA
from blotter.sources.readers import read_csv, read_parquet
from blotter.sources.writers import PACKED_CSV, write_csv, write_parquet
from blotter.sources.storage import merge_into_versioned
from blotter.tables import (
    EARLY_EXTRACT,
    RECENT_EXTRACT,
    job_dir,
    load_income_years,
    read_extract,
    union_all,
)

MERGED_INCIDENTS = "crime_data"
MERGED_INCOME = "la_income"

INCOME_TAGGED_SCHEMA = T.StructType(INCOME_SCHEMA.fields + [T.StructField("year", T.IntegerType())])


def merge_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent extract appended to the early one by position, all rows kept."""
    return union_positional(read_extract(spark, data_dir, EARLY_EXTRACT),
                            read_extract(spark, data_dir, RECENT_EXTRACT))


def store_csv_and_parquet(df: DataFrame, out_dir: str, name: str) -> tuple[str, str]:
    """Write `df` as `name.csv` (packed part files) and `name.parquet` under `out_dir`, replacing
    earlier outputs, and return both paths."""
    csv_path = f"{out_dir.rstrip('/')}/{name}.csv"
    parquet_path = f"{out_dir.rstrip('/')}/{name}.parquet"
    write_csv(df, csv_path, **PACKED_CSV)
    write_parquet(df, parquet_path)
    return csv_path, parquet_path


def ingest_incidents_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Merge the extracts, store them as CSV and Parquet under `out_dir` and
    return the merged rows read back from the Parquet copy."""
    _, parquet_path = store_csv_and_parquet(merge_extracts(spark, data_dir), out_dir,
                                            MERGED_INCIDENTS)
    return read_parquet(spark, parquet_path, INCIDENT_SCHEMA)


def ingest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_incidents_to(spark, data_dir, job_dir(spark, "ingest_incidents", data_dir))


def tagged_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every yearly income list once, each row tagged with its census year."""
    return union_tagged(load_income_years(spark, data_dir), "year", "int")


def ingest_income_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    _, parquet_path = store_csv_and_parquet(tagged_income(spark, data_dir), out_dir, MERGED_INCOME)
    return read_parquet(spark, parquet_path, INCOME_TAGGED_SCHEMA)


def ingest_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each yearly income list with its year, merge and store them."""
    return ingest_income_to(spark, data_dir, job_dir(spark, "ingest_income", data_dir))


def ingest_csv_downloads(spark: SparkSession, extract_csvs: list[str], income_csvs: dict[int, str],
                         out_dir: str) -> DataFrame:
    """Merge incident extracts and yearly income lists (by census year) from CSV
    files as downloaded, and store both as CSV and Parquet under `out_dir`.

    Columns are taken by position under their declared names and types, so
    any header spelling will do.  Returns the merged incidents.
    """
    incidents = union_all([read_csv(spark, path, INCIDENT_SCHEMA) for path in extract_csvs])
    income = union_tagged([(year, read_csv(spark, path, INCOME_SCHEMA))
                           for year, path in sorted(income_csvs.items())], "year", "int")
    store_csv_and_parquet(income, out_dir, MERGED_INCOME)
    _, parquet_path = store_csv_and_parquet(incidents, out_dir, MERGED_INCIDENTS)
    return read_parquet(spark, parquet_path, INCIDENT_SCHEMA)


def normalize_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All incidents with typed dates, time of day and its parts."""
    return normalize(merge_extracts(spark, data_dir))


def curated_schema() -> T.StructType:
    fields = {f.name: f for f in INCIDENT_SCHEMA.fields}
    fields["date_rptd"] = T.StructField("date_rptd", T.DateType())
    fields["date_occ"] = T.StructField("date_occ", T.DateType())
    fields["time_occ"] = T.StructField("time_occ", T.TimestampNTZType())
    extra = [T.StructField(c, T.IntegerType()) for c in ("hour_occ", "minute_occ", "second_occ",
                                                         "occ_year")]
    return T.StructType([fields[c] for c in INCIDENT_COLUMNS] + extra)


CURATED_SCHEMA = curated_schema()


def write_curated(normalized: DataFrame, path: str) -> DataFrame:
    """Store normalised incidents partitioned by year of occurrence.

    Rows with an unreadable date go to the null-year partition.  The write
    replaces the table, and the table read back is returned.
    """
    write_parquet(normalized.withColumn("occ_year", F.year("date_occ")), path,
                  partition_by=["occ_year"])
    return read_curated(normalized.sparkSession, path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, CURATED_SCHEMA)


def write_curated_incidents(spark: SparkSession, data_dir: str,
                            job: str = "curated_incidents") -> DataFrame:
    """Curate both extracts into the folder of `job`, replacing its earlier table."""
    return write_curated(normalize(merge_extracts(spark, data_dir)),
                         f"{job_dir(spark, job, data_dir)}/incidents")


# Names of the checked columns, in sorted order.
CHECKED_COLUMNS = ("date_occ", "date_rptd", "time_occ")


def with_bad_columns(df: DataFrame) -> DataFrame:
    """Add bad_columns: the sorted names of the unreadable checked columns."""
    failing = {
        "date_occ": date_from_us_text("date_occ").isNull(),
        "date_rptd": date_from_us_text("date_rptd").isNull(),
        "time_occ": time_from_hhmm("time_occ").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(failing[c], F.lit(c)) for c in CHECKED_COLUMNS]))
    return df.withColumn("bad_columns", reasons)


def quarantine_to(incidents: DataFrame, curated_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows, normalised, to the curated table and the others,
    unchanged and with their reasons, to the quarantine folder.

    Returns the quarantined rows read back: dr_no and bad_columns.
    """
    checked = with_bad_columns(incidents)
    valid = checked.where(F.size("bad_columns") == 0).drop("bad_columns")
    write_curated(normalize(valid), curated_path)
    write_parquet(checked.where(F.size("bad_columns") > 0), quarantine_path)
    return read_parquet(incidents.sparkSession, quarantine_path).select("dr_no", "bad_columns")


def quarantine_invalid_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "quarantine", data_dir)
    return quarantine_to(merge_extracts(spark, data_dir), f"{out}/curated", f"{out}/quarantine")


def current_versions(*extracts: DataFrame, key: str = "dr_no") -> DataFrame:
    """One row per key: the row of the latest extract holding the key.

    Extracts are given oldest first.  Rows of one extract sharing a key are
    copies, so any of them may stand for the key.  The choice is an
    aggregate with partial results per task, for which Spark sorts whole rows
    before and after the shuffle.
    """
    ranked = union_positional(*[e.withColumn("_priority", F.lit(i))
                                for i, e in enumerate(extracts)])
    cols = [c for c in extracts[0].columns]
    payload = F.struct(*[F.col(c) for c in cols if c != key])
    picked = ranked.groupBy(key).agg(F.max_by(payload, "_priority").alias("_row"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}") for c in cols])


def current_reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """dr_no and `columns` of every report once, from the recent extract if it is there."""
    return current_versions(*[read_extract(spark, data_dir, e).select("dr_no", *columns)
                              for e in (EARLY_EXTRACT, RECENT_EXTRACT)])


def upsert_to(spark: SparkSession, data_dir: str, table_dir: str,
              extracts: tuple[str, ...] = (EARLY_EXTRACT, RECENT_EXTRACT)) -> DataFrame:
    """Merge the current versions of `extracts` into the table at `table_dir`
    by dr_no and return the table after the merge."""
    updates = current_versions(*[read_extract(spark, data_dir, e) for e in extracts])
    path = merge_into_versioned(spark, table_dir, updates, "dr_no", INCIDENT_SCHEMA)
    return read_parquet(spark, path, INCIDENT_SCHEMA)


def upsert_incident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per report number: re-issued reports of the recent
    extract replace those of the early one.

    Both extracts are merged into the table at once, so it never falls back to
    an older version, also when the job runs again or dies part way.
    """
    return upsert_to(spark, data_dir, f"{job_dir(spark, 'current_incidents', data_dir)}/incidents")


def read_merged_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    return read_csv(spark, csv_path, INCIDENT_SCHEMA)


_NORMALIZED_SELECT = f"""
SELECT dr_no, {q.us_date('date_rptd')} AS date_rptd, {q.us_date('date_occ')} AS date_occ,
       make_timestamp(1970, 1, 1, {q.hour_of('time_occ')}, {q.minute_of('time_occ')}, 0) AS time_occ,
       area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex,
       vict_descent, premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc,
       crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, location, cross_street, lat, lon,
       {q.hour_of('time_occ')} AS hour_occ, {q.minute_of('time_occ')} AS minute_occ,
       CASE WHEN {q.valid_time('time_occ')} THEN 0 END AS second_occ
FROM incidents
"""

# Checks in DuckDB over the raw extracts.
NORMALIZED_INCIDENTS_SQL = f"WITH {q.INCIDENTS_CTE}" + _NORMALIZED_SELECT

CURATED_INCIDENTS_SQL = f"""
WITH {q.INCIDENTS_CTE}, normalized AS ({_NORMALIZED_SELECT})
SELECT *, CAST(year(date_occ) AS INTEGER) AS occ_year FROM normalized
"""

QUARANTINED_INCIDENTS_SQL = f"""
WITH {q.INCIDENTS_CTE}, checked AS (
  SELECT dr_no, list_filter([
      CASE WHEN {q.us_date('date_occ')} IS NULL THEN 'date_occ' END,
      CASE WHEN {q.us_date('date_rptd')} IS NULL THEN 'date_rptd' END,
      CASE WHEN {q.valid_time('time_occ')} IS NOT TRUE THEN 'time_occ' END], lambda x: x IS NOT NULL)
    AS bad_columns
  FROM incidents
)
SELECT dr_no, bad_columns FROM checked WHERE len(bad_columns) > 0
"""

CURRENT_INCIDENT_VERSIONS_SQL = """
SELECT DISTINCT * FROM crime_extract_2020_on
UNION ALL
SELECT DISTINCT * FROM crime_extract_2010_2019
WHERE dr_no NOT IN (SELECT dr_no FROM crime_extract_2020_on)
"""
