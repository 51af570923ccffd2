"""Jobs over stored copies of the tables: the busiest months from a CSV
folder, numeric conversion of text columns, and CSV and Parquet sinks
checked by reading back what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import text_to_number
from blotter.plans import sql_checks as q
from blotter.plans.busiest_months import busiest_months_of
from blotter.plans.ingest import read_merged_csv
from blotter.schemas import INCIDENT_SCHEMA
from blotter.sources.readers import read_csv, read_parquet
from blotter.sources.writers import write_csv, write_parquet
from blotter.tables import EARLY_EXTRACT, job_dir, load_incidents, read_extract


def busiest_months_from_csv_folder(spark: SparkSession, csv_path: str, n: int = 3) -> DataFrame:
    """Busiest months of each year from a CSV folder of incidents (header row,
    the 28 extract columns), read with the declared schema."""
    return busiest_months_of(read_merged_csv(spark, csv_path), n)


# Numeric columns of an extract and the type each converts to.
NUMERIC_COLUMNS = (
    ("dr_no", "bigint"),
    ("time_occ", "int"),
    ("area", "int"),
    ("weapon_used_cd", "int"),
    ("lat", "double"),
    ("lon", "double"),
)


def incident_numbers(text: DataFrame) -> DataFrame:
    """Convert the numeric columns of an all-text incident table.

    Text in the usual decimal form becomes that number; empty, null or other
    text becomes null instead of failing the job.
    """
    return text.select(*[text_to_number(c, t).alias(c) for c, t in NUMERIC_COLUMNS])


def extracts_from_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_incidents(spark, data_dir)


EXTRACTS_SQL = f"WITH {q.INCIDENTS_CTE} SELECT * FROM incidents"


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a CSV folder at `path`, replacing it, and read it back
    with `df`'s schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def early_extract_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the early extract as a CSV folder and return it read back."""
    path = f"{job_dir(spark, 'early_csv', data_dir)}/{EARLY_EXTRACT}.csv"
    return csv_round_trip(read_extract(spark, data_dir, EARLY_EXTRACT), path)


EARLY_EXTRACT_SQL = "SELECT * FROM crime_extract_2010_2019"


def incidents_parquet_round_trip(spark: SparkSession, data_dir: str,
                                 partition_by: list[str] | None = None) -> DataFrame:
    """Write all incidents as Parquet, partitioned by area, and read them
    back with the declared column order and types."""
    path = f"{job_dir(spark, 'incidents_parquet', data_dir)}/incidents.parquet"
    write_parquet(load_incidents(spark, data_dir), path,
                  partition_by=["area"] if partition_by is None else partition_by)
    return read_parquet(spark, path, INCIDENT_SCHEMA).select(*INCIDENT_SCHEMA.fieldNames())
