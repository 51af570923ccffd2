"""Loading the raw tables from a folder and locating the shared work folder.

A data folder holds one Parquet table per raw input, named as below.  Every
loader declares its schema, so the scan reads only the columns a query keeps
and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schemas import (
    GEOCODE_SCHEMA,
    INCIDENT_SCHEMA,
    INCOME_SCHEMA,
    INCOME_YEARS,
    STATION_SCHEMA,
)

EARLY_EXTRACT = "crime_extract_2010_2019"
RECENT_EXTRACT = "crime_extract_2020_on"
EXTRACTS = (EARLY_EXTRACT, RECENT_EXTRACT)
GEOCODES = "reverse_geocodes"
STATIONS = "police_stations"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table `name` inside `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def income_table(year: int) -> str:
    """Name of the ZIP income list of one census year."""
    return f"zip_income_{year}"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One incident extract with the declared 28-column schema."""
    return spark.read.schema(INCIDENT_SCHEMA).parquet(table_path(data_dir, name))


def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All incident rows: the recent extract appended to the early one.

    Rows are appended by position and never deduplicated, so a repeated row
    counts each time it appears.
    """
    early, recent = (read_extract(spark, data_dir, n) for n in EXTRACTS)
    return early.union(recent)


def load_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(GEOCODE_SCHEMA).parquet(table_path(data_dir, GEOCODES))


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(STATION_SCHEMA).parquet(table_path(data_dir, STATIONS))


def load_income(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """The ZIP income list of one census year, as stored (no year column)."""
    return spark.read.schema(INCOME_SCHEMA).parquet(
        table_path(data_dir, income_table(year))
    )


def load_income_years(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = INCOME_YEARS
) -> list[tuple[int, DataFrame]]:
    return [(y, load_income(spark, data_dir, y)) for y in years]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, frames)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written intermediate tables.

    It is the folder the session names in `spark.checkpoint.dir`.  Only a
    local session without that setting gets a fresh folder of its own; a
    cluster session without it is an error, since a machine-local folder is
    not visible to other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of `job` inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of one job over one data folder inside the shared folder.

    It is the same in every run, so a rerun replaces its earlier output.
    """
    source = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{job}/{source}"
