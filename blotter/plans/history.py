"""Every version of each incident report, with the deliveries between which it was valid.

A delivery only adds to the history: it stores the versions that it brings, each
with the delivery whose version it replaces. When a version ended is read from
those, so no stored row is ever rewritten, however long the history is. A
delivery counts once it is stored as a whole, and applying it again does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blotter.sources.storage import latest_version, next_version_path
from blotter.tables import EXTRACTS, job_dir, read_extract

# Report numbers that a join may copy to every task, so that whole reports stay where they are.
COPIED_NUMBERS = 5_000_000

STORED_SCHEMA = T.StructType([*INCIDENT_SCHEMA.fields, T.StructField("valid_from", T.IntegerType()),
                              T.StructField("replaces", T.IntegerType())])


def _delivery_dir(table_dir: str, number: int) -> str:
    return f"{table_dir.rstrip('/')}/delivery_{number:06d}"


def stored_deliveries(spark: SparkSession, table_dir: str) -> list[str]:
    """Paths of the deliveries in the history, the first one first."""
    paths = []
    while path := latest_version(spark, _delivery_dir(table_dir, len(paths) + 1)):
        paths.append(path)
    return paths


def _copied_if_few(numbers: DataFrame) -> DataFrame:
    return F.broadcast(numbers) if numbers.count() <= COPIED_NUMBERS else numbers


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """All versions with valid_from and valid_to, the delivery that replaced them (null: current)."""
    paths = stored_deliveries(spark, table_dir)
    stored = spark.read.schema(STORED_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STORED_SCHEMA)
    # Of these, only three columns of the few replacing rows are read.
    ended = stored.where("replaces is not null").select(
        "dr_no", F.col("replaces").alias("valid_from"), F.col("valid_from").alias("valid_to"))
    return stored.drop("replaces").join(_copied_if_few(ended), ["dr_no", "valid_from"], "left").select(
        *INCIDENT_COLUMNS, "valid_from", "valid_to")


def reports_at(history: DataFrame, delivery: int) -> DataFrame:
    """The reports as they were known after a delivery, to reproduce the figures of that time."""
    return history.where((F.col("valid_from") <= delivery) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > delivery))).select(*INCIDENT_COLUMNS)


def apply_delivery(spark: SparkSession, table_dir: str, reports: DataFrame, number: int) -> bool:
    """Add delivery `number` (1, 2, ...) to the history, and say whether that was still to do.

    Rows of one dr_no are copies. A report that is new or differs from its current version in
    any column becomes a version; nulls are equal. Missing reports stay as they are.
    """
    known = len(stored_deliveries(spark, table_dir))
    if number <= known:
        return False
    if number > known + 1:
        raise ValueError(f"delivery {number} can't follow delivery {known}")
    reports, history = reports.select(*INCIDENT_COLUMNS), read_history(spark, table_dir)
    row = F.struct(*INCIDENT_COLUMNS)
    # Only reports that come twice or are in the history are compared; the others are stored from where they are read.
    numbers = reports.select("dr_no", F.lit(True).alias("delivered")).union(history.select("dr_no", F.lit(False)))
    again = numbers.groupBy("dr_no").agg(F.count("*").alias("n"), F.max("delivered").alias("delivered")).where(
        "n > 1 and delivered").select(F.col("dr_no").alias("number")).persist()
    known = _copied_if_few(again)
    same = F.col("dr_no").eqNullSafe(F.col("number"))
    current = (history.where("valid_to is null").join(known, same, "left_semi")
               .select("dr_no", row.alias("current"), F.col("valid_from").alias("replaces")))
    changed = (reports.join(known, same, "left_semi").dropDuplicates(["dr_no"]).join(current, "dr_no", "left")
               .where(~row.eqNullSafe(F.col("current"))).select(*INCIDENT_COLUMNS, "replaces"))
    brought = reports.join(known, same, "left_anti").withColumn("replaces", F.lit(None).cast("int")).union(changed)
    brought.select(*INCIDENT_COLUMNS, F.lit(number).alias("valid_from"), "replaces").write.mode("errorifexists").parquet(
        next_version_path(spark, _delivery_dir(table_dir, number)))
    again.unpersist()
    return True


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after both extracts, the early one as the first delivery."""
    table_dir = f"{job_dir(spark, 'report_history', data_dir)}/reports"
    for number, extract in enumerate(EXTRACTS, 1):
        apply_delivery(spark, table_dir, read_extract(spark, data_dir, extract), number)
    return read_history(spark, table_dir)


REPORT_HISTORY_SQL = """
WITH brought AS (SELECT * FROM crime_extract_2020_on EXCEPT SELECT * FROM crime_extract_2010_2019)
SELECT *, 1 AS valid_from, CASE WHEN dr_no IN (SELECT dr_no FROM brought) THEN 2 END AS valid_to
FROM (SELECT DISTINCT * FROM crime_extract_2010_2019)
UNION ALL SELECT *, 2, NULL FROM brought
"""
