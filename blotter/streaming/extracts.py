"""Streaming ingest of incident extract files and a running monthly count.

Both jobs read a folder (or glob) of extract files as a file stream with
the declared schema, a bounded number of files per micro-batch, and record
their progress in a checkpoint folder.  Restarted from the same checkpoint they go on
with the files not yet processed: the Parquet sink commits each batch's
files in its own log, and the monthly counts keep their running totals in
the state store and write each batch as a new committed snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter.plans.incidents import with_year_month
from blotter.schemas import INCIDENT_SCHEMA
from blotter.sources.storage import delete_folder, merge_into_versioned, read_latest
from blotter.tables import fresh_dir

# Files per micro-batch for the jobs that drain a landing folder: large
# enough that a backlog of part files does not run as one batch per file,
# bounded so that one batch's shuffle and commit stay a fixed size.
BACKLOG_FILES_PER_BATCH = 1000

# State partitions of the running monthly count: its state is one row per
# month, so a handful of partitions is enough whatever the input size.
MONTHLY_STATE_PARTITIONS = 16

MONTHLY_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("incidents", T.LongType()),
])


# Snapshots of this run that stay, for readers that began before the newest.
KEPT_SNAPSHOTS = 3


def extract_stream(spark: SparkSession, source: str, files_per_batch: int = 1,
                   file_format: str = "parquet") -> DataFrame:
    """Incident rows of the files under `source` (a folder or glob), as a stream."""
    return (spark.readStream.format(file_format).schema(INCIDENT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).load(source))


def start_extract_ingest(spark: SparkSession, source: str, table_path: str,
                         checkpoint: str, available_now: bool = True,
                         files_per_batch: int = 1) -> StreamingQuery:
    """Append every arriving file's rows to the Parquet table at `table_path`."""
    writer = (extract_stream(spark, source, files_per_batch).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_path)


def monthly_counts_stream(stream: DataFrame) -> DataFrame:
    """Running incidents per (year, month) of occurrence.  No watermark:
    a report filed years late still counts in its month, and the state
    holds one row per month."""
    months = with_year_month(stream.select("date_occ")).select("year", "month")
    return months.groupBy("year", "month").agg(F.count(F.lit(1)).alias("incidents"))


def start_monthly_counts(spark: SparkSession, source: str, table_dir: str,
                         checkpoint: str, available_now: bool = True,
                         files_per_batch: int = 1,
                         state_partitions: int = MONTHLY_STATE_PARTITIONS) -> StreamingQuery:
    """Keep the monthly counts of the arriving files in a versioned table.

    Each micro-batch carries the months it changed with their new totals;
    they replace those months in the table and the result is committed as
    a new snapshot.  Replaying a batch after a failure writes the same
    totals again, so the table never double counts.

    A streaming aggregate keeps the shuffle partition count it was first
    started with (it is recorded in the checkpoint) and adaptive execution
    does not coalesce it, so the session's setting, sized for batch jobs,
    is replaced by `state_partitions` while the query starts.
    """
    written: list[str] = []

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the merge reads it twice
        written.append(merge_into_versioned(batch.sparkSession, table_dir, batch,
                                            ["year", "month"], MONTHLY_SCHEMA))
        batch.unpersist()
        if len(written) > KEPT_SNAPSHOTS:
            delete_folder(batch.sparkSession, written.pop(0))

    writer = (monthly_counts_stream(extract_stream(spark, source, files_per_batch))
              .writeStream.outputMode("update").foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    session_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", session_partitions)


def read_monthly_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    latest = read_latest(spark, table_dir, MONTHLY_SCHEMA)
    return latest if latest is not None else spark.createDataFrame([], MONTHLY_SCHEMA)


def extracts_glob(data_dir: str) -> str:
    """The incident extract files of a data folder."""
    return f"{data_dir.rstrip('/')}/crime_extract_*.parquet"


def stream_ingest_incident_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every extract file into a Parquet table and return the table."""
    out = fresh_dir(spark, "stream_ingest")
    start_extract_ingest(spark, extracts_glob(data_dir), f"{out}/table", f"{out}/checkpoint",
                         files_per_batch=BACKLOG_FILES_PER_BATCH).awaitTermination()
    return spark.read.schema(INCIDENT_SCHEMA).parquet(f"{out}/table")


def stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every extract file through the running monthly count."""
    out = fresh_dir(spark, "stream_monthly")
    start_monthly_counts(spark, extracts_glob(data_dir), f"{out}/table", f"{out}/checkpoint",
                         files_per_batch=BACKLOG_FILES_PER_BATCH).awaitTermination()
    return read_monthly_counts(spark, f"{out}/table")
