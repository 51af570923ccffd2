"""Alerts for burglaries that follow others close by, while reports stream in.

The burglaries of each micro-batch meet those of their surroundings and fortnight,
whichever of the two is reported first. All burglaries that have arrived are kept as a
table beside the stream's progress, so a late report still raises the alerts that it
should, and memory does not grow with the reports. Alerts that the table of alerts
already has are not appended again, so a batch may run twice. Restarted from its
checkpoint, the job goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.dates import date_from_us_text
from blotter.functions.geodesic import geodesic_km
from blotter.operators.filters import filter_located
from blotter.operators.nearby import cell, cells_around
from blotter.plans import sql_checks as q
from blotter.plans.near_repeats import BURGLARY_CODES, NEAR_DAYS, NEAR_KM
from blotter.streaming.extracts import BACKLOG_FILES_PER_BATCH, extract_stream, extracts_glob
from blotter.tables import fresh_dir, union_all

ALERT_SCHEMA = "dr_no long, date_occ date, lat double, lon double"
BURGLARY = ["dr_no", "date_occ", "lat", "lon"]
SPOT = ["date_occ", "lat", "lon"]


def burglaries(reports: DataFrame) -> DataFrame:
    """dr_no, date_occ (a date), lat and lon of dated burglaries at a real place."""
    found = filter_located(reports.where(F.col("crm_cd").isin(*BURGLARY_CODES))).select(
        "dr_no", date_from_us_text("date_occ").alias("date_occ"), "lat", "lon")
    return found.where("date_occ is not null")


def alerts(found: DataFrame, others: DataFrame, km: float = NEAR_KM, days: int = NEAR_DAYS) -> DataFrame:
    """Each burglary of `found` that one of `others` with another number preceded by 1 to `days` days within `km`, once.

    Places are compared once per day, however many burglaries they had.
    """
    period = F.floor(F.unix_date("date_occ") / days)
    later = (found.select(*SPOT).distinct().withColumn("period", F.explode(F.array(period - 1, period)))
             .withColumn("cell", F.explode(cells_around("lat", "lon", km))))
    earlier = others.groupBy(*SPOT).agg(F.min("dr_no").alias("lowest"), F.max("dr_no").alias("highest")).select(
        cell("lat", "lon", km).alias("cell"), period.alias("period"), F.col("date_occ").alias("near_date"),
        F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), "lowest", "highest")
    near = (later.join(earlier, ["cell", "period"])
            .where(F.date_diff("date_occ", "near_date").between(1, days))
            .where(geodesic_km("lat", "lon", "near_lat", "near_lon") <= km)
            .groupBy(*SPOT).agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest")))
    # Another number is among them unless the lowest and the highest are this one.
    return found.join(near, SPOT).where("lowest <> dr_no or highest <> dr_no").select(*BURGLARY).distinct()


def start_burglary_alerts(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                          available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Append the alerts that arriving report files raise to the Parquet table at `table_path`."""
    known_path = f"{checkpoint.rstrip('/')}/burglaries"
    for path in (table_path, known_path):  # from the start, both can be read
        spark.createDataFrame([], ALERT_SCHEMA).write.mode("append").parquet(path)

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        arrived = burglaries(batch).distinct().persist()
        first, last = arrived.agg(F.min("date_occ"), F.max("date_occ")).first()
        if first is not None:
            in_reach = F.col("date_occ").between(F.date_sub(F.lit(first), NEAR_DAYS), F.date_add(F.lit(last), NEAR_DAYS))
            known, issued = (batch.sparkSession.read.schema(ALERT_SCHEMA).parquet(path).where(in_reach)
                             for path in (known_path, table_path))
            found = union_all([alerts(arrived, arrived.union(known)), alerts(known, arrived)]).distinct()
            found.join(issued, BURGLARY, "left_anti").write.mode("append").parquet(table_path)
            # Last, so that a batch which is run again after a stop still raises its alerts.
            arrived.join(known, BURGLARY, "left_anti").write.mode("append").parquet(known_path)
        arrived.unpersist()

    writer = (extract_stream(spark, source, files_per_batch).writeStream.foreachBatch(raise_alerts)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def live_burglary_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every extract file through the alerts and return the table of alerts."""
    out = fresh_dir(spark, "burglary_alerts")
    start_burglary_alerts(spark, extracts_glob(data_dir), f"{out}/table", f"{out}/checkpoint",
                          files_per_batch=BACKLOG_FILES_PER_BATCH).awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/table")


LIVE_BURGLARY_ALERTS_SQL = f"""
WITH {q.INCIDENTS_CTE},
burglaries AS (
  SELECT DISTINCT dr_no, {q.us_date('date_occ')} AS day, lat, lon FROM incidents
  WHERE crm_cd IN (310, 320) AND {q.LOCATED} AND {q.us_date('date_occ')} IS NOT NULL),
pairs AS (
  SELECT a.dr_no, a.day, a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2
  FROM burglaries a JOIN burglaries b
    ON a.dr_no <> b.dr_no AND b.day BETWEEN a.day - 14 AND a.day - 1 AND abs(a.lat - b.lat) < 0.01),
{q.vincenty_ctes('pairs')}
SELECT DISTINCT dr_no, day AS date_occ, lat1 AS lat, lon1 AS lon FROM measured WHERE km <= 0.2
"""
