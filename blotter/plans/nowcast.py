"""Incidents of recent months once late reports are in.

Reports of an incident come in over months, so the latest months look calmer
than they were. How much older months grew from one age to the next tells by how
much younger ones still will (the chain-ladder method of insurers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import date_from_us_text
from blotter.plans import sql_checks as q
from blotter.plans.ingest import current_reports


def nowcast(reports: DataFrame) -> DataFrame:
    """year, month, reported and estimate of each month of occurrence.

    `reports` have the dates date_occ and date_rptd. The latest month of report may be
    incomplete and is left out, as are reports made in an earlier month than they occurred.
    From the first aggregation on, the data is one row per month and delay.
    """
    def month(date: str):
        return F.year(date) * 12 + F.month(date) - 1

    counts = (reports.select(month("date_occ").alias("month"), month("date_rptd").alias("seen"))
              .where("seen >= month").groupBy("month", "seen").agg(F.count(F.lit(1)).alias("n")))
    latest = counts.agg((F.max("seen") - 1).alias("latest"))
    triangle = counts.join(F.broadcast(latest), F.col("seen") <= F.col("latest")).select(
        "month", (F.col("latest") - F.col("month")).alias("age"), (F.col("seen") - F.col("month")).alias("delay"), "n")
    # A report with delay d counts at age a from a = d on, in months older than a.
    grown = triangle.where("age > 0").withColumn("at", F.explode(F.sequence(
        F.greatest(F.col("delay") - 1, F.lit(0)), F.col("age") - 1)))
    factors = grown.groupBy("at").agg(
        F.sum("n").alias("after"), F.sum(F.when(F.col("delay") <= F.col("at"), F.col("n")).otherwise(0)).alias("before"))
    growth = factors.where("before > 0").agg(F.collect_list(
        F.struct("at", (F.col("after") / F.col("before")).alias("factor"))).alias("growth"))
    months = triangle.groupBy("month", "age").agg(F.sum("n").alias("reported"))
    still_to_come = F.aggregate(F.array_sort(F.filter("growth", lambda g: g["at"] >= F.col("age"))), F.lit(1.0),
                                lambda product, g: product * g["factor"])
    return months.join(F.broadcast(growth)).select(
        F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).cast("int").alias("month"),
        "reported", (F.col("reported") * still_to_come).alias("estimate"))


def nowcast_recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = current_reports(spark, data_dir, "date_occ", "date_rptd")
    dated = reports.select(*[date_from_us_text(c).alias(c) for c in ("date_occ", "date_rptd")])
    return nowcast(dated.where("date_occ is not null and date_rptd is not null"))


NOWCAST_RECENT_MONTHS_SQL = f"""
WITH {q.REPORTS_CTE},
dated AS (SELECT {q.us_date('date_occ')} AS o, {q.us_date('date_rptd')} AS r FROM reports),
months AS (SELECT year(o) * 12 + month(o) - 1 AS m, year(r) * 12 + month(r) - 1 AS s FROM dated
           WHERE o IS NOT NULL AND r IS NOT NULL),
kept AS (SELECT m, s - m AS delay, (SELECT max(s) - 1 FROM months WHERE s >= m) - m AS age
         FROM months WHERE s >= m AND s < (SELECT max(s) FROM months WHERE s >= m)),
ages AS (SELECT unnest(range(0, (SELECT max(age) + 1 FROM kept))) AS a),
factors AS (
  SELECT a, COUNT(*) FILTER (delay <= a + 1) / nullif(COUNT(*) FILTER (delay <= a), 0) AS f
  FROM ages JOIN kept ON age >= a + 1 GROUP BY a)
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, COUNT(*) AS reported,
       COUNT(*) * coalesce((SELECT product(coalesce(f, 1)) FROM factors WHERE a >= k.age), 1) AS estimate
FROM kept k GROUP BY m, age
"""
