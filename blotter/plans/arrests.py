"""How often reports of a crime lead to an arrest.

A report may be re-issued in the recent extract once its case is closed, so
each report counts once, by its current status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import date_from_us_text
from blotter.plans import sql_checks as q
from blotter.plans.ingest import current_reports

# Statuses of cases closed by the arrest of an adult or a juvenile.
ARREST_STATUSES = ("AA", "JA")


def arrest_rates(reports: DataFrame) -> DataFrame:
    """Per crime code and year of report: reports, arrests and their ratio.

    An unreadable date gives a null year, a null status is no arrest.
    """
    dated = reports.select("crm_cd", F.year(date_from_us_text("date_rptd")).alias("year"), "status")
    return dated.groupBy("crm_cd", "year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("status").isin(*ARREST_STATUSES)).alias("arrests"),
    ).withColumn("arrest_rate", F.col("arrests") / F.col("reports"))


def arrest_rate_by_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrest_rates(current_reports(spark, data_dir, "crm_cd", "date_rptd", "status"))


ARREST_RATE_BY_CRIME_SQL = f"""
WITH {q.REPORTS_CTE}
SELECT crm_cd, CAST(year({q.us_date('date_rptd')}) AS INTEGER) AS year, COUNT(*) AS reports,
       COUNT(*) FILTER (WHERE status IN ('AA', 'JA')) AS arrests,
       COUNT(*) FILTER (WHERE status IN ('AA', 'JA')) / COUNT(*) AS arrest_rate
FROM reports GROUP BY 1, 2
"""
