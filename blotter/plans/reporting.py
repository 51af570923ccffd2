"""How long incidents take to be reported, per patrol area.

The delay of a report is the whole days from the day the crime occurred to
the day it was reported.  Per area the job gives the number of reports with
both days readable, the mean delay, the exact median and 90th percentile, and
the number of late reports (reported six calendar months or more after the
crime).

The percentiles are exact and still aggregate partially on the map side:
delays are whole days inside the span of the data (a few thousand distinct
values), so each task keeps one count per distinct delay and the merge is
bounded by that span, not by the row count.  A hot area therefore costs one
small partial state per task rather than one large task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import date_from_us_text
from blotter.plans import sql_checks as q
from blotter.tables import load_incidents

# Months after the occurrence from which a report counts as late.
LATE_AFTER_MONTHS = 6


def with_reporting_delay(incidents: DataFrame) -> DataFrame:
    """Add occurred_on, reported_on, delay_days and is_late; null dates give
    null delays and a null is_late."""
    dated = incidents.withColumns({
        "occurred_on": date_from_us_text("date_occ"),
        "reported_on": date_from_us_text("date_rptd"),
    })
    return dated.withColumns({
        "delay_days": F.date_diff("reported_on", "occurred_on"),
        "is_late": F.col("reported_on") >= F.add_months("occurred_on", LATE_AFTER_MONTHS),
    })


def delay_summary(incidents: DataFrame, *keys: str) -> DataFrame:
    """Per group of `keys`: reports, mean, median and 90th percentile of the
    delay in days, and late reports.  Rows whose delay is unknown are left
    out of every figure."""
    timed = with_reporting_delay(incidents.select(*keys, "date_occ", "date_rptd")) \
        .where(F.col("delay_days").isNotNull())
    quantiles = F.percentile(F.col("delay_days"), F.array(F.lit(0.5), F.lit(0.9)))
    summary = timed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("delay_days").alias("mean_delay_days"),
        quantiles.alias("_q"),
        F.count_if("is_late").alias("late_reports"),
    )
    return summary.select(
        *keys, "reports", "mean_delay_days",
        F.col("_q")[0].alias("median_delay_days"),
        F.col("_q")[1].alias("p90_delay_days"),
        "late_reports",
    )


def reporting_delay_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting delay figures per patrol area, slowest median first."""
    return delay_summary(load_incidents(spark, data_dir), "area").orderBy(
        F.col("median_delay_days").desc(), F.col("area").asc_nulls_first())


# Check of reporting_delay_by_area in DuckDB over the raw extracts.
REPORTING_DELAY_BY_AREA_SQL = f"""
WITH {q.INCIDENTS_CTE},
dated AS (
  SELECT area, {q.us_date('date_occ')} AS occurred_on, {q.us_date('date_rptd')} AS reported_on
  FROM incidents
),
timed AS (
  SELECT area, CAST(reported_on - occurred_on AS INTEGER) AS delay_days,
         reported_on >= occurred_on + INTERVAL 6 MONTH AS is_late
  FROM dated WHERE occurred_on IS NOT NULL AND reported_on IS NOT NULL
)
SELECT area, COUNT(*) AS reports, avg(delay_days) AS mean_delay_days,
       quantile_cont(delay_days, 0.5) AS median_delay_days,
       quantile_cont(delay_days, 0.9) AS p90_delay_days,
       COUNT(*) FILTER (WHERE is_late) AS late_reports
FROM timed GROUP BY area
ORDER BY median_delay_days DESC, area NULLS FIRST
"""
