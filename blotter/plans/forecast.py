"""Monthly incidents of each patrol area, forecast a year ahead.

Several simple forecasts compete: the same month a year earlier, the area's
monthly mean over that year, their mean, and the same month over three years.
The one that would have done best in the last known year is used.
Everything after the monthly count works on one row per area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import date_from_us_text
from blotter.tables import load_incidents

YEAR = 12


def monthly_history(incidents: DataFrame) -> DataFrame:
    """Per area, a map from month (counted from year 0) to incidents, and the latest month of all areas."""
    day = incidents.select("area", date_from_us_text("date_occ").alias("day")).where("day is not null")
    counts = day.groupBy("area", (F.year("day") * YEAR + F.month("day") - 1).alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.groupBy("area").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("history"),
    ).withColumn("last", counts.agg(F.max("month")).scalar())


def in_month(month: Column) -> Column:
    return F.coalesce(F.try_element_at("history", month.cast("int")), F.lit(0))


def forecasts(month: Column, start: Column) -> Column:
    """Candidate forecasts of a month in the year from `start`, from months before `start` only."""
    same = in_month(month - YEAR)
    level = sum((in_month(start - k) for k in range(1, YEAR + 1)), F.lit(0)) / YEAR
    years = (same + in_month(month - 2 * YEAR) + in_month(month - 3 * YEAR)) / 3
    return F.array(same.cast("double"), level, (same + level) / 2, years)


def forecast_of(history: DataFrame) -> DataFrame:
    """area, year, month, incidents and forecast for the 12 months before the latest one.

    The latest month may be incomplete and is left out.
    """
    start = F.col("last") - YEAR

    def year_from(first: Column) -> DataFrame:
        """Every area with an incident before `first`, for each month of the year from it."""
        known = history.where(F.array_min(F.map_keys("history")) < first)
        months = known.withColumn("at", F.explode(F.sequence(first, first + YEAR - 1)))
        return months.select("area", "at", in_month(F.col("at")).alias("incidents"),
                             forecasts(F.col("at"), first).alias("forecasts"))

    tried = year_from(start - YEAR)
    errors = F.array(*[F.sum(F.abs(F.col("forecasts")[k] - F.col("incidents"))) for k in range(4)])
    # Without a year to try them on, the first one is taken.
    best = tried.agg(F.coalesce(F.array_position(errors, F.array_min(errors)), F.lit(1)).cast("int")).scalar()
    return year_from(start).select(
        "area", F.floor(F.col("at") / YEAR).cast("int").alias("year"),
        (F.col("at") % YEAR + 1).cast("int").alias("month"), "incidents",
        F.element_at("forecasts", best).alias("forecast"))


def forecast_incidents_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_of(monthly_history(load_incidents(spark, data_dir)))
