"""Normalising incident rows: typed dates, time of day and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import date_from_us_text
from blotter.functions.times import time_from_hhmm
from blotter.schemas import INCIDENT_COLUMNS

TIME_PART_COLUMNS = ("hour_occ", "minute_occ", "second_occ")


def normalize(df: DataFrame) -> DataFrame:
    """Type both dates and the time of occurrence in one projection.

    date_rptd and date_occ become dates (null when unreadable), time_occ
    becomes a zone-less timestamp on 1970-01-01 (null when not a valid
    HHMM time), and hour_occ, minute_occ and second_occ are its parts.
    """
    ts = time_from_hhmm("time_occ")
    replaced = {
        "date_rptd": date_from_us_text("date_rptd"),
        "date_occ": date_from_us_text("date_occ"),
        "time_occ": ts,
    }
    cols = [replaced[c].alias(c) if c in replaced else F.col(c) for c in INCIDENT_COLUMNS]
    cols += [F.hour(ts).alias("hour_occ"), F.minute(ts).alias("minute_occ"),
             F.second(ts).alias("second_occ")]
    return df.select(*cols)


def with_year_month(df: DataFrame, date_text: str = "date_occ") -> DataFrame:
    """Add integer year and month of a US date-text column.

    The text is parsed once, in a projection of its own, and both parts are
    read from the parsed date.  (Written as year(parse) and month(parse) in
    one projection, the parse would run twice per row: it sits in a
    conditional branch, where common subexpressions are not shared.)
    """
    dated = df.withColumn("_parsed_date", date_from_us_text(date_text))
    return dated.withColumns({"year": F.year("_parsed_date"), "month": F.month("_parsed_date")}) \
        .drop("_parsed_date")
