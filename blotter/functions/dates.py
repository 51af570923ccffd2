"""Dates written as US 12-hour date-time text, such as '01/08/2015 12:00:00 AM'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact text form: two-digit month and day, four-digit year, a 12-hour
# clock time and an upper-case AM or PM marker.
US_DATE_TIME_PATTERN = (
    r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)$"
)
US_DATE_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_us_text(c: Column | str) -> Column:
    """The date of a US date-time text; the time of day is discarded.

    Text not in the exact form, or naming an impossible day such as 30
    February, gives null rather than an error.
    """
    c = _col(c)
    return F.when(
        c.rlike(US_DATE_TIME_PATTERN), F.try_to_date(c, US_DATE_TIME_FORMAT)
    )


def year_of(d: Column | str) -> Column:
    return F.year(_col(d))


def month_of(d: Column | str) -> Column:
    return F.month(_col(d))
