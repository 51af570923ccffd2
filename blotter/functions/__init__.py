"""Column functions: each takes and returns a `Column` and runs in the JVM,
except `geodesic_km`, an Arrow-batched pandas UDF."""

from blotter.functions.dates import date_from_us_text, month_of, year_of
from blotter.functions.times import (
    hour_from_hhmm,
    part_of_day,
    time_from_hhmm,
    valid_hhmm,
    zero_pad,
)

__all__ = [
    "date_from_us_text",
    "hour_from_hhmm",
    "month_of",
    "part_of_day",
    "time_from_hhmm",
    "valid_hhmm",
    "year_of",
    "zero_pad",
]
