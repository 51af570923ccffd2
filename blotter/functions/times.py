"""Times of day written as HHMM integers without padding (5 is 00:05)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_hhmm(c: Column | str) -> Column:
    """True for 0 to 2359 with minutes below 60; null for a null time."""
    c = _col(c)
    return (c >= 0) & (c <= 2359) & (c % 100 < 60)


def hour_from_hhmm(c: Column | str) -> Column:
    """The hour of a valid HHMM time by integer division; null otherwise."""
    c = _col(c)
    return F.when(valid_hhmm(c), (c / 100).cast("int"))


def minute_from_hhmm(c: Column | str) -> Column:
    c = _col(c)
    return F.when(valid_hhmm(c), (c % 100).cast("int"))


def time_from_hhmm(c: Column | str) -> Column:
    """The timestamp without zone 1970-01-01 HH:MM:00 of a valid HHMM time.

    Invalid times (2400, 1275, 12345, negatives) and null give null.  The
    value carries no zone, so the session time zone has no effect.
    """
    c = _col(c)
    return F.make_timestamp_ntz(
        F.lit(1970), F.lit(1), F.lit(1),
        hour_from_hhmm(c), minute_from_hhmm(c), F.lit(0),
    )


def zero_pad(c: Column | str, width: int = 4) -> Column:
    """Decimal text of `c` padded on the left with '0' to `width` characters.

    Longer text is cut to its first `width` characters, so 12345 gives '1234'.
    """
    return F.lpad(_col(c).cast("string"), width, "0")


# Parts of the day by hour: [5, 12) morning, [12, 17) afternoon,
# [17, 21) evening, every other hour night.
PARTS_OF_DAY = (("Morning", 5, 12), ("Afternoon", 12, 17), ("Evening", 17, 21))
NIGHT = "Night"


def part_of_day(hour: Column | str) -> Column:
    """Label of an hour of the day; a null hour gives null, never 'Night'."""
    h = _col(hour)
    label = F.when(h.isNull(), F.lit(None).cast("string"))
    for name, start, end in PARTS_OF_DAY:
        label = label.when((h >= start) & (h < end), F.lit(name))
    return label.otherwise(F.lit(NIGHT))
