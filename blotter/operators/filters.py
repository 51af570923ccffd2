"""Row filters.  Each is a plain predicate, so Catalyst pushes it into the
Parquet scan where the column is stored (equality, ranges, null tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import date_from_us_text


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose `column` equals `value` exactly; null never matches."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def filter_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose `column`, as text, matches `pattern` anywhere in it."""
    return df.where(F.col(column).cast("string").rlike(pattern))


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose `column`, as text, starts with `prefix`."""
    return df.where(F.col(column).cast("string").startswith(prefix))


def filter_between(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with low <= column <= high, a range the Parquet reader can use."""
    return df.where(F.col(column).between(low, high))


def filter_null_island(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Drop placeholder locations: either coordinate zero or missing."""
    return df.where(
        F.col(lat).isNotNull() & F.col(lon).isNotNull()
        & (F.col(lat) != 0) & (F.col(lon) != 0)
    )


def filter_located(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows with a real place on Earth: no placeholder, and within 90 and 180 degrees."""
    return filter_null_island(df, lat, lon).where(
        F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180))


def year_text_hint(years, column: str = "date_occ"):
    """A cheap test that every US date text of one of `years` passes.

    A date of year yyyy in the exact text form contains '/yyyy ', so this
    plain substring test reaches the Parquet reader and lets only the rows
    that pass it pay for the pattern check and the parse.  It is a
    prefilter: other text can pass it too.
    """
    text = F.col(column)
    tests = [text.contains(f"/{int(y):04d} ") for y in years]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def filter_year_text(df: DataFrame, year: int, column: str = "date_occ") -> DataFrame:
    """Rows whose US date text in `column` falls in calendar `year`; the
    substring test of `year_text_hint` runs before the parse."""
    return df.where(year_text_hint([year], column)
                    & (F.year(date_from_us_text(column)) == F.lit(int(year))))


def filter_year_date(df: DataFrame, year: int, column: str) -> DataFrame:
    """Rows whose date `column` falls in calendar `year`, as a pushable range."""
    import datetime as dt

    return df.where(F.col(column).between(F.lit(dt.date(year, 1, 1)),
                                          F.lit(dt.date(year, 12, 31))))
