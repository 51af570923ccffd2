"""Incidents inside any rectangle of the map, from a table stored so that near places lie in the same files.

Rows are laid out along a space-filling curve (Z-order) over latitude and longitude.
Each file and row group then covers a small part of the map, and the Parquet
reader skips those whose least and greatest coordinates lie outside the rectangle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans import sql_checks as q
from blotter.schemas import INCIDENT_SCHEMA
from blotter.sources.readers import read_parquet
from blotter.sources.writers import write_parquet
from blotter.tables import job_dir, load_incidents

# Steps of the curve along each axis: 2^24, or about 2 m.
BITS = 24


def curve_place(lat: str = "lat", lon: str = "lon") -> Column:
    """Where a point lies on the curve: the bits of both coordinates, taken in turn. Null for a null coordinate."""

    def steps(degrees: str, reach: int) -> Column:
        within = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col(degrees) + reach) / (2 * reach)))
        return F.when(F.col(degrees).isNotNull(), F.floor(within * ((1 << BITS) - 1)))

    def spread(value: Column, shift: int) -> Column:
        return reduce(Column.bitwiseOR, [
            F.shiftleft(F.shiftright(value, i).bitwiseAND(F.lit(1).cast("long")), 2 * i + shift) for i in range(BITS)])

    return spread(steps(lat, 90), 1).bitwiseOR(spread(steps(lon, 180), 0))


def store_by_place(incidents: DataFrame, path: str, files: int | None = None) -> None:
    """Write the rows in the order of the curve, as `files` files or as many as Spark finds fit."""
    ordered = incidents.withColumn("_place", curve_place())
    ranges = ordered.repartitionByRange(files, "_place") if files else ordered.repartitionByRange("_place")
    write_parquet(ranges.sortWithinPartitions("_place").drop("_place"), path)


def in_window(incidents: DataFrame, south: float, west: float, north: float, east: float) -> DataFrame:
    """Rows inside the rectangle, borders included; both tests reach the Parquet reader."""
    return incidents.where(F.col("lat").between(south, north) & F.col("lon").between(west, east))


def incidents_in_map_window(spark: SparkSession, data_dir: str, south: float = 34.0, west: float = -118.35,
                            north: float = 34.1, east: float = -118.25) -> DataFrame:
    """All incident rows inside a rectangle, the city's centre unless another is given."""
    path = f"{job_dir(spark, 'incidents_by_place', data_dir)}/incidents"
    store_by_place(load_incidents(spark, data_dir), path)
    return in_window(read_parquet(spark, path, INCIDENT_SCHEMA), south, west, north, east)


INCIDENTS_IN_MAP_WINDOW_SQL = f"""
WITH {q.INCIDENTS_CTE}
SELECT * FROM incidents WHERE lat BETWEEN 34.0 AND 34.1 AND lon BETWEEN -118.35 AND -118.25
"""
