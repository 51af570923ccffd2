"""Places where incidents have lately risen more than in the city as a whole.

A space-time scan looks at squares around every map cell over the last days, up
to four weeks. A square stands out if it holds more of those days' incidents than its
share of all incidents suggests, measured by a likelihood ratio. As so many
squares are tried, some stand out by chance. So the dates are shuffled among the
incidents many times, and a find counts for as much as it beats what shuffling gives.

Incidents are counted per cell and day first. From there on the work depends on
the area of the city, not on the number of incidents; every shuffle is a task's row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import date_from_us_text
from blotter.operators.filters import filter_located
from blotter.plans.hotspots import CELL, map_cell
from blotter.plans.ingest import current_reports

SIDES, DAYS, SHUFFLES = (1, 3, 5, 7, 9, 11), 28, 999
#: Cells with incidents that a scan takes, about as many km2: more than any city, but bounded.
MOST_CELLS = 200_000
#: Cell numbers in a row, more than there are on Earth even around the date line.
_ROW = 1 << 17


class Squares:
    """Sums over squares of cells around each cell, for counts in the order of `lat` and `lon`."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray):
        keys = lat.astype(np.int64) * _ROW + lon  # ascending
        self.runs = [[(np.searchsorted(keys, keys + up * _ROW - side // 2),
                       np.searchsorted(keys, keys + up * _ROW + side // 2, "right"))
                      for up in range(-(side // 2), side // 2 + 1)] for side in SIDES]

    def sums(self, counts: np.ndarray) -> Iterator[np.ndarray]:
        """Per side, the sums of the last axis of `counts` over the square around each cell."""
        before = np.concatenate([np.zeros_like(counts[..., :1]), np.cumsum(counts, -1)], -1)
        for runs in self.runs:
            yield sum(before[..., end] - before[..., start] for start, end in runs)


def likelihood_ratios(squares: Squares, totals: np.ndarray, by_day: np.ndarray) -> Iterator[tuple]:
    """Per side: incidents, expected and llr by days back (rows) and cell; -inf where no more than expected.

    `by_day` has the incidents of the latest day, of the one before, and so on, by cell.
    """
    n = int(totals.sum())
    recent = np.cumsum(by_day, 0)
    of_days = recent.sum(1)[:, None]
    for around, found in zip(squares.sums(totals), squares.sums(recent)):
        expected = around * of_days / n
        llr = np.full(found.shape, -np.inf)
        more = found > expected
        c, e = found[more], expected[more]
        rest = np.where(c < n, (n - c) * np.log(np.maximum(n - c, 1) / (n - e)), 0)
        llr[more] = c * np.log(c / e) + rest
        yield found, expected, llr


def shuffled(totals: np.ndarray, of_days: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Counts by day and cell after the dates of all incidents were shuffled."""
    left, out = totals.copy(), np.zeros((len(of_days), len(totals)), np.int64)
    for day, count in enumerate(of_days):
        if left.sum() < 10 ** 9:
            out[day] = random.multivariate_hypergeometric(left, count, method="marginals")
            left -= out[day]
        else:  # so many that drawing with replacement makes no difference
            out[day] = random.multinomial(count, totals / totals.sum())
    return out


def emerging_clusters_of(incidents: DataFrame, shuffles: int = SHUFFLES) -> DataFrame:
    """The square and days of largest llr for each cell with more incidents than expected around it.

    `incidents` have day (a date), cell_lat and cell_lon. Ties go to the smaller
    square, then to fewer days. p_value is the share of shuffles, the data
    included, that have any square with an llr as large.
    """
    spark = incidents.sparkSession
    schema = "cell_lat int, cell_lon int, side int, days int, incidents long, expected double, llr double, p_value double"
    latest = incidents.agg(F.max("day").alias("latest"))
    back = F.date_diff("latest", "day")
    cells = (incidents.join(F.broadcast(latest)).groupBy(*CELL)
             .agg(F.count(F.lit(1)).alias("total"),
                  *[F.count_if(back == d).alias(f"day_{d}") for d in range(DAYS)])
             .orderBy(*CELL).limit(MOST_CELLS + 1).toPandas())
    if len(cells) > MOST_CELLS:
        raise ValueError(f"the incidents cover more than {MOST_CELLS} map cells; scan one region at a time")
    if cells.empty:
        return spark.createDataFrame([], schema)
    lat, lon, totals = (cells[c].to_numpy(np.int64) for c in (*CELL, "total"))
    by_day = cells[[f"day_{d}" for d in range(DAYS)]].to_numpy(np.int64).T
    of_days = by_day.sum(1)

    def largest(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        squares = Squares(lat, lon)
        for table in tables:
            yield pd.DataFrame({"llr": [
                max(llr.max() for _, _, llr in likelihood_ratios(
                    squares, totals, shuffled(totals, of_days, np.random.default_rng(seed)))) for seed in table["id"]]})

    tasks = max(1, min(shuffles, spark.sparkContext.defaultParallelism * 2))
    by_chance = np.sort(spark.range(0, shuffles, 1, tasks).mapInPandas(largest, "llr double").toPandas()["llr"])

    best = pd.DataFrame({"cell_lat": lat, "cell_lon": lon, "side": 0, "days": 0, "incidents": 0,
                         "expected": 0.0, "llr": -np.inf})
    for side, (found, expected, llr) in zip(SIDES, likelihood_ratios(Squares(lat, lon), totals, by_day)):
        days = np.argmax(llr, 0)  # the first of equal ones
        at = days, np.arange(len(lat))
        better = llr[at] > best["llr"].to_numpy()
        for column, values in (("side", np.full(len(lat), side)), ("days", days + 1), ("incidents", found[at]),
                               ("expected", expected[at]), ("llr", llr[at])):
            best.loc[better, column] = values[better]
    best = best[best["llr"] > -np.inf].copy()
    as_large = len(by_chance) - np.searchsorted(by_chance, best["llr"].to_numpy() - 1e-9)
    best["p_value"] = (1 + as_large) / (1 + len(by_chance))
    return spark.createDataFrame(best, schema) if len(best) else spark.createDataFrame([], schema)


def emerging_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = filter_located(current_reports(spark, data_dir, "date_occ", "lat", "lon"))
    return emerging_clusters_of(reports.select(
        date_from_us_text("date_occ").alias("day"), map_cell("lat").alias("cell_lat"),
        map_cell("lon").alias("cell_lon")).where("day is not null"))
