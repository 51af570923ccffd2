"""Months in which an area's number of incidents moved to a new lasting level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import date_from_us_text
from blotter.plans.ingest import current_reports

#: Months that a level lasts at least, and how much a shift must explain, in log-months of noise.
SHORTEST_LEVEL, PENALTY = 12, 3.0


def best_shifts(counts: np.ndarray, shortest: int = SHORTEST_LEVEL, penalty: float = PENALTY) -> list[int]:
    """Where new levels start in the cheapest split of a series.

    A split costs the squared differences from each level's mean and a penalty
    for each shift. Ties go to fewer shifts, then to earlier ones.
    """
    n = len(counts)
    if n < 2 * shortest:
        return []
    sums = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    squares = np.concatenate([[0.0], np.cumsum(np.square(counts, dtype=float))])
    per_shift = penalty * np.log(n) * np.mean(np.diff(counts.astype(float)) ** 2) / 2
    equal = 1e-12 * max(1.0, squares[-1])  # costs that differ by rounding only
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for end in range(shortest, n + 1):
        for start in [s for s in best if s <= end - shortest]:
            cost, shifts = best[start]
            cost += squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            if start:
                cost, shifts = cost + per_shift, [*shifts, start]
            known, as_known = best.get(end, (np.inf, []))
            tie = abs(cost - known) <= equal and (len(shifts), shifts) < (len(as_known), as_known)
            if cost < known - equal or tie:
                best[end] = cost, shifts
    return best[n][1]


def level_shifts(months: DataFrame) -> DataFrame:
    """area, year, month and the mean before and after each shift.

    `months` has area, month (years * 12 + month - 1) and incidents, one row each; a missing month has none.
    An area's series is one row per month, so it fits a task however many incidents there are.
    """
    ends = months.agg(F.min("month").alias("first"), F.max("month").alias("last"))

    def shifts(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for areas in tables:
            rows = []
            for area, first, last, series in areas.itertuples(index=False):
                counts = np.zeros(max(last - first, 0))  # the latest month may be incomplete
                for entry in series:
                    if entry["month"] < last:
                        counts[entry["month"] - first] = entry["incidents"]
                edges = [0, *best_shifts(counts), len(counts)]
                for before, start, end in zip(edges, edges[1:-1], edges[2:]):
                    rows.append((area, (first + start) // 12, (first + start) % 12 + 1,
                                 counts[before:start].mean(), counts[start:end].mean()))
            yield pd.DataFrame(rows, columns=["area", "year", "month", "level_before", "level_after"])

    series = months.groupBy("area").agg(F.collect_list(F.struct("month", "incidents")).alias("series"))
    return series.join(F.broadcast(ends)).select("area", "first", "last", "series").mapInPandas(
        shifts, "area int, year int, month int, level_before double, level_after double")


def level_shifts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = current_reports(spark, data_dir, "area", "date_occ").select(
        "area", date_from_us_text("date_occ").alias("day")).where("day is not null")
    return level_shifts(reports.groupBy("area", (F.year("day") * 12 + F.month("day") - 1).alias("month"))
                        .agg(F.count(F.lit(1)).alias("incidents")))
