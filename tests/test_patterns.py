"""Reports that look for patterns in time and space, against brute force and planted cases.

All incidents are made up for the tests.
"""

import datetime as dt
import itertools
import math
import os
import random
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.plans import crime_cube, emerging, level_shifts, nowcast
from blotter.streaming import burglary_alerts
from blotter.testing import duckdb_rows, row_differences


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("run, sql", [
    (crime_cube.crime_cube, crime_cube.CRIME_CUBE_SQL),
    (nowcast.nowcast_recent_months, nowcast.NOWCAST_RECENT_MONTHS_SQL),
    (burglary_alerts.live_burglary_alerts, burglary_alerts.LIVE_BURGLARY_ALERTS_SQL)])
def test_report_matches_sql(spark, sf_medium, run, sql):
    expected = duckdb_rows(sql, sf_medium)
    assert expected and row_differences(rows_of(run(spark, sf_medium)), expected) == []


def test_cube_keeps_null_groups_apart_from_totals(spark):
    table = spark.createDataFrame([(1, None), (1, None), (1, "x"), (None, "x")], "a int, b string")
    assert sorted(rows_of(crime_cube.cube_counts(table, ["a", "b"])), key=str) == sorted([
        ("", None, None, 4), ("a", 1, None, 3), ("a", None, None, 1), ("b", None, None, 2), ("b", None, "x", 2),
        ("a,b", 1, None, 2), ("a,b", 1, "x", 1), ("a,b", None, "x", 1)], key=str)


def test_nowcast_beats_raw_counts_at_past_dates(spark):
    pick = random.Random(1)
    first = dt.date(2019, 1, 1)
    rows = []
    for _ in range(12_000):
        occurred = first + dt.timedelta(pick.randrange(1_000))
        rows.append((occurred, occurred + dt.timedelta(int(pick.expovariate(1 / 60)))))
    reports = spark.createDataFrame(rows, "date_occ date, date_rptd date")
    for cut in (dt.date(2020, 7, 10), dt.date(2021, 3, 20)):
        final = {}
        for occurred, _ in rows:
            final[occurred.year, occurred.month] = final.get((occurred.year, occurred.month), 0) + 1
        known = nowcast.nowcast(reports.where(F.col("date_rptd") <= F.lit(cut))).collect()
        assert all(r["estimate"] >= r["reported"] for r in known)
        recent = sorted(known, key=lambda r: (r["year"], r["month"]))[-4:]
        errors = {c: sum(abs(r[c] - final[r["year"], r["month"]]) for r in recent) for c in ("reported", "estimate")}
        assert errors["estimate"] < errors["reported"] / 2


def test_alerts_survive_restarts_and_any_order(spark, workdir):
    def report(number, day, lat, code=310):
        return number, f"01/{day:02d}/2021 12:00:00 AM", code, lat, -118.0

    # 3 follows 1 and 2; 4 is too far, 5 too late, 6 no burglary, 7 on the same day as 1; 8 is itself twice.
    reports = [report(1, 1, 34.0), report(2, 3, 34.001), report(3, 10, 34.0), report(4, 10, 34.01), report(5, 25, 34.0),
               report(6, 11, 34.0, 624), report(7, 1, 34.0), report(8, 5, 35.0), report(8, 7, 35.0), report(3, 10, 34.0)]
    expected = {(2, dt.date(2021, 1, 3)), (3, dt.date(2021, 1, 10))}
    files = os.path.join(workdir, "files")
    spark.createDataFrame(reports, "dr_no long, date_occ string, crm_cd int, lat double, lon double").repartition(
        len(reports)).write.parquet(files)
    parts = sorted(os.path.join(files, f) for f in os.listdir(files) if f.endswith(".parquet"))
    for order in (parts, parts[::-1]):
        landing, table, progress = (os.path.join(workdir, str(order is parts), x) for x in ("in", "out", "progress"))
        os.makedirs(landing)
        for arriving in itertools.batched(order, 4):  # a stop and restart after each batch
            for path in arriving:
                shutil.copy(path, landing)
            burglary_alerts.start_burglary_alerts(spark, landing, table, progress, files_per_batch=3).awaitTermination()
        found = rows_of(spark.read.schema(burglary_alerts.ALERT_SCHEMA).parquet(table).select("dr_no", "date_occ"))
        assert len(found) == 2 and set(found) == expected
        # What has arrived is kept as a table, not in the memory of a stream's state.
        assert not os.path.exists(os.path.join(progress, "state"))


def cheapest_split(x, shortest, penalty):
    """The best of all splits of a series, tried one by one."""
    n, noise = len(x), np.mean(np.diff(x) ** 2) / 2
    best = None
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= shortest:
                cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                cost += penalty * math.log(n) * noise * k
                if best is None or cost < best[0] - 1e-9:
                    best = cost, list(cuts)
    return best[1]


def test_level_shifts(spark):
    draw = np.random.default_rng(2)
    for _ in range(30):
        x = np.concatenate([draw.poisson(m, draw.integers(3, 9)) for m in draw.integers(2, 30, 3)]).astype(float)
        assert level_shifts.best_shifts(x, 3, 1.0) == cheapest_split(x, 3, 1.0)
    assert level_shifts.best_shifts(np.ones(40)) == [] and level_shifts.best_shifts(np.zeros(0)) == []
    start = 2015 * 12
    rows = [(1, start + k, 100 + k % 3 + 40 * (k >= 20)) for k in range(49)] + [(2, start + k, 5) for k in range(49)]
    rows += [(3, start + k, 10) for k in range(24, 49)]  # no incidents in the first two years
    got = rows_of(level_shifts.level_shifts(spark.createDataFrame(rows, "area int, month int, incidents long")))
    assert [r[:3] for r in sorted(got)] == [(1, 2016, 9), (3, 2017, 1)]
    assert row_differences([r[3:] for r in got if r[0] == 3], [(0.0, 10.0)]) == []


def scan(incidents):
    """Best square of each cell, all tried one by one."""
    latest, n, out = max(d for d, _, _ in incidents), len(incidents), {}
    for lat, lon in {(a, b) for _, a, b in incidents}:
        best = None
        for side in (1, 3, 5, 7, 9, 11):
            around = [d for d, a, b in incidents if abs(a - lat) <= side // 2 and abs(b - lon) <= side // 2]
            for days in range(1, 29):
                c = sum((latest - d).days < days for d in around)
                e = len(around) * sum((latest - d).days < days for d, _, _ in incidents) / n
                if c > e:
                    llr = c * math.log(c / e) + ((n - c) * math.log((n - c) / (n - e)) if c < n else 0)
                    if best is None or llr > best[-1] + 1e-12:
                        best = side, days, c, e, llr
        if best:
            out[lat, lon] = best
    return out


def test_emerging_clusters(spark):
    pick = random.Random(3)
    last = dt.date(2021, 6, 30)
    rows = [(last - dt.timedelta(pick.randrange(300)), 3400 + pick.randrange(12), -11800 - pick.randrange(12))
            for _ in range(600)]
    planted = [(last - dt.timedelta(pick.randrange(5)), 3405, -11805 - pick.randrange(2)) for _ in range(15)]
    for incidents, clear in ((rows, False), (rows + planted, True)):
        table = spark.createDataFrame(incidents, "day date, cell_lat int, cell_lon int")
        got = emerging.emerging_clusters_of(table, 199).collect()
        expected = scan(incidents)
        assert {(r["cell_lat"], r["cell_lon"]) for r in got} == set(expected)
        for r in got:
            side, days, c, e, llr = expected[r["cell_lat"], r["cell_lon"]]
            assert (r["side"], r["days"], r["incidents"]) == (side, days, c)
            assert math.isclose(r["expected"], e) and math.isclose(r["llr"], llr)
        assert (min(r["p_value"] for r in got) <= 0.01) == clear
    assert emerging.emerging_clusters_of(table.limit(0)).count() == 0
