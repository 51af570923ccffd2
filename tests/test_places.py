"""Clusters, street blocks, report versions and stored layouts, against SQL and brute force.

All incidents and street names here are made up for the tests.
"""

import datetime as dt
import glob
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from blotter.operators.components import connected_components
from blotter.plans import clusters, distinct_places, history, map_window, street_blocks
from blotter.schemas import INCIDENT_SCHEMA
from blotter.testing import duckdb_rows, row_differences

JOBS = [(clusters.incident_clusters, clusters.INCIDENT_CLUSTERS_SQL),
        (street_blocks.same_street_blocks, street_blocks.SAME_STREET_BLOCKS_SQL),
        (history.report_history, history.REPORT_HISTORY_SQL),
        (map_window.incidents_in_map_window, map_window.INCIDENTS_IN_MAP_WINDOW_SQL)]


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql", JOBS)
def test_job_matches_sql(spark, data_root, folder, run, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    expected = duckdb_rows(sql, data_dir)
    assert expected and row_differences(rows_of(run(spark, data_dir)), expected) == []


def test_components_of_text_ids(spark):
    links = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y"), ("z", "z"), (None, "a")], "a string, b string")
    assert dict(rows_of(connected_components(links))) == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}


def _columns(rows):
    import numpy as np

    return np.array(rows, float).T


def test_planted_spellings_share_a_block(spark):
    here, away = (34.0, -118.0), (34.1, -118.0)
    rows = [("100 N JUNIPER  ST", *here)] * 3 + [
        ("100 n Juniper st ", *here), ("100 N JUNIPR ST", *here), ("100 N JUNPIR ST", *here), ("100 N JUNIPRE ST", *here),
        ("100 N JUMIPER ST", *away),  # one letter off, but elsewhere
        ("200 N JUNIPER ST", *here), ("100 S JUNIPER ST", *here), ("100 N ELMS ST", *here), ("100 N ELM ST", *here),
        ("100 N 45TH1 ST", *here), ("100 N 46TH1 ST", *here), ("CEDAR", 0.0, 0.0), ("CEDER", 0.0, 0.0), ("", *here),
        (None, *here)]
    got = {r["location"]: r for r in street_blocks.street_blocks(
        spark.createDataFrame(rows, "location string, lat double, lon double")).collect()}
    same = {"100 N JUNIPER  ST", "100 n Juniper st ", "100 N JUNIPR ST", "100 N JUNPIR ST", "100 N JUNIPRE ST"}
    assert {k for k, r in got.items() if r["block"] == "100 N JUNIPER ST"} == same
    assert got["100 N JUNIPER  ST"]["incidents"] == 3 and got[None]["block"] is None
    assert all(got[k]["block"] == k for k in set(got) - same - {None})


def report(dr_no, **values):
    return Row(**(dict.fromkeys(INCIDENT_SCHEMA.fieldNames()) | {"dr_no": dr_no} | values))


def test_history_keeps_versions_and_reruns_write_nothing(spark, workdir):
    deliveries = [
        [report(1, status="IC"), report(2, status="IC"), report(2, status="IC"), report(3)],
        [report(1, status="AA"), report(2, status="IC"), report(4, status="IC")],
        [report(1, status="IC"), report(3, status="IC")]]
    tables = [spark.createDataFrame(rows, INCIDENT_SCHEMA) for rows in deliveries]
    table = os.path.join(workdir, "reports")
    with pytest.raises(ValueError):
        history.apply_delivery(spark, table, tables[1], 2)
    # What a run that died left behind.
    os.makedirs(os.path.join(table, "delivery_000001", "v00000001", "_temporary"))
    assert [history.apply_delivery(spark, table, t, n) for n, t in enumerate(tables, 1)] == [True] * 3
    expected = [(1, "IC", 1, 2), (1, "AA", 2, 3), (1, "IC", 3, None), (2, "IC", 1, None), (3, None, 1, 3),
                (3, "IC", 3, None), (4, "IC", 2, None)]
    columns = ["dr_no", "status", "valid_from", "valid_to"]
    assert row_differences(rows_of(history.read_history(spark, table).select(columns)), expected) == []

    def files():
        return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{table}/**", recursive=True)}

    before = files()
    assert [history.apply_delivery(spark, table, t, n) for n, t in enumerate(tables, 1)] == [False] * 3
    assert files() == before
    known = history.reports_at(history.read_history(spark, table), 2).select("dr_no", "status")
    assert sorted(rows_of(known), key=str) == [(1, "AA"), (2, "IC"), (3, None), (4, "IC")]


def test_history_leaves_whole_reports_where_they_are(spark, workdir):
    table = os.path.join(workdir, "reports")
    for number, status in enumerate(("IC", "AA"), 1):
        reports = spark.createDataFrame([report(k, status=status) for k in (1, 1, number + 1)], INCIDENT_SCHEMA)
        history.apply_delivery(spark, table, reports, number)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        versions = history.read_history(spark, table)
        assert "hashpartitioning" not in versions._jdf.queryExecution().executedPlan().toString()
        assert sorted(rows_of(versions.select("dr_no", "valid_from", F.coalesce("valid_to", F.lit(0))))) == [
            (1, 1, 2), (1, 2, 0), (2, 1, 0), (3, 2, 0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_window_touches_few_files(spark, workdir):
    pick = random.Random(5)
    rows = [(k, 34 + pick.random(), -118 - pick.random()) for k in range(20_000)] + [(-1, None, -118.0), (-2, 0.0, 0.0)]
    table = spark.createDataFrame(rows, "dr_no long, lat double, lon double")
    map_window.store_by_place(table, workdir + "/t", files=64)
    window = (34.3, -118.5, 34.4, -118.4)
    found = map_window.in_window(spark.read.parquet(workdir + "/t"), *window)
    inside = {k for k, lat, lon in rows if lat is not None and 34.3 <= lat <= 34.4 and -118.5 <= lon <= -118.4}
    assert {r["dr_no"] for r in found.collect()} == inside
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(lat,34.3)" in plan and "LessThanOrEqual(lat,34.4)" in plan

    def may_match(path):
        """Whether the file's statistics leave room for a row of the window."""
        group = pq.ParquetFile(path).metadata.row_group(0)
        stats = {group.column(k).path_in_schema: group.column(k).statistics for k in range(group.num_columns)}
        lat, lon = stats["lat"], stats["lon"]
        return lat.has_min_max and lat.min <= 34.4 and lat.max >= 34.3 and lon.min <= -118.4 and lon.max >= -118.5

    files = glob.glob(workdir + "/t/*.parquet")
    assert len(files) >= 60 and sum(map(may_match, files)) <= len(files) // 8


def test_merged_sketches_come_close_to_exact_counts(spark, sf_medium):
    got = dict(rows_of(distinct_places.distinct_places_any_period(spark, sf_medium)))
    exact = dict(duckdb_rows(distinct_places.DISTINCT_PLACES_SQL, sf_medium))
    assert got.keys() == exact.keys() and all(abs(got[a] - exact[a]) <= 1 + 0.02 * exact[a] for a in exact)
    # Places that recur in each of two months count once.
    rows = [(1, dt.date(2015, month, 3), 34 + k / 10_000, -118.0) for month in (1, 2) for k in range(9_000)]
    sketches = distinct_places.place_sketches(spark.createDataFrame(rows, "area int, date_occ date, lat double, lon double"))
    both = distinct_places.distinct_places(sketches, dt.date(2015, 1, 1), dt.date(2015, 2, 1)).first()["places"]
    assert abs(both - 9_000) <= 180
    assert sketches.agg(F.count("*")).first()[0] == 2
