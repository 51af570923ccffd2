"""Properties of the multi-step jobs: restarts of the streams, reruns of the
upsert and the curated table, the quarantine split, the join strategies of
the descent report, and the CSV readers on awkward text."""

import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from blotter.plans import busiest_months as months
from blotter.plans import descent, ingest, part_of_day, stations, stored
from blotter.schemas import INCIDENT_SCHEMA, STATION_SCHEMA
from blotter.sources.readers import parse_csv_column, read_by_extension, read_csv, \
    read_text_lines
from blotter.sources.writers import write_by_extension, write_csv
from blotter.streaming import extracts as streams
from blotter.tables import EARLY_EXTRACT, EXTRACTS, RECENT_EXTRACT, load_geocodes, \
    load_incidents, load_income, load_stations, read_extract, table_path
from blotter.testing import row_differences


def collected(df):
    return [tuple(r) for r in df.collect()]


def same_rows(a, b, ordered=False):
    return row_differences(collected(a), collected(b), ordered=ordered) == []


def arrive(data_dir, name, source_dir):
    """Place one extract file in the watched folder, as a new arrival."""
    shutil.copy(table_path(data_dir, name), os.path.join(source_dir, f"{name}.parquet"))


def test_stream_ingest_resumes_without_loss_or_repeats(spark, sf_small, workdir):
    source, table, checkpoint = (os.path.join(workdir, p) for p in ("in", "table", "ckpt"))
    os.makedirs(source)
    arrive(sf_small, EARLY_EXTRACT, source)
    streams.start_extract_ingest(spark, source, table, checkpoint).awaitTermination()
    early = read_extract(spark, sf_small, EARLY_EXTRACT)
    assert same_rows(spark.read.schema(INCIDENT_SCHEMA).parquet(table), early)

    # A restart from the same checkpoint takes only the file that is new.
    arrive(sf_small, RECENT_EXTRACT, source)
    streams.start_extract_ingest(spark, source, table, checkpoint).awaitTermination()
    streams.start_extract_ingest(spark, source, table, checkpoint).awaitTermination()
    assert same_rows(spark.read.schema(INCIDENT_SCHEMA).parquet(table),
                     load_incidents(spark, sf_small))


def test_stream_monthly_counts_survive_a_restart(spark, sf_small, workdir):
    source, table, checkpoint = (os.path.join(workdir, p) for p in ("in", "table", "ckpt"))
    os.makedirs(source)
    arrive(sf_small, EARLY_EXTRACT, source)
    streams.start_monthly_counts(spark, source, table, checkpoint).awaitTermination()
    first = streams.read_monthly_counts(spark, table)
    assert same_rows(first, months.monthly_counts(read_extract(spark, sf_small, EARLY_EXTRACT)))

    arrive(sf_small, RECENT_EXTRACT, source)
    streams.start_monthly_counts(spark, source, table, checkpoint).awaitTermination()
    streams.start_monthly_counts(spark, source, table, checkpoint).awaitTermination()
    final = streams.read_monthly_counts(spark, table)
    assert same_rows(final, months.monthly_counts(load_incidents(spark, sf_small)))


def test_monthly_count_state_keeps_its_own_partition_count(spark, sf_small, workdir):
    source, table, checkpoint = (os.path.join(workdir, p) for p in ("in", "table", "ckpt"))
    os.makedirs(source)
    arrive(sf_small, EARLY_EXTRACT, source)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = streams.start_monthly_counts(spark, source, table, checkpoint, state_partitions=3)
    query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = [p for p in query.recentProgress if p.get("stateOperators")][-1]["stateOperators"][0]
    assert state["numShufflePartitions"] == 3
    assert same_rows(streams.read_monthly_counts(spark, table),
                     months.monthly_counts(read_extract(spark, sf_small, EARLY_EXTRACT)))


def test_upsert_is_idempotent_and_order_independent(spark, sf_small, workdir):
    both = ingest.upsert_to(spark, sf_small, os.path.join(workdir, "both"))
    again = ingest.upsert_to(spark, sf_small, os.path.join(workdir, "both"))
    assert same_rows(both, again)
    stepwise = os.path.join(workdir, "stepwise")
    ingest.upsert_to(spark, sf_small, stepwise, extracts=(EARLY_EXTRACT,))
    after = ingest.upsert_to(spark, sf_small, stepwise, extracts=(RECENT_EXTRACT,))
    assert same_rows(after, both)
    assert both.count() == both.select("dr_no").distinct().count()


def test_current_versions_prefer_the_newer_extract(spark):
    schema = "dr_no long, status string"
    older = spark.createDataFrame([(1, "IC"), (1, "IC"), (2, "IC")], schema)
    newer = spark.createDataFrame([(1, "AA"), (3, "AO")], schema)
    got = sorted(collected(ingest.current_versions(older, newer)))
    assert got == [(1, "AA"), (2, "IC"), (3, "AO")]


def test_quarantine_splits_every_row(spark, sf_small, workdir):
    incidents = load_incidents(spark, sf_small)
    curated, quarantine = os.path.join(workdir, "curated"), os.path.join(workdir, "quarantine")
    rejected = ingest.quarantine_to(incidents, curated, quarantine)
    accepted = ingest.read_curated(spark, curated)
    assert accepted.count() + rejected.count() == incidents.count()
    assert rejected.where(F.size("bad_columns") == 0).count() == 0
    assert accepted.where(F.col("date_occ").isNull() | F.col("date_rptd").isNull()
                          | F.col("time_occ").isNull()).count() == 0


def test_quarantine_reasons_on_made_up_rows(spark, workdir):
    base = {c: None for c in INCIDENT_SCHEMA.fieldNames()}
    good = "01/08/2015 12:00:00 AM"
    rows = []
    for dr_no, rptd, occ, time in [(1, good, good, 1230), (2, good, "1/8/2015", 1230),
                                   (3, None, good, 2400), (4, good, good, None)]:
        rows.append({**base, "dr_no": dr_no, "date_rptd": rptd, "date_occ": occ,
                     "time_occ": time})
    df = spark.createDataFrame(rows, INCIDENT_SCHEMA)
    rejected = ingest.quarantine_to(df, os.path.join(workdir, "c"), os.path.join(workdir, "q"))
    assert sorted(collected(rejected)) == [
        (2, ["date_occ"]), (3, ["date_rptd", "time_occ"]), (4, ["time_occ"])]


def test_curated_table_is_partitioned_by_year_and_replaced_on_rerun(spark, sf_small, workdir):
    path = os.path.join(workdir, "curated")
    normalized = ingest.normalize_incidents(spark, sf_small)
    first = ingest.write_curated(normalized, path).count()
    second = ingest.write_curated(normalized, path)
    assert first == second.count() == normalized.count()
    folders = set(os.listdir(path))
    assert "occ_year=2015" in folders
    null_rows = normalized.where(F.col("date_occ").isNull()).count()
    if null_rows:
        assert "occ_year=__HIVE_DEFAULT_PARTITION__" in folders
    plan = second.where(F.col("occ_year") == 2015)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(occ_year" in plan


def test_busiest_months_of_chosen_years_read_only_those_folders(spark, sf_small, workdir):
    curated = ingest.write_curated(ingest.normalize_incidents(spark, sf_small),
                                   os.path.join(workdir, "curated"))
    every_year = collected(months.busiest_months_of_curated(curated))
    assert every_year == collected(months.busiest_months(spark, sf_small))
    chosen = months.busiest_months_of_curated(curated, years=[2015, 2021])
    assert collected(chosen) == [r for r in every_year if r[0] in (2015, 2021)]
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[occ_year#\d+ IN \(2015,2021\)\]", plan)


def test_descent_from_curated_equals_both_extremes_and_reads_one_year(spark, sf_small, workdir):
    curated = ingest.write_curated(ingest.normalize_incidents(spark, sf_small),
                                   os.path.join(workdir, "curated"))
    got = descent.descent_of_curated(curated, load_geocodes(spark, sf_small),
                                     load_income(spark, sf_small, 2015))
    expected = sorted(
        [("poorest",) + r for r in collected(descent.descent_in_poorest_zips(spark, sf_small))]
        + [("richest",) + r for r in collected(descent.descent_in_richest_zips(spark, sf_small))])
    assert sorted(collected(got)) == expected
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*occ_year#\d+ = 2015", plan)


def test_income_years_are_each_tagged_once(spark, sf_small):
    tagged = ingest.tagged_income(spark, sf_small)
    counts = {r.year: r["count"] for r in tagged.groupBy("year").count().collect()}
    assert sorted(counts) == [2015, 2017, 2019, 2021]
    for year, n in counts.items():
        assert n == spark.read.parquet(table_path(sf_small, f"zip_income_{year}")).count()


def test_sql_and_csv_variants_equal_the_dataframe_answer(spark, sf_small, workdir):
    expected = months.busiest_months(spark, sf_small)
    assert same_rows(months.busiest_months_sql(spark, sf_small), expected, ordered=True)
    csv_path = os.path.join(workdir, "crime_data.csv")
    write_csv(ingest.merge_extracts(spark, sf_small).repartition(3), csv_path)
    assert same_rows(stored.busiest_months_from_csv_folder(spark, csv_path), expected,
                     ordered=True)
    assert same_rows(part_of_day.part_of_day_from_lines(spark, csv_path),
                     part_of_day.incidents_by_part_of_day(spark, sf_small), ordered=True)


def test_text_line_report_equals_the_table_report_for_both_methods(spark, sf_small, workdir):
    incidents_csv = os.path.join(workdir, "crime_data.csv")
    stations_csv = os.path.join(workdir, "stations.csv")
    write_csv(ingest.merge_extracts(spark, sf_small).repartition(3), incidents_csv)
    write_csv(load_stations(spark, sf_small).repartition(2), stations_csv)
    expected = collected(stations.firearm_distance_by_division(spark, sf_small))
    for method in stations.JOIN_METHODS:
        got = stations.firearm_distance_from_lines(spark, incidents_csv, stations_csv, method)
        rows = [r[1:] for r in collected(got)]
        assert {r[0] for r in collected(got)} == {method}
        assert row_differences(rows, expected, ordered=True) == []
    with pytest.raises(ValueError):
        stations.firearm_distance_from_lines(spark, incidents_csv, stations_csv, "hash")


JOIN_NODES = {"broadcast": "BroadcastHashJoin", "merge": "SortMergeJoin",
              "shuffle_hash": "ShuffledHashJoin", "shuffle_replicate_nl": "CartesianProduct"}


@pytest.mark.parametrize("strategy", sorted(JOIN_NODES))
def test_descent_runs_plan_the_named_joins(spark, sf_small, strategy):
    picked = descent.pick_zips(load_income(spark, sf_small, 2015), 3, "richest")
    facts = descent.incidents_of_year(load_incidents(spark, sf_small), 2015)
    report = descent.descent_in_zips(facts, load_geocodes(spark, sf_small), picked,
                                     strategy, strategy)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count(JOIN_NODES[strategy]) >= 2, plan


def test_year_filter_reaches_the_stored_date(spark, sf_small, workdir):
    from blotter.operators.filters import filter_year_date

    path = os.path.join(workdir, "curated")
    table = ingest.write_curated(ingest.normalize_incidents(spark, sf_small), path)
    plan = filter_year_date(table, 2015, "date_occ")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "GreaterThanOrEqual(date_occ,2015-01-01)" in plan


# Made-up lines for the test: quoted commas, doubled quotes, inner and
# leading spaces, an empty field and a number that is not one.
AWKWARD = [
    (1, "ASSAULT, WITH A DEADLY WEAPON, $950 OR LESS", "1300  W  SUNSET   BLVD", None, 34.05),
    (2, 'SAID "HELLO", LEFT', " LEADING SPACE", "", -118.25),
    (3, "PLAIN", "MAIN", "X", 0.0),
]


def test_csv_round_trip_and_text_lines_keep_awkward_text(spark, workdir):
    schema = "dr_no long, crm_cd_desc string, location string, cross_street string, lat double"
    df = spark.createDataFrame(AWKWARD, schema)
    path = os.path.join(workdir, "awkward.csv")
    back = stored.csv_round_trip(df.repartition(2), path)
    expected = [(1, AWKWARD[0][1], AWKWARD[0][2], None, 34.05),
                (2, AWKWARD[1][1], AWKWARD[1][2], "", -118.25),
                (3, "PLAIN", "MAIN", "X", 0.0)]
    assert sorted(collected(back)) == expected
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) >= 2
    lines = read_text_lines(spark, path)
    assert lines.count() == 3
    assert lines.where(F.col("value").startswith("dr_no,")).count() == 0
    parsed = parse_csv_column(lines, df.schema)
    assert sorted(collected(parsed)) == expected
    bad = spark.createDataFrame([("x,notanumber,,,",)], "value string")
    assert collected(parse_csv_column(bad, df.schema)) == [(None, "notanumber", None, None, None)]


def test_header_is_found_past_an_empty_file(spark, workdir):
    for name, text in (("a.csv", ""), ("b.csv", "id,v\n1,x\n"), ("c.csv", "id,v\n2,y\n")):
        with open(os.path.join(workdir, name), "w") as f:
            f.write(text)
    assert sorted(collected(read_text_lines(spark, workdir))) == [("1,x",), ("2,y",)]


def test_reruns_replace_their_output(spark, sf_small):
    from blotter.tables import job_dir

    for job, run in (("ingest_income", ingest.ingest_income), ("curated_incidents", ingest.write_curated_incidents)):
        first = collected(run(spark, sf_small))
        # Runs over other data folders may have left theirs beside it.
        parent = os.path.dirname(job_dir(spark, job, sf_small))
        before = sorted(os.listdir(parent))
        assert row_differences(collected(run(spark, sf_small)), first) == []
        assert sorted(os.listdir(parent)) == before and os.path.basename(job_dir(spark, job, sf_small)) in before


def test_every_snapshot_of_a_repeated_upsert_is_the_table(spark, sf_small):
    from blotter.tables import job_dir

    for _ in range(2):
        table = collected(ingest.upsert_incident_records(spark, sf_small))
    folder = f"{job_dir(spark, 'current_incidents', sf_small)}/incidents"
    snapshots = sorted(os.listdir(folder))
    assert len(snapshots) >= 2
    for name in snapshots:
        assert row_differences(collected(spark.read.parquet(os.path.join(folder, name))), table) == []


def test_repartition_join_uses_the_chosen_number(spark, sf_small):
    from blotter.plans import geocoding

    chosen = geocoding.zipcode_join_repartitioned(spark, sf_small, 37)
    plan = chosen._jdf.queryExecution().sparkPlan().toString()
    assert plan.count(", 37)") == 2
    assert same_rows(chosen, geocoding.zipcode_join_repartitioned(spark, sf_small))


def test_partitioned_write_gives_few_files(spark, sf_small, workdir):
    table = ingest.normalize_incidents(spark, sf_small).repartition(40)
    path = os.path.join(workdir, "curated")
    assert same_rows(ingest.write_curated(table, path).drop("occ_year"), table)
    years = [d for d in os.listdir(path) if d.startswith("occ_year=")]
    files = sum(len([f for f in os.listdir(os.path.join(path, y)) if f.endswith(".parquet")]) for y in years)
    assert files <= 2 * len(years)


def test_monthly_counts_keep_few_snapshots(spark, sf_small, workdir):
    source, table, checkpoint = (os.path.join(workdir, p) for p in ("in", "table", "ckpt"))
    early = read_extract(spark, sf_small, EARLY_EXTRACT)
    early.repartition(5).write.parquet(source)
    streams.start_monthly_counts(spark, source, table, checkpoint).awaitTermination()
    assert same_rows(streams.read_monthly_counts(spark, table), months.monthly_counts(early))
    assert len(os.listdir(table)) == streams.KEPT_SNAPSHOTS


def test_csv_sink_replaces_by_default_and_appends_on_request(spark, workdir):
    df = spark.createDataFrame([(1, " a")], "id int, v string")
    path = os.path.join(workdir, "sink.csv")
    write_csv(df, path)
    write_csv(df, path)
    assert read_csv(spark, path, df.schema).count() == 1
    write_csv(df, path, mode="append")
    back = read_csv(spark, path, df.schema)
    assert collected(back) == [(1, " a"), (1, " a")]


def test_scan_by_extension(spark, sf_small, workdir):
    table = load_stations(spark, sf_small)
    write_by_extension(table, "stations.parquet", workdir)
    write_by_extension(table, "stations.csv", workdir)
    from_parquet = read_by_extension(spark, "stations.parquet", workdir)
    from_csv = read_by_extension(spark, "stations.csv", workdir, schema=STATION_SCHEMA)
    assert same_rows(from_csv, table) and same_rows(from_parquet, table)
    inferred = read_by_extension(spark, "stations.csv", workdir)
    assert dict(inferred.dtypes)["prec"] == "int"
    with pytest.raises(ValueError):
        read_by_extension(spark, "stations.xlsx", workdir)
    with pytest.raises(ValueError):
        read_by_extension(spark, "stations", workdir)


def test_extract_names(sf_small):
    assert all(os.path.exists(table_path(sf_small, n)) for n in EXTRACTS)
