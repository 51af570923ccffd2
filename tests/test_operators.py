"""Relational operators on hand-built rows: join strategies and their plans,
ranking, top-k, unions, aggregates and filters."""


import pytest
from pyspark.sql import functions as F

from blotter.operators.aggregates import count_by, mean_and_count, mean_from_partials, \
    partial_sums
from blotter.operators.filters import (
    filter_equals,
    filter_null_island,
    filter_prefix,
    filter_regex,
    filter_year_text,
    year_text_hint,
)
from blotter.operators.joins import STRATEGIES, join_with_strategy
from blotter.operators.ranking import dense_rank_within, top_k, top_n_per_group
from blotter.operators.sets import union_positional, union_tagged

# Facts with a repeated key, a key listed twice on the other side, a key
# without a partner and null keys on both sides.
FACTS = [(1, 34.05, -118.25), (2, 34.05, -118.25), (3, 34.1, -118.3), (4, 34.2, -118.4),
         (5, None, -118.25), (6, 34.05, -118.25)]
PLACES = [(34.05, -118.25, "90011"), (34.05, -118.25, "90011-1234"), (34.1, -118.3, "90012"),
          (None, -118.25, "90099"), (34.3, -118.5, "90013")]


def facts_and_places(spark):
    facts = spark.createDataFrame(FACTS, "id long, lat double, lon double")
    places = spark.createDataFrame(PLACES, "lat double, lon double, zipcode string")
    return facts, places


def none_first(t):
    return tuple((v is not None, 0 if v is None else v) for v in t)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=none_first)


def expected_pairs():
    out = []
    for i, la, lo in FACTS:
        for pla, plo, z in PLACES:
            if la is not None and pla is not None and la == pla and lo == plo:
                out.append((i, z))
    return sorted(out)


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_every_strategy_gives_every_matching_pair(spark, strategy):
    facts, places = facts_and_places(spark)
    joined = join_with_strategy(facts, places, ["lat", "lon"], strategy)
    assert rows(joined, "id", "zipcode") == expected_pairs()


PLAN_NODES = {
    "broadcast": ("BroadcastHashJoin",),
    "merge": ("SortMergeJoin",),
    "shuffle_hash": ("ShuffledHashJoin",),
    "shuffle_replicate_nl": ("CartesianProduct", "BroadcastNestedLoopJoin"),
}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("strategy", sorted(PLAN_NODES))
def test_strategy_plans_the_named_join(spark, strategy):
    facts, places = facts_and_places(spark)
    plan = physical_plan(join_with_strategy(facts, places, ["lat", "lon"], strategy))
    assert any(node in plan for node in PLAN_NODES[strategy]), plan


def test_unknown_strategy_is_rejected(spark):
    facts, places = facts_and_places(spark)
    with pytest.raises(ValueError):
        join_with_strategy(facts, places, ["lat", "lon"], "hash")


def test_copying_more_rows_than_allowed_is_an_error(spark):
    facts, places = facts_and_places(spark)
    for strategy in ("broadcast", "shuffle_replicate_nl"):
        with pytest.raises(ValueError, match=f"copy {places.count()} rows"):
            join_with_strategy(facts, places, ["lat", "lon"], strategy, copied_rows_at_most=2)
    joined = join_with_strategy(facts, places, ["lat", "lon"], "merge", copied_rows_at_most=2)
    assert rows(joined, "id", "zipcode") == expected_pairs()


@pytest.mark.parametrize("partitions", ["1", "4", "7"])
def test_partitioned_join_gives_the_same_rows_at_any_partition_count(spark, partitions):
    facts, places = facts_and_places(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert rows(join_with_strategy(facts, places, ["lat", "lon"], "merge"), "id", "zipcode") == expected_pairs()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_dense_rank_and_top_n_keep_ties(spark):
    df = spark.createDataFrame(
        [(2015, 1, 10), (2015, 2, 10), (2015, 3, 8), (2015, 4, 7), (2015, 5, 6),
         (2016, 1, 3), (None, None, 4)],
        "year int, month int, incidents long")
    ranked = {(r.year, r.month): r["rank"] for r in dense_rank_within(df, ["year"], "incidents").collect()}
    assert ranked[(2015, 1)] == ranked[(2015, 2)] == 1
    assert ranked[(2015, 3)] == 2 and ranked[(2015, 4)] == 3 and ranked[(2015, 5)] == 4
    kept = top_n_per_group(df, ["year"], "incidents", 3)
    assert rows(kept, "year", "month") == sorted(
        [(2015, 1), (2015, 2), (2015, 3), (2015, 4), (2016, 1), (None, None)], key=none_first)


def test_top_k_excludes_nulls_and_breaks_ties_by_key(spark):
    df = spark.createDataFrame(
        [(90003, 50.0), (90001, 70.0), (90002, 70.0), (90004, None), (90005, 10.0)],
        "zip int, income double")
    high = [r.zip for r in top_k(df, "income", 2, ["zip"]).collect()]
    low = [r.zip for r in top_k(df, "income", 2, ["zip"], largest=False).collect()]
    assert high == [90001, 90002]
    assert low == [90005, 90003]


def test_union_positional_keeps_repeats_and_first_names(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, `Premis Desc` string")
    b = spark.createDataFrame([(2, "y")], "id int, `premis desc ` string")
    out = union_positional(a, b)
    assert out.columns == ["id", "Premis Desc"]
    assert rows(out, "id") == [(1,), (1,), (2,)]


def test_union_tagged_tags_each_input(spark):
    a = spark.createDataFrame([(1,)], "v int")
    b = spark.createDataFrame([(2,), (3,)], "v int")
    out = union_tagged([(2015, a), (2017, b)], "year", "int")
    assert rows(out, "v", "year") == [(1, 2015), (2, 2017), (3, 2017)]
    assert dict(out.dtypes)["year"] == "int"


def test_count_by_groups_nulls(spark):
    df = spark.createDataFrame([("A",), ("A",), (None,), (None,), ("B",)], "k string")
    assert rows(count_by(df, "k"), "k", "incidents") == sorted(
        [("A", 2), ("B", 1), (None, 2)], key=none_first)


def test_mean_from_partials_equals_plain_mean(spark):
    df = spark.createDataFrame(
        [(1, 10, "a"), (1, None, "a"), (1, 20, "b"), (2, None, "b"), (2, 5, "a")],
        "area int, age int, part string")
    plain = {r.area: (r.m, r.n) for r in mean_and_count(df, "area", "age", "age", "m", "n").collect()}
    partials = partial_sums(df, ["area"], "age", ["part"])
    merged = {r.area: (r.m, r.n) for r in mean_from_partials(partials, ["area"], "m", "n").collect()}
    assert merged == plain
    only_null = spark.createDataFrame([(3, None)], "area int, age int")
    got = mean_from_partials(partial_sums(only_null, ["area"], "age", []), ["area"], "m", "n")
    assert [tuple(r) for r in got.collect()] == [(3, None, 0)]


def test_filters(spark):
    df = spark.createDataFrame(
        [("STREET", 100, 34.0, -118.0, "06/01/2015 12:00:00 AM"),
         ("Street", 2100, 0.0, -118.0, "12/31/2015 12:00:00 AM"),
         ("STREET ", 12, 34.0, 0.0, "01/01/2016 12:00:00 AM"),
         (None, None, None, -118.0, "12/31/2014 12:00:00 AM"),
         ("SIDEWALK", 199, 34.0, -118.0, "bad")],
        "premis string, weapon int, lat double, lon double, date_occ string")
    assert rows(filter_equals(df, "premis", "STREET"), "weapon") == [(100,)]
    assert rows(filter_regex(df, "weapon", "1.."), "weapon") == [(100,), (199,), (2100,)]
    assert rows(filter_prefix(df, "weapon", "1"), "weapon") == [(12,), (100,), (199,)]
    assert rows(filter_null_island(df), "weapon") == [(100,), (199,)]
    assert rows(filter_year_text(df, 2015), "weapon") == [(100,), (2100,)]


def test_year_text_hint_is_a_prefilter_only(spark):
    df = spark.createDataFrame(
        [(1, "06/01/2015 12:00:00 AM"), (2, "06/01/2017 01:30:00 PM"),
         (3, "06/01/2016 12:00:00 AM"), (4, "6/1/2015 12:00:00 AM"),
         (5, "02/30/2015 12:00:00 AM"), (6, None)],
        "id int, date_occ string")
    # Texts 4 (short month and day) and 5 (no such day) pass the hint but
    # are not dates, so the full year filter still drops them.
    hinted = {r.id for r in df.where(year_text_hint([2015, 2017])).collect()}
    assert hinted == {1, 2, 4, 5}
    assert {r.id for r in filter_year_text(df, 2015).collect()} == {1}
