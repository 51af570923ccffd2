"""Duplicate removal and decontamination against brute force, odd rows included.

All texts are made up for the tests.
"""

import random

import numpy as np
import pytest

from blotter.llm import decontamination, line_dedup, simhash, substring_dedup
from blotter.operators import components

SCHEMA = "doc_id long, text string, hash string, n_chars long, start int"


def words(seed, n):
    pick = random.Random(seed)
    return [pick.choice("abcdefghijkl") + pick.choice("aeiou") + str(pick.randrange(30)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    shared, lines = words(1, 45), ["\t".join(words(s, 4)) for s in range(5)]
    out = [" ".join(words(k, 60)) for k in range(100, 112)]
    out += [" ".join(words(2, 30) + shared + words(3, 25)), " ".join(words(4, 10) + shared[:31] + shared[20:]),
            "\n".join([*lines, "one", "two"]), "\n".join(["x", *lines[1:], "\n\n\n", *lines[:4]]), "\n" * 9, "\n" * 9,
            " ".join(shared), " ".join(shared), "the same " * 300, "short", "short", "", None, None,
            " ".join(words(5, 20_000)), "é   " + " ".join(shared[:19]), " ".join(words(101, 60)[:58])]
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts under ids in another order, with extra columns and a row without an id."""
    rows = [(7 * k % 101, t, "h", 1, 2) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, texts[0], None, None, None)], SCHEMA).repartition(5)


def by_id(df):
    return sorted(df.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))


def test_repeated_passages_go(documents):
    seen, expected = set(), {}
    for row in by_id(documents):
        found = (row["text"] or "").encode().split()
        keep = [True] * len(found)
        for k in range(len(found) - 19 if row["doc_id"] is not None else 0):
            window = tuple(found[k:k + 20])
            if window in seen:
                keep[k:k + 20] = [False] * 20
            seen.add(window)
        expected[row["doc_id"]] = b" ".join(w for w, k in zip(found, keep) if k).decode()
    got = by_id(substring_dedup.without_repeats(documents))
    assert {r["doc_id"]: r["kept"] for r in got} == expected
    assert sum(r["n_removed"] for r in got) > 100


def test_factors_end_where_the_reference_jumps():
    start, from_id, from_start = np.array([3, 4, 5, 9]), np.array([1, 1, 2, 2]), np.array([7, 8, 0, 4])
    assert substring_dedup.factors(start, from_id, from_start, 20) == [(3, 24, 1, 7), (5, 25, 2, 0), (9, 29, 2, 4)]


def test_repeated_lines_go(documents):
    seen, expected = set(), {}
    for row in by_id(documents):
        lines = row["text"].split("\n") if row["text"] is not None else []
        keep = [True] * len(lines)
        for k in range(len(lines) - 2 if row["doc_id"] is not None else 0):
            window = tuple(lines[k:k + 3])
            if not "".join(window).strip():
                continue
            if window in seen:
                keep[k:k + 3] = [False] * 3
            seen.add(window)
        expected[row["doc_id"]] = None if row["text"] is None else "\n".join(
            line for line, k in zip(lines, keep) if k)
    got = line_dedup.without_repeated_lines(documents)
    assert got.columns == documents.columns
    assert {r["doc_id"]: r["text"] for r in got.collect()} == expected


def test_near_copies_match_brute_force(documents):
    got = [r for r in by_id(simhash.near_duplicates(documents)) if r["doc_id"] is not None]
    prints = [r["fingerprint"] & (1 << 64) - 1 for r in got]
    component = {r["doc_id"]: r["doc_id"] for r in got}
    for _ in got:
        for a, x in zip(got, prints):
            for b, y in zip(got, prints):
                if (x ^ y).bit_count() <= simhash.MOST_BITS:
                    component[b["doc_id"]] = min(component[b["doc_id"]], component[a["doc_id"]])
    assert {r["doc_id"]: r["component_id"] for r in got} == component
    kept = simhash.one_of_each(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == set(component.values()) | {None}


@pytest.mark.parametrize("dense", [False, True])
def test_hierarchical_index_finds_every_component(dense):
    random_bits = np.random.default_rng(4)
    prints = random_bits.integers(0, 2**63, 1500, dtype=np.uint64)
    flips = np.array([1 << int(b) for b in random_bits.integers(0, 12 if dense else 64, 1500)], np.uint64)
    prints = np.unique(np.concatenate([np.full(1500, 77, np.uint64) if dense else prints, prints[:700] ^ flips[:700],
                                       (prints[:1] if dense else prints) ^ flips ^ flips[::-1]]))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    label = np.arange(len(prints))
    while True:
        new = np.where(near, label[None, :], len(prints)).min(1)
        if (new == label).all():
            break
        label = new
    found = simhash.near_components(prints, 4)
    assert len(set(zip(label.tolist(), found.tolist()))) == len(set(label.tolist())) == len(set(found.tolist()))


def test_components_of_chains_and_hubs(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 30)] + [(5, 5), (None, 3)]
    got = {r["id"]: r["component"] for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_short_items_are_found_in_long_documents(spark, documents, texts):
    long = texts[-3].split()
    items = [(1, " ".join(long[5_000:5_030]).upper()), (2, "; ".join(long[9_000:9_024]) + " not in there at all"),
             (3, " ".join(long[:8] + words(77, 20))), (4, "short"), (5, None), (6, ""), (None, " ".join(long[50:90]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    long_id = 7 * (len(texts) - 3) % 101
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in
           decontamination.contained_items(documents, table).collect()}
    one_word = {(7 * k % 101, 4) for k, text in enumerate(texts) if "short" in (text or "").lower().split()}
    assert one_word and set(got) == {(long_id, 1), (long_id, 2), (long_id, None)} | one_word
    assert got[long_id, 1] == 1.0
    assert got[long_id, 2] == 20 / 25
    assert long_id not in {r["doc_id"] for r in decontamination.without_benchmark(documents, table).collect()}


def test_items_of_any_length_match_brute_force(spark):
    pick = random.Random(8)
    said = ["ash", "birch", "cedar", "elm"]
    texts = [" ".join(pick.choices(said, k=pick.choice([0, 1, 3, 6, 40]))) for _ in range(60)]
    wanted = [" ".join(pick.choices(said, k=k)) for k in range(1, 10) for _ in range(4)]

    def parts(text, n):
        words = text.split()
        return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)}

    expected = {}
    for item, text in enumerate(wanted):
        own = parts(text, min(5, len(text.split())))
        for doc, other in enumerate(texts):
            share = len(own & parts(other, min(5, len(text.split())))) / len(own)
            if share >= 0.8:
                expected[doc, item] = share
    found = decontamination.contained_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                            spark.createDataFrame(list(enumerate(wanted)), "item_id long, text string"))
    rows = found.collect()
    assert len(rows) == len(expected) and {(r["doc_id"], r["item_id"]): r["containment"] for r in rows} == expected
    assert any(len(wanted[item].split()) < 5 for _, item in expected)


def test_items_are_found_in_any_script_and_typography(spark):
    # Made up for the test.
    items = [(1, "小明有十二个苹果他给了小红五个还剩几个"), (2, 'He said "stop" - then "go" - and "wait" - to all of them'),
             (3, "แมวดำนอนอยู่บนหลังคาบ้าน"), (4, "東京から大阪までの電車は何時間かかりますか")]
    documents = [(10, "今天的练习：小明有十二个苹果，他给了小红五个，还剩几个？请回答。"),
                 (20, "Well: he said “stop”—then “go”—and “wait”—to all of them…"),
                 (30, "เมื่อวานแมวดำนอนอยู่บนหลังคาบ้านของฉัน"), (40, "大阪の電車は東京の電車より何時間も遅い"), (50, None)]
    found = decontamination.contained_items(spark.createDataFrame(documents, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found.collect()) == [
        (10, 1, 1.0), (20, 2, 1.0), (30, 3, 1.0)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert substring_dedup.without_repeats(none).count() == 0
    assert line_dedup.without_repeated_lines(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert decontamination.contained_items(none, items).count() == 0
