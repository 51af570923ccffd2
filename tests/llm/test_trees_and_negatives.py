"""The prefix tree, list ranking, hard negatives and text quality against brute force and held-out rows.

All conversations and texts are made up for the tests.
"""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import conversation_trie, hard_negatives, quality
from blotter.llm.list_ranking import prefix_sums


@pytest.mark.parametrize("task_elements", [40, 1_000])
def test_prefix_sums_of_a_shuffled_list(spark, task_elements):
    pick = random.Random(1)
    order = pick.sample(range(10_000), 300)
    weights = [(pick.randrange(9), pick.randrange(10**12)) for _ in order]
    rows = [(i, n, a, b) for i, n, (a, b) in zip(order, [*order[1:], -1], weights)]
    got = {tuple(r) for r in prefix_sums(spark.createDataFrame(
        pick.sample(rows, len(rows)), "id long, next long, a long, b long"), task_elements).collect()}
    sums = np.cumsum([(0, 0), *weights], axis=0).tolist()
    assert got == {(i, *s) for i, s in zip(order, sums)}
    assert prefix_sums(spark.createDataFrame([], "id long, next long, a long, b long")).count() == 0


def tree_of(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        children = [x for x in below if len(x) == len(node) + 1]
        rows.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children),
                  sum(not any(y[:len(x)] == x and len(y) > len(x) for y in below) for x in below),
                  sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_prefix_tree_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "RANGE_NODES", 30)
    pick = random.Random(2)
    said = ["hello there", "go on", "", "tell me  more\nplease"]
    rows = [(c, t, pick.choice(["user", "bot"]), pick.choice(said)) for c in range(-3, 60)
            for t in range(pick.randrange(1, 6))]
    rows += [(100 + c, 0, "user", "same") for c in range(50)]  # copies, and a node with many children
    rows += [(7, None, None, None), (7, None, None, "first"), (8, 0, "user", "go on"), (None, 1, "user", "lost")]
    conversations = {}
    for c, _, role, text in sorted((r for r in rows if r[0] is not None),
                                   key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations.setdefault(c, []).append((role or "", text or ""))
    table = spark.createDataFrame([(*r, "extra", 1) for r in rows],
                                  "conv_id long, turn long, role string, text string, depth string, h1 int")
    turns = conversation_trie.numbered_turns(table)
    lengths = turns.groupBy("conv_id").agg(F.max("place").alias("length"))
    got = conversation_trie.prefix_tree(turns, lengths).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == tree_of(conversations)


def test_families_share_their_opening(spark):
    rows = [(c, t, "user", f"{c} {t}") for c in (20, 21, 22, 23, 24, 25, 41, 42, 43, 44) for t in range(1 + c % 3)]
    turns, lengths = conversation_trie.with_shared_openings(conversation_trie.numbered_turns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    original = {}
    for c, _, _, text in rows:
        original.setdefault(c, []).append(text)
    expected = {}
    for c, texts in original.items():
        h = zlib.crc32(str(c).encode()) % 4
        expected[c] = original.get(c - c % 20, [])[:h] + texts[h:]
    hashes = {r["h"]: r["text"] for r in spark.createDataFrame([("user", t) for x in original.values() for t in x],
              "role string, text string").select(F.xxhash64("role", "text").alias("h"), "text").collect()}
    got = {c: [] for c in original}
    for r in sorted(turns.collect(), key=lambda r: (r["conv_id"], r["place"])):
        got[r["conv_id"]].append(hashes[r["t1"]])
        assert r["place"] == len(got[r["conv_id"]])
    assert got == expected and {r["conv_id"]: r["length"] for r in lengths.collect()} == {
        c: len(t) for c, t in expected.items()}
    assert any(not t for t in expected.values())


def test_tree_of_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_tree(*conversation_trie.with_shared_openings(
        conversation_trie.numbered_turns(none))).count() == 0


def negatives_of(rows: list[tuple[int, int, list[float]]]) -> set[tuple]:
    whole = [(i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v in rows]
    out = set()
    for a, label, anchor in whole:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other) for i, other, v in whole if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:10]
            out |= {(a, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(hard)}
    return out


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    # Small tasks and blocks, so that buckets are skipped, pruned and compared as a whole.
    for name, value in {"TASK_ROWS": 300, "BUCKET": 100, "ANCHORS": 25, "TOGETHER": 7}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = []
    for k in range(900):
        length = draw.choice([0.1, 1, 5])
        rows.append((k, int(draw.integers(3)), (length * (centres[k % 6] + draw.normal(0, 0.05, 8))).tolist()))
    rows += [(1_000 + k, k % 2, rows[0][2]) for k in range(200)]  # many copies of an anchor
    rows += [(2_000, 0, [0.0] * 8), (2_001, 1, [1.0])]
    odd = [(2_010, None, rows[0][2]), (2_020, 1, None), (2_030, 1, [float("nan")] * 8), (2_040, 1, [None] * 8),
           (2_050, 1, [float("inf")] * 8), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "id long, label int, vector array<float>, search int")
    got = hard_negatives.hard_negatives(table, F.col("id") % 10 == 0).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == negatives_of(rows)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_ranges_exclude_no_row_that_can_reach_the_floor():
    draw = np.random.default_rng(4)
    vectors = np.repeat(draw.normal(size=(20, 16)), 50, 0) + draw.normal(0, 0.03, (1_000, 16))
    vectors = np.round(1_000 * vectors / np.linalg.norm(vectors, axis=1)[:, None])  # similar lengths, as in any bucket
    bucket, anchors = hard_negatives.Bucket(vectors), vectors[::50]
    scores = anchors @ vectors.T
    floor = np.partition(scores, -10, 1)[:, -10]
    found = bucket.candidates(anchors, floor)
    assert sum(rows is not None and len(rows) < 200 for rows in found) > 10
    for rows, row_scores, least in zip(found, scores, floor):
        assert rows is None or set(np.flatnonzero(row_scores >= least)) <= set(rows)


def test_quality_of_held_out_and_odd_texts(spark):
    pick = random.Random(5)
    said = ["tree", "river", "paper", "window", "green", "walk", "seven", "music"]

    def text(kind: int) -> str:
        chosen = pick.choices(said, k=30)
        return [" ".join(chosen), " | ".join(chosen), " ".join(x for x in chosen for _ in range(4))][kind]

    rows = [(k, text(kind), kind) for k in range(900) for kind in [pick.choice([0, 0, 1, 2])]]
    documents = spark.createDataFrame([r[:2] for r in rows] + [(2_000, None), (2_001, ""), (None, "tree")],
                                      "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(kind == 0)) for k, _, kind in rows] + [(2_000, None)],
                                   "doc_id long, quality int")
    vectors = quality.word_vectors(documents)
    network = quality.fit_on_labels(documents, labels, vectors)
    scored = quality.quality_scores(documents, vectors, network).withColumn(
        "held_out", quality.not_learned_from(F.col("doc_id"))).collect()
    assert len(scored) == 903 and all(0 <= r["score"] <= 1 for r in scored)
    held_out = {r["doc_id"]: r["score"] for r in scored if r["held_out"]}
    right = [(held_out[k] >= 0.3) == (kind == 0) for k, _, kind in rows if k in held_out]
    assert len(right) > 100 and np.mean(right) > 0.97
    nothing = quality.fit_on_labels(documents, labels.limit(0), quality.word_vectors(documents.limit(0)))
    assert quality.quality_scores(documents, vectors, nothing).agg(F.max("score")).first()[0] < 0.01
