"""The prefix tree of conversations, and what sharing prefixes saves.

Conversations that start with the same turns can share the model's work on
them. A node is a distinct sequence of first turns. For each one the tree tells
how many conversations start with it, how many leaves lie below it, and how many
words need not be processed again if its subtree shares its prefixes.

Sums over subtrees come from an Euler tour: every node has an arc that enters it
and one that leaves it, and each arc knows the next one. The prefix sums along
this list, computed by ranking it over many tasks, differ between a node's two
arcs by exactly the sum over its subtree. So neither the depth of the tree nor
the number of a node's children matters.

Turns are compared by two 64-bit hashes of the whole sequence so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.list_ranking import prefix_sums
from blotter.tables import shared_dir, table_path

#: Nodes in a range of the tree's numbering.
RANGE_NODES = 100_000
_PREFIX = ["depth", "h1", "h2"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place (from 1), t1, t2 (hashes of role and text) and words of each turn.

    Turns are ordered by their number, null first, equal ones by role and text. A null role or
    text is empty. Rows without a conv_id are left out; repeated rows are turns of their own.
    """
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return turns.select(
        "conv_id", F.row_number().over(order).alias("place"), F.xxhash64("role", "text").alias("t1"),
        F.xxhash64(F.lit(1), "text", "role").alias("t2"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))


def with_shared_openings(turns: DataFrame, family: int = 20, most: int = 4) -> tuple[DataFrame, DataFrame]:
    """Conversations whose first turns are replaced by those of the first one of their family.

    Conversation c takes the first h turns of c - c % family, with h = crc32(c) % most, and then its
    own after its first h. Returns the turns and conv_id, length of every conversation, also the empty ones.
    """
    c = F.col("conv_id")
    lengths = turns.groupBy("conv_id").agg(F.max("place").alias("own"))
    first = lengths.filter(c % family == 0).select(c.alias("first_id"), F.col("own").alias("offered"))
    plan = (lengths.withColumn("first_id", c - c % family)
            .withColumn("replaced", (F.crc32(c.cast("string").cast("binary")) % most).cast("int"))
            .join(first, "first_id", "left")
            .withColumn("taken", F.least("replaced", F.coalesce("offered", F.lit(0)))).drop("offered"))
    openings = turns.filter((c % family == 0) & (F.col("place") < most)).withColumnRenamed("conv_id", "first_id")
    taken = plan.select("conv_id", "first_id", "taken").join(openings, "first_id").filter("place <= taken")
    kept = (turns.join(plan.select("conv_id", "replaced", "taken"), "conv_id").filter("place > replaced")
            .withColumn("place", F.col("place") - F.col("replaced") + F.col("taken")))
    length = F.col("taken") + F.greatest(F.col("own") - F.col("replaced"), F.lit(0))
    return kept.select(turns.columns).union(taken.select(turns.columns)), plan.select("conv_id", length.alias("length"))


def prefixes(turns: DataFrame) -> DataFrame:
    """depth, h1, h2 of every turn's prefix, p1 and p2 of the one before, conv_id, words, is_last."""
    order = Window.partitionBy("conv_id").orderBy("place")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("t1", F.xxhash64("place", "t1")).withColumn("t2", F.xxhash64("t2", "place"))
    return placed.select(
        "conv_id", F.col("place").alias("depth"), "words", "t1", "t2", F.bit_xor("t1").over(so_far).alias("h1"),
        F.bit_xor("t2").over(so_far).alias("h2"), F.lead("place").over(order).isNull().alias("is_last")).select(
        "conv_id", "depth", "words", "h1", "h2", F.col("h1").bitwiseXOR(F.col("t1")).alias("p1"),
        F.col("h2").bitwiseXOR(F.col("t2")).alias("p2"), "is_last")


def digests(ends: DataFrame) -> DataFrame:
    """depth, h1, h2, ends_sha256: the hash of the ascending ids of the conversations that end at a node.

    The ids stream through the task in order, so a node at which very many end takes no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([np.asarray(batch.column(c), np.int64) for c in _PREFIX], 1)
            ids = batch.column("conv_id").cast(pa.string()).to_pylist()
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
            done = []
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
                text, key = ",".join(ids[start:end]), tuple(keys[start].tolist())
                if key == node:
                    running.update(f",{text}".encode())
                    continue
                if node is not None:
                    done.append((*node, running.hexdigest()))
                node, running = key, hashlib.sha256(text.encode())
            yield rows(done)
        if node is not None:
            yield rows([(*node, running.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 4
        return pa.record_batch([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()), pa.array(
            columns[2], pa.int64()), pa.array(columns[3], pa.string())], [*_PREFIX, "ends_sha256"])

    return (ends.select(*_PREFIX, "conv_id").repartition(*_PREFIX).sortWithinPartitions(*_PREFIX, "conv_id")
            .mapInArrow(digest, "depth int, h1 long, h2 long, ends_sha256 string"))


def tour(nodes: DataFrame) -> DataFrame:
    """id, next, a, b of the arcs of an Euler tour through the tree.

    Node number n has the arcs 2n, which enters it, and 2n + 1, which leaves it. Entering a leaf
    weighs a = 1, entering any node b = its saved words. Children follow each other by number. As
    a node may have very many, each range of numbers is linked on its own, then to the next range.
    """
    child = nodes.filter("parent is not null").select("parent", "number", F.shiftright("number", 33).alias("range"))
    within = child.withColumn("sibling", F.lead("number").over(
        Window.partitionBy("parent", "range").orderBy("number")))
    ranges = child.groupBy("parent", "range").agg(F.min("number").alias("first")).withColumn(
        "next_first", F.lead("first").over(Window.partitionBy("parent").orderBy("range")))
    last = (within.filter("sibling is null").join(ranges, ["parent", "range"])
            .select("parent", "number", F.col("next_first").alias("sibling")))
    leaving = within.filter("sibling is not null").select("parent", "number", "sibling").union(last).select(
        (F.col("number") * 2 + 1).alias("id"),
        F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"))
    root = nodes.filter("parent is null").select((F.col("number") * 2 + 1).alias("id"), F.lit(-1).cast("long").alias("next"))
    entering = nodes.select(
        (F.col("number") * 2).alias("id"), F.coalesce(F.col("first_child") * 2, F.col("number") * 2 + 1).alias("next"),
        F.col("first_child").isNull().cast("long").alias("a"), ((F.col("n_convs") - 1) * F.col("words")).alias("b"))
    nothing = F.lit(0).cast("long")
    return entering.union(leaving.union(root).select("id", "next", nothing.alias("a"), nothing.alias("b")))


def prefix_tree(turns: DataFrame, lengths: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    `turns` has conv_id, place, t1, t2 and words, `lengths` the number of turns of every
    conversation. A node is named by its depth and its smallest conversation. No conversations, no rows.
    """
    shared_dir(turns.sparkSession)
    found = prefixes(turns).checkpoint()
    zero = F.lit(0).cast("long")
    root = lengths.groupBy().agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter(
        "n_convs > 0").select(F.lit(0).alias("depth"), zero.alias("h1"), zero.alias("h2"), "conv_id", "n_convs",
                              zero.alias("words"), F.lit(None).cast("long").alias("p1"), F.lit(None).cast("long").alias("p2"))
    nodes = found.groupBy(*_PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words"),
        F.min("p1").alias("p1"), F.min("p2").alias("p2")).union(root).checkpoint()
    # Numbers follow the conversations, so a tour mostly steps to a close number.
    nodes = (nodes.repartitionByRange(1 + nodes.count() // RANGE_NODES, "conv_id", "depth")
             .sortWithinPartitions("conv_id", "depth")
             .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("p1"), F.col("h2").alias("p2"),
                           F.col("number").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(parents, ["depth", "p1", "p2"], "left")
    children = linked.filter("parent is not null").groupBy(F.col("parent").alias("number")).agg(
        F.min("number").alias("first_child"), F.count("*").alias("n_children"))
    linked = linked.join(children, "number", "left").checkpoint()

    arcs = prefix_sums(tour(linked))
    sign = F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    subtrees = arcs.groupBy(F.shiftright("id", 1).alias("number")).agg(
        F.sum(sign * F.col("before_a")).alias("n_leaves"), F.sum(sign * F.col("before_b")).alias("saved_tokens"))
    ends = found.filter("is_last").select(*_PREFIX, "conv_id").union(
        lengths.filter("length = 0").select(F.lit(0), zero, zero, "conv_id"))
    return linked.join(subtrees, "number").join(digests(ends), _PREFIX, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of all conversations, those of a family sharing their opening turns."""
    conversations = spark.read.schema("conv_id long, turn long, role string, text string").parquet(
        table_path(data_dir, "conversations"))
    shared_dir(spark)
    return prefix_tree(*with_shared_openings(numbered_turns(conversations).checkpoint()))
