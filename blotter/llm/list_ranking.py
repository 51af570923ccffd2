"""Prefix sums along a linked list that is spread over many tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.tables import shared_dir

#: Elements that one task shortens.
TASK_ELEMENTS = 100_000


def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the pieces of the list that lie in this task.

    Every element gets the head of its piece and the weights from there up to
    itself. Heads also get what follows their piece and its total weights.
    """
    table = pa.Table.from_batches(found) if (found := list(batches)) else None
    if table is None or not table.num_rows:
        return
    ids, following = (table.column(c).to_numpy() for c in ("id", "next"))
    weights = np.stack([table.column(c).to_numpy() for c in ("a", "b")])
    order = np.argsort(ids)
    ids, following, weights = ids[order], following[order], weights[:, order]
    place = np.minimum(np.searchsorted(ids, following), len(ids) - 1)
    here = np.flatnonzero(ids[place] == following)
    head, before = np.arange(len(ids)), np.zeros_like(weights)
    head[place[here]], before[:, place[here]] = here, weights[:, here]
    while (head[head] != head).any():
        before, head = before + before[:, head], head[head]
    last = ids[place] != following
    after, total = np.full(len(ids), -1), np.zeros_like(weights)
    after[head[last]], total[:, head[last]] = following[last], (before + weights)[:, last]
    yield pa.record_batch({
        "id": pa.array(ids), "head": pa.array(ids[head]), "before_a": pa.array(before[0]),
        "before_b": pa.array(before[1]), "next": pa.array(after), "a": pa.array(total[0]), "b": pa.array(total[1])})


def prefix_sums(links: DataFrame, task_elements: int = TASK_ELEMENTS) -> DataFrame:
    """id, before_a, before_b: the sums of the weights of all elements before each one.

    `links` has id, next, a and b, all long and not null; ids are not negative, and the last
    element's next is -1. Each round moves elements to a task with their neighbours and joins the
    pieces found there, until one task holds what is left. The first round goes by ranges of ids,
    which is enough if neighbours mostly have close ids. The others flip a coin for each element:
    one that shows tails moves to where its next one is if that shows heads. So a quarter of the
    links is expected to go in each round, whatever the list looks like.
    """
    shared_dir(links.sparkSession)
    links, levels = links.checkpoint(), []
    while True:
        tasks = 1 + links.count() // task_elements
        heads_up = F.xxhash64("id", F.lit(len(levels))) % 2 == 0
        meeting = F.when(heads_up | (F.col("next") < 0), F.col("id")).otherwise(F.col("next"))
        placed = links.repartition(tasks, meeting) if levels else links.repartitionByRange(tasks, "id")
        levels.append(placed.mapInArrow(shorten, "id long, head long, before_a long, before_b long, next long, "
                                                 "a long, b long").checkpoint())
        if tasks == 1:
            break
        links = levels[-1].filter("id = head").select("id", "next", "a", "b")
    sums = levels.pop().select("id", "before_a", "before_b")
    while levels:
        of_head = sums.select(F.col("id").alias("head"), F.col("before_a").alias("head_a"),
                              F.col("before_b").alias("head_b"))
        sums = levels.pop().join(of_head, "head").select(
            "id", (F.col("before_a") + F.col("head_a")).alias("before_a"),
            (F.col("before_b") + F.col("head_b")).alias("before_b"))
    return sums
