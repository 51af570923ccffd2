"""Hard negatives for training embeddings: near rows of another label.

An anchor's positives are its nearest rows of the same label. A negative is hard
if its inner product with the anchor is a good part of the positive's, yet not so
close to it that the label may be wrong.

The search is exact. Rows lie in buckets of similar length, longest first, and a
bucket keeps its rows sorted by every coordinate of their directions. Once an
anchor has found enough rows, another one must beat the last of them. By the
Cauchy-Schwarz inequality that bounds each coordinate of its direction, so only
rows in the feasible ranges of the anchor's largest coordinates are compared. A
bucket too short to hold a better row is skipped, and one where the ranges
exclude little is compared as a whole.

Components are whole numbers, floor(256 x), so products are exact. They end at
plus and minus 2^23. Shorter vectors are filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.corpus import load
from blotter.tables import fresh_dir, shared_dir

#: Rows of a task and of a bucket, anchors searched for in one pass, and searches compared at a time.
TASK_ROWS, BUCKET, ANCHORS, TOGETHER = 8192, 4096, 4096, 256
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4
#: Share of a bucket beyond which its rows are compared without a look at more ranges.
DENSE = 1 / 8

RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
          "negative_score long")


class Searches(NamedTuple):
    """For each anchor vector, rows of its label or of others whose score is from `low` to `high`."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool


def labelled(vectors: DataFrame) -> DataFrame:
    """id, label and whole-number vector of the rows with a label and finite components only."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    limit = F.lit(1 << 23)
    whole = F.transform("vector", lambda x: F.greatest(-limit, F.least(
        limit, F.floor(x.cast("double") * 256))).cast("int"))
    return vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.concat(
        whole, F.array_repeat(F.lit(0), F.lit(longest) - F.size("vector"))).alias("vector"))


def by_length(rows: DataFrame) -> DataFrame:
    """The rows in tasks of similar vector length, the longest first."""
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return (rows.withColumn("length", length)
            .repartitionByRange(1 + rows.count() // TASK_ROWS, F.desc("length"), "id")
            .sortWithinPartitions(F.desc("length"), "id").drop("length"))


def matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(lengths, 1)[:, None], lengths


class Bucket:
    """Rows with a sorted list of each coordinate of their directions."""

    def __init__(self, vectors: np.ndarray):
        units, lengths = directions(vectors)
        self.vectors, self.longest = vectors, float(lengths.max())
        self.order = np.argsort(units, axis=0)
        self.sorted = np.take_along_axis(units, self.order, 0)
        self.place = np.empty_like(self.order)
        np.put_along_axis(self.place, self.order, np.arange(len(units))[:, None], 0)

    def candidates(self, anchors: np.ndarray, floor: np.ndarray) -> list[np.ndarray | None]:
        """Rows whose score with each anchor can reach its floor; None stands for most of them."""
        units, lengths = directions(anchors)
        reach = lengths * self.longest
        out: list[np.ndarray | None] = [None] * len(anchors)
        for k in np.flatnonzero(floor > reach * (1 + 1e-9)):
            out[k] = np.zeros(0, np.int64)
        bounded = np.flatnonzero((floor > 0) & (floor <= reach * (1 + 1e-9)))
        focus = np.argsort(-np.abs(units[bounded]), axis=1)[:, :FOCUS]
        # A direction within this angle of the anchor's is within it of the anchor's angle to every axis.
        angle = np.arccos(np.minimum(floor[bounded] / reach[bounded], 1))[:, None]
        axis = np.arccos(np.clip(np.take_along_axis(units[bounded], focus, 1), -1, 1))
        least, most = np.cos(np.minimum(axis + angle, np.pi)) - 1e-7, np.cos(np.maximum(axis - angle, 0)) + 1e-7
        first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for c in np.unique(focus):
            first[focus == c] = np.searchsorted(self.sorted[:, c], least[focus == c])
            last[focus == c] = np.searchsorted(self.sorted[:, c], most[focus == c], "right")
        shortest = np.argmin(last - first, axis=1)
        for j in np.flatnonzero((last - first).min(1) <= DENSE * len(self.vectors)):
            f = shortest[j]
            rows = self.order[first[j, f]:last[j, f], focus[j, f]]
            for c, a, b in zip(focus[j], first[j], last[j]):
                rows = rows[(self.place[rows, c] >= a) & (self.place[rows, c] < b)]
            out[bounded[j]] = rows
        return out


def search(rows: DataFrame, wanted: Searches, n: int) -> DataFrame:
    """search, id, score of the n best rows of each search: highest score first, ties to the smaller id."""

    def best_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, ids = np.full((len(wanted.ids), n), -np.inf), np.zeros((len(wanted.ids), n), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET):
                part = batch.slice(at, BUCKET)
                bucket, row_ids = Bucket(matrix(part.column("vector"))), np.asarray(part.column("id"))
                row_labels = np.asarray(part.column("label"))
                for a in range(0, len(wanted.ids), TOGETHER):
                    among = slice(a, a + TOGETHER)
                    keep_best(scores[among], ids[among], *compare(
                        bucket, row_ids, row_labels, Searches(*(x[among] for x in wanted[:5]), wanted.same_label),
                        scores[among, -1], n))
        number, place = np.nonzero(scores > -np.inf)
        yield pa.record_batch({"search": pa.array(number), "id": pa.array(ids[number, place]),
                               "score": pa.array(scores[number, place].astype(np.int64))})

    place = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "id"))
    return (rows.mapInArrow(best_of_task, "search long, id long, score long")
            .withColumn("rank", place).filter(F.col("rank") <= n))


def compare(bucket: Bucket, row_ids: np.ndarray, row_labels: np.ndarray, wanted: Searches, beaten: np.ndarray,
            n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search number, row id and score of the rows of a bucket that may be among the n best."""
    floor = np.maximum(wanted.low, beaten)
    candidates = bucket.candidates(wanted.vectors, floor)
    number, row, score = [], [], []
    for k, rows in enumerate(candidates):
        if rows is not None and len(rows):
            number.append(np.full(len(rows), k))
            row.append(rows)
            score.append(bucket.vectors[rows] @ wanted.vectors[k])
    number, row, score = (np.concatenate([np.zeros(0, kind), *x]) for x, kind in (
        (number, np.int64), (row, np.int64), (score, np.float64)))
    fits = (((row_labels[row] == wanted.labels[number]) == wanted.same_label) & (row_ids[row] != wanted.ids[number])
            & (score >= floor[number]) & (score <= wanted.high[number]))
    number, row, score = number[fits], row[fits], score[fits]

    whole = np.array([k for k, rows in enumerate(candidates) if rows is None], np.int64)
    if len(whole):
        table = wanted.vectors[whole] @ bucket.vectors.T
        table[((row_labels == wanted.labels[whole, None]) != wanted.same_label) | (row_ids == wanted.ids[whole, None])
              | (table > wanted.high[whole, None]) | (table < floor[whole, None])] = -np.inf
        last = max(table.shape[1] - n, 0)
        a, b = np.nonzero((table > -np.inf) & (table >= np.partition(table, last, 1)[:, last, None]))
        number, row, score = (np.concatenate(x) for x in ((number, whole[a]), (row, b), (score, table[a, b])))
    return number, row_ids[row], score


def keep_best(scores: np.ndarray, ids: np.ndarray, number: np.ndarray, row_ids: np.ndarray, score: np.ndarray) -> None:
    """Merge found rows into each search's best ones, in place."""
    if not len(number):
        return
    n = scores.shape[1]
    touched = np.unique(number)
    number = np.concatenate([number, np.repeat(touched, n)])
    row_ids = np.concatenate([row_ids, ids[touched].ravel()])
    score = np.concatenate([score, scores[touched].ravel()])
    order = np.lexsort((row_ids, -score, number))
    number = number[order]
    place = np.arange(len(number)) - np.searchsorted(number, number)
    kept = place < n
    scores[number[kept], place[kept]] = score[order][kept]
    ids[number[kept], place[kept]] = row_ids[order][kept]


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """The hardest rows of another label for each anchor and each of its positives.

    `vectors` has id, label and vector. Positives are the anchor's best rows of its label, negatives
    the best ones of other labels whose score lies within `percent` of the positive's. Higher scores
    come first, ties by the smaller id; a row is never its own anchor's, but its copies are. Anchors
    without a positive, and positives of a negative score, have no negatives. Rows without an id,
    label or finite vector take no part. Anchors are searched for in blocks, each with a pass over all rows.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows, path = by_length(labelled(vectors)).checkpoint(), fresh_dir(spark, "hard_negatives")
    spark.createDataFrame([], RESULT).write.parquet(path)
    for block in batched(rows.filter(is_anchor).toLocalIterator(), ANCHORS):
        everywhere = np.full(len(block), np.inf)
        anchors = Searches(np.array([r["id"] for r in block]), np.array([r["label"] for r in block]),
                           np.array([r["vector"] for r in block], np.float64), -everywhere, everywhere, True)
        near = search(rows, anchors, positives).toArrow()
        anchor, positive, score = (np.asarray(near.column(c)) for c in ("search", "id", "score"))
        # Positives of equal score share a search.
        windows, which = np.unique(np.stack([anchor, score]), axis=1, return_inverse=True)
        among = windows[0]
        wanted = Searches(anchors.ids[among], anchors.labels[among], anchors.vectors[among],
                          -(-percent[0] * windows[1] // 100), percent[1] * windows[1] // 100, False)
        pairs = spark.createDataFrame(pa.table({
            "search": which.ravel(), "anchor_id": anchors.ids[anchor], "positive_id": positive, "positive_score": score}))
        (search(rows, wanted, negatives).join(pairs, "search").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(path))
    return spark.read.schema(RESULT).parquet(path)


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh one counts under the next of the ten labels."""
    vectors = load(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.select(F.col("vec_id").alias("id"), label.alias("label"),
                                         F.col("embedding").alias("vector")), F.col("id") % 100 == 0)
