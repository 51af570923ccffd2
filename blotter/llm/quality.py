"""Quality of texts from random-indexing word vectors and a small neural network.

Every word has a fixed sparse index vector of a few random signs. A word's
meaning is the sum of the index vectors of the words around it, over the whole
corpus. So words and marks used alike, such as those of tables or of garbled
text, get similar vectors, also where no labelled text holds them. A word said
again at once counts as a word of its own kind, as mostly garbled texts do that.
A document is the mean of its words' vectors. A network with one hidden layer
turns it into a probability, whose temperature is calibrated on texts that it
was not fitted on.

Words and marks are hashed to a fixed number of buckets, which bounds the table
of vectors. Each task sums up its own texts before the sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import words as w
from blotter.llm.corpus import bounded_sample, load

#: Distinct words told apart, length of their vectors, signs in an index vector, words looked at on each side.
BUCKETS, SIZE, SIGNS, REACH = 1 << 14, 64, 2, 2
#: Labelled texts that the network is fitted on, at most, and its hidden units.
TRAINING_ROWS, HIDDEN = 12_000, 32
GOOD_FROM = 0.3

_KIND = np.full(256, 2, np.uint8)
_KIND[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = 1
_KIND[list(w.SPACES)] = 0


class Network(NamedTuple):
    """Probability of good quality from a pooled vector; layers without hidden units give a constant."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def margins(self, pooled: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.tanh((pooled - self.mean) / self.scale @ first + first_bias) @ second + second_bias

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(pooled) / self.temperature, -30, 30)))


def not_learned_from(doc_id: Column) -> Column:
    """A fifth of all ids, by checksum: rows that the network may not learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def term_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every run of letters and digits and every run of marks, in order.

    One that repeats the one before is the last bucket, whatever its letters.
    """
    data, offsets = w.text_buffer(pc.utf8_lower(texts.cast(pa.large_string())))
    kind = _KIND[data]
    starts_here = np.ones(len(data) + 1, bool)
    starts_here[1:-1] = kind[1:] != kind[:-1]
    starts_here[offsets] = True
    edges = np.flatnonzero(starts_here)
    starts, ends = edges[:-1], edges[1:]
    seen = kind[starts] > 0
    starts, ends = starts[seen], ends[seen]
    owner = np.searchsorted(offsets, starts, "right") - 1
    hashes = w.hash_ranges(data, starts, ends)
    bucket = (hashes % np.uint64(BUCKETS - 1)).astype(np.int64)
    bucket[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])] = BUCKETS - 1
    return owner, bucket


def index_vectors(seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero components of each bucket's index vector."""
    random = np.random.default_rng(seed)
    return random.integers(0, SIZE, (BUCKETS, SIGNS)), random.choice([-1, 1], (BUCKETS, SIGNS))


def word_vectors(documents: DataFrame) -> np.ndarray:
    """The unit vector of every bucket, from the surroundings of its words in all texts."""
    rows_type = "bucket int, sums array<long>"

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        sums = np.zeros(BUCKETS * SIZE)
        for batch in w.slices(batches):
            owner, bucket = term_buckets(batch.column("text"))
            for apart in range(1, REACH + 1):
                together = owner[apart:] == owner[:-apart]
                left, right = bucket[:-apart][together], bucket[apart:][together]
                for word, other in ((left, right), (right, left)):
                    for k in range(SIGNS):
                        sums += np.bincount(word * SIZE + places[other, k], signs[other, k], BUCKETS * SIZE)
        yield rows(sums.reshape(BUCKETS, SIZE))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BUCKETS, SIZE))
        for batch in batches:
            if batch.num_rows:
                np.add.at(sums, np.asarray(batch.column("bucket")),
                          np.asarray(batch.column("sums").flatten()).reshape(-1, SIZE))
        yield rows(sums)

    def rows(sums: np.ndarray) -> pa.RecordBatch:
        used = np.flatnonzero(sums.any(1))
        bounds = np.arange(len(used) + 1, dtype=np.int32) * SIZE
        return pa.record_batch({"bucket": pa.array(used.astype(np.int32)), "sums": pa.ListArray.from_arrays(
            pa.array(bounds), pa.array(sums[used].ravel().astype(np.int64)))})

    found = (documents.select("text").mapInArrow(add_up, rows_type)
             .repartition("bucket").mapInArrow(merge, rows_type).toArrow().combine_chunks())
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    if found.num_rows:
        sums = np.asarray(found.column("sums").combine_chunks().flatten(), np.float64).reshape(-1, SIZE)
        vectors[np.asarray(found.column("bucket"))] = sums / np.linalg.norm(sums, axis=1)[:, None]
    return vectors


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words; zeros for a text without any."""
    owner, bucket = term_buckets(texts)
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    sums = np.zeros((len(texts), SIZE), np.float32)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        sums[some] = np.add.reduceat(vectors[bucket], first[some])
    return sums / np.maximum(np.diff(first), 1)[:, None]


def fit(features: np.ndarray, labels: np.ndarray, passes: int = 60, seed: int = 5) -> Network:
    """Fit on pooled vectors and their 0/1 labels; every fifth row only calibrates the temperature.

    Without rows, or with one class only, every text scores that class's share.
    """
    size = features.shape[1]
    share = float(labels.mean()) if len(labels) else 0.0
    if share in (0.0, 1.0):
        return Network(np.zeros(size), np.ones(size), [np.zeros((size, 1)), np.zeros(1), np.zeros(1),
                                                       np.array(60 * share - 30)], 1.0)
    random = np.random.default_rng(seed)
    order = random.permutation(len(labels))
    kept, rest = order[len(order) // 5:], order[:len(order) // 5]
    mean, scale = features[kept].mean(0), features[kept].std(0) + 1e-6
    x = (features - mean) / scale
    layers = [random.normal(0, size ** -0.5, (size, HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, HIDDEN ** -0.5, HIDDEN), np.array(np.log(share / (1 - share)))]
    first, second, step = [0 * p for p in layers], [0 * p for p in layers], 0
    for _ in range(passes):
        for rows in np.array_split(random.permutation(kept), max(1, len(kept) // 128)):
            step += 1
            hidden = np.tanh(x[rows] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - labels[rows]) / len(rows)
            back = error[:, None] * layers[2] * (1 - hidden ** 2)
            slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum()]
            for k, slope in enumerate(slopes):  # Adam
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope ** 2
                layers[k] = layers[k] - 0.005 * first[k] / (1 - 0.9 ** step) / (
                    np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    network = Network(mean, scale, layers, 1.0)
    if not len(rest):
        return network
    margins, temperatures = network.margins(features[rest]), np.geomspace(0.25, 8, 41)
    loss = [np.logaddexp(0, np.where(labels[rest] > 0, -margins, margins) / t).mean() for t in temperatures]
    return network._replace(temperature=float(temperatures[np.argmin(loss)]))


def fit_on_labels(documents: DataFrame, labels: DataFrame, vectors: np.ndarray,
                  rows: int = TRAINING_ROWS) -> Network:
    """Fit on at most `rows` labelled documents outside the fifth that is held out."""
    sample = bounded_sample(
        labels.filter(F.col("quality").isin(0, 1) & ~not_learned_from(F.col("doc_id"))).select("doc_id", "quality"),
        "doc_id", rows)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            bounds = np.arange(batch.num_rows + 1, dtype=np.int32) * SIZE
            yield pa.record_batch({"quality": batch.column("quality").cast(pa.float64()), "vector":
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(pooled(batch.column("text"), vectors).ravel(), pa.float32()))})

    found = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality", "doc_id")
             .mapInArrow(pool, "quality double, vector array<float>").toArrow().combine_chunks())
    if not found.num_rows:
        return fit(np.zeros((0, SIZE)), np.zeros(0))
    features = np.asarray(found.column("vector").combine_chunks().flatten(), np.float64).reshape(-1, SIZE)
    order = np.lexsort(features.T)  # the same network whatever the order of rows
    return fit(features[order], np.asarray(found.column("quality"))[order])


def quality_scores(documents: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """doc_id and score of every row; a null or empty text scores as one without words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(
                network.scores(pooled(batch.column("text"), vectors)), pa.float64())})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; those that no label was learned from are marked as held out."""
    documents = load(spark, data_dir, "documents")
    vectors = word_vectors(documents)
    network = fit_on_labels(documents, load(spark, data_dir, "labels"), vectors)
    return quality_scores(documents, vectors, network).select(
        "doc_id", not_learned_from(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
