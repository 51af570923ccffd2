"""Toxicity of texts by a factorization machine over hashed terms.

A linear model adds up the weights of a text's terms, so it can't tell an
insult that is aimed at a group from the same two words apart. The
factorization machine also learns a weight for every pair of terms, as the dot
product of two short vectors.

Terms are a text's words and the first bytes of each word, which catches
inflected forms. They are hashed to a fixed number of buckets; only those that
tell the classes apart in the training sample enter the model. Scoring is one
pass over the texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import words as w
from blotter.llm.corpus import bounded_sample, held_out, load

BUCKETS = 1 << 18
#: Terms that the model weighs, and length of each one's vector.
TERMS, FACTORS = 1024, 8
#: Labelled texts that the model is fitted on, at most.
TRAINING_ROWS = 12_000
STEM_BYTES = (4, 5)
TOXIC_FROM = 0.7

_SEPARATORS = w.byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))


class FactorizationMachine(NamedTuple):
    """`slot` maps a bucket to a term's row in the weights, or to -1."""

    slot: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, text: np.ndarray, term: np.ndarray, texts: int) -> np.ndarray:
        """Probability for each of `texts` texts; (text, term) are distinct pairs in ascending order."""
        linear = np.bincount(text, self.weights[term], texts)
        pairs = np.zeros(texts)
        for column in self.vectors.T:
            pairs += np.bincount(text, column[term], texts) ** 2 - np.bincount(text, column[term] ** 2, texts)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs / 2, -30, 30)))


def term_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every term, repeats included."""
    found = w.split_words(*w.text_buffer(pc.utf8_lower(texts.cast(pa.large_string()))), _SEPARATORS)
    owner, hashes = found.text_of_word(), [w.hash_ranges(found.data, found.starts, found.ends)]
    for n in STEM_BYTES:
        hashes.append(w.hash_ranges(found.data, found.starts, np.minimum(found.ends, found.starts + n))
                      + np.uint64(n))
    buckets = np.concatenate([h % np.uint64(BUCKETS) for h in hashes]).astype(np.int64)
    return np.tile(owner, len(hashes)), buckets


def distinct_pairs(text: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(text * BUCKETS + term)
    return pairs // BUCKETS, pairs % BUCKETS


def fit(terms: list[np.ndarray], labels: np.ndarray, passes: int = 60, seed: int = 3) -> FactorizationMachine:
    """Fit on the distinct buckets of each text and its 0/1 label.

    Without texts, or with one class only, every text scores that class's share.
    """
    slot = np.full(BUCKETS, -1, np.int16)
    share = float(labels.mean()) if len(labels) else 0.0
    if share in (0.0, 1.0):
        return FactorizationMachine(slot, 60 * share - 30, np.zeros(1), np.zeros((1, FACTORS)))
    text = np.repeat(np.arange(len(terms)), [len(x) for x in terms])
    flat = np.concatenate(terms)
    total = np.bincount(flat, minlength=BUCKETS)
    toxic = np.bincount(flat, labels[text], BUCKETS)
    # Chi-square of term against label, for terms of three texts or more.
    expected = total * share
    chosen = np.argsort(-np.where(total >= 3, (toxic - expected) ** 2 / np.maximum(
        expected * (1 - share) * (1 - total / (len(terms) + 1)), 1e-9), 0), kind="stable")[:TERMS]
    slot[chosen] = np.arange(len(chosen))
    x = np.zeros((len(terms), len(chosen)), np.float32)
    x[text[slot[flat] >= 0], slot[flat][slot[flat] >= 0]] = 1

    random = np.random.default_rng(seed)
    model = [np.array([np.log(share / (1 - share))]), np.zeros(len(chosen)),
             random.normal(0, 0.05, (len(chosen), FACTORS))]
    first, second, step = [0 * p for p in model], [0 * p for p in model], 0
    for _ in range(passes):
        for rows in np.array_split(random.permutation(len(terms)), max(1, len(terms) // 256)):
            part, step = x[rows], step + 1
            sums = part @ model[2]
            margin = model[0] + part @ model[1] + (sums ** 2 - part @ model[2] ** 2).sum(1) / 2
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]) / len(rows)
            slopes = [error.sum(keepdims=True), part.T @ error + 1e-4 * model[1],
                      part.T @ (error[:, None] * sums) - (part.T @ error)[:, None] * model[2] + 1e-4 * model[2]]
            for k, slope in enumerate(slopes):  # Adam
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope ** 2
                model[k] = model[k] - 0.02 * first[k] / (1 - 0.9 ** step) / (
                    np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return FactorizationMachine(slot, float(model[0][0]), model[1], model[2])


def fit_on_labels(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on at most `rows` labelled documents outside the held-out third."""
    sample = bounded_sample(
        labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic"),
        "doc_id", rows)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            text, term = distinct_pairs(*term_buckets(batch.column("text")))
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch({
                "toxic": batch.column("toxic").cast(pa.float64()),
                "terms": pa.ListArray.from_arrays(pa.array(bounds), pa.array(term.astype(np.int32)))})

    found = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
             .mapInArrow(terms, "toxic double, terms array<int>").toArrow())
    lists = found.column("terms").combine_chunks()
    lists = lists.chunks[0] if isinstance(lists, pa.ChunkedArray) and lists.num_chunks else lists
    bounds, flat = np.asarray(lists.offsets), np.asarray(lists.values).astype(np.int64)
    return fit([flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])], np.asarray(found.column("toxic")))


def toxicity_scores(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """doc_id and score of every row; a null or empty text scores as one without known terms."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            text, bucket = term_buckets(batch.column("text"))
            known = model.slot[bucket] >= 0
            text, bucket = distinct_pairs(text[known], bucket[known])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "score": pa.array(model.scores(text, model.slot[bucket], batch.num_rows))})

    documents = documents.select(F.col("doc_id").cast("long"), "text")
    return documents.mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; those that no label was learned from are marked as held out."""
    documents = load(spark, data_dir, "documents")
    model = fit_on_labels(documents, load(spark, data_dir, "labels"))
    return toxicity_scores(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose toxicity is below TOXIC_FROM, with all their columns.

    Rows are dropped by id, so those that repeat an id go or stay together.
    """
    rejected = toxicity_scores(documents, fit_on_labels(documents, labels)).filter(F.col("score") >= TOXIC_FROM)
    return documents.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
