"""Language of texts from averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed three- and four-byte
subwords; a linear layer and a softmax turn that into a probability for each
language. Both layers are trained together by stochastic gradient descent.
Because averaging and the last layer are linear, prediction adds up one small
row per subword, in one pass over the texts without a shuffle.

Probabilities are calibrated on texts that training did not see. The same
texts give the probability from which a prediction is accepted, so text in an
unknown language is marked as rejected rather than forced into a known one.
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

BUCKETS, DIMENSIONS = 1 << 16, 16
SUBWORD_BYTES = (3, 4)
#: Labelled texts that the model is fitted on, at most; each also gives one short passage.
TRAINING_ROWS, PASSAGE_CHARS = 5_000, 80
#: Share of right predictions among the accepted ones that calibration aims at.
ACCEPTED_RIGHT = 0.99
UNDETERMINED = "und"

_NO_LETTER = w.byte_set(bytes(b for b in range(128) if not chr(b).isalpha()))


class LanguageModel(NamedTuple):
    """`rows` has each bucket's part of the margins of `languages`."""

    languages: list[str]
    rows: np.ndarray
    bias: np.ndarray
    accept_from: float

    def probabilities(self, text: np.ndarray, bucket: np.ndarray, texts: int,
                      times: np.ndarray | float = 1.0) -> np.ndarray:
        """One row for each of `texts` texts; `times` says how often each bucket occurs in its text."""
        counts = np.maximum(np.bincount(text, np.broadcast_to(times, text.shape), texts), 1)
        return softmax(self.bias + np.stack(
            [np.bincount(text, column[bucket] * times, texts) / counts for column in self.rows.T], 1))


def softmax(margins: np.ndarray) -> np.ndarray:
    e = np.exp(margins - margins.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number (ascending) and bucket of every subword; one space marks a word's edge."""
    data, offsets = w.text_buffer(pc.utf8_lower(texts.cast(pa.large_string())))
    gap = _NO_LETTER[data]
    data = np.where(gap, np.uint8(32), data)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    found = []
    for n in SUBWORD_BYTES:
        count = max(len(data) - n + 1, 0)
        code, whole = np.zeros(count, np.uint64), owner[:count] == owner[len(owner) - count:]
        for k in range(n):
            code = (code << np.uint64(8)) | data[k:k + count]
            if 0 < k < n - 1:
                whole &= ~gap[k:k + count]
        bucket = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
        found.append((owner[:count][whole], bucket[whole].astype(np.int64)))
    text, bucket = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(text, kind="stable")
    return text[order], bucket[order]


def has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))


def fit(features: list[tuple[np.ndarray, np.ndarray]], labels: list[str], passes: int = 8,
        seed: int = 5) -> LanguageModel:
    """Fit on each text's distinct subword buckets, with how often each occurs, and its language.

    A fifth of the texts only calibrates. Without any text no language is known.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    random = np.random.default_rng(seed)
    target = np.searchsorted(languages, labels)
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    order = random.permutation(len(features))
    unseen, seen = order[:len(order) // 5], order[len(order) // 5:]
    for done in range(passes):
        rate = 1 - done / passes
        for rows in np.array_split(random.permutation(seen), max(1, len(seen) // 16)):
            rows = rows[[len(features[r][0]) > 0 for r in rows]]
            if not len(rows):
                continue
            shares = [features[r][1] / features[r][1].sum() for r in rows]
            means = np.stack([share @ embedding[features[r][0]] for r, share in zip(rows, shares)])
            error = softmax(means @ layer + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            back = error @ layer.T
            layer -= rate * means.T @ error / 4
            bias -= rate * error.sum(0) / 64
            for r, share, slope in zip(rows, shares, back):
                embedding[features[r][0]] -= rate * 4 * share[:, None] * slope
    model = LanguageModel(languages, embedding @ layer, bias, 0.0)
    return calibrated(model, [features[r] for r in unseen], target[unseen])


def calibrated(model: LanguageModel, features: list[tuple[np.ndarray, np.ndarray]],
               target: np.ndarray) -> LanguageModel:
    """Scale the margins to fit the texts best, and find the probability to accept from."""
    if not features:
        return model
    text = np.repeat(np.arange(len(features)), [len(bucket) for bucket, _ in features])
    bucket, times = (np.concatenate(x) for x in zip(*features))

    def scaled(by: float) -> LanguageModel:
        return model._replace(rows=model.rows * by, bias=model.bias * by)

    def loss(by: float) -> float:
        p = scaled(by).probabilities(text, bucket, len(features), times)
        return -np.log(np.maximum(p[np.arange(len(target)), target], 1e-12)).mean()

    model = scaled(min(2.0 ** np.arange(-4, 4.5, 0.5), key=loss))
    p = model.probabilities(text, bucket, len(features), times)
    order = np.argsort(-p.max(1), kind="stable")
    right = np.cumsum(p.argmax(1)[order] == target[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= ACCEPTED_RIGHT)
    return model._replace(accept_from=max(float(p.max(1)[order[enough[-1]]]) if len(enough) else 1.0,
                                          1.5 / (len(model.languages) + 1)))


def fit_on_documents(documents: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on at most `rows` documents outside the held-out third, each whole and as a short passage.

    Only counts per bucket reach the driver, at most BUCKETS for a text, however long it is.
    """
    ids = bounded_sample(
        documents.filter(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id"), "doc_id", rows)
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))).cast("int") + 1
    sample = (documents.join(F.broadcast(ids.distinct()), "doc_id").filter("lang is not null and text is not null")
              .select("lang", F.explode(F.array(F.col("text"), F.substring("text", start, PASSAGE_CHARS)))
                      .alias("text")))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            text, bucket = subwords(batch.column("text"))
            distinct, times = np.unique(text * BUCKETS + bucket, return_counts=True)
            bounds = pa.array(np.searchsorted(distinct, np.arange(batch.num_rows + 1) * BUCKETS).astype(np.int32))
            yield pa.record_batch({
                "lang": batch.column("lang"),
                "buckets": pa.ListArray.from_arrays(
                    bounds, pa.array((distinct % BUCKETS).astype(np.uint16).view(np.int16))),
                "times": pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32)))})

    found = sample.mapInArrow(features, "lang string, buckets array<short>, times array<int>").toArrow()
    counted = [(bucket.values.to_numpy().view(np.uint16), times.values.to_numpy())
               for bucket, times in zip(found.column("buckets"), found.column("times"))]
    return fit(counted, found.column("lang").to_pylist())


def languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, language, calibrated probability, and whether it is high enough to accept.

    A text that is null or has no letter is `und` with score 0, and never
    accepted; so is every text under a model that knows no language.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages + [UNDETERMINED], object)
        for batch in w.slices(batches):
            lettered = has_letter(batch.column("text")) & bool(model.languages)
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            if lettered.any():
                p = model.probabilities(*subwords(batch.column("text")), batch.num_rows)
                best, score = np.where(lettered, p.argmax(1), best), np.where(lettered, p.max(1), 0)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()),
                "score": pa.array(score), "accepted": pa.array(lettered & (score >= model.accept_from))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; those not learned from are marked as held out."""
    documents = load(spark, data_dir, "documents")
    return languages(documents, fit_on_documents(documents)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
