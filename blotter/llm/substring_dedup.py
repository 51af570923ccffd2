"""Removal of repeated passages by relative Lempel-Ziv parsing of the corpus against itself.

Every document is a reference for those after it. A passage counts as repeated
if at least `window` consecutive words of it also start earlier in the corpus.

1. Reference blocks. Each document is cut at anchors: short word sequences whose
   hash is the smallest within any window around them. Equal passages have equal
   anchors, so the blocks between anchors that occur once need no more work.
2. Index. Around repeated anchors every window of words is indexed by hash, with
   the first place in the corpus where it starts.
3. Factors. A document is parsed greedily: a factor runs on while the indexed
   places run on in the same reference document. At a factor's end the next
   window is looked up anew, so passages across a boundary are found as well.

The factors' words are removed. A text that an earlier document has as a whole is
one factor, so large groups of copies don't enter the index. Texts are shuffled
by id once, in one exchange that all steps read; all else are hashes and places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import words as w
from blotter.llm.corpus import load

WINDOW = 20
#: Words of an anchor; a window holds WINDOW - ANCHOR + 1 places for one.
ANCHOR = 6
#: Bits by which anchors' hashes are cut before the shuffle. Anchors that then look equal only add windows to the index.
ANCHOR_CUT = np.uint64(16)
#: Odd factor of the windows' second hash.
CHECK_BASE = 0xC2B2AE3D27D4EB4F

_SPACES = w.byte_set(w.SPACES)


def sliding(values: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """The minimum or maximum of every n consecutive values."""
    width = 1
    while width < n:
        step = min(width, n - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def hashed_words(texts: pa.Array) -> tuple[w.Words, np.ndarray]:
    found = w.split_words(*w.text_buffer(texts), _SPACES)
    return found, w.hash_ranges(found.data, found.starts, found.ends)


def window_anchors(found: w.Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all anchor-long sequences, each window's smallest one, and which windows lie in one text."""
    sequences = w.shingle_hashes(hashes, min(ANCHOR, window))
    count = len(hashes) - window + 1
    if count <= 0:
        return sequences, np.zeros(0, np.uint64), np.zeros(0, bool)
    smallest = sliding(sequences, window - min(ANCHOR, window) + 1, np.minimum)
    return sequences, smallest, w.shingle_starts(found.first, window, count)


def anchors(documents: DataFrame, window: int) -> DataFrame:
    """doc_id, anchor of every place that is the smallest within some window of a text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            found, hashes = hashed_words(batch.column("text"))
            sequences, smallest, whole = window_anchors(found, hashes, window)
            # A place is an anchor if the largest minimum of the windows over it is its own hash.
            span = window - min(ANCHOR, window)
            edge = np.zeros(span, np.uint64)
            covering = np.concatenate([edge, np.where(whole, smallest, np.uint64(0)), edge])
            at = np.flatnonzero(sliding(covering, span + 1, np.maximum) == sequences) if len(smallest) else []
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(found.text_of_word()[at] if len(at) else [], pa.int64())),
                "anchor": pa.array((sequences[at] >> ANCHOR_CUT).view(np.int64) if len(at) else [], pa.int64())})

    return documents.mapInArrow(find, "doc_id long, anchor long")


def windows(marked: DataFrame, window: int) -> DataFrame:
    """doc_id, start and two hashes of every window whose anchor is among the row's `anchors`.

    A corpus of many terabytes has so many windows that 64 bits alone would bring some together by chance.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            found, hashes = hashed_words(batch.column("text"))
            _, smallest, whole = window_anchors(found, hashes, window)
            known = np.asarray(batch.column("anchors").flatten()).view(np.uint64)
            at = np.flatnonzero(whole & np.isin(smallest >> ANCHOR_CUT, known))
            text = found.text_of_word()[at]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(text)),
                "start": pa.array((at - found.first[text]).astype(np.int32)),
                "hash": pa.array(w.shingle_hashes(hashes, window)[at].view(np.int64)),
                "check": pa.array(w.shingle_hashes(hashes, window, CHECK_BASE)[at].astype(np.uint32).view(np.int32))})

    return marked.mapInArrow(find, "doc_id long, start int, hash long, check int")


def exact_copies(documents: DataFrame) -> DataFrame:
    """doc_id and copy_of of every text that a smaller doc_id also has, by two hashes."""
    hashed = documents.filter("text is not null").select(
        "doc_id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
    first = hashed.groupBy("h1", "h2").agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("n")).filter("n > 1")
    return hashed.join(first, ["h1", "h2"]).filter("doc_id > copy_of").select("doc_id", "copy_of").distinct()


def repeated_windows(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, start, from_id, from_start: every window that also starts earlier, and where it does first."""
    found = anchors(documents, window)
    repeated = found.groupBy("anchor").count().filter("count > 1").select("anchor")
    marks = found.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    indexed = windows(documents.join(marks, "doc_id").select("doc_id", "text", "anchors"), window)
    first = (indexed.groupBy("hash", "check").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select("hash", "check", F.col("first.doc_id").alias("from_id"),
                                     F.col("first.start").alias("from_start")))
    return indexed.join(first, ["hash", "check"]).filter("doc_id > from_id or (doc_id = from_id and start > from_start)").select(
        "doc_id", "start", "from_id", "from_start")


def factors(start: np.ndarray, from_id: np.ndarray, from_start: np.ndarray,
            window: int) -> list[tuple[int, int, int, int]]:
    """Word ranges of a document with their places in the reference, from its repeated windows."""
    _, order = np.unique(start, return_index=True)
    start, from_id, from_start = start[order], from_id[order], from_start[order]
    runs_on = (np.diff(start) == 1) & (np.diff(from_id) == 0) & (np.diff(from_start) == 1)
    heads = np.flatnonzero(np.concatenate([[True], ~runs_on]))
    tails = np.append(heads[1:], len(start)) - 1
    return list(zip(start[heads].tolist(), (start[tails] + window).tolist(),
                    from_id[heads].tolist(), from_start[heads].tolist()))


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id (a long), n_words, kept text and factors (start, end, from_id, from_start) of every row.

    Words are what white space parts, taken as they are; kept ones are joined
    by one space. A null text has no words. A row without an id keeps all its
    words and is no reference. Rows that repeat an id and text are one document:
    what repeats in it is removed from each of them, but neither repeats the other.
    Rows with different texts need different ids, as places are known by id.
    """
    # Without casts or aliases, so that Spark sees one text exchange and reuses it.
    documents = documents.select("doc_id", "text")
    known = documents.filter("doc_id is not null")
    copies = exact_copies(known)
    originals = known.join(copies, "doc_id", "left_anti")
    # Two lists of longs, in the same order, take half the room in the shuffle that one of structs takes.
    places = repeated_windows(originals, window).groupBy("doc_id").agg(
        F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("from_start")).alias("starts"),
        F.collect_list("from_id").alias("from_ids"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            rows = []
            for doc_id, text, copy_of, starts, from_ids in zip(
                    *(batch.column(k).to_pylist() for k in ("doc_id", "text", "copy_of")),
                    *(batch.column(k) for k in ("starts", "from_ids"))):
                words, parts = (text or "").encode().split(), []
                keep = np.ones(len(words), bool)
                if copy_of is not None and len(words) >= window:
                    kept, parts = [], [(0, len(words), copy_of, 0)]
                elif starts.is_valid:
                    both = np.asarray(starts.values)
                    parts = factors(both >> 32, np.asarray(from_ids.values), both & 0xFFFFFFFF, window)
                    for start, end, _, _ in parts:
                        keep[start:end] = False
                    kept = [words[k] for k in np.flatnonzero(keep).tolist()]
                else:
                    kept = words
                rows.append({"doc_id": doc_id, "n_words": len(words), "n_removed": len(words) - len(kept),
                             "kept": b" ".join(kept).decode(), "factors": [
                                 dict(zip(("start", "end", "from_id", "from_start"), x)) for x in parts]})
            yield pa.RecordBatch.from_pylist(rows, schema=_KEPT)

    joined = known.join(places, "doc_id", "left").join(copies, "doc_id", "left").unionByName(
        documents.filter("doc_id is null"), allowMissingColumns=True)
    return joined.select("doc_id", "text", "starts", "from_ids", "copy_of").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string, "
                "factors array<struct<start: int, end: int, from_id: long, from_start: int>>")


_KEPT = pa.schema({
    "doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string(),
    "factors": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "from_id": pa.int64(),
                                   "from_start": pa.int32()}))})


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages that occur earlier are removed, as a digest."""
    return without_repeats(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"),
        F.size("factors").alias("n_factors"))
