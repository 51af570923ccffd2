"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are searched with a hierarchical index. Two fingerprints that
differ in at most d of 64 bits agree on at least one of d + 1 segments, so each
is filed under its segments, and only files are searched. Within a file, the
fingerprints are sorted by Gray rank, which brings those that share bit
patterns together. Upper nodes hold the bits that all below them share; the
differences between two nodes' shared bits bound those between any two of their
fingerprints, so whole groups are pruned at once.

Copies share one fingerprint and are searched once. Inside a file, links only
join groups into components, so a dense group gives one link per member, not
one per pair. A file that is too large for a task is dealt into blocks, and
every two blocks are searched together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import words as w
from blotter.llm.corpus import load
from blotter.operators.components import connected_components
from blotter.tables import shared_dir

SHINGLE_WORDS, MOST_BITS = 4, 4
#: Fingerprints in a file on average, and in a block of a large file.
FILE_SIZE, BLOCK_SIZE = 2048, 16384
FANOUT = 16
HASH_SEED = 42

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text: bit by bit, the majority over its shingles' XXH64 hashes.

    A text of fewer words is one shingle; a text without words has fingerprint zero.
    """
    import xxhash

    data, offsets = w.text_buffer(texts)
    found = w.split_words(data, offsets, w.byte_set(w.SPACES))
    # All words once more, joined by one space each, so that a shingle is one range of bytes.
    joined = b" ".join(data.tobytes().translate(_LOWER).split()) if len(texts) == 1 else b" ".join(
        [data[s:e].tobytes() for s, e in zip(found.starts.tolist(), found.ends.tolist())]).translate(_LOWER)
    ends = np.cumsum(found.ends - found.starts + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    counts = np.diff(found.first)
    first = np.flatnonzero(np.arange(len(ends)) <= np.repeat(
        np.maximum(found.first[1:] - shingle_words, found.first[:-1]), counts))
    last = np.minimum(first + shingle_words, np.repeat(found.first[1:], counts)[first]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in zip(
        starts[first].tolist(), ends[last].tolist())), np.uint64, len(first))
    prints = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        number = np.where(counts[filled] < shingle_words, 1, counts[filled] - shingle_words + 1)
        heads = np.cumsum(number) - number
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), heads)
            prints[filled] |= (2 * ones > number).astype(np.uint64) << np.uint64(bit)
    return prints


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a long with the same bits) of every row."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(
                simhash(batch.column("text"), shingle_words).view(np.int64))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        prints, "doc_id long, fingerprint long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of every a and b; each index points to the smallest one of its component."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root = root[root]


def near_components(prints: np.ndarray, most_bits: int) -> np.ndarray:
    """For distinct fingerprints, the index of one member of each one's component."""
    order = np.argsort(gray_rank(prints), kind="stable")
    sorted_prints = prints[order]
    # Each level has the bits shared below its nodes: all set in `both`, all unset in ~`any`.
    levels = [(sorted_prints, sorted_prints)]
    while len(levels[-1][0]) > FANOUT:
        heads = np.arange(0, len(levels[-1][0]), FANOUT)
        levels.append((np.bitwise_and.reduceat(levels[-1][0], heads), np.bitwise_or.reduceat(levels[-1][1], heads)))
    root = np.arange(len(prints))

    def descend(level: int, a: np.ndarray, b: np.ndarray) -> None:
        nonlocal root
        both, any_ = levels[level]
        # A bit surely differs where one side has it set throughout and the other never.
        differing = np.bitwise_count((both[a] & ~any_[b]) | (both[b] & ~any_[a]))
        near = differing <= most_bits
        a, b = a[near], b[near]
        if not level:
            root = merge(root, a, b)
            return
        size, below = FANOUT ** level, len(levels[level - 1][0])
        for at in range(0, len(a), 2048):
            x, y = a[at:at + 2048], b[at:at + 2048]
            if level == 1:  # two nodes within one component have nothing to add
                lows, highs = (f.reduceat(root, np.arange(0, len(root), size)) for f in (np.minimum, np.maximum))
                joined = (lows[x] == highs[x]) & (lows[y] == highs[y]) & (lows[x] == lows[y])
                x, y = x[~joined], y[~joined]
            step = np.arange(FANOUT)
            left = np.broadcast_to((x[:, None] * FANOUT + step)[:, :, None], (len(x), FANOUT, FANOUT)).ravel()
            right = np.broadcast_to((y[:, None] * FANOUT + step)[:, None, :], (len(y), FANOUT, FANOUT)).ravel()
            ordered = (left < right if level == 1 else left <= right) & (right < below)
            descend(level - 1, left[ordered], right[ordered])

    a, b = np.triu_indices(len(levels[-1][0]), 1 if len(levels) == 1 else 0)
    descend(len(levels) - 1, a, b)
    out = np.empty(len(prints), int)
    out[order] = order[root]
    return out


def segment_masks(distinct: int, most_bits: int) -> list[int]:
    """Bit masks of which two fingerprints within `most_bits` agree on at least one.

    Few fingerprints need few masks with few bits; more of them get masks that
    join several segments, so that files stay small.
    """
    segments = most_bits + 1
    while segments < 12 and distinct / 2 ** (64 * (segments - most_bits) // segments) > FILE_SIZE \
            and comb(segments + 1, most_bits) <= 70:
        segments += 1
    edges = [64 * k // segments for k in range(segments + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, segments - most_bits)]


def near_links(distinct: DataFrame, most_bits: int) -> DataFrame:
    """Links a, b between `first` ids of distinct fingerprints that connect all within `most_bits`."""
    count = distinct.count()
    masks = np.array(segment_masks(count, most_bits), np.uint64)
    # Drop bits of a mask that would make files needlessly small.
    bits = max(1, int(np.log2(max(2, count / FILE_SIZE))))
    masks = np.array([sum(1 << k for k in [k for k in range(64) if int(m) >> k & 1][:bits]) for m in masks], np.uint64)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.asarray(batch.column("fingerprint")).view(np.uint64)
            for k, mask in enumerate(masks):
                yield pa.record_batch({
                    "mask": pa.array(np.full(len(prints), k, np.int32)), "file": pa.array((prints & mask).view(np.int64)),
                    "fingerprint": batch.column("fingerprint"), "first": batch.column("first")})

    filed = distinct.mapInArrow(files, "mask int, file long, fingerprint long, first long")
    sizes = filed.groupBy("mask", "file").agg(F.ceil(F.count("*") / BLOCK_SIZE).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    blocks = (filed.join(sizes.filter("blocks > 1"), ["mask", "file"], "left").fillna(1, ["blocks"])
              .withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("mask", "file", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      "fingerprint", "first"))

    def search(group: pa.Table) -> pa.Table:
        prints = group.column("fingerprint").to_numpy().view(np.uint64)
        first = group.column("first").to_numpy()
        near = near_components(prints, most_bits)
        linked = near != np.arange(len(near))
        return pa.table({"a": first[linked], "b": first[near[linked]]})

    return blocks.groupBy("mask", "file", "low", "high").applyInArrow(search, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id: the smallest id reachable over fingerprints within `most_bits`.

    Null and empty texts share fingerprint zero and are linked like any other.
    A row without an id has no component; rows that repeat an id with other
    texts connect what each of them is linked to.
    """
    shared_dir(documents.sparkSession)
    prints = fingerprints(documents, shingle_words).checkpoint()
    distinct = prints.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = connected_components(near_links(distinct, most_bits))
    components = distinct.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(components, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(load(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(documents: DataFrame) -> DataFrame:
    """The document with the smallest id of each group of near copies, with all columns; rows without id stay."""
    copies = near_duplicates(documents).filter("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
