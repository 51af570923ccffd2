"""Token ids of a corpus in compressed files that answer queries without decoding.

Documents are put in id order and dealt into shards, one file each. A shard
holds sections of consecutive documents, and each section keeps its ids as a
wavelet matrix: one bit-plane for every bit of an id, most significant first,
where each plane is ordered by the bits above it. With counts of set bits
along every plane, the id at a place, the number of times an id occurs before a
place and the place of its n-th occurrence each take one step per plane.

The files are Parquet: a row is a section, so Spark writes, retries, compresses
and reads them on any storage, and a reader fetches only the planes it needs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm import words as w
from blotter.llm.corpus import load
from blotter.llm.tokens import vocabulary_path, word_encoder
from blotter.tables import fresh_dir

#: Bits between two entries of a plane's directory of set bits.
RANK_STEP = 512
SECTION_SCHEMA = ("shard int, start long, doc_ids array<long>, bounds array<long>, "
                  "planes array<binary>, ranks array<binary>")

_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class WaveletMatrix:
    """`n` ids as bit-planes; `ranks` has the set bits before every RANK_STEP-th bit of a plane."""

    def __init__(self, n: int, planes: list[bytes], ranks: list[bytes]):
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]
        self.zeros = [n - self._ones(k, n) for k in range(len(planes))]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ranks = [], []
        ids = ids.astype(np.uint16 if not len(ids) or ids.max() < 1 << 16 else np.uint32)
        for bit in reversed(range(max(1, int(ids.max()).bit_length()) if len(ids) else 1)):
            ones = (ids >> bit & 1).astype(bool)
            plane = np.packbits(ones, bitorder="little")
            step = np.add.reduceat(_ONES[plane], np.arange(0, len(plane), RANK_STEP // 8), dtype=np.uint32) \
                if len(plane) else np.zeros(0, np.uint32)
            planes.append(plane.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(step)]).astype(np.uint32).tobytes())
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
        return cls(len(ones) if planes else 0, planes, ranks)

    def _ones(self, plane: int, end: int) -> int:
        """Set bits before `end`."""
        step, bits = end // RANK_STEP, self.planes[plane]
        count = int(self.ranks[plane][step]) + int(_ONES[bits[step * RANK_STEP // 8:end // 8]].sum())
        return count + (int(_ONES[bits[end // 8] & (1 << end % 8) - 1]) if end % 8 else 0)

    def access(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for k, bits in enumerate(self.planes):
            one, ones = bits[at // 8] >> at % 8 & 1, self._ones(k, at)
            value, at = value << 1 | int(one), self.zeros[k] + ones if one else at - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of `token` before `end` stand below the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for k in range(len(self.planes)):
            before, upto = self._ones(k, start), self._ones(k, end)
            if token >> len(self.planes) - 1 - k & 1:
                start, end = self.zeros[k] + before, self.zeros[k] + upto
            else:
                start, end = start - before, end - upto
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often an id occurs, before `end` if given."""
        start, stop = self._range(token, self.n if end is None else end)
        return stop - start

    def locate(self, token: int, nth: int) -> int:
        """The place of the nth occurrence of an id, from 0."""
        start, stop = self._range(token, self.n)
        if not 0 <= nth < stop - start:
            raise IndexError(f"id {token} occurs {stop - start} times")
        at = start + nth
        for k in reversed(range(len(self.planes))):
            one = token >> len(self.planes) - 1 - k & 1
            at = self._select(k, one, at - self.zeros[k] * one)
        return at

    def _select(self, plane: int, one: int, nth: int) -> int:
        """The place of the nth set (or unset) bit of a plane."""
        before = self.ranks[plane].astype(np.int64)
        if not one:
            before = np.minimum(np.arange(len(before)) * RANK_STEP, self.n) - before
        step = int(np.searchsorted(before, nth, "right")) - 1
        part = np.unpackbits(self.planes[plane][step * RANK_STEP // 8:(step + 1) * RANK_STEP // 8],
                             bitorder="little")
        return step * RANK_STEP + int(np.flatnonzero(part == one)[nth - before[step]])

    def occurrences(self, token: int) -> np.ndarray:
        """All places of an id, ascending."""
        at = np.arange(*self._range(token, self.n))
        for k in reversed(range(len(self.planes) if len(at) else 0)):
            one = token >> len(self.planes) - 1 - k & 1
            bits = np.unpackbits(self.planes[k], count=self.n, bitorder="little")
            at = np.flatnonzero(bits == one)[at - self.zeros[k] * one]
        return at

    def decode(self) -> np.ndarray:
        """All ids in order: the planes are undone from the last to the first."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[k], count=self.n, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~ones)] = ids[:self.zeros[k]]  # places are followed faster than masks
            above[np.flatnonzero(ones)] = ids[self.zeros[k]:] | ids.dtype.type(1 << len(self.planes) - 1 - k)
            ids = above
        return ids.astype(np.uint32)


def write_token_shards(documents: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Write the ids of all texts, each followed by `end_id`, in ascending doc_id order.

    A null text counts as empty, a null doc_id comes first, and rows that
    repeat a doc_id are documents of their own, in no fixed order.
    """

    def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in w.slices(batches, limit=2 * w.SLICE_BYTES):
            ids, lengths = word_encoder(vocabulary).encode(batch.column("text"))
            ends = np.cumsum(lengths)
            ids = np.insert(ids, ends, end_id)
            matrix = WaveletMatrix.of(ids)
            yield pa.RecordBatch.from_pylist([{
                "shard": TaskContext.get().partitionId(), "start": start,
                "doc_ids": batch.column("doc_id").to_pylist(),
                "bounds": np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]),
                "planes": [x.tobytes() for x in matrix.planes], "ranks": [x.tobytes() for x in matrix.ranks],
            }], schema=pa.schema({
                "shard": pa.int32(), "start": pa.int64(), "doc_ids": pa.list_(pa.int64()),
                "bounds": pa.list_(pa.int64()), "planes": pa.list_(pa.binary()), "ranks": pa.list_(pa.binary())}))
            start += len(ids)

    (documents.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(sections, SECTION_SCHEMA)
     .write.mode("overwrite").option("compression", "zstd").parquet(path))


def ids_before(stored: DataFrame) -> DataFrame:
    """shard, before: the number of ids in all shards before each one."""
    # One row per shard, however many documents it has: one task can add them up, and any task can hold them.
    return stored.groupBy("shard").agg(
        F.max(F.col("start") + F.element_at("bounds", -1)).alias("size")).select(
        "shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids of every document."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                bounds = np.asarray(batch.column("bounds")[row].values)
                ids = WaveletMatrix(int(bounds[-1]), batch.column("planes")[row].as_py(),
                                    batch.column("ranks")[row].as_py()).decode()
                start = batch.column("start")[row].as_py()
                yield pa.record_batch({
                    "doc_id": batch.column("doc_ids")[row].values,
                    "shard": pa.array(np.full(len(bounds) - 1, batch.column("shard")[row].as_py(), np.int32)),
                    "start": pa.array(bounds[:-1] + start),
                    "ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32)))})

    stored = spark.read.schema(SECTION_SCHEMA).parquet(path)
    return (stored.mapInArrow(documents, "doc_id long, shard int, start long, ids array<int>")
            .join(F.broadcast(ids_before(stored)), "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids"))


def _sections(spark: SparkSession, path: str) -> DataFrame:
    """The stored sections, with `start` counted from the first id of the first shard."""
    stored = spark.read.schema(SECTION_SCHEMA).parquet(path)
    return stored.join(F.broadcast(ids_before(stored)), "shard").withColumn(
        "start", F.col("start") + F.col("before")).select(stored.columns)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, WaveletMatrix]]:
    """Each section's row, bounds and ids, still as planes."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            bounds = np.array(row["bounds"])
            yield row, bounds, WaveletMatrix(int(bounds[-1]), row["planes"], row["ranks"])


def count_id(spark: SparkSession, path: str, token: int) -> DataFrame:
    """shard, doc_id, start and n: how often an id occurs in each stored document that has it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, bounds, matrix in _matrices(batches):
            if matrix.count(token):
                n = np.diff([matrix.count(token, end) for end in bounds.tolist()])
                has = np.flatnonzero(n)
                yield pa.record_batch({
                    "shard": pa.array(np.full(len(has), row["shard"], np.int32)),
                    "doc_id": pa.array([row["doc_ids"][k] for k in has], pa.int64()),
                    "start": pa.array(bounds[has] + row["start"]), "n": pa.array(n[has].astype(np.int64))})

    return _sections(spark, path).mapInArrow(count, "shard int, doc_id long, start long, n long")


def locate_id(spark: SparkSession, path: str, token: int) -> DataFrame:
    """doc_id and place of every occurrence of an id; places count the ids of all documents from 0."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, bounds, matrix in _matrices(batches):
            at = matrix.occurrences(token)
            document = np.searchsorted(bounds, at, "right") - 1
            yield pa.record_batch({"doc_id": pa.array(row["doc_ids"], pa.int64()).take(pa.array(document)),
                                   "place": pa.array(at + row["start"])})

    return _sections(spark, path).mapInArrow(locate, "doc_id long, place long")


def ids_at(spark: SparkSession, path: str, places: list[int]) -> DataFrame:
    """doc_id, place and id at each of some places, from the sections that hold them; none beyond the end."""
    wanted = np.unique(np.array(places, np.int64))

    def access(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, bounds, matrix in _matrices(batches):
            at = wanted[slice(*np.searchsorted(wanted, [row["start"], row["start"] + matrix.n]))] - row["start"]
            document = np.searchsorted(bounds, at, "right") - 1
            yield pa.record_batch({"doc_id": pa.array(row["doc_ids"], pa.int64()).take(pa.array(document)),
                                   "place": pa.array(at + row["start"]),
                                   "id": pa.array([matrix.access(k) for k in at.tolist()], pa.int32())})

    holds = F.exists(F.lit(wanted.tolist()).cast("array<long>"), lambda place: (place >= F.col("start")) & (
        place < F.col("start") + F.element_at("bounds", -1)))
    return _sections(spark, path).filter(holds).mapInArrow(access, "doc_id long, place long, id int")


def id_digests(stored: DataFrame) -> DataFrame:
    """The number of ids and their checksum as little-endian unsigned 32-bit integers, instead of the ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            bounds, ids = np.asarray(lists.offsets), np.asarray(lists.values).astype("<i4").tobytes()
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "start": batch.column("start"),
                "n_tokens": pa.array(np.diff(bounds).astype(np.int64)),
                "ids_crc32": pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(
                    bounds[:-1].tolist(), bounds[1:].tolist())], pa.int64())})

    return stored.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Store the ids of all documents, each ended by id 1, then read the files back and describe them."""
    path = fresh_dir(spark, "token_shards")
    write_token_shards(load(spark, data_dir, "documents"), path, vocabulary_path(vocabulary, "word_bpe_49k.json"), 1)
    return id_digests(read_token_shards(spark, path))
