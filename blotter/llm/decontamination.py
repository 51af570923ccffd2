"""Test items of a benchmark inside documents, found by MinHash containment search.

A short item inside a long document hardly raises the similarity of the two, so
the search is for containment: the share of an item's five-word shingles that
the document has. To reach a share of 0.8, a document must have one of any
0.2 n + 1 of an item's n shingles. The index keeps just the shingles of each
item with the smallest hashes, that many of them, and is parted by item size:
the larger the items, the smaller their kept hashes, and the fewer shingles of
a document need a look. So no item is missed, whatever the document's length.
Each find is then verified on the words themselves.

The index is shipped to the documents in blocks of bounded size, one pass over
the documents for each, so neither side is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import words as w
from blotter.llm.corpus import load

SHINGLE_WORDS, CONTAINED_SHARE = 5, 0.8
#: Bytes of item text in one block of the index.
BLOCK_BYTES = 16 << 20

_SEPARATORS = w.byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
#: What parts words beyond ASCII, and the characters of scripts that are written without spaces.
_MARKS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


class SizeClass(NamedTuple):
    """Sketches of items of similar size: ascending hashes, each with its item's number."""

    hashes: np.ndarray
    items: np.ndarray


def split(texts: pa.Array) -> w.Words:
    """Words in lower case, without punctuation; in scripts without spaces each character is a word."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string())), _MARKS, " ")
    return w.split_words(*w.text_buffer(pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")), _SEPARATORS)


def shingles(found: w.Words, text: int, n: int = SHINGLE_WORDS) -> set[bytes]:
    """The distinct shingles of n words of one text; none if it has fewer words."""
    a, b = found.first[text], found.first[text + 1]
    words = [found.data[s:e].tobytes() for s, e in zip(found.starts[a:b].tolist(), found.ends[a:b].tolist())]
    return {b" ".join(words[k:k + n]) for k in range(len(words) - n + 1)}


def hashed_shingles(found: w.Words, hashes: np.ndarray, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every shingle of n words, from the hashes of the words."""
    hashes = w.shingle_hashes(hashes, n)
    whole = w.shingle_starts(found.first, n, len(hashes))
    return hashes[whole], found.text_of_word()[:len(hashes)][whole]


def size_classes(hashes: np.ndarray, item: np.ndarray) -> list[SizeClass]:
    """The smallest hashes of every item, as many as containment can't avoid, by item size."""
    order = np.lexsort((hashes, item))
    hashes, item = hashes[order], item[order]
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (hashes[1:] != hashes[:-1])
    hashes, item = hashes[new], item[new]
    heads = np.flatnonzero(np.concatenate([[True], item[1:] != item[:-1]])) if len(item) else np.zeros(0, int)
    sizes = np.diff(np.append(heads, len(item)))
    place, size = np.arange(len(item)) - np.repeat(heads, sizes), np.repeat(sizes, sizes)
    kept = place < size - np.ceil(CONTAINED_SHARE * size - 1e-9) + 1
    level = np.log2(np.maximum(size, 1)).astype(int)
    out = []
    for k in np.unique(level):
        chosen = np.flatnonzero(kept & (level == k))
        chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
        out.append(SizeClass(hashes[chosen], item[chosen]))
    return out


def candidates(classes: list[SizeClass], hashes: np.ndarray, text: np.ndarray) -> set[tuple[int, int]]:
    """Pairs of text and item that share a kept hash."""
    pairs: set[tuple[int, int]] = set()
    for known, items in classes:
        low = np.flatnonzero(hashes <= known[-1])
        at = np.searchsorted(known, hashes[low])
        hit = known[at] == hashes[low]
        low, at = low[hit], at[hit]
        while len(low):  # items that share a hash stand side by side
            pairs.update(zip(text[low].tolist(), items[at].tolist()))
            at = at + 1
            more = (at < len(known)) & (known[np.minimum(at, len(known) - 1)] == hashes[low])
            low, at = low[more], at[more]
    return pairs


def contained_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id and containment of every item with a share of 0.8 or more in a document.

    An item of fewer than five words is one shingle of its own length, so it is found where
    these words follow each other. Texts that are null or without words match nothing.
    Repeated documents and items each give a row of their own.
    """
    items = items.select(F.col("item_id").cast("long"), "text").filter("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    passes = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        passes.append(documents.mapInArrow(_search(part), "doc_id long, item_id long, containment double"))
    return reduce(DataFrame.union, passes)


def _search(items: pa.Table):
    ids = items.column("item_id").to_pylist()
    found = split(pa.array(items.column("text").to_pylist(), pa.large_string()))
    hashes = w.hash_ranges(found.data, found.starts, found.ends)
    # Words in an item's shingles: five, or all that it has.
    lengths = np.minimum(np.diff(found.first), SHINGLE_WORDS)
    wanted = [shingles(found, k, n) if n else set() for k, n in enumerate(lengths.tolist())]
    classes = {}
    for n in np.unique(lengths[lengths > 0]).tolist():
        hashed, item = hashed_shingles(found, hashes, n)
        own = lengths[item] == n
        classes[n] = size_classes(hashed[own], item[own])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            texts, rows = split(batch.column("text")), []
            words = w.hash_ranges(texts.data, texts.starts, texts.ends)
            for n, known_classes in classes.items():
                known = {}
                for text, item in sorted(candidates(known_classes, *hashed_shingles(texts, words, n))):
                    if text not in known:
                        known = {text: shingles(texts, text, n)}
                    share = len(wanted[item] & known[text]) / len(wanted[item])
                    if share >= CONTAINED_SHARE:
                        rows.append((batch.column("doc_id")[text].as_py(), ids[item], share))
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.record_batch({"doc_id": pa.array(columns[0], pa.int64()),
                                   "item_id": pa.array(columns[1], pa.int64()),
                                   "containment": pa.array(columns[2], pa.float64())})

    return search


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the share of its shingles."""
    return contained_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def without_benchmark(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no item, with all their columns; rows are dropped by id."""
    found = contained_items(documents, items).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
