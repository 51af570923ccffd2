"""SentencePiece encoding and decoding over a lattice of pieces.

A word's lattice holds every piece that occurs in it: all substrings up to the
longest piece are joined to the piece table by hash, and the matches are
grouped by word. A fold over each word's matches then picks the segmentation:

* for a unigram model the best path, by Viterbi: the largest sum of scores;
* for a byte-pair model the matches in the order of their scores, where a match
  is taken if it spans exactly two current pieces. This gives the library's
  result, which the best sum of these scores does not.

The join and the folds run over all new words of a slice of texts at once.
Frequent words are remembered, and no text leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import words as w
from blotter.llm.corpus import load
from blotter.llm.tokens import WordMemory, vocabulary_path

SPACE_MARK = "▁"
_CHAR_VALUE = np.uint64(0xD6E8FEB86659FD93)


class PieceTable(NamedTuple):
    """Piece texts with ids and scores; byte_ids[b] stands for byte b of characters without a piece."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: np.ndarray
    unigram: bool


class Lattice(NamedTuple):
    """Matches of pieces in words: range of characters, id, score and number of the word."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    word: np.ndarray


def read_model(path: str) -> PieceTable:
    """The piece table of a model file with byte fallback that leaves texts as they are."""
    from sentencepiece import sentencepiece_model_pb2

    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    texts = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (p.NORMAL, p.USER_DEFINED)}
    byte_ids = [i for i, p in enumerate(model.pieces) if p.type == p.BYTE]
    normalizer = model.normalizer_spec
    if len(byte_ids) != 256 or normalizer.name != "identity" or normalizer.remove_extra_whitespaces \
            or not normalizer.add_dummy_prefix:
        raise ValueError(f"{path}: only models with byte fallback and unchanged texts are supported")
    return PieceTable(texts, {p: model.pieces[i].score for p, i in texts.items()}, np.array(byte_ids),
                      model.trainer_spec.model_type == model.trainer_spec.UNIGRAM)


def _char_hashes(chars: np.ndarray) -> np.ndarray:
    return w.mix(chars.astype(np.uint64) + np.uint64(1))


def lattice_folds(order: np.ndarray, word: np.ndarray) -> Iterator[np.ndarray]:
    """Each word's first match in the given order, then each word's second, and so on."""
    word = word[order]
    heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    turn = np.arange(len(word)) - np.repeat(heads, np.diff(np.append(heads, len(word))))
    by_turn = np.argsort(turn, kind="stable")
    yield from np.split(order[by_turn], np.cumsum(np.bincount(turn))[:-1])


class PieceEncoder:
    def __init__(self, table: PieceTable):
        self.table = table
        self.memory = WordMemory(self.solve)
        for piece in table.ids:
            if SPACE_MARK in piece.lstrip(SPACE_MARK) or "\n" in piece[1:] or piece[:-1] == "\n":
                raise ValueError(f"piece {piece!r} joins two words, so words can't be encoded apart")
        # The piece table by length, sorted by hash: the build side of the join.
        self.by_length = []
        for n in range(1, max(map(len, table.ids)) + 1):
            pieces = [p for p in table.ids if len(p) == n]
            chars = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32).reshape(-1, n)
            hashes = np.zeros(len(pieces), np.uint64)
            for column in _char_hashes(chars).T:
                hashes = hashes * _CHAR_VALUE + column
            order = np.argsort(hashes)
            self.by_length.append((hashes[order], np.array([table.ids[p] for p in pieces], np.int64)[order],
                                   np.array([table.scores[p] for p in pieces])[order]))
        spelled = [b""] * (max([*table.ids.values(), *table.byte_ids.tolist()]) + 1)
        for piece, i in table.ids.items():
            spelled[i] = piece.replace(SPACE_MARK, " ").encode()
        for value, i in enumerate(table.byte_ids.tolist()):
            spelled[i] = bytes([value])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_bounds = np.concatenate([[0], np.cumsum([len(x) for x in spelled])])

    def lattice(self, chars: np.ndarray, ends: np.ndarray) -> Lattice:
        """Join every bounded-length substring of each word to the piece table."""
        word = np.repeat(np.arange(len(ends)), np.diff(np.concatenate([[0], ends])))
        values, start = _char_hashes(chars), np.arange(len(chars))
        hashes, found = np.zeros(len(chars), np.uint64), []
        for n, (known, ids, scores) in enumerate(self.by_length, 1):
            fits = start + n <= ends[word[start]]
            start, hashes = start[fits], hashes[fits] * _CHAR_VALUE + values[start[fits] + n - 1]
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                found.append((start[hit], start[hit] + n, ids[at[hit]], scores[at[hit]], word[start[hit]]))
        return Lattice(*(np.concatenate(x) for x in zip(*found)))

    def solve(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as the bytes of unsigned 32-bit integers."""
        if not words:
            return []
        texts = [x.decode().replace(" ", SPACE_MARK) for x in words]
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(x) for x in texts])
        lattice = self.lattice(chars, ends)
        piece = self.best_paths(lattice, ends) if self.table.unigram else self.merged(lattice, len(chars))
        # -1: inside a piece; -2: a character without a piece, spelled in bytes.
        out, begin = [], 0
        if (piece == -2).any():
            for end in ends.tolist():
                ids: list[int] = []
                for at in range(begin, end):
                    if piece[at] >= 0:
                        ids.append(piece[at])
                    elif piece[at] == -2:
                        ids += self.table.byte_ids[list(chr(chars[at]).encode())].tolist()
                out.append(np.array(ids, np.uint32).tobytes())
                begin = end
            return out
        counts = np.concatenate([[0], np.cumsum(piece >= 0)])[np.concatenate([[0], ends])]
        ids = piece[piece >= 0].astype(np.uint32).tobytes()
        return [ids[4 * a:4 * b] for a, b in zip(counts[:-1].tolist(), counts[1:].tolist())]

    @staticmethod
    def merged(lattice: Lattice, chars: int) -> np.ndarray:
        """The piece that starts at each character when matches merge two pieces each, best score first."""
        start, end, ids, score, word = lattice
        piece, after = np.full(chars, -2), np.arange(1, chars + 2)
        single = end - start == 1
        piece[start[single]] = ids[single]
        longer = np.flatnonzero(~single)
        if len(longer):
            order = longer[np.lexsort((end[longer], start[longer], -score[longer], word[longer]))]
            for turn in lattice_folds(order, word):
                middle = after[start[turn]]
                taken = turn[(piece[start[turn]] != -1) & (middle < end[turn]) & (after[middle] == end[turn])]
                piece[after[start[taken]]] = -1
                piece[start[taken]], after[start[taken]] = ids[taken], end[taken]
        return piece

    @staticmethod
    def best_paths(lattice: Lattice, ends: np.ndarray) -> np.ndarray:
        """The piece that starts at each character on each word's path of the largest total score.

        A character without a piece costs more than any path of pieces. Equal
        sums go to the longer last piece.
        """
        chars = int(ends[-1])
        start, end, ids, score, word = lattice
        missing = np.setdiff1d(np.arange(chars), start[end - start == 1])
        start, end = np.concatenate([start, missing]), np.concatenate([end, missing + 1])
        ids = np.concatenate([ids, np.full(len(missing), -2)])
        worst = -(chars + 1) * (np.abs(score).max(initial=0) + 1)
        score = np.concatenate([score, np.full(len(missing), worst)])
        word = np.searchsorted(ends, start, "right")
        begin = np.concatenate([[0], ends])[word]
        # A word of n characters has n + 1 places, so its first one is its own.
        source, target = start + word, end + word
        best, last = np.zeros(chars + len(ends)), np.full(chars + len(ends), -1)
        order = np.lexsort((start, target, end - begin))
        for group in np.split(order, np.flatnonzero(np.diff((end - begin)[order])) + 1):
            sums = best[source[group]] + score[group]
            heads = np.flatnonzero(np.concatenate([[True], np.diff(target[group]) != 0]))
            top = np.maximum.reduceat(sums, heads)
            sizes = np.diff(np.append(heads, len(group)))
            winner = np.flatnonzero(sums == np.repeat(top, sizes))[::-1]
            best[target[group[heads]]] = top
            last[target[group[winner]]] = group[winner]
        piece, at = np.full(chars, -1), ends + np.arange(len(ends))
        while len(at):
            match = last[at]
            piece[start[match]] = ids[match]
            at = source[match[start[match] > begin[match]]]
        return piece

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and how many each text has."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE_MARK, " ")
        marked = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(
            pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())))
        data, offsets = w.text_buffer(marked)
        # A word takes the spaces before it along; line breaks stand alone.
        space, line = data == 32, data == 10
        cuts = np.flatnonzero((space[1:] & ~space[:-1]) | (line[1:] != line[:-1])) + 1
        starts = np.unique(np.concatenate([cuts, offsets[:-1][np.diff(offsets) > 0]]))
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        return self.memory.encode(w.Words(data, starts, ends, np.searchsorted(starts, offsets)))

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The texts of consecutive id lists; bytes that form no character are replaced."""
        data, sizes = w.gather_lists(self.spelled, self.spelled_bounds, ids.astype(np.int64))
        total = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(lengths)])].tolist()
        data = data.tobytes()
        return [data[a + 1:b].decode(errors="replace") for a, b in zip(total[:-1], total[1:])]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this worker for a model file."""
    return PieceEncoder(read_model(path))


def encode_texts(documents: DataFrame, model: str) -> DataFrame:
    """doc_id, ids and n_tokens of every row, and whether decoding restores the text.

    A null or empty text has no ids; null counts as restored if the result is
    empty. A text that itself holds the space mark comes back with spaces.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in w.slices(batches):
            ids, lengths = encoder.encode(batch.column("text"))
            bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            decoded = pa.array(encoder.decode(ids, lengths), pa.large_string())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "ids": pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.view(np.int32))),
                "n_tokens": pa.array(lengths.astype(np.int64)),
                "restored": pc.equal(decoded, pc.fill_null(batch.column("text").cast(pa.large_string()), ""))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, n_tokens long, restored boolean")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and text of every row with ids; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(pc.fill_null(pc.list_value_length(batch.column("ids")), 0), np.int64)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "text": pa.array(piece_encoder(model).decode(
                    np.asarray(batch.column("ids").flatten()), lengths), pa.string())})

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, text string")


def encoded_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document, and check that decoding gives its text back."""
    return encode_texts(load(spark, data_dir, "documents"), vocabulary_path(model, "piece_bpe_32k.model"))
