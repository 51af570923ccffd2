"""Token ids of texts under a vocabulary file of the tokenizers library.

A tokenizer that drops white space never joins two words, so a text's ids are
the ids of its words in order. Each distinct word of a slice is encoded once,
and frequent words stay in a bounded memory of the worker.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, compress
from operator import attrgetter

import numpy as np
import pyarrow as pa

from blotter.llm import words as w

#: Words whose ids a worker remembers. Beyond it, those not seen lately are forgotten.
REMEMBERED_WORDS = 200_000
WORDS_AT_ONCE = 4096

_LETTER = w.byte_set(bytes(b for b in range(128) if chr(b).isalpha()))
#: Marks that part words wherever they stand; an apostrophe doesn't, and <| |> can enclose special tokens.
_STOP = w.byte_set(b'!"#$%&()*+,-./:;=?@[\\]^_`{}~')
_ID = attrgetter("id")
#: How byte-level vocabularies spell bytes: printable ones as they are, the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = np.arange(256, dtype="<u2")
_BYTE_LETTERS[[b for b in range(256) if b not in _PRINTABLE]] = np.arange(256, 512 - len(_PRINTABLE))


def vocabulary_path(path: str | None, name: str) -> str:
    """`path`, or the file `name` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_at_stops(found: w.Words, offsets: np.ndarray) -> w.Words:
    """Cut words between an ASCII letter and a stop mark beside it."""
    letter, stop = _LETTER[found.data], _STOP[found.data]
    cuts = np.flatnonzero((letter[:-1] & stop[1:]) | (stop[:-1] & letter[1:])) + 1
    cuts = cuts[~np.isin(cuts, offsets)]
    starts = np.sort(np.concatenate([found.starts, cuts]), kind="stable")  # fast for two sorted parts
    return w.Words(found.data, starts, np.sort(np.concatenate([found.ends, cuts]), kind="stable"), np.searchsorted(starts, offsets))


class WordMemory:
    """Ids of words, found by `solve` for new ones and remembered for frequent ones.

    Ids are kept as the bytes of unsigned 32-bit integers.
    """

    def __init__(self, solve: Callable[[list[bytes]], list[bytes]]):
        self.solve = solve
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def of_words(self, distinct: list[bytes]) -> list[bytes]:
        if len(self.recent) > REMEMBERED_WORDS // 2:
            self.recent, self.older = {}, self.recent
        recent, older = self.recent, self.older
        missing = [x for x in distinct if x not in recent]
        recent.update((x, older[x]) for x in missing if x in older)
        new = [x for x in missing if x not in older]
        recent.update(zip(new, self.solve(new)))
        return [recent[x] for x in distinct]

    def encode(self, found: w.Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and how many each text has."""
        distinct, which = w.distinct_words(found)
        lists = self.of_words(distinct)
        bounds = np.concatenate([[0], np.cumsum(list(map(len, lists)), dtype=np.int64) // 4])
        ids, lengths = w.gather_lists(np.frombuffer(b"".join(lists), np.uint32), bounds, which)
        total = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(total[found.first])


class WordEncoder:
    """Ids of texts under a vocabulary file that drops white space and parts words from stops."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.memory = WordMemory(self.solve)

        def ids(text: str) -> list[int]:
            return self.tokenizer.encode(text, add_special_tokens=False).ids

        parts = ["to", "Be", ",", "or", "não", ".", "ÀŒ", "σ", "ss"]
        if ids("to Be,or\nnão. ÀŒ σ\tss") != [
                i for x in self.solve([x.encode() for x in parts]) for i in np.frombuffer(x, np.uint32).tolist()]:
            raise ValueError(f"{path}: not a byte-level vocabulary that parts words at white space and stops")

    def solve(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, found for some thousand words at a time to bound the memory for tokens."""
        return [ids for at in range(0, len(words), WORDS_AT_ONCE)
                for ids in self.solve_together(words[at:at + WORDS_AT_ONCE])]

    def solve_together(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word; words of letters only go to the model directly, which saves most of the time."""
        texts = b"\n".join(words).decode().split("\n")
        letters = np.fromiter(map(str.isalpha, texts), bool, len(texts))
        normal = self.tokenizer.normalizer.normalize_str("!".join(compress(texts, letters)))
        spelled = _BYTE_LETTERS[np.frombuffer(normal.encode(), np.uint8)].tobytes().decode("utf-16-le").split("!")
        # In lower case, a few letters become two characters of which one is a mark, and marks part words.
        still = np.fromiter(map(str.isalpha, normal.split("!")), bool, len(spelled))
        letters[letters] = still[:letters.sum()]
        tokenize, out = self.tokenizer.model.tokenize, np.empty(len(texts), object)
        for chosen, encoded in (
                (letters, map(tokenize, compress(spelled, still))),
                (~letters, (self.tokenizer.encode(x, add_special_tokens=False).ids for x in compress(texts, ~letters)))):
            lists = list(encoded)
            ids = chain.from_iterable(lists)
            data = np.fromiter(map(_ID, ids) if chosen is letters else ids, np.uint32).tobytes()
            ends = 4 * np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))
            out[chosen] = [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        return out.tolist()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and how many each text has."""
        data, offsets = w.text_buffer(texts)
        return self.memory.encode(split_at_stops(w.split_words(data, offsets, w.byte_set(w.SPACES)), offsets))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker for a vocabulary file."""
    return WordEncoder(path)
