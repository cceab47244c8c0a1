"""Token ids of Arrow text columns, with each distinct word tokenized once.

The tokenizers this serves never join characters across white space, so a text's ids are
those of its words in order.  A Python worker keeps the ids of the words it has met, from one
task to the next, and looks them up by word hash; only new words go through the tokenizer.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from ledgerline.llm.words import word_table

#: Words whose ids a worker keeps; when there are more it starts anew.
CACHED_WORDS = 600_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b",.;:!?")] = True


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, with the words that this process has met."""
    return WordTokenizer(path)


class WordTokenizer:
    """A tokenizer file of ``tokenizers`` that ignores case and drops white space."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, dtype=np.uint64)  # hashes of all kept words, in order
        self.word = np.empty(0, dtype=np.int64)  # and their word numbers
        self.pool = np.empty(1 << 16, dtype=np.uint32)  # ids of all kept words, end to end
        self.begin = np.zeros(1 << 16, dtype=np.int64)  # word number -> place in the pool
        self.begin[0] = 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        # ASCII letters alone are one unit to the splitter and need no normalising but lower case:
        # the model gives their ids directly, in a quarter of the time.
        ids: list[list[int]] = [[]] * len(words)
        other = []
        for i, word in enumerate(words):
            if word.isascii() and word.isalpha():
                ids[i] = [token.id for token in self.model.tokenize(word.lower())]
            else:
                other.append(i)
        for i, encoded in zip(other, self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)):
            ids[i] = encoded.ids
        known = len(self.known)
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        ends = self.begin[known] + np.cumsum(sizes)
        if known + len(ids) >= len(self.begin):
            self.begin = np.resize(self.begin, 2 * (known + len(ids)))
        if ends[-1] > len(self.pool):
            self.pool = np.resize(self.pool, 2 * int(ends[-1]))
        self.pool[self.begin[known] : ends[-1]] = np.fromiter((i for x in ids for i in x), dtype=np.uint32, count=int(sizes.sum()))
        self.begin[known + 1 : known + 1 + len(ids)] = ends
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known, self.word = np.insert(self.known, at, hashes[order]), np.insert(self.word, at, known + order)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts laid end to end in ``data``, and where each text's ids begin."""
        # "word," is looked up as "word" and ",": no token has a letter before a stop.
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = _LETTER[data[:-1]] & _STOP[data[1:]]
        table = word_table(data, offsets, cut=cut)
        if not len(table.hashes):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        codes, distinct = pd.factorize(table.hashes)
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(distinct != self.known[np.minimum(at, len(self.known) - 1)]) if len(self.known) else np.arange(len(distinct))
        if len(new):
            first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[new]
            raw = data.tobytes()
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(table.starts[first].tolist(), table.ends[first].tolist())]
            self._learn(distinct[new], words)
            at = np.searchsorted(self.known, distinct)
        word = self.word[at][codes]
        sizes = self.begin[word + 1] - self.begin[word]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(ends[-1]) + np.repeat(self.begin[word] - ends[:-1], sizes)
        return self.pool[at], ends[table.first]
