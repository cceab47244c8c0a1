"""Word hashes of Arrow text columns, computed a block of texts at a time.

Tasks that need the words of a text (shingles, repeated passages, tokenizer look-ups)
only need to know which words are equal.  ``word_table`` gives a 64-bit hash for every
word of a batch of texts with a few array operations and no Python object per word.

The hash of a word is the polynomial of its bytes, taken as the difference of two prefix
sums modulo 2**64 and divided by the base's power at the word's start.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SEED = 0x5EED
BASE = 0x9E3779B97F4A7C15
#: Bytes of text that are hashed at once; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 19
#: Bytes that Spark hands to a Python task at once.
ARROW_BATCH_BYTES = 4 << 20

_SPACES = [0x20, *range(0x09, 0x0E)]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SPACES] = False

_VALUES = np.random.default_rng(SEED).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


class WordTable(NamedTuple):
    """Words of a block of texts, in order: byte spans, hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one entry more than texts: text i has words first[i] to first[i + 1]


def bound_arrow_batches(spark: SparkSession) -> None:
    """Keep the batches that Python tasks receive small, however long the texts are."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(key, str(2**31 - 2)).rstrip("b") or 0) > ARROW_BATCH_BYTES:
        spark.conf.set(key, str(ARROW_BATCH_BYTES))


def release_memory() -> None:
    """Give freed memory back to the system; idle Python workers stand beside Spark's own heap."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim is not None:
        trim(0)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, as many as the longest block so far needed."""

    up = _powers(BASE, 1)
    down = _powers(pow(BASE, -1, 2**64), 1)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= len(cls.up):
            return cls.up, cls.down
        up, down = _powers(BASE, max(n, 2 * BLOCK_BYTES)), _powers(pow(BASE, -1, 2**64), max(n, 2 * BLOCK_BYTES))
        if n <= 4 * BLOCK_BYTES:  # those of a rare very long text aren't kept
            cls.up, cls.down = up, down
        return up, down


def text_blocks(batch: pa.RecordBatch, column: str, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with about ``block_bytes`` of text each, as (rows, bytes, offsets); null texts are empty."""
    if batch.num_rows == 0:
        return
    texts = batch.column(batch.schema.get_field_index(column)).fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1)
        own = offsets[at : to + 1]
        yield batch.slice(at, to - at), data[own[0] : own[-1]], own - own[0]
        at = to
    release_memory()


def word_table(data: np.ndarray, offsets: np.ndarray, *, fold_case: bool = True, cut: np.ndarray | None = None) -> WordTable:
    """The words ``[^\\x20\\x09-\\x0D]+`` of texts laid end to end in ``data``.

    ``fold_case`` hashes A-Z as a-z.  ``cut`` marks bytes at which a further word starts.
    """
    n = len(data)
    inside = _IS_WORD[data]
    edge = np.zeros(n + 1, dtype=bool)  # places where no word goes on
    edge[offsets] = True
    if cut is not None:
        edge[:-1] |= cut
    before = np.zeros(n + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(n + 1, dtype=bool)
    after[:-1] = inside
    starts = np.flatnonzero(after & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~after))
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return WordTable(starts, ends, np.empty(0, np.uint64), first)
    up, down = _Powers.get(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold_case else _VALUES)[data] * up[:n], out=sums[1:])
    return WordTable(starts, ends, mix((sums[ends] - sums[starts]) * down[starts]), first)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words that lie within the array, by the run's first word."""
    starts = np.arange(max(len(words) - length + 1, 0))
    return span_hashes(words, starts, starts + length)


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs of words from ``starts`` to ``ends``; equal runs have equal hashes, wherever they stand."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _Powers.get(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
