"""Fingerprints of texts from prefix hashes.

The polynomial hash of every prefix of a text, modulo a prime, answers whether any two
spans are equal in constant time, and binary search over it finds how far two texts agree
from any two places.  A text's fingerprint is a sample of these hashes: its length, the
hash of the whole, and the hashes of prefixes and suffixes whose lengths are multiples of a
power of two.  Two fingerprints thus tell how much of the texts agrees from the front and
from the back, without the texts.

Copies that differ near both ends, or in many places, agree in between.  The fingerprint
therefore also has the hashes of all chunks of the text.  Chunks begin where the content
says so, whatever stands before, and equal chunks are found wherever they stand.

Defined results: a null text counts as empty; equal texts have equal fingerprints and
likeness 1; texts without a common beginning, end or chunk have likeness 0.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.words import bound_arrow_batches, mix

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (1_103_515_245, 1_566_083_941)
#: At most so many prefixes and so many suffixes are sampled.
SAMPLES = 24
#: A chunk begins where the next ``GRAM`` characters hash lower than at so many places before and after.
REACH = 16
GRAM = 4
#: Shorter texts have smaller chunks as well.
SHORT_TEXT = 1024
SHORT_REACH = 3
#: Longer chunks, as periodic texts have, are cut.
MOST_CHUNK = 255


class _Powers:
    """Powers of each base and of its inverse, extended when a longer text comes."""

    known: list[tuple[np.ndarray, np.ndarray]] = []

    @classmethod
    def get(cls, n: int) -> list[tuple[np.ndarray, np.ndarray]]:
        if not cls.known or n > len(cls.known[0][0]):
            size = max(n, 1 << 16)
            cls.known = [(_power_table(b, p, size), _power_table(pow(b, -1, p), p, size)) for b, p in zip(BASES, PRIMES)]
        return cls.known


def _power_table(base: int, prime: int, size: int) -> np.ndarray:
    out = np.ones(1, dtype=np.uint64)
    while len(out) < size:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)])
    return out[:size]


class PrefixHashes:
    """Hashes of all prefixes of a text."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        self.codes = codes
        self.sums = []
        for (up, _), prime in zip(_Powers.get(self.n + 1), PRIMES):
            sums = np.zeros(self.n + 1, dtype=np.uint64)
            np.cumsum(codes * up[: self.n] % np.uint64(prime), out=sums[1:])
            self.sums.append(sums % np.uint64(prime))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """62-bit hashes of the spans from ``starts`` to ``ends``; equal strings have equal hashes, wherever they stand."""
        low, high = [
            (sums[ends] + np.uint64(prime) - sums[starts]) % np.uint64(prime) * down[starts] % np.uint64(prime)
            for sums, (_, down), prime in zip(self.sums, _Powers.get(self.n + 1), PRIMES)
        ]
        return high << np.uint64(31) | low

    def span(self, start: int, end: int) -> int:
        return int(self.spans(np.array([start]), np.array([end]))[0])

    def chunks(self, reach: int) -> str:
        """Hash (8 hex digits) and length (2) of each chunk of the text, in order."""
        starts = np.append(_chunk_starts(self.codes, reach), self.n)
        pieces = -(-np.diff(starts) // MOST_CHUNK)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.append(np.repeat(starts[:-1], pieces) + nth * MOST_CHUNK, self.n)
        out = np.empty(len(starts) - 1, dtype=[("hash", ">u4"), ("length", "u1")])
        out["hash"] = self.spans(starts[:-1], starts[1:]) & np.uint64(0xFFFFFFFF)
        out["length"] = np.diff(starts)
        return out.tobytes().hex()


def _chunk_starts(codes: np.ndarray, reach: int) -> np.ndarray:
    """0 and all places whose next characters hash lower than those at ``reach`` places on either side."""
    n = len(codes) - GRAM + 1
    if n <= 2 * reach:
        return np.zeros(1, np.int64)
    grams = codes[:n].copy()
    for i in range(1, GRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[i : n + i]
    grams = mix(grams)
    lowest, size = grams, 1
    while size < reach:  # the lowest of 1, 2, 4, ... places from each one on
        step = min(size, reach - size)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        size += step
    middle = grams[reach:-reach]
    starts = np.flatnonzero((middle < lowest[: len(middle)]) & (middle < lowest[reach + 1 :])) + reach
    return np.append(0, starts)


def _longest(agrees: Callable[[int], bool], most: int) -> int:
    """The largest n up to ``most`` with ``agrees(n)``, which holds up to some n and never after."""
    low, high = 0, most
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if agrees(middle) else (low, middle - 1)
    return low


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many characters agree from place ``i`` of one text and place ``j`` of the other."""
    return _longest(lambda n: a.span(i, i + n) == b.span(j, j + n), min(a.n - i, b.n - j))


def fingerprint(text: str) -> str:
    """``length.step.whole.prefixes.suffixes.chunks.small`` in hex; the samples are 8 digits each, the chunks 10."""
    hashes = PrefixHashes(text)
    n = hashes.n
    step = max(0, (max(n - 1, 0) // SAMPLES).bit_length())
    sizes = np.arange(1, (n >> step) + 1) << step
    prefixes = hashes.spans(np.zeros(len(sizes), np.int64), sizes)
    suffixes = hashes.spans(n - sizes, np.full(len(sizes), n))
    whole = hashes.span(0, n)
    samples = [(x & np.uint64(0xFFFFFFFF)).astype(">u4").tobytes().hex() for x in (prefixes, suffixes)]
    small = hashes.chunks(SHORT_REACH) if n < SHORT_TEXT else ""
    return f"{n:x}.{step:x}.{whole:x}.{samples[0]}.{samples[1]}.{hashes.chunks(REACH)}.{small}"


def _shared_chunks(a: str, b: str) -> int:
    """Characters in chunks that both lists have, each as often as in both."""
    one, other = (Counter(x[i : i + 10] for i in range(0, len(x), 10)) for x in (a, b))
    return sum(int(chunk[8:], 16) * times for chunk, times in (one & other).items())


def likeness(a: str, b: str) -> float:
    """Share of the longer text that the other has too, from the front and the back or in chunks, by fingerprints alone."""
    if a == b:
        return 1.0
    (n, step, _, *own), (m, step_b, _, *other) = a.split("."), b.split(".")
    chunks = max(map(_shared_chunks, own[2:], other[2:]))
    lengths = int(n, 16), int(m, 16)
    steps = int(step, 16), int(step_b, 16)
    most = max(steps)

    def sample(digits: str, its_step: int, i: int) -> str:
        at = (i << most - its_step) * 8
        return digits[at - 8 : at]

    agree = [_longest(lambda i: sample(x, steps[0], i) == sample(y, steps[1], i), min(lengths) >> most) for x, y in zip(own[:2], other[:2])]
    return max(chunks, min(min(lengths), sum(agree) << most)) / max(lengths) if max(lengths) else 1.0


def _dealt_in_order(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows dealt out to ranges of falling ids, each range followed by the first row of the next one.

    Columns: ``part``, ``after`` (true for that extra row), id and text.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col(key).alias("id")).where(F.col("id").isNotNull())
    # A row for each range: only its largest id goes to the driver.
    ranges = ids.repartitionByRange(n, F.desc("id")).groupBy(F.spark_partition_id()).agg(F.max("id").alias("id")).collect()
    largest = sorted((r["id"] for r in ranges), reverse=True)
    parts = max(1, len(largest))
    rising = np.array(largest[::-1])

    @F.arrow_udf("int")
    def part(ids: pa.Array) -> pa.Array:
        at = np.full(len(ids), parts - 1)  # rows without an id come last
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        at[known] = parts - 1 - np.searchsorted(rising, ids.drop_null().to_numpy(zero_copy_only=False))
        return pa.array(at, pa.int32())

    own = F.struct("part", F.lit(False).alias("after"))
    before = F.struct(F.pmod(F.col("part") - 1, F.lit(parts)).alias("part"), F.lit(True).alias("after"))
    first = F.col("id").isin(largest) if largest else F.lit(True)
    return (
        docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .withColumn("part", part("id"))
        .select(F.explode(F.when(first, F.array(own, before)).otherwise(F.array(own))).alias("to"), "id", "text")
        .select("to.part", "to.after", "id", "text")
        .repartitionById(parts, "part")
        .sortWithinPartitions("after", F.desc_nulls_last("id"), "text")
    )


def fingerprint_edits(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, whose last third comes from the next document.

    Documents follow each other by falling id, and the first follows the last.  The last
    third (rounded down, in code points) is replaced by as many of the next document's
    first characters, or all of them.  Returns ``key``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint`` and the likeness of the fingerprint to the
    edited text's (``near_edited``) and to the next document's (``near_next``).
    """
    bound_arrow_batches(docs.sparkSession)
    schema = T.StructType(
        [
            T.StructField(key, docs.schema[key].dataType), T.StructField("n_chars", T.LongType()), T.StructField("edited_sha256", T.StringType()),
            T.StructField("fingerprint", T.StringType()), T.StructField("edited_fingerprint", T.StringType()),
            T.StructField("near_edited", T.DoubleType()), T.StructField("near_next", T.DoubleType()),
        ]
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[object, str, str] | None = None
        done = False
        for batch in batches:
            rows = []
            for after, one_id, value in zip(*(batch.column(i) for i in range(3))):
                if done:
                    break
                string = value.as_py()
                own = fingerprint(string)
                if last:
                    before_id, before, print_before = last
                    cut = len(before) - len(before) // 3
                    edited = before[:cut] + string[: len(before) - cut]
                    edited_print = fingerprint(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    rows.append((before_id, len(before), digest, print_before, edited_print, likeness(print_before, edited_print), likeness(print_before, own)))
                last = one_id, string, own
                done = after.as_py()
            if rows:
                ids, *columns = zip(*rows)
                arrays = [pa.array([x.as_py() for x in ids], batch.column(1).type), *map(pa.array, columns)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return _dealt_in_order(docs, key, text).select("after", "id", "text").mapInArrow(compare, schema)
