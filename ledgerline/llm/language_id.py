"""Language identification with n-gram filters that answer for all languages at once.

A Bloom filter usually tells whether one set has an element.  Here every slot holds a bit
for each language, so the slots of an n-gram, combined by AND, name all languages that use
it.  A text's n-grams are counted for every language, the counts are freed of the filter's
known rate of false positives, and the language with the largest share wins.

Defined results: a text that is null or has no letters is ``und`` with score 0; if
languages tie, the one with more labelled documents wins; without labelled documents every
text is ``und``; columns of the documents that are named like the result's are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.tables import fixed
from ledgerline.llm.words import bound_arrow_batches, text_blocks

UNKNOWN = "und"
#: Labelled documents per language that are read for fitting (about; chosen by hash of the id).
FIT_DOCUMENTS = 3000
#: Slots of the filter, as a power of two; a slot has 8 bytes for every ``WORD_BITS`` languages.
SLOT_BITS = 20
WORD_BITS = 64
GRAM = 4
#: An n-gram belongs to the languages where it is at least so frequent, against the one that has it most.
LEAST_SHARE = 0.1

_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[[c for c in range(128) if not chr(c).isalpha()]] = 0x20
_MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B))


class LanguageModel(NamedTuple):
    languages: list[str]  # by number of labelled documents
    slots: np.ndarray  # a row for each word of the slots


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of lower-case texts laid end to end, and where each text's begin.

    Anything but letters counts as one space, and each text has one at either end.
    """
    spaced = np.insert(_CLEAN[data], offsets, 0x20)
    begins = offsets + np.arange(len(offsets))
    space = spaced == 0x20
    keep = ~space
    keep[:-1] |= ~space[1:]  # of a run of spaces the last stays ...
    keep[begins] = True  # ... or the one that separates two texts
    keep[begins[:-1] + 1] &= ~space[begins[:-1] + 1]
    kept = np.cumsum(keep) - 1
    text, begins = spaced[keep].astype(np.uint32), kept[begins]
    n = len(text) - GRAM + 1
    if n <= 0:
        return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
    grams = text[:n].copy()
    for i in range(1, GRAM):
        grams = (grams << np.uint32(8)) | text[i : n + i]
    inside = np.ones(n, dtype=bool)  # not those that reach into the next text
    for i in range(1, GRAM - 1):
        at = begins[1:] - i
        inside[at[(at >= 0) & (at < n)]] = False
    before = np.concatenate([[0], np.cumsum(inside)])
    return grams[inside], before[np.minimum(begins, n)]


def _lower(batch: pa.RecordBatch, text: str) -> pa.RecordBatch:
    at = batch.schema.get_field_index(text)
    return batch.set_column(at, text, pc.utf8_lower(batch.column(at).fill_null("")))


def _low_product(gram: Column, multiplier: int) -> Column:
    """The low 32 bits of a product of two 32-bit numbers, half by half so that it stays within 64 bits."""
    high = (F.shiftright(gram, 16) * multiplier).bitwiseAND(0xFFFF) * (1 << 16)
    return (gram.bitwiseAND(0xFFFF) * multiplier + high).bitwiseAND(0xFFFFFFFF)


def fit_languages(labelled: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang", documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Learn which languages use which n-grams from about ``documents`` labelled texts of each language."""
    bound_arrow_batches(labelled.sparkSession)
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    most = F.desc("count")
    counts = labelled.groupBy(F.col(lang).alias("lang")).count().orderBy(most, "lang").collect()
    languages = [r["lang"] for r in counts]
    slots = np.zeros((-(-len(languages) // WORD_BITS), 1 << SLOT_BITS), np.uint64)
    if not languages:
        return LanguageModel([], slots)
    numbers = {x: i for i, x in enumerate(languages)}
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, documents / r["count"]))])
    sample = labelled.where(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_003)) < 1_000_003 * F.element_at(share, F.col(lang)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = np.array([numbers[x] for x in batch.column(1).to_pylist()])
            for rows, data, offsets in text_blocks(_lower(batch, text), text):
                grams, first = _grams(data, offsets)
                own, of = of[: rows.num_rows], of[rows.num_rows :]
                tagged = grams.astype(np.int64) | np.repeat(own, np.diff(first)) << 32
                found, times = np.unique(tagged, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found & 0xFFFFFFFF), pa.array((found >> 32).astype(np.int32)), pa.array(times)], names=["gram", "lang", "times"])

    counted = sample.select(text, lang).mapInArrow(count, "gram long, lang int, times long").groupBy("gram", "lang").agg(F.sum("times").alias("times"))
    counted = fixed(counted)
    totals = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("times").alias("n")).collect()}
    total = F.element_at(F.create_map(*[F.lit(x) for kv in totals.items() for x in kv]), F.col("lang")) if totals else F.lit(1)
    shares = counted.select("gram", "lang", (F.col("times") / total).alias("share"))
    users = shares.groupBy("gram").agg(F.collect_list(F.struct("lang", "share")).alias("users"), F.max("share").alias("most"))
    user = F.explode(F.filter("users", lambda u: u["share"] >= LEAST_SHARE * F.col("most"))["lang"]).alias("lang")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("lang") % WORD_BITS)
    slot = [F.shiftright(_low_product(F.col("gram"), int(m)), 32 - SLOT_BITS) for m in _MULTIPLIERS]
    word = F.floor(F.col("lang") / WORD_BITS).cast("int").alias("word")
    filled = users.select("gram", user).select(F.explode(F.array(*slot)).alias("slot"), word, bit.alias("bits")).groupBy("word", "slot").agg(F.bit_or("bits").alias("bits"))
    table = filled.toArrow()  # at most one row for each word of each slot
    slots[table.column("word").to_numpy(), table.column("slot").to_numpy()] = table.column("bits").to_numpy().astype(np.uint64)
    return LanguageModel(languages, slots)


def identify_languages(docs: DataFrame, model: LanguageModel, *, text: str = "text", lang_pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the language of each text and its score: the share of n-grams that the language uses, 0 to 1."""
    bound_arrow_batches(docs.sparkSession)
    docs = docs.drop(lang_pred, score)
    languages, slots = model
    shared = docs.sparkSession.sparkContext.broadcast(slots)
    schema = T.StructType([*docs.schema.fields, T.StructField(lang_pred, T.StringType()), T.StructField(score, T.DoubleType())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = shared.value
        bits = [(i // WORD_BITS, np.uint64(i % WORD_BITS)) for i in range(len(languages))]
        wrong = np.array([float(((slots[word] >> b) & np.uint64(1)).mean()) ** len(_MULTIPLIERS) for word, b in bits])
        for batch in batches:
            letters = pc.match_substring_regex(batch.column(batch.schema.get_field_index(text)).fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            best, shares = [], []
            for _, data, offsets in text_blocks(_lower(batch, text), text) if languages else ():
                grams, first = _grams(data, offsets)
                one, other = ((grams * m) >> np.uint32(32 - SLOT_BITS) for m in _MULTIPLIERS)
                users = [word[one] & word[other] for word in slots]
                n = np.maximum(np.diff(first), 1)
                counts = np.empty((len(languages), len(n)))
                for i, (word, b) in enumerate(bits):
                    up_to = np.concatenate([[0], np.cumsum((users[word] >> b) & np.uint64(1), dtype=np.int64)])
                    counts[i] = up_to[first[1:]] - up_to[first[:-1]]
                share = np.clip((counts / n - wrong[:, None]) / (1 - wrong[:, None]), 0, 1)
                best.append(share.argmax(axis=0))
                shares.append(share.max(axis=0))
            if best:
                names = np.array([*languages, UNKNOWN], dtype=object)[np.where(letters, np.concatenate(best), len(languages))]
                scores = np.where(letters, np.concatenate(shares), 0.0)
            else:
                names, scores = np.full(batch.num_rows, UNKNOWN, dtype=object), np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=schema.names)

    return docs.mapInArrow(identify, schema)
