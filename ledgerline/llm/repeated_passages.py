"""Passages that repeat across documents, found with a sparse suffix array.

Every window of ``min_words`` words is represented by an anchor: the place in it whose next
``ANCHOR_WORDS`` words hash lowest (a minimiser).  The choice depends on the words alone, so
copies of a passage have the same anchors.  Only the suffixes that start at anchors are kept.

1. Suffixes fold into one entry if the stretches of text around them that their anchors
   represent are equal, first within each task.  Such stretches repeat as a whole, and no
   passage is frequent from here on.
2. Entries with one beginning but different stretches match around the anchor and differ
   further out.  One copy of each is extended over all windows of its stretch, to the left
   and to the right.  The suffixes at these windows are sorted by their first ``min_words``
   words (by hash), then by document and place, and neighbours are compared, also across
   the borders of sorted ranges.  No pair of documents is ever formed.
3. Overlapping matches of a document join to its longest repeated spans.

Of equal windows the first stays, by id and place; all others are marked for removal.
Every removed word therefore still stands in an earlier copy of its passage.

Defined results: null and short texts have no passages; copies within one document count
like those in others; words are compared without regard to the case of A-Z; rows without an
id, or that repeat one, are documents of their own, those without an id last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.tables import ROW_KEY, fixed, with_row_key
from ledgerline.llm.words import bound_arrow_batches, sequence_hashes, span_hashes, text_blocks, word_table
from ledgerline.operators.sizing import broadcast_if_small

MIN_WORDS = 50
#: Words that the sorted beginning of a suffix consists of.
ANCHOR_WORDS = 20


def window_anchors(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window of ``min_words`` words, and the hashes of the words at every place.

    Of equal beginnings in a window the first counts, so that each period of a periodic
    text has an anchor of its own.
    """
    hashes, size, width = sequence_hashes(words, ANCHOR_WORDS), 1, min_words - ANCHOR_WORDS + 1
    if len(hashes) < width:
        return np.empty(0, np.int64), hashes
    anchors = np.arange(len(hashes))
    while size < width:  # windows of 1, 2, 4, ... beginnings join until they have the full width
        step = min(size, width - size)
        left, right = anchors[:-step], anchors[step:]
        anchors = np.where(hashes[right] < hashes[left], right, left)
        size += step
    return anchors, hashes


def anchored_suffixes(docs: DataFrame, min_words: int, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per anchor: its ``beginning``, the hash of the ``stretch`` that its windows cover, id, first window and number of windows."""
    schema = T.StructType([T.StructField("beginning", T.LongType()), T.StructField("stretch", T.LongType()), T.StructField("id", docs.schema[key].dataType), T.StructField("start", T.IntegerType()), T.StructField("windows", T.IntegerType())])

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text):
                table = word_table(data, offsets)
                columns: list[list[np.ndarray]] = [[], [], [], [], []]
                for i, (a, b) in enumerate(zip(table.first[:-1].tolist(), table.first[1:].tolist())):
                    if b - a < min_words:
                        continue
                    words = table.hashes[a:b]
                    anchors, hashes = window_anchors(words, min_words)
                    start = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
                    windows = np.diff(np.append(start, len(anchors)))
                    stretch = span_hashes(words, start, start + windows + (min_words - 1))
                    for column, values in zip(columns, (hashes[anchors[start]].view(np.int64), stretch.view(np.int64), np.full(len(start), i), start, windows)):
                        column.append(values)
                if columns[0]:
                    beginning, stretch, row, start, windows = map(np.concatenate, columns)
                    ids = rows.column(0).take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([pa.array(beginning), pa.array(stretch), ids, pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))], names=schema.names)

    return docs.select(key, text).mapInArrow(select, schema)


def _unique_rows(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that tells all rows apart: ``key`` if it does."""
    keyed, row = with_row_key(docs, key, text)
    if row == key:
        return docs, key
    numbered = F.struct(F.col(key).isNull().alias("no_id"), F.col(key).alias("id"), F.monotonically_increasing_id().alias("n"))
    return fixed(docs.withColumn(ROW_KEY, numbered)), ROW_KEY


def _windows(docs: DataFrame, stretches: DataFrame, min_words: int, key: str, text: str) -> DataFrame:
    """The hash of every window in ``stretches`` (id, start, windows), with its place."""
    schema = T.StructType([T.StructField("window", T.LongType()), T.StructField("id", docs.schema[key].dataType), T.StructField("start", T.IntegerType())])
    of_document = stretches.groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("stretches"))
    ids = fixed(of_document.select("id"))

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                table = word_table(data, offsets)
                wanted = rows.column(2)
                start, windows = (x.to_numpy(zero_copy_only=False) for x in wanted.flatten().flatten())
                row = np.repeat(np.arange(rows.num_rows), pa.compute.list_value_length(wanted).to_numpy())
                row, at = np.repeat(row, windows), np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows - start, windows)
                first = table.first[row] + at
                hashes = span_hashes(table.hashes, first, first + min_words)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), rows.column(0).take(pa.array(row)), pa.array(at.astype(np.int32))], names=schema.names)

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(broadcast_if_small(ids), "id", "left_semi")
    return texts.join(of_document, "id").select("id", "text", "stretches").mapInArrow(hash_windows, schema)


def _equal_neighbours(windows: DataFrame) -> DataFrame:
    """Those of ``windows`` (window, id, start) that occur again: id, start, and whether an earlier one is equal."""
    order = ["window", "id", "start"]
    ranges = fixed(windows.repartitionByRange(*order).sortWithinPartitions(*order)).withColumn("part", F.spark_partition_id())
    # A row for each range: the windows at its borders.
    borders = ranges.groupBy("part").agg(F.min("window").alias("first"), F.max("window").alias("last")).orderBy("part").collect()
    last_before = {b.part: a.last for a, b in zip(borders, borders[1:])}
    first_after = {a.part: b.first for a, b in zip(borders, borders[1:])}

    def judged(batch: pa.RecordBatch, before: int | None, after: int | None) -> pa.RecordBatch:
        window = batch.column(0).to_numpy()
        equal = np.concatenate([[before == window[0]], window[1:] == window[:-1], [after == window[-1]]])
        again = equal[:-1] | equal[1:]
        return pa.RecordBatch.from_arrays([*(batch.column(i).filter(pa.array(again)) for i in (1, 2)), pa.array(equal[:-1][again])], names=["id", "start", "later"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = before = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if held is None:
                before = last_before.get(batch.column(3)[0].as_py())
            else:
                yield judged(held, before, batch.column(0)[0].as_py())
                before = held.column(0)[-1].as_py()
            held = batch
        if held is not None:
            yield judged(held, before, first_after.get(held.column(3)[0].as_py()))

    return ranges.mapInArrow(compare, T.StructType([windows.schema["id"], windows.schema["start"], T.StructField("later", T.BooleanType())]))


def _union(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping spans of each row as one; they come in order of row and start."""
    far = row << 32  # keeps rows apart
    reach = np.maximum.accumulate(end + far)
    new = np.concatenate([[True], (start + far)[1:] > reach[:-1]])[: len(row)]
    last = np.append(np.flatnonzero(new)[1:], len(row)) - 1 if len(row) else np.empty(0, np.int64)
    return row[new], start[new], reach[last] - far[last]


def _joined(spans: DataFrame) -> DataFrame:
    """Overlapping spans (id, start, end, later) of each document as one, with the parts of it that are ``later`` copies."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            start, end, later = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
            start, end = start.astype(np.int64), end.astype(np.int64)
            row = np.repeat(np.arange(len(lists)), pa.compute.list_value_length(lists).to_numpy())
            own, first, last = _union(row, start, end)
            part_of, *parts = _union(row[later], start[later], end[later])
            offsets = np.searchsorted((part_of << 32) + parts[0], np.append((own << 32) + first, np.iinfo(np.int64).max))
            removed = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays([pa.array(x) for x in parts], names=["start_word", "end_word"]))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(own)), pa.array(first), pa.array(last), removed], names=["id", "start_word", "end_word", "removed"])

    kind = spans.schema["id"].dataType.simpleString()
    sorted_spans = spans.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "later"))).alias("spans"))
    return sorted_spans.mapInArrow(join, f"id {kind}, start_word long, end_word long, removed array<struct<start_word: long, end_word: long>>")


def _spans(docs: DataFrame, min_words: int, key: str, text: str) -> DataFrame:
    """The longest repeated spans of ``docs``, whose ``key`` tells all rows apart."""
    if min_words < ANCHOR_WORDS:
        raise ValueError(f"min_words must be at least {ANCHOR_WORDS}")
    bound_arrow_batches(docs.sparkSession)
    stretch = ["beginning", "stretch"]
    suffixes = fixed(anchored_suffixes(docs, min_words, key=key, text=text))
    entries = fixed(suffixes.groupBy(*stretch).agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "start", "windows")).alias("one")))
    folded = suffixes.join(entries.where("copies > 1").select(*stretch, "one"), stretch)
    is_first = (F.col("id") == F.col("one.id")) & (F.col("start") == F.col("one.start"))
    whole = folded.select("id", "start", (F.col("start") + F.col("windows")).alias("to"), (~is_first).alias("later"))
    several = entries.groupBy("beginning").agg(F.count(F.lit(1)).alias("entries")).where("entries > 1").select("beginning")
    windows = _windows(docs, entries.join(several, "beginning").select("one.*"), min_words, key, text)
    partly = _equal_neighbours(windows).select("id", "start", (F.col("start") + 1).alias("to"), "later")
    return _joined(whole.union(partly).select("id", "start", (F.col("to") + (min_words - 1)).alias("end"), "later"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every longest span of at least ``min_words`` words all of whose windows of that length stand elsewhere too.

    Returns a row per span: ``key``, ``start_word`` and ``end_word`` (from 0, the end
    exclusive), ``removed``, the parts of it of which an earlier copy stays (word places as
    well), and ``kept``, whether there are none.
    """
    docs, row = _unique_rows(docs, key, text)
    own_id = F.col("id") if row == key else F.col("id.id")
    return _spans(docs, min_words, row, text).select(own_id.alias(key), "start_word", "end_word", "removed", (F.size("removed") == 0).alias("kept"))


@F.arrow_udf(T.StringType())
def _without_words(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """``texts`` without the words in the spans ``removed``, and without the white space after them."""
    out = []
    for text, spans in zip(texts, removed):
        if not text.is_valid or not spans.is_valid:
            out.append(None)
            continue
        data = text.as_buffer()
        words = word_table(np.frombuffer(data, np.uint8), np.array([0, data.size])).starts
        starts, at, kept = np.append(words, data.size).tolist(), 0, []
        for span in spans.as_py():
            kept.append(data.slice(at, starts[span["start_word"]] - at).to_pybytes())
            at = starts[span["end_word"]]
        out.append(b"".join([*kept, data.slice(at).to_pybytes()]).decode())
    return pa.array(out, pa.string())


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one copy of each passage of ``min_words`` or more words: the first by id and place."""
    columns = docs.columns
    docs, row = _unique_rows(docs, key, text)
    spans = _spans(docs, min_words, row, text).where(F.size("removed") > 0)
    of_document = fixed(spans.groupBy("id").agg(F.sort_array(F.flatten(F.collect_list("removed"))).alias("__removed")), compact=True)
    found = docs.join(of_document.withColumnRenamed("id", "__id"), F.col(row) == F.col("__id"), "left")
    changed = F.col("__removed").isNotNull()
    cut = found.withColumn("__cut", _without_words(F.when(changed, F.col(text)), F.col("__removed")))
    return cut.select(*[F.when(changed, F.col("__cut")).otherwise(F.col(c)).alias(c) if c == text else F.col(c) for c in columns])
