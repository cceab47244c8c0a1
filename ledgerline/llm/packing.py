"""Pack documents into as few training sequences as possible.

Documents become token ids; those longer than a sequence are cut into whole sequences and
a rest.  The pieces are dealt by hash into blocks of a few thousand.  Each block is packed
by best fit, longest first, and then improved by local search: pieces move, or change
places one for one or two for one, whenever that raises the sum of squared fills.  This
drains the emptiest sequences until they vanish.

A block wastes less than one sequence on being packed alone, so thousands of blocks pack
in parallel almost as tightly as one.

Defined results: a null or empty text is a document of the end id alone; rows that repeat
an id are packed as documents of their own.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.tables import fixed
from ledgerline.llm.token_ids import word_tokenizer
from ledgerline.llm.words import bound_arrow_batches, text_blocks

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces that are packed together.
BLOCK_PIECES = 8192


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, *, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids: key, piece, start, length, ids_crc32 and, if asked for, ids."""
    bound_arrow_batches(docs.sparkSession)
    schema = T.StructType(
        [
            T.StructField(key, docs.schema[key].dataType), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
            *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else []),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text):
                ids, first = words.encode(data, offsets)
                row, piece, start, parts = [], [], [], []
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                    for n, at in enumerate(range(0, len(own), capacity)):
                        row.append(i)
                        piece.append(n)
                        start.append(at)
                        parts.append(own[at : at + capacity])
                columns = [
                    rows.column(rows.schema.get_field_index(key)).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array([len(x) for x in parts], pa.int64()), pa.array([zlib.crc32(x.tobytes()) for x in parts], pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.array(parts, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(key, text).mapInArrow(cut, schema)


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length, with few bins and none fuller than ``capacity``."""
    bins = _best_fit(lengths, capacity)
    least = math.ceil(lengths.sum() / capacity)
    if bins.max(initial=-1) + 1 > least:
        bins = _drain(lengths, bins, capacity, least)
    return bins


def _best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    bins = np.empty(len(lengths), dtype=np.int64)
    open_bins: list[tuple[int, int]] = []  # space left and number, in order
    n = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = bisect_left(open_bins, (size, -1))
        if at < len(open_bins):
            left, number = open_bins.pop(at)
        else:
            left, number, n = capacity, n, n + 1
        bins[i] = number
        if left > size:
            insort(open_bins, (left - size, number))
    return bins


def _drain(lengths: np.ndarray, bins: np.ndarray, capacity: int, least: int) -> np.ndarray:
    """Empty the least full bins into the others while any exchange raises the sum of squared fills."""
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    count = int((fill > 0).sum())
    order = np.argsort(fill, kind="stable")
    for giver in order[: 4 * (count - least) + 4].tolist():
        while count > least and fill[giver] and (step := _best_exchange(lengths, bins, fill, giver, capacity)):
            given, taken, taker = step
            moved = int(lengths[given].sum() - lengths[taken].sum())
            bins[given], bins[taken] = taker, giver
            fill[taker] += moved
            fill[giver] -= moved
        count = int((fill > 0).sum())
        if count <= least:
            break
    return np.unique(bins, return_inverse=True)[1]


def _best_exchange(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, giver: int, capacity: int) -> tuple[list[int], list[int], int] | None:
    """The exchange that moves most tokens from ``giver`` into fuller bins: what it gives, what it gets back, the other bin."""
    own = np.flatnonzero(bins == giver)
    takes = (fill >= fill[giver]) & (fill < capacity)
    takes[giver] = False
    space = np.where(takes, capacity - fill, 0)
    # What a bin may give back: nothing, one piece, or two (its smallest and one other).
    other = np.flatnonzero(takes[bins])
    if not len(other):
        return None
    by_bin = other[np.lexsort((lengths[other], bins[other]))]
    smallest = by_bin[np.concatenate([[0], np.flatnonzero(np.diff(bins[by_bin])) + 1])]
    least_of = np.full(len(fill), -1, dtype=np.int64)
    least_of[bins[smallest]] = smallest
    second = by_bin[least_of[bins[by_bin]] != by_bin]
    returned = np.concatenate([np.zeros(len(fill), np.int64), lengths[by_bin], lengths[second] + lengths[least_of[bins[second]]]])
    taker = np.concatenate([np.arange(len(fill)), bins[by_bin], bins[second]])
    best: tuple[int, list[int], int] | None = None
    gifts = [[i] for i in own.tolist()] + [[own[i], own[j]] for i in range(min(len(own), 12)) for j in range(i)]
    for gift in gifts:
        moved = int(lengths[gift].sum()) - returned
        moved = np.where((moved > 0) & (moved <= space[taker]), moved, 0)
        at = int(moved.argmax())
        if moved[at] and (best is None or moved[at] > best[0]):
            best = int(moved[at]), gift, at
    if best is None:
        return None
    _, gift, at = best
    if at < len(fill):
        back: list[int] = []
    elif at < len(fill) + len(by_bin):
        back = [int(by_bin[at - len(fill)])]
    else:
        piece = int(second[at - len(fill) - len(by_bin)])
        back = [piece, int(least_of[bins[piece]])]
    return [int(i) for i in gift], back, int(taker[at])


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, *, key: str = "doc_id") -> DataFrame:
    """``pieces`` with the sequence that each one goes to, and its offset there."""
    blocks = max(1, math.ceil(pieces.count() / BLOCK_PIECES))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(block: pa.Table) -> pa.Table:
        number = block.column("block")[0].as_py()
        block = block.drop_columns(["block"]).sort_by([("length", "descending"), (key, "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = block.column("length").to_numpy()
        bins = pack_lengths(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.concatenate([[True], np.diff(bins[order]) > 0])
        offsets = np.empty(len(bins), dtype=np.int64)
        offsets[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        return block.append_column("sequence_id", pa.array(bins + (number << 32))).append_column("offset", pa.array(offsets))

    block = F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(blocks))
    return pieces.withColumn("block", block).groupBy("block").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where every piece of every document goes: key, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack_pieces(fixed(token_pieces(docs, tokenizer, capacity, key=key, text=text)), capacity, key=key)


def token_sequences(docs: DataFrame, packed: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The packed sequences themselves: sequence_id, its documents and token ids."""
    same_piece = [key, "piece", "ids_crc32"]  # alike in rows that repeat a document
    ids = token_pieces(docs, tokenizer, capacity, key=key, text=text, with_ids=True).select(*same_piece, "ids").dropDuplicates(same_piece)
    part = F.struct("offset", key, "ids")
    parts = packed.select(*same_piece, "sequence_id", "offset").join(ids, same_piece).groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return parts.select("sequence_id", F.col(f"parts.{key}").alias(f"{key}s"), F.flatten("parts.ids").alias("ids"))
