"""Token ids in binary files from which single documents can be read.

Every document's ids are compressed on their own with a dictionary that all documents share,
so that short ones compress well too.  The dictionary is trained on the serialised ids of a
sample.  A folder holds

- ``dictionary``: the zstandard dictionary,
- ``*.ids``: compressed documents in order of their key, one after the other; then an index
  (an Arrow stream with each document's key, number of ids and end in the file) and a trailer
  with the index's length, the bytes of an id and the SHA-256 of the dictionary,
- ``files``: a Parquet table of the files that belong to the folder and of the ids before each.

Files get names of their own, and only those of successful tasks are in the table: what a
lost executor leaves behind is never read.

Defined results: a null or empty text is a document of the end id alone; a null key comes
last; rows that repeat a key are documents of their own, in no certain order.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.tables import fixed
from ledgerline.llm.token_ids import word_tokenizer
from ledgerline.llm.words import bound_arrow_batches, text_blocks

#: The dictionary's size, the documents it is trained on, and their greatest length in characters.
DICTIONARY_BYTES = 64 << 10
SAMPLED_DOCUMENTS = 2000
SAMPLED_CHARS = 8000
#: Bytes after which a task begins a new file, and bytes of ids that are handed to Spark at once.
FILE_BYTES = 128 << 20
READ_BYTES = 8 << 20
LEVEL = 3

TRAILER = struct.Struct("<QI32s8s")
MAGIC = b"TOKENIDS"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or URI; Spark writes ``file:/x`` for ``file:///x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, text: str, end_id: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows and the ids of each."""
    words = word_tokenizer(tokenizer)
    width = np.dtype("<u2" if words.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
    for batch in batches:
        for rows, data, offsets in text_blocks(batch, text):
            ids, first = words.encode(data, offsets)
            yield rows, [np.append(ids[a:b], end_id).astype(width) for a, b in zip(first[:-1], first[1:])]


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int, *, key: str = "doc_id", text: str = "text") -> bytes:
    """A zstandard dictionary for the ids of short documents, from at most ``SAMPLED_DOCUMENTS`` of them."""
    short = docs.where(F.length(text).between(1, SAMPLED_CHARS)).select(key, text)
    share = SAMPLED_DOCUMENTS / max(short.count(), 1)
    sample = short.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < share * (1 << 30)).limit(SAMPLED_DOCUMENTS).select(text)

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids in _encoded(batches, tokenizer, text, end_id):
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in ids], pa.binary())], names=["ids"])

    samples = [bytes(r.ids) for r in sample.mapInArrow(serialise, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: they are the dictionary
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, *, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all documents, each followed by ``end_id``, to the new folder ``path`` in order of ``key``."""
    bound_arrow_batches(docs.sparkSession)
    content = train_dictionary(docs, tokenizer, end_id, key=key, text=text)
    files, folder = _open(path)
    files.create_dir(folder)
    with files.open_output_stream(f"{folder}/dictionary") as out:
        out.write(content)
    key_type = docs.schema[key].dataType

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(content))
        for rows, ids in _encoded(batches, tokenizer, text, end_id):
            packed = pa.array([compressor.compress(x.tobytes()) for x in ids], pa.binary())
            width = ids[0].itemsize
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(map(len, ids), pa.int64()), pa.array([width] * len(ids), pa.int32()), packed], names=["key", "n_ids", "width", "packed"])

    packed_type = T.StructType([T.StructField("key", key_type), *T.StructType.fromDDL("n_ids long, width int, packed binary").fields])
    packed = docs.select(key, text).mapInArrow(compress, packed_type)
    # The row number tells apart rows that repeat a key, so that they too can be split.
    packed = fixed(packed.withColumn("row", F.monotonically_increasing_id()))
    order = [F.col("key").asc_nulls_last(), F.col("row")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open(path)
        current = None
        for batch in batches:
            if batch.num_rows and current is None:
                current = _FileWriter(files, folder, content, batch)
            if batch.num_rows:
                current.append(batch)
            if current is not None and current.end >= FILE_BYTES:
                yield current.close()
                current = None
        if current is not None:
            yield current.close()

    listed = T.StructType([T.StructField("key", key_type), *T.StructType.fromDDL("row long, file string, documents long, ids long").fields])
    written = packed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, listed)
    written = fixed(written)  # one row a file
    before = F.coalesce(F.sum("ids").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    written.select("file", "documents", "ids", before.alias("start")).coalesce(1).write.parquet(f"{path}/files")


class _FileWriter:
    """One file of compressed documents; ``close`` adds the index and returns the file's row."""

    def __init__(self, files: fs.FileSystem, folder: str, dictionary: bytes, first: pa.RecordBatch) -> None:
        self.name = f"{uuid.uuid4().hex}.ids"
        self.out = files.open_output_stream(f"{folder}/{self.name}")
        self.dictionary = hashlib.sha256(dictionary).digest()
        self.width = first.column("width")[0].as_py()
        self.first = first.select(["key", "row"]).slice(0, 1)
        self.end = 0
        self.index: list[pa.RecordBatch] = []

    def append(self, batch: pa.RecordBatch) -> None:
        packed = batch.column("packed").to_pylist()
        self.out.write(b"".join(packed))
        ends = self.end + np.cumsum([len(x) for x in packed])
        self.end = int(ends[-1])
        self.index.append(pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n_ids"), pa.array(ends, pa.int64())], names=["key", "n_ids", "end"]))

    def close(self) -> pa.RecordBatch:
        index = pa.Table.from_batches(self.index).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as stream:
            stream.write_table(index)
        footer = sink.getvalue()
        self.out.write(footer)
        self.out.write(TRAILER.pack(len(footer), self.width, self.dictionary, MAGIC))
        self.out.close()
        row = [*self.first.columns, pa.array([self.name]), pa.array([len(index)], pa.int64()), pa.array([pc.sum(index["n_ids"]).as_py()], pa.int64())]
        return pa.RecordBatch.from_arrays(row, names=["key", "row", "file", "documents", "ids"])


class TokenFile:
    """One file of a folder, open for reading; ``index`` has a row for each document."""

    def __init__(self, folder: str, name: str) -> None:
        files, root = _open(folder)
        with files.open_input_stream(f"{root}/dictionary") as stream:
            dictionary = stream.read()
        self.file = files.open_input_file(f"{root}/{name}")
        size = self.file.size()
        length, width, digest, magic = TRAILER.unpack(self.file.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"{name} is not a complete file of token ids")
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} was written with another dictionary")
        self.type = np.dtype(f"<u{width}")
        self.index = pa.ipc.open_stream(self.file.read_at(length, size - TRAILER.size - length)).read_all().combine_chunks()
        self.ends = np.concatenate([[0], self.index["end"].to_numpy()])
        self.decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def documents(self, first: int, last: int) -> list[np.ndarray]:
        """Ids of the documents from place ``first`` up to ``last``, with one read of just their bytes."""
        start = self.ends[first]
        data = memoryview(self.file.read_at(int(self.ends[last] - start), int(start)))
        spans = zip((self.ends[first:last] - start).tolist(), (self.ends[first + 1 : last + 1] - start).tolist())
        return [np.frombuffer(self.decompressor.decompress(data[a:b]), dtype=self.type) for a, b in spans]

    def blocks(self) -> Iterator[tuple[int, int]]:
        """Neighbouring documents with about ``READ_BYTES`` of ids, as 32-bit numbers, together."""
        total = np.concatenate([[0], np.cumsum(self.index["n_ids"].to_numpy())])
        at = 0
        while at < len(self.index):
            to = max(at + 1, int(np.searchsorted(total, total[at] + READ_BYTES // 4, side="right")) - 1)
            yield at, to
            at = to

    def close(self) -> None:
        self.file.close()


def read_token_files(spark: SparkSession, path: str, key_type: T.DataType = T.LongType(), *, key: str = "doc_id") -> DataFrame:
    """All documents of a folder: ``key``, ids of all documents before it (``start``), and ``ids`` as little-endian 32-bit numbers."""
    listed = spark.read.parquet(f"{path}/files")
    schema = T.StructType([T.StructField(key, key_type), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path, name)
                for a, b in file.blocks():
                    ids = file.documents(a, b)
                    before = start + np.concatenate([[0], np.cumsum([len(x) for x in ids])])
                    start = int(before[-1])
                    keys = file.index["key"].combine_chunks().slice(a, b - a)
                    yield pa.RecordBatch.from_arrays([keys, pa.array(before[:-1], pa.int64()), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())], names=schema.names)
                file.close()

    # One file to a task.
    return listed.select("file", "start").repartition(max(listed.count(), 1)).mapInArrow(read, schema)
