"""Find secrets in texts: known shapes, and strings that a tokenizer can't compress.

A vocabulary learned from ordinary text spends few tokens on words and names, but about one
token for every one or two characters of a random string.  Long strings with a low number
of characters per token are therefore reported, with digits or without, unless they are
digests, UUIDs or other identifiers made of hex or digits only.

Secrets often stand in paths and addresses.  Strings are therefore judged by their parts
between separators: neighbouring parts that are random together make one span, so that
readable parts neither hide a secret nor belong to its span.

Spans count code points, the end is exclusive.  Defined results: a null text has no spans;
spans of one kind never overlap, those of different kinds may, but no ``random`` span
overlaps one of a known shape.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from string import hexdigits

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.llm.words import bound_arrow_batches

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that may hold a random one of at least ``LEAST_CHARS`` characters, and their parts.
LEAST_CHARS = 20
OPAQUE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_CHARS},}}")
PART = re.compile(r"([A-Za-z0-9]+)(?:={1,2}(?![A-Za-z0-9+=]))?")  # with the padding of base64
IDENTIFIER = re.compile(rf"(?<![A-Za-z0-9])[0-9A-Fa-f](?:[+/_=-]*[0-9A-Fa-f]){{{LEAST_CHARS - 1},}}(?![A-Za-z0-9])")  # digests, UUIDs, numbers
#: At most so many characters per token make a string random.
RANDOM_RATIO = 2.0
#: Characters that are tokenized at once, since the time for a long word grows with its square.
TOKENIZED_CHARS = 1000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def load_vocabulary(path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def known_secrets(text: str) -> list[Span]:
    """Spans of secrets with a known shape, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _without(text: str, spans: list[Span]) -> str:
    """``text`` with spaces in place of ``spans``, which are in order."""
    kept, at = [], 0
    for start, _, end in spans:
        if end > at:
            kept += [text[at:start], " " * (end - max(at, start))]
            at = end
    return "".join([*kept, text[at:]])


def _surplus(string: str, vocabulary: tiktoken.Encoding) -> float:
    """Characters that ``string`` falls short of ``RANDOM_RATIO`` a token; below 0 if it is readable."""
    tokens = sum(len(vocabulary.encode_ordinary(string[i : i + TOKENIZED_CHARS])) for i in range(0, len(string), TOKENIZED_CHARS))
    return RANDOM_RATIO * tokens - len(string)


def _peaks(surplus: list[float]) -> Iterator[tuple[int, int]]:
    """Runs of neighbours (first, end) with the highest sums, from left to right."""
    first = 0
    while first < len(surplus):
        total, best, end = 0.0, 0.0, first
        for i in range(first, len(surplus)):
            total += surplus[i]
            if total < 0:
                break
            if total >= best:
                best, end = total, i + 1
        if end > first:
            yield first, end
        first = max(end, first + 1)


def random_strings(text: str, vocabulary: tiktoken.Encoding, known: list[Span]) -> list[Span]:
    """Spans of strings that take many tokens for their length, outside the known ones."""
    found = []
    text = _without(text, known)
    if not OPAQUE.search(text):
        return found
    text = _without(text, [(m.start(), 3, m.end()) for m in IDENTIFIER.finditer(text)])
    for m in OPAQUE.finditer(text):
        parts = list(PART.finditer(text, m.start(), m.end()))
        for first, end in _peaks([_surplus(part[1], vocabulary) for part in parts]):
            whole = end - first == len(parts)
            start, stop = m.span() if whole else (parts[first].start(), parts[end - 1].end())
            string = "".join(part[1] for part in parts[first:end])
            if stop - start >= LEAST_CHARS and not set(string) <= set(hexdigits) and _surplus(string, vocabulary) >= 0:
                found.append((start, 3, stop))
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, vocabulary: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every text, by the vocabulary file ``vocabulary``.

    Returns ``key``, the number of spans of each known kind, the SHA-256 of their list, and
    ``spans``: all of them with the random strings, as ``kind:start:end``, by start.
    """
    bound_arrow_batches(docs.sparkSession)
    counts = [f"n_{kind}" for kind in KINDS[:3]]
    schema = T.StructType(
        [T.StructField(key, docs.schema[key].dataType), *[T.StructField(c, T.LongType()) for c in counts], T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_vocabulary(vocabulary)
        for batch in batches:
            numbers: list[list[int]] = [[], [], []]
            digests, spans = [], []
            for value in batch.column(1):
                string = value.as_py() or ""
                known = known_secrets(string)
                for kind, n in enumerate(numbers):
                    n.append(sum(k == kind for _, k, _ in known))
                digests.append(hashlib.sha256(_listed(known).encode()).hexdigest())
                spans.append(_listed(sorted(known + random_strings(string, encoding, known))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(n, pa.int64()) for n in numbers], pa.array(digests, pa.string()), pa.array(spans, pa.string())], names=schema.names)

    return docs.select(key, text).mapInArrow(scan, schema)
