"""Size-checked broadcasting, and tasks whose memory does not grow with the tables.

A join side is broadcast only after measuring it; beyond the limits the join stays a
shuffle join (with adaptive skew handling), so nothing unbounded is ever shipped to
every executor.  The measurement is one plain aggregate: each task sends a single row
with its row count and the bytes of its strings and array elements, plus 8 bytes per
other column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookup tables (ids, offsets, prices) are broadcast up to these sizes.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024
#: Rows that one task groups at most, on average.
ROWS_PER_TASK = 250_000


def measured_size(df: DataFrame) -> tuple[int, int]:
    """(rows, estimated bytes) of ``df``."""
    sizes = {T.StringType: F.octet_length, T.BinaryType: F.octet_length, T.ArrayType: lambda c: 8 * F.size(c)}
    varying = [(sizes[type(f.dataType)], f.name) for f in df.schema.fields if type(f.dataType) in sizes]
    fixed = len(df.schema.fields) - len(varying)
    parts = [F.coalesce(F.sum(size(F.col(c))), F.lit(0)) for size, c in varying]
    row = df.agg(F.count(F.lit(1)).alias("n"), sum(parts, F.lit(0)).alias("b")).first()
    n = int(row["n"])
    return n, int(row["b"] or 0) + n * 8 * max(fixed, 1)


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """``broadcast(df)`` when it is within both limits, else ``df`` unchanged."""
    rows, size = measured_size(df)
    if rows <= row_limit and size <= byte_limit:
        return F.broadcast(df)
    return df


def in_even_parts(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` among so many tasks that each gets about ``ROWS_PER_TASK`` rows or fewer.

    For groupings by ``keys`` (and more) in which few rows share a group.  Summing those before
    they are shuffled would only fill the memory of the tasks that read the input.
    """
    parts = math.ceil(df.count() / ROWS_PER_TASK)
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), *keys)
