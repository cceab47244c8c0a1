"""Small steps that several operators share: fixed intermediates, row removal, extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.sizing import broadcast_if_small
from ledgerline.settings import shared_dir

SPACES = " \t\n\x0b\x0c\r"
ROW_KEY = "__row"
WORD = r"[^\x20\x09-\x0D]+"


def fixed(df: DataFrame, *, compact: bool = False) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later steps read the copy, so that lost executors can't change values that depend
    on the order of rows or on partition numbers.  ``compact`` is for tables of narrow
    rows that are much smaller than the corpus: they get no more files than there are cores.
    """
    shared_dir(df.sparkSession)
    return (df.coalesce(df.sparkSession.sparkContext.defaultParallelism) if compact else df).checkpoint()


def word_count(text: Column) -> Column:
    """Number of words ``[^\\x20\\x09-\\x0D]+`` of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without_rows(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``dropped``; texts move only if that list is long."""
    return docs.join(broadcast_if_small(dropped.select(key)), key, "left_anti").select(*docs.columns)


def with_row_key(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that tells its rows apart, equal rows aside.

    That is ``key`` if its values are there and unique, else a further column ``ROW_KEY`` with
    the id and a hash of the text.  It is never null, and rows without an id come last.
    """
    repeated = docs.groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull())
    if repeated.isEmpty():
        return docs, key
    row = F.struct(F.col(key).isNull().alias("no_id"), F.col(key).alias("id"), F.xxhash64(text).alias("text"), F.xxhash64(F.lit(1), text).alias("check"))
    return docs.withColumn(ROW_KEY, row), ROW_KEY


def first_of_each(docs: DataFrame, key: str) -> DataFrame:
    """One row for each ``key`` of ``with_row_key``; only repeated rows are looked at."""
    if key != ROW_KEY:
        return docs
    repeated = fixed(docs.groupBy(key).count().where("count > 1").select(key))
    again = docs.join(repeated, key, "left_semi").select(*docs.columns).dropDuplicates([key])
    return without_rows(docs, repeated, key).unionByName(again).drop(ROW_KEY)
