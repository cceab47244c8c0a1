"""Exact duplicates of texts, white space aside.

Every partition of the documents makes a run of digests.  Runs are merged in rounds: in
each, ``FAN_IN`` neighbouring runs become one, and of equal digests only the best row goes
on, with the number of rows it stands for.  A group of copies that holds a third of all
documents thus shrinks to one row a run before it moves, and the rows of a round are dealt
out by digest, so that no task gets a whole run.

Two texts count as equal only if digest, length and a second, independent hash agree.

Defined results: a null text counts as empty; empty and blank texts are equal to each
other; of equal texts the longest original stays, then the smallest id (a null id comes
last).  Other columns of the documents are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import SPACES, first_of_each, fixed, with_row_key, without_rows

#: Runs that one round merges into one.
FAN_IN = 16
SAME_TEXT = ["digest", "size", "check"]


def text_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per document: id, digest, length and check hash of the text without white space, original length, run."""
    original = F.coalesce(F.col(text), F.lit(""))
    bare = original
    for space in SPACES:
        bare = F.replace(bare, F.lit(space), F.lit(""))
    return (
        docs.select(F.col(key).alias("id"), F.length(original).alias("n_chars"), bare.alias("bare"))
        .select(
            "id",
            "n_chars",
            F.unhex(F.sha2("bare", 256)).alias("digest"),
            F.octet_length("bare").alias("size"),
            F.xxhash64("bare").alias("check"),
            F.spark_partition_id().alias("run"),
        )
    )


def merge_runs(digests: DataFrame) -> DataFrame:
    """The row to keep and the number of rows of every distinct text."""
    best = F.struct((-F.col("n_chars")).alias("shorter"), F.col("id").isNull().alias("no_id"), F.col("id"))
    merged = digests.select(*SAME_TEXT, "run", best.alias("best"), F.lit(1).cast("long").alias("group_size"))
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        runs = -(-runs // FAN_IN)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
            .groupBy("run", *SAME_TEXT)
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
        if runs == 1:
            return merged.select(*SAME_TEXT, F.col("best.id").alias("keep_id"), "group_size")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document the id of the one that stands for its text.

    Returns ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without white space), one row per row of ``docs``.
    """
    digests = fixed(text_digests(docs, key, text))
    return digests.join(merge_runs(digests), SAME_TEXT).select(
        F.col("id").alias(key),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for every distinct text, also where ids are missing or repeated."""
    rows, row_key = with_row_key(docs, key, text)
    dropped = fixed(exact_duplicates(rows, row_key, text).where(~F.col("kept")).select(row_key))
    return first_of_each(without_rows(rows, dropped, row_key), row_key)
