"""Remove lines that many sites share, such as menus, notices and licence lines.

Every distinct line gets a HyperLogLog sketch of the sites it stands on.  The sketches are
small, start within each task and merge when lines are grouped, so a line that stands in a
third of all documents moves as one sketch per task.  Lines whose estimate is clearly above
or below the threshold are settled; only those near it are counted exactly.

Defined results: lines are compared without white space at their ends; blank lines always
stay, and any other line goes by its number of sites alone, however short it is; documents
without a site make one site together; a null text stays null; ids play no part.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.tables import fixed
from ledgerline.llm.words import bound_arrow_batches
from ledgerline.operators.sizing import broadcast_if_small

#: Sites on which a line must stand to be removed.
MIN_SITES = 10
#: Relative standard error of a sketch, and how far from the threshold an estimate settles a line.
SKETCH_ERROR = 0.15
SETTLED = 0.6


def _line_hash(line: Column) -> Column:
    """The same for equal lines; null for blank lines, which always stay."""
    bare = F.trim(F.regexp_replace(line, "[\\t\\r\\x0B\\x0C]", " "))
    return F.when(bare != "", F.xxhash64(bare))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line``: those of ``lines`` (line, site) that stand on at least ``min_sites`` sites."""
    spread = lines.groupBy("line").agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"))
    likely = fixed(spread.where(F.col("sites") >= min_sites * (1 - SETTLED)))
    sure = F.col("sites") >= min_sites * (1 + SETTLED)
    near = likely.where(~sure).select("line")
    exact = lines.join(broadcast_if_small(near), "line").distinct().groupBy("line").count().where(F.col("count") >= min_sites)
    return likely.where(sure).select("line").union(exact.select("line"))


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", T.IntegerType())]))
def _without_lines(texts: pa.Array, lines: pa.Array, shared: pa.Array) -> pa.Array:
    """``texts`` without the lines whose hash is in ``shared``, and how many those are; ``lines`` holds the hash of each line."""
    out: list[dict | None] = []
    for text, own, gone in zip(texts, lines, shared):
        if not text.is_valid:
            out.append(None)
            continue
        hashes = own.values
        goes = np.isin(hashes.fill_null(0).to_numpy(), gone.values.to_numpy()) & hashes.is_valid().to_numpy(zero_copy_only=False)
        kept = "\n".join(compress(text.as_py().split("\n"), ~goes))
        out.append({"text": kept, "removed": int(goes.sum())})
    return pa.array(out, pa.struct([("text", pa.string()), ("removed", pa.int32())]))


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, *, text: str = "text", site: str = "source", removed: str = "removed_lines") -> DataFrame:
    """``docs`` without the lines that stand on at least ``min_sites`` sites, and the number of lines ``removed``."""
    bound_arrow_batches(docs.sparkSession)
    docs = docs.drop(removed)
    # What goes depends on the text alone, so texts are known by their hashes and rows need no id.
    own_text = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    hashes = F.transform(F.split(F.col(text), "\n"), _line_hash)
    lines = fixed(docs.select(own_text.alias("id"), F.xxhash64(F.col(site)).alias("site"), F.explode(F.array_distinct(F.array_compact(hashes))).alias("line")))
    shared = fixed(shared_lines(lines.select("line", "site"), min_sites))
    of_text = fixed(lines.join(broadcast_if_small(shared), "line").groupBy("id").agg(F.collect_set("line").alias("__shared")))
    found = docs.join(broadcast_if_small(of_text.withColumnRenamed("id", "__id")), own_text == F.col("__id"), "left")
    has_shared = F.col("__shared").isNotNull()
    found = found.withColumn("__kept", _without_lines(F.when(has_shared, F.col(text)), F.when(has_shared, hashes), F.col("__shared")))
    return found.select(
        *[F.when(has_shared, F.col("__kept.text")).otherwise(F.col(text)).alias(c) if c == text else F.col(c) for c in docs.columns],
        F.coalesce(F.col("__kept.removed"), F.lit(0)).alias(removed),
    )
